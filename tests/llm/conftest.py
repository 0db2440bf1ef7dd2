"""Small document tables for the corpus operators; all their texts are made up for the tests."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return build


@pytest.fixture
def odd_rows():
    """Nulls, empty and very long texts, repeated rows and texts."""
    long_text = " ".join(f"w{i % 5000}" for i in range(200_000))
    return [(1, None, None), (2, "", "s"), (3, " \n\t\n", "s"), (None, "no id here at all", "s"), (4, long_text, "s"),
            (5, "same words in every copy of this row", "t"), (5, "same words in every copy of this row", "t"),
            (6, "same words in every copy of this row", None)]
