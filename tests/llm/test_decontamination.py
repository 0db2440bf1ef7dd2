import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_hits(text, items, length):
    """The hit words as character ranges, and the items, by comparing every window at every place."""
    words = [(m.start(), m.end(), m[0]) for m in WORD.finditer(lower(text))]
    hit, named = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item))
        for i in range(max(len(own) - length, 0) + 1 if own else 0):
            window = own[i:i + length]
            for at in range(len(words) - len(window) + 1):
                if [w[2] for w in words[at:at + len(window)]] == window:
                    hit.update(range(at, at + len(window)))
                    named |= {item_id} - {None}
    return len(words), len(hit), sorted(map(str, named)), {words[i][:2] for i in hit}


@pytest.fixture
def made_up():
    """Made-up documents with passages of made-up test items among few and many different words."""
    rng = random.Random(3)
    words = ["Über", "the", "A", "x9", "naïve", "日本", "to", "Be", "or", "not"]
    items = [(i % 25, rng.choice([" ", ", "]).join(rng.choices(words, k=rng.choice([0, 1, 3, 4, 5, 9, 14])))) for i in range(30)]
    items += [(None, "only this one has no name"), (77, None)]
    rows = []
    for d in range(120):
        text = rng.choices(words + [f"own{i}" for i in range(12)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            text.insert(rng.randint(0, len(text)), (rng.choice(items)[1] or "").upper())
        rows.append((d, rng.choice([" ", "\n", " -- "]).join(text)))
    return items, [*rows, (500, None), (501, "only THIS one has no name!"), rows[5]]


@pytest.mark.parametrize("at_once", [1000, 25])
def test_hits_equal_a_plain_comparison(spark, documents, made_up, at_once):
    items, rows = made_up
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(documents(rows), benchmark, 4, at_once).collect()
    expected = {d: plain_hits(t, items, 4) for d, t in rows}
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found) == Counter(
        (d, *expected[d][:2], tuple(expected[d][2])) for d, _ in rows)
    assert sum(r.n_hit > 0 for r in found) > 30
    text = dict(rows)
    for r in found:
        inside = {m.span() for s in r.spans for m in WORD.finditer(lower(text[r.doc_id]), s.start, s.end)}
        assert inside == expected[r.doc_id][3]


def test_odd_and_empty_tables(spark, documents, odd_rows):
    benchmark = spark.createDataFrame([("b", "SAME words, in every copy"), ("a", "w4999 w0 w1 w2 w3 w4 w5 w6 w7 w8 w9")], "item_id string, text string")
    docs = documents(odd_rows).withColumn("items", F.lit("clash"))
    found = Counter((r.doc_id, r.n_hit, tuple(r["items"])) for r in decontamination.find_contamination(docs, benchmark).collect())
    assert found == Counter({(1, 0, ()): 1, (2, 0, ()): 1, (3, 0, ()): 1, (None, 0, ()): 1, (4, 39 * 11 + 10, ("a",)): 1, (5, 5, ("b",)): 2, (6, 5, ("b",)): 1})
    assert decontamination.find_contamination(documents([]), benchmark).collect() == []
    assert {r.n_hit for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect()} == {0}
