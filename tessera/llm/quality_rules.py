"""Quality rules with cross-document line frequencies.

Word, symbol and repetition counts reject junk by itself.  Boilerplate needs the whole corpus:
lines are normalised and hashed, each is counted in distinct documents of its host, lines on
more documents than the limits allow are struck, and a document left with too small a part of
its words is rejected.  Exact copies count as one document, so a text is not taken for boilerplate
because it was crawled often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.session import materialize

SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURE_TYPE = (", ".join(f"{m} long" for m in MEASURES)
                + ", lines array<long>, line_words array<long>")
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def line_key(words: list[bytes]) -> int:
    """The hash of a line's words without regard to case, blanks and digits other than 0."""
    return xxh64_intdigest(b" ".join(words).lower().translate(DIGITS_TO_ZERO))


def measure(text: str | None) -> tuple:
    """The counts of one text, and the hashes and numbers of words of its distinct normalised lines.

    ``n_repeat_words`` counts the words that lie in a three-word window found at least twice.
    """
    raw = (text or "").encode()
    words, seen, repeated, lines = [], set(), 0, {}
    for line in raw.split(b"\n"):
        own = line.split()
        if own:
            repeated += line in seen
            seen.add(line)
            key = line_key(own)
            lines[key] = lines.get(key, 0) + len(own)
            words += own
    n = len(words)
    hashes = np.zeros(n + 2, np.uint64)
    hashes[:n] = np.fromiter(map(xxh64_intdigest, words), np.uint64, n)
    windows = hashes[:-2] * MIX[0] + hashes[1:-1] * MIX[1] + hashes[2:] * MIX[2]
    ordered = np.sort(windows[:max(n - 2, 0)])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(n, bool)
    if len(twice):
        at = np.flatnonzero(np.isin(windows[:-2], twice))
        covered[np.concatenate([at, at + 1, at + 2])] = True

    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    blanks = len(raw) - len(raw.translate(None, WHITESPACE))
    return (n, len(text or "") - blanks, symbols, repeated, int(covered.sum()),
            np.array([*lines], np.uint64).view(np.int64), [*lines.values()])


def measures(text: Column | str) -> Column:
    @F.pandas_udf(MEASURE_TYPE)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[*MEASURES, "lines", "line_words"])

    return of(text)


def without_lines(text: Column, keys: Column) -> Column:
    """``text`` without the lines that have one of the keys."""

    @F.pandas_udf("string")
    def of(texts: pd.Series, struck: pd.Series) -> pd.Series:
        left = []
        for t, gone in zip(texts, struck, strict=True):
            if t is not None:
                gone = set(np.asarray(gone, np.int64).view(np.uint64).tolist())
                t = "\n".join(line for line in t.split("\n") if line_key(line.encode().split()) not in gone)
            left.append(t)
        return pd.Series(left, dtype=object)

    return of(text, keys)


def quality_verdicts(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                     min_line_docs: int = 10, max_line_percent: float = 1.0, min_left_percent: int = 30,
                     spare_first: bool = False, with_lines: bool = False) -> DataFrame:
    """One row per input row: ``doc_id``, the counts, ``base_failed``, ``kept``, ``n_struck_words`` and ``text_hash``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated windows.  A line is struck when more than ``min_line_docs`` distinct documents of the
    host have it and they are more than ``max_line_percent`` of the host's.  ``kept`` is false for a
    document that failed or has less than ``min_left_percent`` of its words left.

    Edited copies of one text share most of their lines, so a large group of them would be rejected
    whole.  With ``spare_first`` a line stays in the first document of the host that has it, by
    ``doc_id`` and among those that did not fail, if there are any.  ``with_lines`` adds ``host`` and
    ``struck_lines``: the keys of the document's struck lines, or null if it has none.

    A null text counts as empty and fails.  Documents without a host form a host of their own.
    Repeated rows each return a row and count as one document.  Other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"),
                                   measures("text").alias("m"))
                       .select("doc_id", "host", "text_hash", "m.*", F.monotonically_increasing_id().alias("row")), "measures")
    on_host = (rows.select(F.struct("host").alias("site"), "text_hash").distinct()
               .groupBy("site").agg(F.count("*").alias("host_docs")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    document = F.struct(failed.alias("failed"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    lines = (rows.select("row", F.struct("host").alias("site"), "text_hash", document.alias("document"),
                         F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
             .select("row", "site", "text_hash", "document", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words")))
    frequent = (lines.groupBy("site", "line", "text_hash").agg(F.min("document").alias("first"))
                .groupBy("site", "line").agg(F.count("*").alias("line_docs"), F.min("first").alias("first"))
                .where(F.col("line_docs") > min_line_docs)
                .join(on_host, "site").where(100 * F.col("line_docs") > max_line_percent * F.col("host_docs"))
                .select("site", "line", "first"))
    found = lines.join(frequent, ["site", "line"])
    struck = found.where(F.col("document") != F.col("first")) if spare_first else found
    struck = struck.groupBy("row").agg(F.sum("words").alias("n_struck_words"), F.sort_array(F.collect_set("line")).alias("struck_lines"))
    left = F.col("n_words") - F.col("n_struck_words")
    return (rows.join(struck, "row", "left").fillna(0, ["n_struck_words"])
            .select("doc_id", *MEASURES, failed.alias("base_failed"),
                    (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"), "n_struck_words", "text_hash",
                    *(["host", "struck_lines"] if with_lines else [])))


def clean_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that the rules keep, without their struck lines.

    All columns are kept; only ``text`` changes.
    """
    lines = F.when(F.col("kept"), F.col("struck_lines")).alias("lines")
    found = F.struct(F.struct("doc_id", "host", "text_hash").alias("of"), "kept", lines).alias("_found")
    changed = materialize(quality_verdicts(docs, host, with_lines=True, **limits)
                          .where(~F.col("kept") | F.col("struck_lines").isNotNull()).select(found).distinct(), "struck-documents")
    of = F.struct(docs["doc_id"].alias("doc_id"), docs[host].alias("host"), F.xxhash64(docs["text"]).alias("text_hash"))
    struck = F.col("_found.lines")
    left = without_lines(F.when(struck.isNotNull(), F.col("text")), struck)
    return (docs.join(changed, of == F.col("_found.of"), "left").where(F.col("_found").isNull() | F.col("_found.kept"))
            .withColumn("text", F.when(struck.isNull(), F.col("text")).otherwise(left)).select(*docs.columns))
