"""Importance resampling of documents towards a target distribution.

Documents and target texts are bags of hashed word runs.  A bucket of hashes weighs as much as it is
more frequent in the target than in the documents; a document's weight is the sum over its features.
Seeded Gumbel noise turns the highest scores into a draw without replacement in proportion to the
exponential of the weights.

Features are hashed in matrices: the distinct ones of a batch are grouped by length, each group is a
two-dimensional array of bytes, and a step updates the CRC of every row with the next column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import spaced
from tessera.operators.ordering import global_rank
from tessera.session import materialize

BYTES_AT_ONCE = 1 << 22
LONG_FEATURE = 1 << 10


def crc_table() -> np.ndarray:
    """The CRC-32 of each single byte, without the inversions at start and end."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ table >> 1
    return table


CRC_TABLE = crc_table()


def crc32_rows(rows: np.ndarray) -> np.ndarray:
    """The CRC-32 of every row of a matrix of bytes."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ crc >> 8
    return ~crc


def crc32_all(features: np.ndarray) -> np.ndarray:
    """The CRC-32 of each of the features, given as an array of ``bytes``.

    A matrix of very long features would take one step per byte for very few rows, so these are hashed one by one.
    """
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    crcs = np.empty(len(features), np.uint32)
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(group) and lengths[group[0]] > LONG_FEATURE:
            crcs[group] = [zlib.crc32(f) for f in features[group]]
        elif len(group):
            crcs[group] = crc32_rows(np.frombuffer(b"".join(features[group]), np.uint8).reshape(len(group), -1))
    return crcs


def word_runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` consecutive words, joined by a space."""
    runs = list(words)
    for n in range(2, longest + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    return runs


def feature_buckets(texts: list[str | None], longest: int, n_buckets: int) -> list[tuple[int, np.ndarray]]:
    """The number of words of each text and the hash bucket of each of its features."""
    words = [spaced(t).split() for t in texts]
    runs = [word_runs(w, longest) for w in words]
    every = np.empty(sum(map(len, runs)), object)
    every[:] = [f for r in runs for f in r]
    codes, distinct = pd.factorize(every)
    buckets = (crc32_all(distinct) % n_buckets).astype(np.min_scalar_type(n_buckets - 1))[codes]
    return [(len(w), b) for w, b in zip(words, np.split(buckets, [*accumulate(map(len, runs))][:-1]), strict=True)]


def hashed(text: Column | str, longest: int, n_buckets: int) -> Column:
    """``(n_words, n_features, buckets)`` of each text; the buckets are packed as unsigned integers."""

    @F.pandas_udf("n_words long, n_features long, buckets binary")
    def of(texts: pd.Series) -> pd.DataFrame:
        part = texts.map(lambda t: len(t or "")).cumsum() // BYTES_AT_ONCE
        found = [f for _, some in texts.groupby(part) for f in feature_buckets(list(some), longest, n_buckets)]
        return pd.DataFrame([(n, len(b), b.tobytes()) for n, b in found], columns=["n_words", "n_features", "buckets"])

    return of(text)


def bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features lie in each bucket.  Every task sends one count per bucket."""
    kind = np.min_scalar_type(n_buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for packed in batch["buckets"]:
                total += np.bincount(np.frombuffer(packed, kind), minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    totals = np.zeros(n_buckets, np.int64)
    for bucket, n in features.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is more frequent in the target, one feature added to every bucket."""
    in_raw, in_target = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1) * in_raw / ((s + 1) * in_target))) for s, t in zip(raw.tolist(), target.tolist(), strict=True)])


def importance(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
               n_buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``, both tables with a column ``text``.

    ``weight`` and ``score`` are in thousandths.  Of the documents with at least ``min_words`` words,
    ``percent`` in 100 with the highest scores are drawn and ranked from 1, ties by smaller ``doc_id``;
    the rank of all others is null.  Null and empty texts have no features and weigh nothing.
    Repeated rows are drawn each for itself and have the same score, as noise depends on the ``doc_id`` and the
    seed only; a null id counts as an empty one.  Other columns are ignored.
    """
    features = materialize(docs.select("doc_id", hashed("text", longest, n_buckets).alias("f")).select("doc_id", "f.*"), "features")
    wanted = target.select(hashed("text", longest, n_buckets).alias("f")).select("f.*")
    gains = bucket_gains(bucket_counts(features, n_buckets), bucket_counts(wanted, n_buckets))
    kind = np.min_scalar_type(n_buckets - 1)

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return pd.Series([int(gains[np.frombuffer(p, kind)].sum()) for p in packed], dtype="int64")

    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    luck = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(luck)))
    scored = materialize(features.select("doc_id", "n_words", "n_features", weight("buckets").alias("weight"))
                         .withColumn("score", F.col("weight") + noise), "importance")
    enough = scored.where(F.col("n_words") >= min_words)
    ranked = global_rank(enough, [F.desc("score"), F.col("doc_id").asc_nulls_last(), "n_features"])
    n_drawn = percent * enough.count() // 100
    result = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    others = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return result.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents with all their columns; rows that share a drawn ``doc_id`` all stay."""
    drawn = importance(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)
