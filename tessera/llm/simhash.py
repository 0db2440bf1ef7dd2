"""SimHash near-duplicate detection with pivot distance tables.

A document's fingerprint has a bit set where more than half of its hashed word shingles have
it.  Two fingerprints are linked when they differ in at most ``max_bits`` bits.

Finding the links takes three steps.  Fingerprints meet where they agree on all but
``max_bits`` of eight 8-bit blocks, which any linked pair does for some choice of blocks.  So a
meeting point holds at most ``2 ** (8 * max_bits)`` different fingerprints, whatever the data.
There, each fingerprint's Hamming distances to a fixed set of reference fingerprints are
tabulated; by the triangle inequality, a pair whose distances to any reference differ by more
than ``max_bits`` cannot be linked and is discarded.  The survivors are verified bit by bit.
Only links that join separate groups leave a meeting point, so dense clusters stay linear.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.session import materialize

BLOCKS, BLOCK_BITS = 8, 8
SHINGLES_AT_ONCE = 1 << 16
REFERENCES = np.random.default_rng(7).integers(0, 1 << 64, 32, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return of(text)


def close_pairs(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of one meeting point that chains of close pairs connect."""
    table = np.bitwise_count(members[:, None] ^ REFERENCES).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    members, table = members[order], table[order]
    ends = np.searchsorted(table[:, 0], table[:, 0] + max_bits, side="right")
    group, links = np.arange(len(members)), []
    for i, end in enumerate(ends):
        near = i + 1 + np.flatnonzero(np.abs(table[i + 1:end] - table[i]).max(axis=1, initial=0) <= max_bits)
        near = near[np.bitwise_count(members[near] ^ members[i]) <= max_bits]
        for j in near:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((members[i], members[j]))
    return links


def fingerprint_links(prints: DataFrame, column: str, max_bits: int = 2) -> DataFrame:
    """``(a, b)`` links among the distinct fingerprints, enough to connect every group of them."""
    kept = list(combinations(range(BLOCKS), BLOCKS - max_bits))
    masks = [sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in blocks) for blocks in kept]
    signed = np.array(masks, np.uint64).view(np.int64)

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(groups: pd.Series) -> pd.Series:
        found = (close_pairs(np.asarray(g, np.int64).view(np.uint64), max_bits) for g in groups)
        return pd.Series([[{"a": np.int64(a.view(np.int64)), "b": np.int64(b.view(np.int64))} for a, b in f] for f in found])

    entries = (prints.select(F.col(column).alias("fp")).distinct()
               .select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(int(m))) for m in signed])).alias("part", "key")))
    meeting = Window.partitionBy("part", "key")
    return (entries.withColumn("n", F.count("*").over(meeting)).where("n > 1")
            .groupBy("part", "key").agg(F.collect_list("fp").alias("group"))
            .select(F.explode(links("group")).alias("link")).select("link.*").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: one row per input row.

    ``fingerprint`` is the signed 64-bit SimHash.  ``component_id`` is the smallest id that a
    chain of links reaches, the row's own included.  Null, empty and wordless texts have
    fingerprint zero and are linked like any other.  Texts shorter than a shingle are one
    shingle.  Repeated rows each return a row.  Null ids never name a component: it is null only
    where no linked row has an id.  Other columns are ignored.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle_words).alias("fingerprint")),
                         "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(prints, "fingerprint", max_bits), "a", "b")
    linked = (first.join(groups, first.fingerprint == groups.node, "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = linked.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest ``doc_id`` stays.

    All columns are kept.  Rows that repeat a ``doc_id`` count as one document.  Rows without a
    ``doc_id`` cannot be told apart and all stay.
    """
    found = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits).where("doc_id is not null")
    ids = materialize(found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows")), "duplicate-ids")
    once = docs.join(ids.where("doc_id != first or rows > 1").select("doc_id"), "doc_id", "left_anti")
    if ids.where("doc_id = first and rows > 1").isEmpty():
        return once.select(*docs.columns)
    repeated = docs.join(ids.where("doc_id = first and rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).select(*docs.columns)
