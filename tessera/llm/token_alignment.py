"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, they cut the text
into groups; two tokens are linked where their bytes overlap.  Most groups are one token of each
kind with the same bytes.  These follow from the token of the first kind alone, so they are counted
in one vector over its vocabulary, and only pairs from irregular groups are shuffled.

Texts are encoded once, in chunks of about half a megabyte.  A chunk is one row: its links as numbers into
the chunk's own list of distinct pairs.  Only these lists meet the corpus-wide counts, so a pair is
looked up once per chunk and not once per document.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.packing import tokenizer
from tessera.session import materialize

BYTES_AT_ONCE = 1 << 19
CHUNK = ("docs array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
         "same binary, same_ends array<long>, other binary, other_ends array<long>, pairs array<long>, counts array<long>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
COUNTED = ("n_a", "n_b", "n_groups", "n_links")


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and for each token of the first the equal one of the second, or -1."""

    def __init__(self, ranks_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor

        self.first = tokenizer(ranks_path)
        self.second = SentencePieceProcessor(model_file=pieces_path)
        self.a_bytes = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        place = {token: i for i, token in enumerate(self.b_bytes)}
        self.same = np.array([place.get(token, -1) for token in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        self.a_parts, self.b_parts = np.array(self.a_bytes, object), np.array(self.b_bytes, object)
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        self.names = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of both kinds for a space and the text; none where one of them changes the text."""
        none = np.array([], np.uint32)
        if not text:
            return none, none
        raw = f" {text}"
        a = self.first.encode_to_numpy(raw, disallowed_special=())
        b = np.array(self.second.encode(text, num_threads=1), np.uint32)
        whole = raw.encode()
        same = all(b"".join(parts[ids]) == whole for parts, ids in ((self.a_parts, a), (self.b_parts, b)))
        return (a, b) if same else (none, none)


def packed(values: np.ndarray, limit: int) -> bytes:
    """Whole numbers below ``limit`` in as few bytes as it allows."""
    return values.astype(np.min_scalar_type(limit)).tobytes()


def unpacked(raw: bytes, limit: int) -> np.ndarray:
    return np.frombuffer(raw, np.min_scalar_type(limit))


def link(docs: list[object], tokens: list[tuple[np.ndarray, np.ndarray]], v: Vocabularies, describe: Callable[[str], str],
         same_counts: np.ndarray) -> tuple:
    """One chunk.  Its texts are handled as one: the end of each is an end of tokens of both kinds."""
    a, b = (np.concatenate([pair[kind] for pair in tokens]).astype(np.int64) for kind in (0, 1))
    n_a, n_b = (np.array([len(pair[kind]) for pair in tokens]) for kind in (0, 1))
    a_ends, b_ends = np.cumsum(v.a_sizes[a]), np.cumsum(v.b_sizes[b])
    doc_ends = np.concatenate([[0], a_ends])[np.cumsum(n_a)]

    both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # merges two sorted runs
    again = np.diff(both, prepend=-1) == 0
    ends, cuts = both[~again], both[again]
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    in_a, in_b = np.cumsum(np.bincount(a_group, minlength=len(cuts))), np.cumsum(np.bincount(b_group, minlength=len(cuts)))
    named = np.empty(len(a) + len(b), object)
    before = np.concatenate([[0], in_b])
    named[np.arange(len(a)) + before[a_group]] = v.names[0][a]
    named[np.arange(len(b)) + in_a[b_group]] = v.names[0][b]
    named[in_a - 1 + before[:-1]] = v.names[1][a[in_a - 1]]
    named[in_a + in_b - 1] = v.names[2][b[in_b - 1]]
    text_ends = np.cumsum(n_a + n_b)
    groups = [describe("".join(named[end - n:end])[:-1]) if n else "" for n, end in zip(n_a + n_b, text_ends, strict=True)]

    # each byte range between two ends lies in one token of each kind
    la, lb = a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)]
    group = np.searchsorted(cuts, ends)
    regular = (np.bincount(group, minlength=len(cuts)) == 1)[group] & (v.same[la] == lb)
    same_counts += np.bincount(la[regular], minlength=len(same_counts))
    pairs, other, counts = np.unique(la[~regular] * len(v.b_bytes) + lb[~regular], return_inverse=True, return_counts=True)
    so_far = np.concatenate([[0], np.cumsum(regular)])
    n_ends = np.searchsorted(ends, doc_ends, side="right")
    return (docs, n_a, n_b, np.diff(np.searchsorted(cuts, doc_ends, side="right"), prepend=0), np.diff(n_ends, prepend=0), groups,
            packed(la[regular], len(v.a_bytes)), so_far[n_ends], packed(other, len(pairs)), n_ends - so_far[n_ends], pairs, counts)


def chunks(rows: Iterable[tuple[object, str | None]], v: Vocabularies) -> Iterator[tuple[list, list]]:
    """Documents and their tokens, about half a megabyte of text at a time."""
    docs, tokens, size = [], [], 0
    for doc_id, text in rows:
        docs.append(None if pd.isna(doc_id) else int(doc_id))
        tokens.append(v.encode(text))
        size += len(text or "")
        if size >= BYTES_AT_ONCE:
            yield docs, tokens
            docs, tokens, size = [], [], 0
    if docs:
        yield docs, tokens


def linked_chunks(docs: DataFrame, ranks_path: str, pieces_path: str, describe: Callable[[str], str]) -> DataFrame:
    """One row per chunk, and one per task without documents that holds the counts of its regular pairs."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = Vocabularies(ranks_path, pieces_path)
        same_counts = np.zeros(len(v.a_bytes), np.int64)
        rows = (row for b in batches for row in zip(b["doc_id"].astype(object), b["text"], strict=True))
        names = [c.split()[0] for c in CHUNK.split(", ")]
        for some, tokens in chunks(rows, v):
            yield pd.DataFrame([link(some, tokens, v, describe, same_counts)], columns=names)
        used = np.flatnonzero(same_counts)
        yield pd.DataFrame([(None,) * 10 + (used * len(v.b_bytes) + v.same[used], same_counts[used])], columns=names)

    return docs.select("doc_id", "text").mapInPandas(encode, CHUNK)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive parts that end at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[np.asarray(ends, np.int64)], prepend=0)


def rated(known: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turn chunks with the counts of their pairs into one row per document."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            total, best = (np.array([], np.int64) if found is None else np.asarray(found) for found in (row.total, row.best))
            same, other = unpacked(row.same, known.value.shape[1]), unpacked(row.other, len(total))
            yield pd.DataFrame({
                "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.docs], "Int64"), **{n: getattr(row, n) for n in COUNTED},
                "n_best": sums(known.value[1][same], row.same_ends) + sums(best[other], row.other_ends),
                "count_sum": sums(known.value[0][same], row.same_ends) + sums(total[other], row.other_ends), "groups": row.groups})

    return rate


def align(docs: DataFrame, ranks_path: str, pieces_path: str, describe: Callable[[str], str] = str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row of ``docs``.

    ``ranks_path`` is the rank file of a byte-level BPE tokenizer (A) and ``pieces_path`` the model of a piece
    tokenizer (B), both readable on every executor.  An id pair's count is the number of links of the
    whole corpus that hold it: ``count_sum`` adds it up over the document's links, and ``n_best`` counts the links
    whose pair is the most frequent of its B id, ties included.  ``groups`` lists the ids of the groups as
    ``a1,a2|b1;a3|b2,b3``; ``describe`` may shorten it, for example to a digest, where it is made.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: all counts are zero and
    ``groups`` is empty.  The strings of special tokens are ordinary text.  Repeated rows each return a row and are
    counted each time.  Other columns are ignored.
    """
    v = Vocabularies(ranks_path, pieces_path)
    rows = materialize(linked_chunks(docs, ranks_path, pieces_path, describe).withColumn("chunk", F.monotonically_increasing_id()), "linked-chunks")
    texts, regular = rows.where("docs is not null"), rows.where("docs is null")
    pairs = (rows.select(F.when(F.col("docs").isNotNull(), F.col("chunk")).alias("chunk"), F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p"))
             .select("chunk", "at", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")))
    totals = materialize(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair-totals")
    b_id = F.col("pair") % len(v.b_bytes)
    highest = totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    totals = totals.join(highest, b_id == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))

    known = np.zeros((2, len(v.a_bytes)), np.int64)
    for pair, total, best in regular.select(F.explode("pairs").alias("pair")).distinct().join(totals, "pair").collect():
        known[:, pair // len(v.b_bytes)] = total, best
    looked_up = (pairs.where("chunk is not null").join(totals, "pair").groupBy("chunk")
                 .agg(F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("p"))
                 .select("chunk", F.col("p.total").alias("total"), F.col("p.best").alias("best")))
    kept = ("docs", *COUNTED, "groups", "same", "same_ends", "other", "other_ends", "total", "best")
    return texts.join(looked_up, "chunk", "left").select(*kept).mapInPandas(rated(docs.sparkSession.sparkContext.broadcast(known)), RESULT)


def digest(groups: str) -> str:
    """A short stand-in for the groups of a text."""
    return sha256(groups.encode()).hexdigest()


def default_pieces() -> str:
    """The model of the 32k piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
