"""Packing documents into training sequences along a Hilbert curve.

Each document becomes a vector of hashed four-byte counts, projected to a few dimensions; its
place on the Hilbert curve through that space is the sort key.  A range partitioning by that key
keeps similar documents together, and each partition lays its documents end to end into full
sequences.  Documents are cut where a sequence is full, so only the end of a partition is short;
it is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

DIMENSIONS, BITS, BUCKETS, SPREAD = 4, 15, 1024, 3.0
PROJECTION = np.random.default_rng(5).choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
END_OF_DOCUMENT = 1
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
BYTES_AT_ONCE = 1 << 22
PIECES_AT_ONCE = 1024


@cache
def tokenizer(ranks_path: str):
    """The byte-level BPE tokenizer of a rank file; its special token is the id after the last rank."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def project(text: str | None) -> np.ndarray:
    """Coordinates of a text: its hashed four-byte counts, damped, normalised and projected."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, max(len(raw) - 3, 0), BYTES_AT_ONCE):
        b = raw[start:start + BYTES_AT_ONCE + 3].astype(np.uint32)
        grams = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(22), minlength=BUCKETS)
    damped = np.sqrt(counts)
    return damped @ PROJECTION / max(np.linalg.norm(damped), 1.0)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points, one row each with coordinates below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns of each level's cube
        low = (1 << level) - 1
        for axis in range(len(x)):
            flipped = (x[axis] >> level & 1).astype(bool)
            swap = np.where(flipped, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flipped, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level & 1)
    return key


@F.pandas_udf(LongType())
def curve_key(texts: pd.Series) -> pd.Series:
    """The place of each text on the Hilbert curve."""
    at = np.array([project(t) for t in texts]).reshape(-1, DIMENSIONS)
    return pd.Series(hilbert_keys(np.clip((at / SPREAD + 1) / 2, 0, 1) * ((1 << BITS) - 1)))


def fill(docs: Iterable[tuple[object, np.ndarray]], length: int) -> Iterator[list[tuple]]:
    """Sequences of ``length`` ids as lists of pieces ``(doc, start, ids, doc_tokens)``, then shorter ones at the end."""
    row, room = [], length
    for doc, ids in docs:
        start = 0
        while start < len(ids):
            part = ids[start:start + room]
            row.append((doc, start, part, len(ids)))
            start, room = start + len(part), room - len(part)
            if not room:
                yield row
                row, room = [], length
    rest = length - room
    while rest:
        room = size = 1 << rest.bit_length() - 1
        head = []
        while room:
            doc, start, ids, total = row.pop(0)
            head.append((doc, start, ids[:room], total))
            if len(ids) > room:
                row.insert(0, (doc, start + room, ids[room:], total))
            room -= len(head[-1][2])
        yield head
        rest -= size


def pack(docs: DataFrame, ranks_path: str, length: int = 2048, with_ids: bool = True, passes: int = 1) -> DataFrame:
    """Pack every document's tokens and an end mark into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, unless
    turned off, the token ``ids``.  Null and empty texts are just the end mark.  Repeated rows are
    packed each time.  With several ``passes`` over the curve, consecutive rows are dealt to different ones, so up to so
    many copies of a document in a row end up far from each other.  ``ranks_path`` must be readable on every executor.  Other columns are ignored.
    """
    columns = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
               + ", ids array<int>" * with_ids)
    names = [c.split()[0] for c in columns.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        *numbers, ids = zip(*rows, strict=True)
        arrays = [pa.array(n, pa.int64()) for n in numbers]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.RecordBatch.from_arrays(arrays, names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_path).encode_to_numpy
        texts = ((d.as_py(), t.as_py() or "") for b in batches for d, t in zip(b["doc_id"], b["text"], strict=True))
        tokens = ((d, np.append(encode(t, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")) for d, t in texts)
        rows, first = [], TaskContext.get().partitionId() << 40
        for sequence, row in enumerate(fill(tokens, length), first):
            offset = 0
            for doc, start, ids, total in row:
                rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset, ids if with_ids else None))
                offset += len(ids)
            if len(rows) >= PIECES_AT_ONCE:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    tie = F.xxhash64("doc_id")  # spreads documents that share a place
    turn = [(F.monotonically_increasing_id() % passes).alias("turn")] if passes > 1 else []
    place = ["turn"] * len(turn) + ["key", "tie"]
    return (docs.select("doc_id", "text", *turn).select("*", curve_key("text").alias("key"), tie.alias("tie"))
            .repartitionByRange(*place).sortWithinPartitions(*place, "doc_id").select("doc_id", "text")
            .mapInArrow(pieces, columns))


def default_ranks() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
