"""Corpus-wide prefix (Huffman) coding of a text column.

The corpus pass (counting code points) is a distributed explode and partial aggregate.
Fitting the code is an alphabet-sized merge on the driver: its input is one row per
distinct code point, bounded by the size of Unicode, never by the corpus.  Encoding and
decoding run on the executors in Arrow batches, with the fitted table as a lookup.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_points

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed copy

STEP_BITS = 8


def symbol_frequencies(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row per code point occurring in ``text``: symbol and weight (occurrences)."""
    return (lines.select(F.explode(code_points(F.col(text))).alias("symbol"))
            .groupBy("symbol").agg(F.count("*").alias("weight")))


def prefix_code(weights: list[tuple[str, int]]) -> dict[str, str]:
    """Optimal prefix code for (symbol, weight) pairs.

    Leaves start ordered by (weight, symbol).  The two first trees are repeatedly joined
    (first = 0, second = 1) into a tree of their summed weight, which goes before the
    first tree of equal or greater weight.  A lone symbol gets '0'; no symbol, no code.
    """
    if not weights:
        return {}
    leaves = sorted(weights, key=lambda sw: (sw[1], sw[0]))
    if len(leaves) == 1:
        return {leaves[0][0]: "0"}
    # Heap key (weight, rank): a merged tree ranks before every earlier tree of its weight,
    # and leaves keep their starting order among themselves.
    heap = [((w, 1, i), [s]) for i, (s, w) in enumerate(leaves)]
    heapq.heapify(heap)
    codes = {s: "" for s, _ in leaves}
    merges = 0
    while len(heap) > 1:
        (w1, _, _), left = heapq.heappop(heap)
        (w2, _, _), right = heapq.heappop(heap)
        for s in left:
            codes[s] = "0" + codes[s]
        for s in right:
            codes[s] = "1" + codes[s]
        merges += 1
        heapq.heappush(heap, ((w1 + w2, 0, -merges), left + right))
    return codes


def fit_prefix_code(freqs: DataFrame) -> DataFrame:
    """symbol, weight, code for every symbol of a frequency table."""
    spark = freqs.sparkSession
    rows = [(r["symbol"], int(r["weight"])) for r in freqs.collect()]
    codes = prefix_code(rows)
    return spark.createDataFrame([(s, w, codes[s]) for s, w in rows], "symbol string, weight long, code string")


def table_rows(table: DataFrame) -> list[tuple[str, str]]:
    """The (symbol, code) pairs of a fitted table; alphabet-sized."""
    return [(r["symbol"], r["code"]) for r in table.select("symbol", "code").collect()]


class Codes(dict):
    """Code points and their codes, for ``str.translate``."""

    def __missing__(self, point: int) -> str:
        raise ValueError(f"symbol missing from the code table: {chr(point)!r}")


def bit_reader(table: list[tuple[str, str]]) -> Callable[[str], str]:
    """A function that restores a text from its bits.

    It walks the code tree eight bits at a time and remembers what each step yields, so its time does not
    depend on the size of the alphabet.
    """
    root: dict = {}
    for symbol, code in table:
        node = root
        for bit in code[:-1]:
            node = node.setdefault(bit, {})
        node[code[-1]] = symbol
    steps: dict[tuple[int, str], tuple[str, dict]] = {}

    def walk(node: dict, bits: str) -> tuple[str, dict]:
        text = ""
        for bit in bits:
            if bit not in node:
                raise ValueError("bits that no code begins with")
            node = node[bit]
            if isinstance(node, str):
                text, node = text + node, root
        return text, node

    def read(bits: str) -> str:
        node, parts = root, []
        for start in range(0, len(bits), STEP_BITS):
            step = id(node), bits[start:start + STEP_BITS]
            if step not in steps:
                steps[step] = walk(node, step[1])
            text, node = steps[step]
            parts.append(text)
        if node is not root:
            raise ValueError("bits end inside a code")
        return "".join(parts)

    return read


def encode(lines: DataFrame, table: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no"),
           text: str = "text") -> DataFrame:
    """keys, bits (the codes of the text's code points, concatenated) and n_bits.  Unknown symbols fail; null stays null."""
    codes = Codes((ord(symbol), code) for symbol, code in table_rows(table))

    @F.pandas_udf("string")
    def bits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else t.translate(codes))

    return lines.select(*keys, bits(text).alias("bits")).withColumn("n_bits", F.length("bits").cast("long"))


def decode(encoded: DataFrame, table: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no"),
           bits: str = "bits") -> DataFrame:
    """keys and text restored from bits; a bit string ending inside a code fails; null stays null."""
    rows = table_rows(table)

    @F.pandas_udf("string")
    def text(all_bits: pd.Series) -> pd.Series:
        read = bit_reader(rows)
        return all_bits.map(lambda b: None if b is None else read(b))

    return encoded.select(*keys, text(bits).alias("text"))
