"""Benchmark decontamination with an Aho-Corasick automaton over the normalised test texts.

A window is a run of consecutive words of a test item; an item with fewer words is one window.  All
windows form one automaton, which reads each document once.  Its alphabet is the words of the
benchmark, so it has one state per word of a window rather than one per letter.  Found words are
mapped back to their places in the original text.

The automaton is the only thing that is sent to all tasks.  It holds at most ``WINDOWS_AT_ONCE``
windows; a larger benchmark is read in several blocks, each against all documents.
"""

from __future__ import annotations

from itertools import repeat

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import spaced
from tessera.session import materialize

WINDOWS_AT_ONCE = 250_000
HITS = "n_words long, words array<struct<first:int,last:int>>, spans array<struct<start:int,end:int>>, items array<string>"


def text_windows(text: Column | str, length: int) -> Column:
    """The distinct windows of each text, words separated by a space."""

    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        found = []
        for t in texts:
            words = spaced(t).decode().split(" ")
            words = [w for w in words if w]
            found.append([*{" ".join(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)}] if words else [])
        return pd.Series(found)

    return of(text)


def build_automaton(windows: list[tuple[str, list[str]]]) -> tuple[dict[bytes, int], ahocorasick.Automaton]:
    """The number of each word from 1, and an automaton over these numbers that yields a window's length and items."""
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, items in windows:
        key = tuple(numbers.setdefault(w, len(numbers) + 1) for w in window.encode().split(b" "))
        automaton.add_word(key, (len(key), items))
    automaton.make_automaton()
    return numbers, automaton


def word_places(normal: bytes) -> np.ndarray:
    """First and last character, the latter exclusive, of each word in the original text."""
    raw = np.frombuffer(b" " + normal + b" ", np.uint8)
    edges = np.flatnonzero(np.diff((raw != ord(" ")).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((raw[1:-1] & 0xC0) != 0x80)])
    return characters[edges].reshape(-1, 2)


def scan(text: str | None, numbers: dict[bytes, int], automaton: ahocorasick.Automaton) -> tuple:
    """Number of words, runs of words inside windows, their places in the text, and the items whose windows occur."""
    normal = spaced(text)
    words = normal.split()
    runs: list[list[int]] = []
    items: set[str] = set()
    if words and len(automaton):
        for last, (length, whose) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
            items.update(whose)
            first = last - length + 1
            while runs and runs[-1][1] >= first - 1:
                first = min(first, runs.pop()[0])
            runs.append([first, last])
    if not runs:
        return len(words), [], [], []
    at = word_places(normal)
    return (len(words), [{"first": a, "last": b} for a, b in runs],
            [{"start": int(at[a, 0]), "end": int(at[b, 1])} for a, b in runs], sorted(items))


def hits(text: Column | str, machine: Broadcast) -> Column:
    """What the broadcast automaton finds in each text."""

    @F.pandas_udf(HITS)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t, *machine.value) for t in texts], columns=["n_words", "words", "spans", "items"])

    return of(text)


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, spans)`` for every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``.  ``n_hit`` counts the words of the document that lie inside
    an occurrence of a window of ``length`` words, ``items`` are the ids of the items with such windows in
    the order of strings, and ``spans`` are the places ``(start, end)`` of the hit passages in characters
    of the original text; spans found in different blocks of a large benchmark may overlap.

    Null and empty texts have no words, and neither hit nor are hit.  Items that share an id are one
    item.  An item without an id hits words but is not named.  Repeated documents each return a row.
    Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    item = F.col("item_id").cast("string")
    windows = materialize(benchmark.select(item.alias("item"), F.explode(text_windows("text", length)).alias("window"))
                          .groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-windows")
    n_blocks = max(-(-windows.count() // windows_at_once), 1)
    scans = []
    for block in range(n_blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block)
        machine = sc.broadcast(build_automaton([(r.window, r["items"]) for r in own.collect()]))
        scans.append(materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), hits("text", machine).alias("h"))
                                 .select("doc_id", "text_hash", "h.*"), "benchmark-hits"))
        machine.unpersist()
    return merged(scans)


def merged(scans: list[DataFrame]) -> DataFrame:
    """One result from the scans for each block of windows."""
    if len(scans) == 1:
        n_hit = F.aggregate("words", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
        return scans[0].select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "spans")
    found = scans[0].where("size(words) > 0")
    for other in scans[1:]:
        found = found.unionByName(other.where("size(words) > 0"))
    document = F.struct("doc_id", "text_hash")
    every = F.flatten(F.transform("found", lambda f: F.flatten(F.transform(f["words"], lambda r: F.sequence(r["first"], r["last"])))))
    found = (found.groupBy(document.alias("document")).agg(F.collect_set(F.struct("words", "items", "spans")).alias("found"))
             .select("document", F.size(F.array_distinct(every)).cast("long").alias("n_hit"),
                     F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
                     F.array_sort(F.array_distinct(F.flatten("found.spans"))).alias("spans")))
    return (scans[0].select(document.alias("document"), "doc_id", "n_words").join(found, "document", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans")))
