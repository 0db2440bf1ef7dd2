"""Removal of repeated lines by an exact set-similarity join, in DataFrame operations only.

A line is the set of its lower-cased five-word shingles; one of fewer words is a single shingle.  A later
line is removed when its Jaccard similarity with an earlier one is at least 0.8.  Equal sets are joined
once, through their first line.

Similar sets share at least three of their first few shingles in any order that holds for all lines.
The order of their hashes needs no statistics, so one pass over the texts finds the lines that have three
such shingles in common with others; all others are done.  The shingles of these lines are then ordered
from rare to frequent, and lines meet at their rarest ones.  Lengths and positions rule out most pairs that
meet, and the rest are verified on the full sets, so every pair of similar sets is found.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import materialize

OTHER_BLANKS = "\t\x0B\f\r"
BLANKS = r" \t\x0B\f\r"
SHINGLE_WORDS = 5
RANGE_BITS = 16
HASH_BITS = 56
MEETINGS = 3
MAX_FILTER_BITS = 1 << 28


def text_lines() -> Column:
    """The lower-cased lines of ``text``, with spaces as their only blanks."""
    spaced = F.when(F.col("text").rlike(f"[{OTHER_BLANKS}]"), F.translate("text", OTHER_BLANKS, " " * len(OTHER_BLANKS))).otherwise(F.col("text"))
    return F.split(F.lower(spaced), "\n")


def line_sets(lines: DataFrame) -> DataFrame:
    """``(line, set)``: the sorted hashes of the distinct shingles of each ``text`` with a word.

    Each step is generated rather than projected, so that it is computed once.
    """
    words = lines.select("line", F.explode(F.array(F.array_remove(F.split("text", " "), ""))).alias("words")).where(F.size("words") > 0)
    length = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(1))
    together = F.arrays_zip(*[F.slice("words", i + 1, length).alias(f"w{i}") for i in range(SHINGLE_WORDS)])
    shingles = words.select("line", F.explode(F.array(together)).alias("shingles"))
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    return shingles.select("line", F.explode(F.array(F.sort_array(F.array_distinct(hashes)))).alias("set"))


def first_few(of: Column, common: int) -> Column:
    """So many first members of a set that a similar one in the same order has ``common`` of them among its own.

    A set of n members lacks at most n / 5 of them in a similar one.  ``common`` is at most the number of members.
    """
    return F.slice(of, 1, F.floor(F.size("set") / 5).cast("int") + common)


def line_marks(lines: DataFrame) -> DataFrame:
    """``(doc_id, marks)``: a string per document with a 1 at each given ``line_no`` and 0 before and between."""
    places = lines.groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("at"))
    marks = F.transform("at", lambda p, i: F.concat(F.repeat(F.lit("0"), p - F.coalesce(F.get("at", i - 1), F.lit(-1)) - 1), F.lit("1")))
    return places.select("doc_id", F.array_join(marks, "").alias("marks"))


def rare_first(sets: DataFrame) -> Column:
    """The members of ``set`` as numbers that sort from rare to frequent, by counts in a fixed number of hash ranges."""
    place = F.shiftrightunsigned("h", 64 - RANGE_BITS)
    magnitude = [0] * (1 << RANGE_BITS)
    for at, n in sets.select(F.explode("set").alias("h")).groupBy(place.alias("place")).count().collect():
        magnitude[at] = int(3 * log2(n))
    magnitudes = F.split(F.lit(",".join(map(str, magnitude))), ",").cast("array<bigint>")

    def number(h: Column) -> Column:
        rank = F.get(magnitudes, F.shiftrightunsigned(h, 64 - RANGE_BITS).cast("int"))
        return F.shiftleft(rank, HASH_BITS).bitwiseOR(h.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    return F.sort_array(F.transform("set", number))


def can_match() -> Column:
    """Whether ``a`` and ``b`` can be similar if the shingle at which they meet is the first that they share.

    Similar sets of n and m members differ in at most (n + m) / 9, and all members before the first shared one differ.
    If the shingles just before this one are equal too, the lines meet there already.
    """
    return ((F.col("a.line") < F.col("b.line")) & (5 * F.col("a.n") >= 4 * F.col("b.n")) & (5 * F.col("b.n") >= 4 * F.col("a.n"))
            & (9 * (F.col("a.at") + F.col("b.at")) <= F.col("a.n") + F.col("b.n"))
            & ~F.coalesce(F.col("a.before") == F.col("b.before"), F.lit(False)))


def similar_lines(sets: DataFrame) -> DataFrame:
    """``(a, b, similarity)``: all pairs of similar sets, by their lines; ``a`` comes before ``b``."""
    rare = materialize(sets.select("line", F.size("set").alias("n"), first_few(rare_first(sets), 1).alias("rare")), "rare-shingles")
    places = (rare.select(F.posexplode("rare").alias("at", "shingle"), "line", "n", "rare")
              .select("shingle", "line", "n", "at", F.get("rare", F.col("at") - 1).alias("before")))
    pairs = places.alias("a").join(places.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & can_match())
    both = (pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct()
            .join(sets.select(F.col("line").alias("a"), F.col("set").alias("sa")), "a")
            .join(sets.select(F.col("line").alias("b"), F.col("set").alias("sb")), "b")
            .select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("shared"), (F.size("sa") + F.size("sb")).alias("sizes")))
    return both.where("9 * shared >= 4 * sizes").select("a", "b", (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"))


def lines_that_meet(every: DataFrame) -> DataFrame:
    """``(line)``: the first line of each set that has ``MEETINGS`` of its ``low`` shingles in common with other sets."""
    low = every.where("low is not null").groupBy("key").agg(F.first("low").alias("low")).select("key", F.explode("low").alias("shingle"))
    shared = low.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).where("sets > 1")
    keys = shared.groupBy("key").count().where(F.col("count") >= MEETINGS).select("key")
    return every.select("key", "line").join(keys, "key").groupBy("key").agg(F.min("line").alias("line")).select("line").distinct()


def only(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``line`` is among the ``wanted``, which are distinct.

    A broadcast bitmap of bounded size first drops nearly all others, so that their texts are not shuffled.  (A semi join would be
    moved before that filter.)
    """
    bits = min(16 * wanted.count() + 64, MAX_FILTER_BITS)
    spot = F.pmod(F.xxhash64("line"), F.lit(bits))
    word, bit = F.shiftright(spot, 6).alias("word"), spot.bitwiseAND(F.lit(63)).cast("int").alias("bit")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    bitmap = wanted.select(word, bit).groupBy("word").agg(F.bit_or(one).alias("bits"))
    near = lines.select("*", word, bit).join(F.broadcast(bitmap), "word").where(F.getbit("bits", "bit") == 1)
    return near.select(*lines.columns).join(wanted, "line")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, kept_doc_id, kept_line_no, similarity, n_links)`` for each line that repeats an earlier one.

    Lines come in the order of ``doc_id`` and ``line_no`` (from 0).  ``similarity`` is that with the most similar
    earlier line.  ``n_links`` counts the different shingle sets that are similar to the line's own and come first in an
    earlier line than that does.  All lines that chains of similar ones connect are a class, and the kept line is
    the first of it, which stays.
    Null and empty texts and lines without a word give no row.  Rows that repeat a ``doc_id`` are one document;
    rows without one are not compared.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    lines = docs.select("doc_id", F.posexplode(text_lines()).alias("line_no", "text")).select(F.struct("doc_id", "line_no").alias("line"), "text")
    # Sets of up to three shingles are similar only to equal ones.
    low = F.when(F.size("set") > 3, first_few(F.col("set"), MEETINGS))
    every = materialize(line_sets(lines).select("line", F.xxhash64("set").alias("key"), low.alias("low")), "lines")
    open_lines = materialize(lines_that_meet(every), "lines-that-meet")
    similar = materialize(similar_lines(materialize(line_sets(only(lines, open_lines)), "line-sets")), "similar-lines")
    kept = connected_components(similar, "a", "b").select(F.col("node").alias("b"), F.col("component").alias("kept"))

    ends = similar.groupBy("b").agg(F.max("similarity").alias("similarity"), F.count("*").alias("n_links")).join(kept, "b")
    first = every.groupBy("key").agg(F.min("line").alias("b"))
    copies = (every.select("line", "key").join(first, "key")
              .join(ends, "b", "left").where("line != b or kept is not null"))
    return (copies.select("line", F.coalesce("kept", "b").alias("kept"),
                          F.when(F.col("line") != F.col("b"), 1.0).otherwise(F.col("similarity")).alias("similarity"),
                          F.coalesce("n_links", F.lit(0)).alias("n_links")).distinct()
            .select("line.*", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"), "similarity", "n_links"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 5) -> DataFrame:
    """The documents without repeated lines; those that consist of nothing else go.

    Repeated lines of fewer than ``min_words`` words stay, as they are often a natural part of different texts.
    All columns are kept; only ``text`` changes.
    """
    marked = line_marks(repeated_lines(docs)).select(F.struct(F.col("doc_id").alias("id"), "marks").alias("_gone"))
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), F.split("_gone.marks", "").alias("mark"))
    long_enough = rf"(?:[^{BLANKS}]+[{BLANKS}]+){{{min_words - 1}}}[^{BLANKS}]"
    left = F.filter(lines, lambda x: x["line"].isNotNull() & ~(x["mark"].eqNullSafe("1") & x["line"].rlike(long_enough)))
    return (docs.join(marked, F.col("doc_id") == F.col("_gone.id"), "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n")))
            .where(F.col("_gone").isNull() | F.col("text").rlike(rf"[^\n{BLANKS}]")).select(*docs.columns))
