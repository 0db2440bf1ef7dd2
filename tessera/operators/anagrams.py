"""Anagram operators: letter signatures as join keys.

Two words are anagrams exactly when their signatures (lower-cased characters sorted by
code point) are equal, so every lookup is an equi-join on the signature.  A word
that is spelled from some of a probe's letters has its smallest and largest letter among
them, so the two meet at that pair of letters, of which a probe has few however long it is.
There the letters are compared, each numbered by its occurrence so that repeats count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_points, letter_signature


def with_signature(words: DataFrame, word: str = "word") -> DataFrame:
    return words.withColumn("signature", letter_signature(F.col(word)))


def anagram_groups(words: DataFrame, word: str = "word") -> DataFrame:
    """One row per signature: its distinct words sorted by code point, and their count."""
    distinct = words.select(word).distinct()
    return (with_signature(distinct, word).groupBy("signature")
            .agg(F.sort_array(F.collect_list(word)).alias("words"), F.count("*").alias("n_words")))


def lookup_anagrams(probes: DataFrame, words: DataFrame, probe: str = "probe", word: str = "word") -> DataFrame:
    """(probe, word) for every distinct dictionary word with the probe's signature."""
    p = probes.select(probe).distinct().withColumn("signature", letter_signature(F.col(probe)))
    w = with_signature(words.select(word).distinct(), word)
    return p.join(w, "signature").select(probe, word)


def numbered_letters(word: Column) -> Column:
    """The lower-cased characters sorted by code point, each followed by its occurrence number."""
    chars = F.array_sort(code_points(F.lower(word)))
    return F.transform(chars, lambda c, i: F.concat(c, (i - F.array_position(chars, c)).cast("string")))


def join_contained_words(probes: DataFrame, words: DataFrame, probe: str = "probe", word: str = "word") -> DataFrame:
    """(probe, word, remainder) for every distinct word whose lower-cased letters are a sub-multiset
    of the probe's; remainder is the probe's letters minus the word's, sorted."""
    def ends(smallest: Column, largest: Column) -> Column:
        return F.struct(smallest.alias("smallest"), largest.alias("largest"))

    def letter(numbered: Column) -> Column:
        return F.substring(numbered, 1, 1)

    nothing = ends(F.lit(""), F.lit(""))
    p = probes.select(probe).distinct().withColumn("_p", numbered_letters(F.col(probe)))
    own = F.array_distinct(F.transform("_p", letter))
    pairs = F.flatten(F.transform(own, lambda c, i: F.transform(F.slice(own, i + 1, F.size(own)), lambda d: ends(c, d))))
    p = p.select(probe, "_p", F.explode(F.array_append(pairs, nothing)).alias("_ends"))
    w = words.select(word).distinct().withColumn("_w", numbered_letters(F.col(word)))
    w = w.withColumn("_ends", F.when(F.size("_w") == 0, nothing).otherwise(ends(letter(F.get("_w", F.lit(0))), letter(F.get("_w", F.size("_w") - 1)))))
    spelled = p.join(w, "_ends").where(F.size(F.array_except("_w", "_p")) == 0)
    return spelled.select(probe, word, F.array_join(F.transform(F.array_except("_p", "_w"), letter), "").alias("remainder"))
