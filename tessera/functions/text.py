"""Column expressions over text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(text: Column) -> Column:
    """Pieces of ``text`` between single space characters (doubled spaces give empty pieces)."""
    return F.split(text, " ", -1)


def mentions(text: Column, term: str) -> Column:
    """True when a space-separated piece of ``text`` equals ``term`` exactly (case-sensitive)."""
    return F.coalesce(F.array_contains(space_tokens(text), F.lit(term)), F.lit(False))


def contains_any(text: Column, keywords: list[str]) -> Column:
    """True when ``text`` contains any keyword as a case-sensitive substring."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | F.coalesce(text.contains(kw), F.lit(False))
    return cond


def code_points(text: Column) -> Column:
    """The characters of ``text`` as one-code-point strings (an emoji is one element; '' gives [])."""
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, "", -1))


def remaining_budget(text: Column, budget: int = 140) -> Column:
    """``budget`` minus the number of Unicode code points of ``text``."""
    return F.lit(budget) - F.char_length(text)


def budget_band(remaining: Column) -> Column:
    """'red' below 0, 'orange' for 0 to 14, else 'green'; NULL stays NULL."""
    return (F.when(remaining.isNull(), F.lit(None).cast("string"))
            .when(remaining < 0, "red").when(remaining < 15, "orange").otherwise("green"))


def bracket_profile(text: Column) -> Column:
    """``struct(net, low)`` of round brackets in ``text``.

    ``net`` is the final depth, ``low`` the lowest running depth over all prefixes,
    the empty prefix included (so it is at most 0).  Other characters are ignored.
    """
    only = code_points(F.regexp_replace(text, r"[^()]", ""))
    start = F.struct(F.lit(0).cast("long").alias("net"), F.lit(0).cast("long").alias("low"))

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["net"] + F.when(ch == "(", F.lit(1)).otherwise(F.lit(-1)).cast("long")
        return F.struct(depth.alias("net"), F.least(acc["low"], depth).alias("low"))

    return F.aggregate(only, start, step)


def letter_signature(word: Column) -> Column:
    """Lower-cased characters of ``word`` sorted by code point and concatenated."""
    return F.array_join(F.array_sort(code_points(F.lower(word))), "")
