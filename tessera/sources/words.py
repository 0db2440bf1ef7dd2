"""Read a dictionary table (one word per row), trimming white space and dropping blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trimmed(word):
    """``word`` without leading and trailing (Unicode) white space."""
    return F.regexp_replace(word, r"(?U)^\s+|\s+$", "")


def read_word_list(words: DataFrame, id_col: str = "word_id", word_col: str = "word") -> tuple[DataFrame, DataFrame]:
    """``(kept[word_id, word], dropped[word_id, word])``: blank or empty words are dropped."""
    t = words.select(F.col(id_col).alias("word_id"), F.col(word_col).alias("raw"), trimmed(F.col(word_col)).alias("word"))
    keep = F.coalesce(F.col("word") != "", F.lit(False))
    return t.where(keep).select("word_id", "word"), t.where(~keep).select("word_id", F.col("raw").alias("word"))
