"""Keyed set operators: rows identified by a key column, with explicit precedence rules.

Every precedence rule is an aggregate by key (``min_by``/``max_by`` over an ordering
struct), which Spark evaluates partially before the shuffle, so a key repeated millions
of times costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Column, fn) -> DataFrame:
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(fn(F.struct(*rest), order).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def dedupe_by_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order_cols`` wins."""
    return _pick(df, key, F.struct(*order_cols), F.min_by)


def keyed_union(df: DataFrame, key: str, source_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Union of per-source sets by key: the last source (by name) wins, and inside it the first row."""
    order = F.struct(F.col(source_col), *[-F.col(c) for c in order_cols])
    return _pick(df, key, order, F.max_by)


def insert_missing(base: DataFrame, added: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """The base set (first row per key) plus added rows whose key is new; existing rows win."""
    b = dedupe_by_key(base, key, order_cols)
    a = dedupe_by_key(added, key, order_cols).join(b.select(key), key, "left_anti")
    return b.unionByName(a)


def key_set(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def set_map(keys: DataFrame, key: str, f: Column, image: str, count_col: str) -> DataFrame:
    """Image of a key set under ``f``; keys that collide collapse, with how many mapped there."""
    return keys.select(f.alias(image), F.col(key)).groupBy(image).agg(F.countDistinct(key).alias(count_col))


def keep_members(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return df.join(keys, key, "left_semi")


def remove_members(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return df.join(keys, key, "left_anti")


def group_quantifier(df: DataFrame, group: str, groups: DataFrame, pred: Column, how: str, out: str) -> DataFrame:
    """Per group of ``groups`` (present in ``df`` or not): row count and whether all/any rows satisfy ``pred``.

    An empty group gives true for "all" and false for "any".
    """
    agg = F.bool_and(pred) if how == "all" else F.bool_or(pred)
    empty = F.lit(how == "all")
    per = df.groupBy(group).agg(F.count("*").alias("n_posts"), agg.alias("_q"))
    return F.broadcast(groups).join(per, group, "left").select(
        group, F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce(F.col("_q"), empty).alias(out))


def repost_flows(posts: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Which source's texts each other source posted again: origin, reposter, n_texts, n_posts, shares.

    A text comes from the source of its first post by ``order_cols``.  Posts are added up by text and
    source before texts are compared, so a text posted very often is no more than one row per source.
    """
    by_source = posts.groupBy("text", "user").agg(F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("posts"), F.sum("retweets").alias("shares"))
    origin = F.first("user").over(Window.partitionBy("text").orderBy("first"))
    return (by_source.withColumn("origin", origin).where("user != origin").groupBy("origin", F.col("user").alias("reposter"))
            .agg(F.count("*").alias("n_texts"), F.sum("posts").alias("n_posts"), F.sum("shares").alias("shares")))
