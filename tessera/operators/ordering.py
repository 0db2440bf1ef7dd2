"""Ordering operators: distributed ranks, top rows and smallest-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order_cols: list, rank_col: str = "rank", rank_type: str = "long") -> DataFrame:
    """Add ``rank`` 1..n in the total order ``order_cols`` (which must break all ties).

    A window without PARTITION BY would move every row into one task.  Instead the rows
    are range-partitioned and sorted, each row takes a partition-local position, the
    per-partition counts (one row per partition) are turned into offsets, and the offsets
    are broadcast back.  The sorted rows are checkpointed so both passes see the same
    partitions.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_p")).agg(F.count("*").alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_p"))
    rank = (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast(rank_type)
    return ranked.select(rank.alias(rank_col), *df.columns)


def top_row(df: DataFrame, order_cols: list, n: int = 1) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order (a top-k, no full sort); no rows on empty input."""
    return df.orderBy(*order_cols).limit(n)
