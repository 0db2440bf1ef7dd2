"""Ordered scans along keyed sequences: running maxima and bracket nesting.

A window ordered over a whole key puts the key in one task, and one key may hold a third
of all rows.  Both scans here are associative, so each key is cut into buckets of
``bucket`` consecutive positions: the scan runs inside each bucket, every bucket is reduced
to a summary, the summaries (one row per bucket) are scanned per key, and the exclusive
prefix is joined back.  No task ever holds more than one bucket of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import bracket_profile

BUCKET = 1 << 16


def _sight_lines(df: DataFrame, series: str, idx: str, value: str, bucket: int) -> DataFrame:
    """``series``, ``_b`` (the bucket), ``idx``, ``value`` and ``max_slope``, one row per position."""
    b = (F.col(idx) / F.lit(bucket)).cast("long")
    slope = F.greatest(F.when(F.col(idx) == 0, F.lit(0.0)).otherwise(F.col(value) / F.col(idx)), F.lit(0.0))
    d = df.select(series, idx, value).withColumn("_b", b).repartition(series, "_b")
    d = d.groupBy(series, "_b", idx).agg(F.max(value).alias(value)).withColumn("_s", slope)
    local = F.max("_s").over(Window.partitionBy(series, "_b").orderBy(idx)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = d.select(series, "_b", idx, value, local.alias("_local"))
    # Bucket maxima straight from the input: a partial aggregate ships one row per bucket
    # and task (copies do not change a maximum), not every row a second time.
    maxima = df.select(series, b.alias("_b"), slope.alias("_s")).groupBy(series, "_b").agg(F.max("_s").alias("_m"))
    before = F.max("_m").over(Window.partitionBy(series).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    prefix = maxima.select(series, "_b", F.coalesce(before, F.lit(0.0)).alias("_prefix"))
    return scanned.join(prefix, [series, "_b"], "left").select(
        series, "_b", idx, value, F.greatest(F.col("_local"), F.coalesce(F.col("_prefix"), F.lit(0.0))).alias("max_slope"))


def running_max_slope(df: DataFrame, series: str = "series_id", idx: str = "idx", value: str = "height",
                      bucket: int = BUCKET) -> DataFrame:
    """Line of sight per series: out[0] = 0, out[i] = max(out[i-1], value[i] / i); never negative.

    Rows repeating (series, idx) are copies and count once.
    """
    return _sight_lines(df, series, idx, value, bucket).select(series, idx, "max_slope")


def hidden_stretches(df: DataFrame, series: str = "series_id", idx: str = "idx", value: str = "height",
                     tolerance: float = 0.001, bucket: int = BUCKET) -> DataFrame:
    """``(series, from_idx, to_idx, mast)``: each unbroken run of points below the line of sight from position 0.

    ``mast`` is the greatest depth below that line in the run.  Points at most ``tolerance`` below it are seen.
    All points of a run have the same number of seen points before them, so runs that cross buckets need no care.
    """
    points = _sight_lines(df, series, idx, value, bucket)
    depth = F.col("max_slope") * F.col(idx) - F.col(value)
    points = points.select(series, "_b", idx, depth.alias("_depth"), (depth <= tolerance).cast("long").alias("_seen"))
    seen = F.sum("_seen").over(Window.partitionBy(series, "_b").orderBy(idx).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.sum("_n").over(Window.partitionBy(series).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    buckets = points.groupBy(series, "_b").agg(F.sum("_seen").alias("_n")).select(series, "_b", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    return (points.withColumn("_in_bucket", seen).where("_seen = 0").join(buckets, [series, "_b"])
            .groupBy(series, (F.col("_earlier") + F.col("_in_bucket")).alias("_run"))
            .agg(F.min(idx).alias("from_idx"), F.max(idx).alias("to_idx"), F.max("_depth").alias("mast")).drop("_run"))


def longest_series(df: DataFrame, series: str = "series_id", idx: str = "idx") -> DataFrame:
    """One row: the series with the most distinct positions (ties: lowest id)."""
    counts = df.select(series, idx).distinct().groupBy(series).count()
    return counts.orderBy(F.desc("count"), F.asc(series)).limit(1).select(series)


def global_running_max(df: DataFrame, series: str = "series_id", idx: str = "idx", value: str = "height",
                       bucket: int = BUCKET) -> DataFrame:
    """The running-max scan of the single longest series, spread over many tasks by buckets."""
    one = longest_series(df, series, idx)
    chosen = df.join(F.broadcast(one), series, "left_semi")
    return running_max_slope(chosen, series, idx, value, bucket)


def bracket_audit(lines: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no"), text: str = "text") -> DataFrame:
    """Per line: balanced when the running depth of round brackets never drops below 0 and ends at 0."""
    p = bracket_profile(F.col(text))
    return lines.select(*keys, ((p["net"] == 0) & (p["low"] == 0)).alias("balanced"))


def nesting_audit(lines: DataFrame, group: str = "file_id", order: str = "line_no", text: str = "text",
                  bucket: int = BUCKET) -> DataFrame:
    """Per file, brackets across its lines in order: n_lines, net, min_depth (<= 0) and balanced.

    Each line reduces to (net, low); consecutive segments combine as
    (n1 + n2, min(l1, n1 + l2)).  Rows repeating (file, line) are copies and count once.
    """
    b = (F.col(order) / F.lit(bucket)).cast("long")
    d = lines.select(group, order, text).withColumn("_b", b).repartition(group, "_b")
    d = d.groupBy(group, "_b", order).agg(F.max(text).alias("_t"))
    p = bracket_profile(F.col("_t"))
    d = d.select(group, "_b", order, p["net"].alias("_net"), p["low"].alias("_low"))
    before = F.coalesce(F.sum("_net").over(Window.partitionBy(group, "_b").orderBy(order)
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    seg = d.select(group, "_b", "_net", (before + F.col("_low")).alias("_l"))
    buckets = seg.groupBy(group, "_b").agg(F.count("*").alias("_n"), F.sum("_net").alias("_net"),
                                           F.min("_l").alias("_l"))
    prior = F.coalesce(F.sum("_net").over(Window.partitionBy(group).orderBy("_b")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_file = buckets.select(group, "_n", "_net", (prior + F.col("_l")).alias("_l")).groupBy(group).agg(
        F.sum("_n").alias("n_lines"), F.sum("_net").alias("net"), F.least(F.min("_l"), F.lit(0)).alias("min_depth"))
    return per_file.select(group, F.col("n_lines").cast("long"), F.col("net").cast("long"),
                           F.col("min_depth").cast("long"),
                           ((F.col("net") == 0) & (F.col("min_depth") == 0)).alias("balanced"))


def unmatched_brackets(lines: DataFrame, group: str = "file_id", order: str = "line_no", text: str = "text",
                       bucket: int = BUCKET) -> DataFrame:
    """``(group, order, position, bracket)`` for each round bracket of a file that has no partner in it.

    The depth is the number of '(' less that of ')' so far.  A ')' has no partner if the depth falls below
    zero and all earlier depths; a '(' has none if no later depth is below the one that it leads to.
    Rows repeating (file, line) are copies and count once.
    """
    b = (F.col(order) / F.lit(bucket)).cast("long")
    d = lines.where(F.col(text).rlike("[()]")).select(group, order, text).withColumn("_b", b).repartition(group, "_b")
    d = d.groupBy(group, "_b", order).agg(F.max(text).alias("_t"))
    pieces = d.select(group, "_b", order, F.posexplode(F.split("_t", "(?=[()])")).alias("_i", "_piece"))
    start = F.sum(F.length("_piece")).over(Window.partitionBy(group, "_b", order).orderBy("_i").rowsBetween(Window.unboundedPreceding, -1))
    step = F.when(F.col("_piece").startswith("("), 1).when(F.col("_piece").startswith(")"), -1)
    brackets = pieces.select(group, "_b", order, F.coalesce(start, F.lit(0)).cast("int").alias("position"), step.alias("_step")).where("_step is not null")

    key = Window.partitionBy(group, "_b")
    onward, back = key.orderBy(order, "position"), key.orderBy(F.desc(order), F.desc("position"))
    brackets = brackets.withColumn("_depth", F.sum("_step").over(onward.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = brackets.groupBy(group, "_b").agg(F.sum("_step").alias("_net"), F.min("_depth").alias("_low"))
    files = Window.partitionBy(group)
    ends = ends.withColumn("_base", F.coalesce(F.sum("_net").over(files.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    low = F.min(F.col("_base") + F.col("_low"))
    ends = ends.select(group, "_b", "_base", low.over(files.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                       low.over(files.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    placed = (brackets.withColumn("_low_before", F.min("_depth").over(onward.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("_low_after", F.min("_depth").over(back.rowsBetween(Window.unboundedPreceding, -1))).join(ends, [group, "_b"]))
    depth = F.col("_base") + F.col("_depth")
    closes = depth < F.least(F.lit(0), F.col("_before"), F.col("_base") + F.col("_low_before"))
    opens = F.coalesce(F.least(F.col("_after"), F.col("_base") + F.col("_low_after")) >= depth, F.lit(True))
    return (placed.where(F.when(F.col("_step") < 0, closes).otherwise(opens))
            .select(group, order, "position", F.when(F.col("_step") < 0, ")").otherwise("(").alias("bracket")))
