"""Survey summaries: prefix column groups, recoded labels and grouped means."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import quote, sum_sql
from tessera.sources.survey import activity_columns

# Activity groups by column-name prefix, in priority order: a column joins the first
# group one of whose prefixes it starts with; unmatched columns are ignored.
GROUPS: list[tuple[str, tuple[str, ...]]] = [
    ("primaryNeeds", ("t01", "t03", "t11", "t1801", "t1803")),
    ("work", ("t05", "t1805")),
    ("other", ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18")),
]

MEASURES = [g for g, _ in GROUPS]
KEYS = ["working", "sex", "age"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("working", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()), T.StructField("primaryNeeds", T.DoubleType()),
    T.StructField("work", T.DoubleType()), T.StructField("other", T.DoubleType())])


def classify_columns(columns: Sequence[str], groups=GROUPS) -> dict[str, list[str]]:
    """Assign each activity column to the first group with a matching prefix."""
    out: dict[str, list[str]] = {name: [] for name, _ in groups}
    for c in activity_columns(list(columns)):
        for name, prefixes in groups:
            if c.startswith(prefixes):
                out[name].append(c)
                break
    return out


def group_hours(columns: Sequence[str], groups=GROUPS) -> dict[str, Column]:
    """Per group, the row's minutes summed (balanced tree) and divided by 60; empty groups are 0."""
    return {name: F.expr(f"{sum_sql(cols)} / 60.0").alias(name)
            for name, cols in classify_columns(columns, groups).items()}


def sum_column_groups(df: DataFrame, id_col: str = "tucaseid", groups=GROUPS) -> DataFrame:
    return df.select(id_col, *group_hours(df.columns, groups).values())


def working_label(telfs: Column, low: int = 1, high: int = 3) -> Column:
    return F.when(telfs.between(low, high), "working").otherwise("not working")


def sex_label(tesex: Column) -> Column:
    return F.when(tesex == 1, "male").otherwise("female")


def age_label(teage: Column) -> Column:
    return F.when(teage.between(15, 22), "young").when(teage.between(23, 55), "active").otherwise("elder")


def recode_buckets(df: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    return df.select(id_col, working_label(F.col("telfs")).alias("working"), sex_label(F.col("tesex")).alias("sex"),
                     age_label(F.col("teage")).alias("age"))


def activity_summary(df: DataFrame, id_col: str = "tucaseid", max_telfs: int = 4, groups=GROUPS) -> DataFrame:
    """Respondents in the labour force (telfs <= max_telfs): labels and the three hour measures."""
    hours = group_hours(df.columns, groups)
    return df.where(F.col("telfs") <= max_telfs).select(
        id_col, working_label(F.col("telfs")).alias("working"), sex_label(F.col("tesex")).alias("sex"),
        age_label(F.col("teage")).alias("age"), *hours.values())


def grouped_means(summary: DataFrame) -> DataFrame:
    """Unweighted mean of each measure by (working, sex, age), rounded half away from zero to 1 decimal."""
    return (summary.groupBy(*KEYS).agg(*[F.round(F.avg(m), 1).alias(m) for m in MEASURES]).orderBy(*KEYS))


def grouped_means_sql(summary: DataFrame) -> DataFrame:
    """The same result written as SQL text over the summary."""
    spark = summary.sparkSession
    return spark.sql(
        "SELECT working, sex, age, ROUND(AVG(primaryNeeds), 1) AS primaryNeeds, ROUND(AVG(work), 1) AS work, "
        "ROUND(AVG(other), 1) AS other FROM {t} GROUP BY working, sex, age ORDER BY working, sex, age", t=summary)


def grouped_means_typed(summary: DataFrame) -> DataFrame:
    """The same result with the summary record type on the way in and out."""
    return grouped_means(summary.to(SUMMARY_SCHEMA)).to(SUMMARY_SCHEMA)


def long_values(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keys with one row per column: its place ``at`` in ``columns`` and its ``value``.

    Hundreds of columns are aggregated by place, with one partial row per place and group in each
    task, rather than by hundreds of expressions.
    """
    return df.select(*map(quote, keys), F.expr(f"posexplode(array({', '.join(map(quote, columns))})) AS (at, value)"))


def named_places(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(at, name)`` of a table's columns."""
    return F.broadcast(spark.createDataFrame(list(enumerate(names)), "at int, name string"))


def activity_profile(df: DataFrame, max_telfs: int = 4) -> DataFrame:
    """Per working, sex and age group and activity that someone in it did: how many did it, its mean minutes and their rank.

    Respondents count if they are in the labour force (telfs <= max_telfs).  The mean is over the whole
    group; ties rank by the activity's name.
    """
    names = activity_columns(df.columns)
    labels = working_label(F.col("telfs")).alias("working"), sex_label(F.col("tesex")).alias("sex"), age_label(F.col("teage")).alias("age")
    df = df.where(F.col("telfs") <= max_telfs).select(*labels, *map(quote, names))
    sizes = df.groupBy(*KEYS).agg(F.count("*").alias("n_respondents"))
    done = (long_values(df, KEYS, names).where("value > 0").groupBy(*KEYS, "at")
            .agg(F.count("*").alias("n_doing"), F.sum("value").alias("minutes")))
    ranks = Window.partitionBy(*KEYS).orderBy(F.desc("mean_minutes"), "activity")
    return (done.join(named_places(df.sparkSession, names), "at").join(F.broadcast(sizes), KEYS)
            .select(*KEYS, F.col("name").alias("activity"), "n_respondents", "n_doing", (F.col("minutes") / F.col("n_respondents")).alias("mean_minutes"))
            .withColumn("rank", F.row_number().over(ranks)))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, rows, missing and distinct values, and a number column's total.

    The columns are texts and doubles.  Equal values are counted before they are shuffled, so a column
    that is mostly zero costs few rows.
    """
    text = {n: i for i, (n, kind) in enumerate(df.dtypes) if kind == "string"}
    numbers = [n for n in df.columns if n not in text]
    counts = long_values(df, [], numbers).groupBy("at", "value").count()
    found = [counts.join(named_places(df.sparkSession, numbers), "at").groupBy("name")
             .agg(F.sum("count").alias("n_rows"), F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias("n_missing"),
                  F.count("value").alias("n_distinct"), F.sum(F.col("value") * F.col("count")).alias("total"))] if numbers else []
    for name in text:
        c = F.col(quote(name))
        found.append(df.groupBy(c.alias("value")).count()
                     .agg(F.lit(name).alias("name"), F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
                          F.coalesce(F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)), F.lit(0)).alias("n_missing"),
                          F.count("value").alias("n_distinct"), F.lit(None).cast("double").alias("total")))
    every = reduce(DataFrame.unionByName, found)
    shape = df.sparkSession.createDataFrame([(i, n, kind) for i, (n, kind) in enumerate(df.dtypes)], "position int, column string, type string")
    return (F.broadcast(shape).join(every, F.col("column") == F.col("name"), "left").drop("name")
            .fillna(0, ["n_rows", "n_missing", "n_distinct"]))
