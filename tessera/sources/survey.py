"""Read and validate the wide time-use survey (one respondent per row, hundreds of columns).

The schema is declared from the column names: ``tucaseid`` is a string and every other
column a double.  Validation is one window pass per respondent id: the row count, whether
all of the id's rows are the same (compared through an exact text form of the whole row),
and whether the required values are present.  Conflicts, copies and nulls are found in a
single shuffle, and each usable row is kept once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.functions.columns import all_not_null_sql, quote

ID = "tucaseid"
CODES = ("telfs", "tesex", "teage")
ACTIVITY = re.compile(r"^t[0-9]+$")


def survey_schema(columns: list[str], id_col: str = ID) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType() if c == id_col else T.DoubleType(), True) for c in columns])


def read_survey(spark: SparkSession, path: str, id_col: str = ID) -> DataFrame:
    """Read with a schema declared from the file's column names (id string, the rest double)."""
    names = spark.read.parquet(path).columns
    return spark.read.schema(survey_schema(names, id_col)).parquet(path)


def activity_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if ACTIVITY.match(c)]


def checked_rows(df: DataFrame, id_col: str = ID, required: tuple[str, ...] = CODES) -> DataFrame:
    """Every input row with its id's ``n_rows``, ``status`` and ``_first`` (true on one row per id).

    status is ``conflict`` when the id is on rows that differ, else ``null_value`` when a
    required code or an activity column is NULL, else ``ok``.  Rows are compared by a
    hash of their text, the JSON array of the row's values: doubles are written in their shortest exact form and a NULL
    keeps its position, so two rows are equal exactly when their texts are.
    """
    others = [c for c in df.columns if c != id_col]
    needed = [c for c in others if c in required or ACTIVITY.match(c)]
    row_text = "to_json(array(" + ", ".join(quote(c) for c in others) + "))"
    cid = quote(id_col)
    cols = ", ".join(quote(c) for c in df.columns)
    sql = f"""
    SELECT {cols}, n_rows,
           CASE WHEN lo <> hi THEN 'conflict' WHEN complete THEN 'ok' ELSE 'null_value' END AS status,
           rn = 1 AS _first
    FROM (
      SELECT *, count(*) OVER w AS n_rows, min(_k) OVER w AS lo, max(_k) OVER w AS hi,
             bool_and(_c) OVER w AS complete, row_number() OVER (PARTITION BY {cid} ORDER BY _k) AS rn
      FROM (SELECT *, sha2({row_text}, 256) AS _k, {all_not_null_sql(needed)} AS _c FROM {{t}})
      WINDOW w AS (PARTITION BY {cid})
    )"""
    return df.sparkSession.sql(sql, t=df)


def validate_survey(df: DataFrame, id_col: str = ID, required: tuple[str, ...] = CODES) -> tuple[DataFrame, DataFrame]:
    """``(status[tucaseid, n_rows, status], usable)``; usable holds each ok row once, input columns only."""
    checked = checked_rows(df, id_col, required)
    first = checked.where("_first")
    status = first.select(id_col, "n_rows", "status")
    usable = first.where("status = 'ok'").drop("n_rows", "status", "_first")
    return status, usable
