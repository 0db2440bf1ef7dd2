"""Declared schemas of the input tables and a reader that applies them.

Inputs are Parquet files named ``<table>.parquet`` inside one folder.  Reading with a
declared schema keeps types stable and lets Spark prune columns and push filters into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "article_lines": _schema(("line_id", L), ("line", S)),
    "posting_lines": _schema(("line_id", L), ("line", S)),
    "post_batches": _schema(("batch_id", L), ("source", S), ("payload", S)),
    "points": _schema(("point_id", L), ("features", T.ArrayType(D))),
    "bodies": _schema(("body_id", L), ("mass", D), ("x", D), ("y", D), ("vx", D), ("vy", D)),
    "pixels": _schema(("image_id", L), ("x", I), ("y", I), ("rgba", I)),
    "word_list": _schema(("word_id", L), ("word", S)),
    "moves": _schema(("move_id", L), ("src", L), ("dst", L), ("label", S)),
    "cell_updates": _schema(("update_id", L), ("sheet_id", L), ("cell", S), ("seq", L),
                            ("value", S), ("ts", T.TimestampType())),
    "terrain": _schema(("series_id", L), ("idx", L), ("height", D)),
    "code_lines": _schema(("file_id", L), ("line_no", L), ("text", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (or the file's own, if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
