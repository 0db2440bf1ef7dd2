"""Import of CSV files that each begin with a header line.

A header names the columns of its own file, so files may hold the same columns in different orders.
The first column of the import is text, all others are numbers.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_TEXT = "\x00"  # stands for an empty field, so that a quoted empty text stays one


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names in their first lines; empty files have none."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    first = (lines.where("start = 0").withColumn("at", F.monotonically_increasing_id())
             .groupBy("file").agg(F.min_by("value", "at").alias("header")))
    by_header = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for r in sorted(by_header, key=lambda r: r.files):
        found.setdefault(tuple(next(csv.reader([r.header.removeprefix("\ufeff")]), [])), []).extend(r.files)
    return found


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the files below ``path``, with the columns in the order of the first file's header.

    The first column is kept as it stands, with leading zeros and blanks.  The others are doubles; an
    empty field is null.  Repeated rows are all kept.  Reading fails if a number column holds text, if
    a row has too few or too many fields, or if a file names other columns.  Fields must not hold line breaks.
    """
    headers = file_headers(spark, path)
    if not headers:
        raise ValueError(f"no header line below {path}")
    names = next(iter(headers))
    if len(set(names)) < len(names):
        raise ValueError(f"a column name occurs twice in the header of {headers[names][0]}")
    parts = []
    for header, files in headers.items():
        if sorted(header) != sorted(names):
            raise ValueError(f"{files[0]} has other columns than {headers[names][0]}")
        schema = T.StructType([T.StructField(n, T.StringType() if n == names[0] else T.DoubleType()) for n in header])
        parts.append(spark.read.schema(schema).csv(files, header=True, enforceSchema=False, mode="FAILFAST", nullValue=NO_TEXT, escape='"'))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
