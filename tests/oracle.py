"""Compare a DataFrame with DuckDB SQL over the same Parquet tables, ignoring row order."""

import datetime
import glob
import math
import os

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(df, con, sql: str):
    got = rows(df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    in_got, in_exp = set(got), set(exp)
    missing = [r for r in exp if r not in in_got][:3]
    extra = [r for r in got if r not in in_exp][:3]
    assert got == exp, f"missing {missing}; unexpected {extra}"
