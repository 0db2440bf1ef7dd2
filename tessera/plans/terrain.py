"""Queries over ``terrain``: line of sight along every profile and along the longest one, and what it hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import scans as SC
from tessera.tables import read_table


def running_max_slope(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.running_max_slope(read_table(spark, base_dir, "terrain"))


def global_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return SC.global_running_max(read_table(spark, base_dir, "terrain"))


def hidden_terrain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of every profile that its start does not see, and how high a mast there must be to be seen."""
    return SC.hidden_stretches(read_table(spark, base_dir, "terrain"))


SLOPES_CTE = """
t AS (SELECT DISTINCT series_id, idx, height FROM terrain),
s AS (SELECT series_id, idx, CASE WHEN idx = 0 THEN 0.0 ELSE greatest(height / idx, 0.0) END AS slope FROM t),
run AS (SELECT series_id, idx, max(slope) OVER (PARTITION BY series_id ORDER BY idx
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_slope FROM s)"""

RUNNING_MAX_SLOPE_SQL = f"WITH {SLOPES_CTE} SELECT series_id, idx, max_slope FROM run"
GLOBAL_RUNNING_MAX_SQL = (f"WITH {SLOPES_CTE}, top AS (SELECT series_id FROM t GROUP BY series_id "
                          "ORDER BY count(*) DESC, series_id LIMIT 1) "
                          "SELECT series_id, idx, max_slope FROM run WHERE series_id IN (SELECT series_id FROM top)")
HIDDEN_TERRAIN_JOB_SQL = f"""WITH {SLOPES_CTE},
depths AS (SELECT series_id, idx, max_slope * idx - height AS depth FROM run JOIN t USING (series_id, idx)),
runs AS (SELECT *, count(*) FILTER (WHERE depth <= 0.001) OVER (PARTITION BY series_id ORDER BY idx) AS seen FROM depths)
SELECT series_id, min(idx) AS from_idx, max(idx) AS to_idx, max(depth) AS mast FROM runs WHERE depth > 0.001 GROUP BY series_id, seen"""
