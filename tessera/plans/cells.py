"""Queries over the ``cell_updates`` edit log, read as a stream in update_id order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import output_dir
from tessera.streaming import cells as ST
from tessera.tables import table_path


def stream_latest_values(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the edit log, keep each sheet's latest cell values and return the current table."""
    out = out_dir or output_dir(spark, "latest_values")
    ST.run_latest_values(ST.read_edit_table(spark, table_path(base_dir, "cell_updates")), f"{out}/updates", f"{out}/checkpoint")
    return ST.current_values(spark, f"{out}/updates")


def stream_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the edit log, append each cell's changes to a table and return it.

    The files of a table are in no certain order, so those of one run are taken together and sorted.
    A run with the ``out_dir`` of an earlier one goes on where that stopped.
    """
    out = out_dir or output_dir(spark, "cell_changes")
    edits = ST.read_edit_table(spark, table_path(base_dir, "cell_updates"), batch_bytes=None)
    ST.run_changes(edits, f"{out}/changes", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/changes")


def import_history(spark: SparkSession, folder: str, out_dir: str, batch_bytes: int = 1 << 27) -> DataFrame:
    """Stream all edit files in ``folder`` into a history of cell values below ``out_dir`` and return it.

    A run with the ``out_dir`` of an earlier one goes on where that stopped.
    """
    ST.run_history(ST.read_edit_stream(spark, folder, "*.parquet", batch_bytes), out_dir, f"{out_dir}/checkpoint")
    return ST.current_history(spark, out_dir)


LATEST_CTE = """
latest AS (SELECT sheet_id, cell, arg_max_null(value, seq) AS value FROM cell_updates GROUP BY sheet_id, cell),
wide AS (SELECT s.sheet_id,
                max(CASE WHEN cell = 'a' THEN value END) AS a, max(CASE WHEN cell = 'b' THEN value END) AS b,
                max(CASE WHEN cell = 'c' THEN value END) AS c, max(CASE WHEN cell = 'total' THEN value END) AS total,
                max(CASE WHEN cell = 'draft' THEN value END) AS draft
         FROM (SELECT DISTINCT sheet_id FROM cell_updates) s LEFT JOIN latest l USING (sheet_id) GROUP BY s.sheet_id)"""

STREAM_LATEST_VALUES_SQL = (f"WITH {LATEST_CTE} SELECT sheet_id, a, b, c, total, draft, "
                            "CAST(140 - length(draft) AS INTEGER) AS draft_remaining, "
                            "CASE WHEN draft IS NULL THEN NULL WHEN 140 - length(draft) < 0 THEN 'red' "
                            "WHEN 140 - length(draft) < 15 THEN 'orange' ELSE 'green' END AS draft_band FROM wide")

STREAM_CHANGES_SQL = """
WITH ordered AS (
  SELECT *, max(seq) OVER (PARTITION BY sheet_id, cell ORDER BY update_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM cell_updates),
accepted AS (SELECT * FROM ordered WHERE before IS NULL OR seq > before),
marked AS (SELECT *, lag(value) OVER (PARTITION BY sheet_id, cell ORDER BY update_id) AS prev,
                  lag(update_id) OVER (PARTITION BY sheet_id, cell ORDER BY update_id) AS prev_id FROM accepted)
SELECT sheet_id, cell, seq, value, CAST(ts AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts FROM marked
WHERE prev_id IS NULL OR value IS DISTINCT FROM prev"""
