"""Stateful operators over a stream of cell edits (sheet_id, cell, seq, value, ts).

``latest_values`` keeps, per sheet, the value of each cell's highest ``seq`` and recomputes
the draft's length budget from it; it is a plain streaming aggregate (state: one row per
sheet, partially aggregated before the shuffle), so late and out-of-order edits simply
update it.  ``changes`` emits a cell's first value and then only values that differ from
the previous accepted one, ignoring edits at or below the highest accepted ``seq``; it
keeps (last seq, last value) per cell in ``applyInPandasWithState``.  Both have a batch
form used on static tables and in tests.  ``run_history`` keeps a table of the periods in which
each cell held a value, and corrects it when edits arrive late.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tessera.functions.text import budget_band, remaining_budget
from tessera.tables import SCHEMAS

# Functions shipped to Python workers are pickled with their code, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = ["a", "b", "c", "total", "draft"]
CHANGE_SCHEMA = "sheet_id long, cell string, seq long, value string, ts timestamp"
STATE_SCHEMA = "last_seq long, last_value string"


def read_edit_stream(spark: SparkSession, folder: str, pattern: str = "*", batch_bytes: int | None = 1 << 27) -> DataFrame:
    """Stream the edit files in ``folder`` whose names match ``pattern``, oldest first.

    A micro-batch takes files of about ``batch_bytes`` together, and at least one, so that the first run over a
    long log does not take all of it at once.  With None it takes all files there are.
    """
    limit = {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(SCHEMAS["cell_updates"]).options(pathGlobFilter=pattern, **limit).parquet(folder)


def read_edit_table(spark: SparkSession, path: str, batch_bytes: int | None = 1 << 27) -> DataFrame:
    """Stream a table of edits that is one Parquet file or a folder of them."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return read_edit_stream(spark, f"{folder}/{{{name}}}", batch_bytes=batch_bytes)  # a stream takes a single file only by a pattern


def latest_values(edits: DataFrame, cells: list[str] = CELLS, draft: str = "draft") -> DataFrame:
    """Per sheet: each cell's value at its highest seq (NULL if cleared or never edited), and the
    draft's remaining budget and band.  Works on a static or a streaming DataFrame."""
    latest = [F.max_by(F.col("value"), F.when(F.col("cell") == c, F.col("seq"))).alias(c) for c in cells]
    agg = edits.groupBy("sheet_id").agg(*latest)
    rem = F.when(F.col(draft).isNotNull(), remaining_budget(F.col(draft))).cast("int")
    return agg.select("sheet_id", *cells, rem.alias("draft_remaining"), budget_band(rem).alias("draft_band"))


def _emit_changes(key, batches, state):
    parts = list(batches)
    edits = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    known, (last_seq, last_value) = state.exists, state.get if state.exists else (None, None)
    seqs, values = edits["seq"].tolist(), edits["value"].tolist()
    changed = []
    for at in edits["update_id"].to_numpy().argsort(kind="stable").tolist():
        if known and seqs[at] <= last_seq:
            continue
        if not known or values[at] != last_value:
            changed.append(at)
        known, last_seq, last_value = True, seqs[at], values[at]
    state.update((last_seq, last_value))
    if changed:
        yield edits[["sheet_id", "cell", "seq", "value", "ts"]].take(changed)


def changes(edits: DataFrame) -> DataFrame:
    """Streaming: the emitted edits (sheet_id, cell, seq, value, ts), in append mode."""
    return (edits.select("update_id", "sheet_id", "cell", "seq", "value", "ts")
            .groupBy("sheet_id", "cell")
            .applyInPandasWithState(_emit_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))


def changes_batch(edits: DataFrame) -> DataFrame:
    """The same result on a static table, with windows in update_id order."""
    key = Window.partitionBy("sheet_id", "cell").orderBy("update_id")
    before = F.max("seq").over(key.rowsBetween(Window.unboundedPreceding, -1))
    accepted = edits.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("seq") > F.col("_before")))
    prev = F.lag("value").over(key)
    first = F.lag("update_id").over(key).isNull()
    marked = accepted.select("*", prev.alias("_prev"), first.alias("_first"))
    return marked.where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_prev"))).select(
        "sheet_id", "cell", "seq", "value", "ts")


def periods(edits: DataFrame) -> DataFrame:
    """``(sheet_id, cell, from_seq, to_seq, value, from_ts, n_edits)``: which value each cell held, in the order of ``seq``.

    Successive edits with the same value are one period; a cleared cell holds null.  The last period has no
    ``to_seq``.  Of edits that repeat a ``seq`` the one with the lowest ``update_id`` counts.
    """
    once = edits.groupBy("sheet_id", "cell", "seq").agg(F.min(F.struct("update_id", "value", "ts")).alias("e"))
    key = Window.partitionBy("sheet_id", "cell").orderBy("seq")
    begins = F.lag("seq").over(key).isNull() | ~F.col("value").eqNullSafe(F.lag("value").over(key))
    marked = once.select("sheet_id", "cell", "seq", "e.value", "e.ts").withColumn("_begins", begins.cast("long"))
    number = F.sum("_begins").over(key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (marked.withColumn("_period", number).groupBy("sheet_id", "cell", "_period")
             .agg(F.min("seq").alias("from_seq"), F.max("value").alias("value"), F.min_by("ts", "seq").alias("from_ts"), F.count("*").alias("n_edits")))
    following = F.lead("from_seq").over(Window.partitionBy("sheet_id", "cell").orderBy("_period"))
    return found.select("sheet_id", "cell", "from_seq", following.alias("to_seq"), "value", "from_ts", "n_edits")


def run_history(edits: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep the history of all cells up to date until the available input is consumed.

    Each micro-batch adds its edits to a log and writes the whole history of the cells it touches anew, so that a
    late edit corrects periods written before.  Both go to the batch's own folders, which a replay overwrites, so a
    restart neither loses nor doubles an edit.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/edits/batch_id={batch_id}")
        log = batch.sparkSession.read.parquet(f"{out_dir}/edits")
        touched = log.where(F.col("batch_id") == batch_id).select("sheet_id", "cell").distinct()
        renewed = periods(log.join(touched, ["sheet_id", "cell"], "left_semi"))
        renewed.write.mode("overwrite").parquet(f"{out_dir}/periods/batch_id={batch_id}")

    q = edits.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def current_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history as of the last micro-batch: each cell's periods from the latest batch that touched it."""
    written = spark.read.parquet(f"{out_dir}/periods")
    latest = written.groupBy("sheet_id", "cell").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["sheet_id", "cell", "batch_id"], "left_semi").drop("batch_id")


def run_latest_values(edits: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run the latest-values stream until the available input is consumed.

    Each micro-batch's updated sheets are written under ``out_dir/batch_id=N``; a replayed
    batch overwrites its own folder, so a restart neither loses nor doubles an update.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    q = (latest_values(edits).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table from the emitted updates: per sheet, its row of the latest batch."""
    rows = spark.read.parquet(out_dir)
    cols = [c for c in rows.columns if c not in ("sheet_id", "batch_id")]
    return rows.groupBy("sheet_id").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")).select(
        "sheet_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def run_changes(edits: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append emitted changes to a Parquet table (exactly once through the file sink's log)."""
    q = (changes(edits).writeStream.outputMode("append").format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
