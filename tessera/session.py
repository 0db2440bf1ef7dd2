"""Session helpers: a local session for tests and benchmarks, and the shared work folder.

Jobs that write tables, and loops that cut lineage with ``checkpoint()``, need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced.  Only a
local-mode session without one gets a fresh private folder under the system temp dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the library expects (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is
    set and the master is local, a new private folder is created and registered; on a
    cluster an unset folder is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "tessera-out", job, uuid.uuid4().hex)


def materialize(df, tag: str):
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``; the columnar files also scan faster than
    checkpointed rows when a loop rereads them.
    """
    path = output_dir(df.sparkSession, tag)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
