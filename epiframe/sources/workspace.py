"""Where jobs keep the tables they write.

Stored tables (clean panels, quarantines, stream state) live below the
shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor and a restarted job see the same files.  Only a local session
without such a folder (a test or a laptop run) gets a folder of its own; on a
cluster the setting is required.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one is set only when none is configured."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder: stored tables and stream state "
            "have to be visible to every executor and survive a restarted driver"
        )
    local = tempfile.mkdtemp(prefix="epiframe-")
    _log.warning("spark.checkpoint.dir is not set; using the local folder %s for this local session", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder for a job's stored tables."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "epiframe", *parts])


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a job; Spark's writers create it where the path says."""
    return work_path(spark, name, f"run-{uuid.uuid4().hex}")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table below a run's folder and read it back.

    Later steps start from the files, which outlive lost executors, instead of
    repeating the work that led to them.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
