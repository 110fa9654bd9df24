"""Spark session helpers.

Jobs never build their own session; they take one. These helpers give tests,
benchmarks and command-line runs a session with the settings the jobs assume
(UTC session zone, adaptive execution), and resolve the shared checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "innkeep", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster pass no ``master`` and let spark-submit decide; ``shuffle_partitions``
    defaults to AQE coalescing from a generous initial number.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # Local runs have one JVM for driver and executors; give it room.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    When the session has none (a local test run), a fresh folder under the
    system temp area is made and registered; on a cluster the setting must be
    present and point at shared storage.
    """
    d = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="innkeep-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder name in the checkpoint area for a job's intermediate tables.

    The folder is only named; Spark's writers make it, on whatever file system the
    checkpoint folder lives.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df):
    """``df``, rows of a table that grows with the business, for a join that sorts and merges both sides.

    Spark sends a side that it takes for small whole to the driver and every executor, and it judges by the size of
    compressed files, which can be a small part of what their rows take in memory.
    """
    return df.hint("merge")


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the checkpointed frame.

    A reliable checkpoint writes the data in a second job; persisting first
    keeps that job from recomputing the whole lineage. The cached copy is
    released once the checkpoint files exist.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
