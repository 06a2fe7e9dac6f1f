"""Session construction and the shared folder jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "basketweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let spark-submit decide; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones anyway).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Streaming state (deduplication keys, per-household aggregates) lives on local disk, not the heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by all executors, that holds checkpoints and tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh folder of its own; a cluster session must name
    one, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    found = named or sc.getCheckpointDir()
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    made = tempfile.mkdtemp(prefix="basketweave-")
    sc.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "jobs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
