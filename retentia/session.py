"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, size-checked broadcast).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
}


# Rows are small here and grow in number inside the tasks, so files and shuffles
# are read in parts of a bounded size: more data makes more tasks, not larger ones.
PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def bound_partitions(spark: SparkSession) -> None:
    """Bound the stored and shuffled data that one task reads. These are settings of the session, which keeps them for later queries too."""
    for key, value in PARTITION_CONF.items():
        spark.conf.set(key, value)


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session-level SQL settings the jobs assume."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by spark.checkpoint.dir.

    Written tables that cut lineage, materialised marts and streaming
    checkpoints of the registered jobs live under it, so they survive the loss
    of an executor. The setting is read from the session. Only a local-mode
    session (a single machine, as in tests) that lacks it gets a fresh folder
    of its own; on a cluster a missing setting is an error, because a folder
    local to one machine would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
