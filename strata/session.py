"""Locations the jobs take from the running Spark session.

Written tables go under the session's warehouse directory and lineage is cut
with ``DataFrame.checkpoint`` in the session's checkpoint directory.  On a
cluster both are shared storage named by the cluster's configuration; the
library only fills in a checkpoint directory when none is configured.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse root (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint directory of the session, setting one when unset.

    A configured ``spark.checkpoint.dir`` (or one set through the
    SparkContext) is always used as is.  Without one, a folder under the
    warehouse directory is used, so checkpoints land on the same shared
    storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def shuffle_settings(input_bytes: int, cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores`` cores.

    Shuffle partitions of about ``partition_bytes`` (at least two per core)
    keep each task's share of a shuffle within executor memory; adaptive
    execution then coalesces small partitions and splits skewed ones.  The
    jobs never set these themselves: apply them when building the session.
    """
    partitions = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
