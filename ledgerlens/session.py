"""Session helpers: where jobs put intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from ``spark.checkpoint.dir``.

    The setting names storage every executor can reach (HDFS, object storage or
    a shared mount).  Jobs never fall back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a run reading about ``input_bytes`` of Parquet.

    Scan splits and shuffle partitions target ``partition_bytes`` each, so a
    task's share fits in executor memory; adaptive execution then coalesces
    small shuffle partitions, splits skewed ones and broadcasts join sides
    whose measured size is small.  The shuffle partition count follows the
    input and is at least 200.
    """
    shuffle = max(200, input_bytes // partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
    }
