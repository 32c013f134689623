"""File sinks: whole-table replacement and partition-wise replacement."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever the folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are.

    Uses Spark's dynamic partition overwrite, so a rerun for the same
    partitions rewrites them with the same content.  Rows are gathered by
    partition first, and large ones split, so that the number of files follows
    the data instead of tasks times partitions.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Write ``df`` into a fresh folder, dealt into buckets by the keys and sorted by them, and read it back.

    Tables stored with the same keys and number of buckets join without moving
    a row.  Bucketing is kept in the session's catalog, under a name of its own
    that only the returned table uses.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    spark = df.sparkSession
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name, format="parquet")
    return spark.table(name)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; fields with commas, quotes or line breaks are quoted.

    Inner quotes are doubled, blanks around values are kept, NULL is written as an empty field, and the
    folder is replaced.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
