"""Row selection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a list of sort expressions).

    Planned as ``row_number() = 1`` over the key, which Spark executes with a
    partial window group limit before the shuffle: each map task keeps only
    its best row per key, so a key repeated millions of times is reduced
    before it reaches one reducer.  Rows tied on every order expression must
    be interchangeable.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
