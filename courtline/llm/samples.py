"""Bounded samples of rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, size: int, group: str | None = None) -> DataFrame:
    """At most ``size`` rows, of each group if one is named, in the order of the key's hash.

    The choice depends on the keys alone, so it is the same on any cluster. Each
    task keeps its own first ``size`` rows before any are moved.
    """
    order = [F.xxhash64(key), F.col(key)]
    window = Window.partitionBy(group if group else F.lit(0)).orderBy(*order)
    return rows.withColumn("sample_rank", F.row_number().over(window)).where(F.col("sample_rank") <= size).drop("sample_rank")

