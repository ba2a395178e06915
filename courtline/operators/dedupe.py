"""Keeping one row per key with an explicit order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_one(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """The first row of each key in ``order``: the row with no row before it.

    Written as a test of ``lag`` rather than ``row_number() = 1`` so that the
    optimizer adds no partial top-1 before the shuffle: with few repeats per
    key it would sort every row once more on the map side and drop almost
    nothing.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.lag(F.lit(1)).over(w).isNull()).filter("_first").drop("_first")


def latest_by_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per key: the row that is largest by ``order`` (lexicographic,
    NULL smallest).

    One shuffle on the key and one sort inside each partition. (An aggregate
    of ``max_by`` over a struct of the row cannot use a hash buffer, so Spark
    would sort every row twice, before and after the shuffle.) Rows that tie
    on ``order`` must be copies of each other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick_one(df, keys, [c.desc_nulls_last() for c in order])


def first_by_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per key: the row that is smallest by ``order`` (NULL smallest)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick_one(df, keys, [c.asc_nulls_first() for c in order])


def first_non_null_by_key(df: DataFrame, keys, cols, order: list[Column]) -> DataFrame:
    """Per key, each column's first non-NULL value in ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rank = F.struct(*order)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def keep_row_number(df: DataFrame, keys, order: list[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows per key in ``order`` (a top-k report)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
