"""Bounded samples of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 31


def hashed_share(rows: DataFrame, keys, size: int, count: int) -> DataFrame:
    """About ``size`` of ``count`` rows, or all if there are no more, chosen by the hash of their keys.

    Each row is chosen by itself: nothing is sorted or moved, and the choice is the
    same on any cluster.
    """
    if count <= size:
        return rows
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.where(F.pmod(F.xxhash64(*keys, F.lit("share")), F.lit(SLOTS)) < int(size / count * SLOTS))
