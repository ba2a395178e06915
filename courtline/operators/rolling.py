"""Row-count rolling frames over an entity's time series.

Every frame counts rows (games), not days, and has a minimum of one value: a
NULL takes a slot in the frame but is left out of the mean, as Spark's
``avg`` does. Frames never reset at season boundaries unless the caller adds
the season to the keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys, order="game_date") -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else list(keys)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def trailing_frame(keys, n: int, order="game_date", lagged: bool = False) -> WindowSpec:
    """The last ``n`` rows up to the current one, or the ``n`` rows before it
    when ``lagged`` (rolling then shifting one game, fused into one frame)."""
    w = series_window(keys, order)
    return w.rowsBetween(-n, -1) if lagged else w.rowsBetween(-(n - 1), 0)


def dealt(df: DataFrame, keys, rows: int, most: int = 500_000) -> DataFrame:
    """The ``rows`` rows of ``df`` dealt out by keys for windows, about ``most`` to a task.

    Without a number, adaptive execution makes tasks as large as their compressed rows
    allow. Sorted for several windows, these take many times that, and spill.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / most))
    return df.repartition(parts, *keys)


def endings(periods) -> dict[str, int]:
    """How names of figures end: plain for one period, and with the period for several (``_over_15``)."""
    return {"": periods} if isinstance(periods, int) else {f"_over_{n}": n for n in periods}


def over_period(rows: DataFrame, n: int) -> DataFrame:
    """The rows with plain names for the figures over ``n`` games, without those of other periods."""
    own = f"_over_{n}"
    return rows.select(*(F.col(c).alias(c.replace(own, "")) for c in rows.columns if "_over_" not in c or f"{own}_" in f"{c}_"))


def trailing_means(df: DataFrame, keys, cols, n: int, order="game_date", lagged=False,
                   names=None) -> DataFrame:
    """Add the trailing mean of each column over the entity's last ``n`` rows."""
    w = trailing_frame(keys, n, order, lagged)
    names = names or {}
    return df.withColumns({names.get(c, f"{c}_pg"): F.avg(c).over(w) for c in cols})


def lag_columns(df: DataFrame, keys, cols, order="game_date", offset: int = 1) -> DataFrame:
    """Shift columns ``offset`` rows later within each entity's series."""
    w = series_window(keys, order)
    return df.withColumns({c: F.lag(c, offset).over(w) for c in cols})


def per36(sum_value: Column, sum_minutes: Column) -> Column:
    """A ratio of sums: 36 minutes' worth of a stat, NULL for no minutes."""
    return sum_value * F.try_divide(F.lit(36.0), F.when(sum_minutes != 0, sum_minutes))


def sum_or_zero(c) -> Column:
    """Group sum where NULLs count as 0, so an all-NULL group sums to 0."""
    return F.coalesce(F.sum(c), F.lit(0.0))
