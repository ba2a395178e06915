"""Panel operators: values that hold from one row of an entity to its next.

An entity (a team at a position, a player) has rows on some dates. Its
*cohort* (a position) is *active* on the dates where at least one of its
entities has a non-NULL value. On every active date between an entity's first
and last row, the entity contributes, per column, its latest non-NULL value
(no age limit).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are summed as decimals, so that what was added comes off exactly and
#: equal values have no deviation at all.
VALUE = "decimal(18,10)"
SQUARES = "decimal(38,20)"


def _list(x):
    return [x] if isinstance(x, str) else list(x)


def _mean_and_deviation(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and sample deviation of n values from their sum and sum of squares."""
    # The casts keep all ten (and for squares twenty) decimals through each step.
    total = total.cast("decimal(19,10)")
    mean = F.try_divide(total, n).cast(VALUE)
    apart = squares - mean * (total + total - n.cast("decimal(9,0)") * mean).cast("decimal(19,10)")
    return (F.try_divide(total.cast("double"), n),
            F.when(n > 1, F.sqrt(F.greatest(apart.cast("double"), F.lit(0.0)) / (n - 1))))


def with_held(rows: DataFrame, entity, cols, date="game_date") -> DataFrame:
    """The rows of each entity with the date until which their values hold, ``held_until``.

    Where a column is NULL, ``held_{column}`` has the latest value before it. Stored
    with the rows, these spare :func:`carried_cross_section` another shuffle of them.
    """
    series = Window.partitionBy(*_list(entity)).orderBy(date)
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({
        "held_until": F.coalesce(F.lead(date).over(series), F.date_add(date, 1)),
        **{f"held_{c}": F.when(F.col(c).isNull(), F.last(c, ignorenulls=True).over(so_far)) for c in cols}})


def carried_cross_section(rows: DataFrame, entity, cohort, cols, date="game_date", suffixes=("mean", "std")) -> DataFrame:
    """Mean and sample deviation of each column across a cohort's entities on its active dates.

    ``rows`` holds one row per (entity, date); ``cohort`` columns must be
    constant within an entity. Every value is added on its own date and taken
    off on the date of the entity's next row (after its last row, on the next
    day). Summed per date and then along the calendar, this gives each date's
    figures without a copy of the value for every date that it holds on.
    Rows may come from :func:`with_held`.
    """
    cohort = _list(cohort)
    keys = [*_list(entity), *(c for c in cohort if c not in _list(entity))]
    held = (rows if "held_until" in rows.columns else with_held(rows, keys, cols, date)).select(
        *cohort, F.col(date).alias("_from"), F.col("held_until").alias("_to"),
        reduce(or_, (F.col(c).isNotNull() for c in cols)).alias("_active"),
        *(F.coalesce(c, f"held_{c}").cast(VALUE).alias(c) for c in cols))
    steps = held.select(*cohort, *cols, F.inline(F.array(
        F.struct(F.col("_from").alias(date), F.lit(1).alias("_sign"), F.col("_active").alias("_active")),
        F.struct(F.col("_to").alias(date), F.lit(-1).alias("_sign"), F.lit(False).alias("_active")))))
    signed = lambda x: F.when(F.col("_sign") > 0, x).otherwise(-x)
    changes = steps.groupBy(*cohort, date).agg(
        F.max("_active").alias("_active"),
        *(F.sum(F.when(F.col(c).isNotNull(), F.col("_sign"))).alias(f"_n_{c}") for c in cols),
        *(F.sum(signed(F.col(c))).alias(f"_sum_{c}") for c in cols),
        *(F.sum(signed(F.col(c) * F.col(c))).cast(SQUARES).alias(f"_squares_{c}") for c in cols))
    along = Window.partitionBy(*cohort).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = changes.select(*cohort, date, "_active", *(F.sum(c).over(along).alias(c) for c in changes.columns if c[:3] in ("_n_", "_su", "_sq")))
    out = []
    for c in cols:
        figures = _mean_and_deviation(F.col(f"_n_{c}"), F.col(f"_sum_{c}"), F.col(f"_squares_{c}").cast(SQUARES))
        out += [f.alias(f"{c}_{s}") for f, s in zip(figures, suffixes)]
    return sums.where("_active").select(*cohort, date, *out)


def daily_fill(rows: DataFrame, entity, cols, date="game_date", day="day") -> DataFrame:
    """One row per calendar day from an entity's first to its last row, with
    the latest row's values on or before that day."""
    entity = _list(entity)
    w = Window.partitionBy(*entity).orderBy(date)
    nxt = F.lead(date).over(w)
    spanned = rows.select(*entity, date, *cols,
                          F.coalesce(F.date_sub(nxt, 1), F.col(date)).alias("_to"))
    return spanned.select(*entity, F.explode(F.sequence(date, "_to")).alias(day), *cols)
