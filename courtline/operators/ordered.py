"""Order statistics without a single-task sort.

Exact quantiles and rank sums need, for each distinct value, how many rows
come before it. Values are first counted (partial aggregation collapses
repeats map-side). However many rows there are, most columns have few enough
distinct values to be numbered in one go. More of them are dealt out by ranges,
whose number follows from the count: per-range totals give each range's offset, and
a running sum inside each range plus that offset gives every value's exact position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import materialize

#: Distinct values that one task puts in order.
PER_RANGE = 1_000_000


def _list(x):
    return [] if x is None else ([x] if isinstance(x, str) else list(x))


def value_counts(df: DataFrame, value: str, group=None, weights: dict | None = None) -> DataFrame:
    """Rows per distinct non-NULL value (and group); ``weights`` adds named
    conditional counts, e.g. ``{"pos": F.col("y") == 1}``."""
    group = _list(group)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, cond in (weights or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(*aggs)


def with_rows_before(vals: DataFrame, value: str, cols, group=None, per_range: int = PER_RANGE) -> DataFrame:
    """For distinct values per group, add ``{c}_before``: the sum of ``c``
    over the group's smaller values, for each column in ``cols``."""
    group = _list(group)
    vals = materialize(vals, "value-counts")
    ranges = -(-vals.count() // per_range)
    before = lambda keys: Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    if ranges <= 1:
        return vals.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before(group)), F.lit(0)) for c in cols})
    ranged = materialize(vals.repartitionByRange(ranges, *group, value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    totals = ranged.groupBy(*group, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    tw = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_range",
                            *[F.coalesce(F.sum(f"_t_{c}").over(tw), F.lit(0)).alias(f"_o_{c}") for c in cols])
    return ranged.join(offsets, [*group, "_range"], "inner").select(
        *vals.columns, *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(before([*group, "_range"])), F.lit(0))).alias(f"{c}_before") for c in cols])


def rank_quantiles(df: DataFrame, value: str, ps, group=None, rule: str = "midpoint") -> DataFrame:
    """Exact quantiles of the non-NULL values per group.

    With the n values sorted and h = p (n - 1): ``midpoint`` averages the
    values at 0-based ranks floor(h) and ceil(h); ``linear`` interpolates
    between them. Returns (group..., p, value).
    """
    if rule not in ("midpoint", "linear"):
        raise ValueError(rule)
    group = _list(group)
    vals = with_rows_before(value_counts(df, value, group), value, ["_n"], group)
    totals = vals.groupBy(*group).agg(F.sum("_n").alias("_total"))
    targets = totals.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in ps])))
    h = F.col("p") * (F.col("_total") - 1).cast("double")
    targets = targets.select(*group, "p", h.alias("_h"),
                             F.explode(F.array(F.floor(h).cast("long"), F.ceil(h).cast("long"))).alias("_r"))
    targets = targets.dropDuplicates([*group, "p", "_r"])
    # A range match of each target rank to the value that occupies it; the
    # target side has a handful of rows per group. Names are made distinct
    # so that both sides of this self-join resolve unambiguously.
    t = targets.select(*[F.col(g).alias(f"_t_{g}") for g in group], "p", "_h", "_r")
    v = vals.select(*group, F.col(value).alias("_v"), "_n", "_n_before")
    on = (F.col("_r") >= F.col("_n_before")) & (F.col("_r") < F.col("_n_before") + F.col("_n"))
    for g in group:
        on = on & (F.col(f"_t_{g}") == F.col(g))
    found = t.join(v, on, "inner").select(*group, "p", "_h", "_r", "_v")
    picked = found.groupBy(*group, "p").agg(
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"), F.first("_h").alias("_h"))
    if rule == "midpoint":
        out = (F.col("_lo") + F.col("_hi")) / 2.0
    else:
        out = F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))
    return picked.select(*group, "p", out.alias("value"))


def rank_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    AUC = sum over distinct scores of positives x (negatives scored lower +
    half the negatives at that score), over positives x negatives.
    Returns one row: positives, negatives, auc (NULL when a class is empty).
    """
    vals = value_counts(df, score, weights={"_pos": F.col(label) == 1, "_neg": F.col(label) != 1})
    ranked = with_rows_before(vals, score, ["_neg"])
    agg = ranked.agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0)).alias("_u"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                      F.try_divide(F.col("_u"), F.when(pairs > 0, pairs)).alias("auc"))
