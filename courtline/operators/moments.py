"""Moments, correlation, least squares and distribution summaries, each as a
single aggregation (partial aggregates merge across partitions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.ordered import rank_quantiles


def skewness(df: DataFrame, value: str, label: str) -> DataFrame:
    """n, biased skew m3 / m2^1.5 and the bias-corrected form
    skew x sqrt(n (n - 1)) / (n - 2); NULL for n < 3 or constant values."""
    x = F.col(value)
    agg = df.filter(x.isNotNull()).agg(F.count(x).alias("n"), F.skewness(x).alias("_g"),
                                       F.stddev_pop(x).alias("_sd"))
    n = F.col("n").cast("double")
    valid = (F.col("n") >= 3) & (F.col("_sd") > 0) & ~F.isnan("_g")
    biased = F.when(valid, F.col("_g"))
    corrected = F.when(valid, F.col("_g") * F.sqrt(n * (n - 1)) / (n - 2))
    return agg.select(F.lit(label).alias("transform"), "n", biased.alias("skew_biased"),
                      corrected.alias("skew_corrected"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair over complete rows, from one
    aggregate of co-moments; NULL for a pair with a constant column."""
    complete = df.dropna(subset=list(cols))
    aggs = []
    for a in cols:
        aggs.append(F.stddev_samp(a).alias(f"_sd_{a}"))
        for b in cols:
            if a < b:
                aggs.append(F.covar_samp(a, b).alias(f"_cv_{a}_{b}"))
    stats = complete.agg(*aggs)
    pairs = []
    for a in cols:
        for b in cols:
            lo, hi = (a, b) if a < b else (b, a)
            sd = F.col(f"_sd_{a}") * F.col(f"_sd_{b}")
            if a == b:
                corr = F.when(F.col(f"_sd_{a}") > 0, F.lit(1.0))
            else:
                corr = F.try_divide(F.col(f"_cv_{lo}_{hi}"), F.when(sd > 0, sd))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.least(F.greatest(corr, F.lit(-1.0)), F.lit(1.0)).alias("corr")))
    return stats.select(F.inline(F.array(*pairs)))


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope x and r2, NULL when x is constant."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("_vx"),
                   F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"),
                   F.regr_r2(y, x).alias("_r2"))
    ok = F.col("_vx") > 0
    return agg.select("n", F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_icpt")).alias("intercept"),
                      F.when(ok, F.col("_r2")).alias("r2"))


def describe(df: DataFrame, value: str) -> DataFrame:
    """count, mean, sample std, min, linear quartiles, max of non-NULL values."""
    rows = df.filter(F.col(value).isNotNull())
    basic = rows.agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                     F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                     F.max(value).alias("max"))
    q = rank_quantiles(rows, value, [0.25, 0.5, 0.75], rule="linear")
    wide = q.agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                   for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    qs = wide.select(F.struct("q25", "q50", "q75").alias("q")).scalar()
    return basic.select("count", "mean", "std", "min", qs.getField("q25").alias("q25"),
                        qs.getField("q50").alias("q50"), qs.getField("q75").alias("q75"), "max")


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max; the maximum falls in the last bin;
    empty bins appear with 0; all-equal values go to bin 1."""
    rows = df.filter(F.col(value).isNotNull())
    ext = rows.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi")).alias("e")).scalar()
    lo, hi = ext.getField("lo"), ext.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = rows.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("_rows"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select("bin", (lo + (F.col("bin") - 1) * width).alias("lo"),
                        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("hi"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("_rows", F.lit(0)).cast("long").alias("rows"))


def gaussian_density(df: DataFrame, value: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth h = s n^(-1/5) on an
    even grid from min to max.

    Equal values have no bandwidth: their grid's densities are NULL. Values are
    first counted, so the work is distinct values x grid points;
    the grid side is a fixed handful of rows.
    """
    rows = df.filter(F.col(value).isNotNull())
    ext = rows.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"),
                               F.count(value).alias("n"), F.stddev_samp(value).alias("s")).alias("e")).scalar()
    lo, hi, n, s = (ext.getField(k) for k in ("lo", "hi", "n", "s"))
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    spark = df.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("k"))
    step = F.when(F.lit(points) > 1, (hi - lo) / F.lit(float(points - 1))).otherwise(F.lit(0.0))
    grid = grid.select("k", (lo + F.col("k") * step).alias("x"))
    vals = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col(value)) / F.nullif(h, F.lit(0.0))
    kern = vals.select(value, "_c", F.explode(F.array(*[F.lit(k) for k in range(points)])).alias("k"))
    kern = kern.join(F.broadcast(grid), "k")
    summed = kern.groupBy("k", "x").agg(F.sum(F.col("_c") * F.exp(-(z * z) / 2.0)).alias("_s"))
    density = F.when(h > 0, F.col("_s") / (n * h * F.lit(2.5066282746310002)))
    return summed.select("k", "x", density.alias("density"))


def box_summary(df: DataFrame, value: str, group) -> DataFrame:
    """Per group: n, linear quartiles, iqr, whiskers (most extreme values
    inside the 1.5 iqr fences) and the count of values outside them."""
    rows = df.filter(F.col(value).isNotNull())
    q = rank_quantiles(rows, value, [0.25, 0.5, 0.75], group=group, rule="linear")
    wide = q.groupBy(group).agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                                  for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    wide = wide.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_uf", F.col("q3") + 1.5 * F.col("iqr"))
    x = F.col(value)
    joined = rows.select(group, value).join(wide, group, "inner")
    agg = joined.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(x >= F.col("_lf"), x)).alias("whisker_lo"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("whisker_hi"),
        F.count_if((x < F.col("_lf")) | (x > F.col("_uf"))).alias("outliers"))
    return agg.select(group, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "outliers")
