"""Order statistics against sorted values, minutes as they are sent, and records of the stream that have no id."""

import random

import pytest
from pyspark.sql import functions as F

from courtline.functions.scalar import coerce_minutes
from courtline.operators import ordered
from courtline.operators.rolling import dealt


@pytest.mark.parametrize("per_range", [1_000_000, 40])
def test_rows_before_each_value(spark, per_range):
    pick = random.Random(4)
    rows = [(pick.choice("ab"), pick.choice([None, float(pick.randrange(150)), 7.0])) for _ in range(900)]
    vals = ordered.value_counts(spark.createDataFrame(rows, "side string, x double"), "x", "side")
    found = ordered.with_rows_before(vals, "x", ["_n"], "side", per_range).collect()
    assert len(found) == len({r for r in rows if r[1] is not None})
    for r in found:
        assert r["_n_before"] == sum(s == r.side and x is not None and x < r.x for s, x in rows)


@pytest.mark.parametrize("values,quartiles", [([1, 2, 3, 4], [1.5, 2.5, 3.5]), ([5], [5, 5, 5]), ([1, 1, 1, 9, 10], [1, 1, 9])])
def test_midpoint_quartiles(spark, values, quartiles):
    table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    found = ordered.rank_quantiles(table, "x", [0.25, 0.5, 0.75]).orderBy("p").collect()
    assert [r.value for r in found] == quartiles


def test_area_under_the_curve(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.1), (0, 0.4), (1, 0.8)]
    pairs = [(p > n) + (p == n) / 2 for a, p in rows if a for b, n in rows if not b]
    found = ordered.rank_auc(spark.createDataFrame(rows, "y int, s double"), "y", "s").first()
    assert found.auc == pytest.approx(sum(pairs) / len(pairs))


def test_minutes_with_white_space_around_them(spark):
    sent = {"34": 34, "07": 7, " 31 ": 31, "\t31": 31, "12\n": 12, "12:34": 0, "DNP": 0, "NaN": 0, "": 0, None: 0, "3 1": 0}
    found = spark.createDataFrame([(m,) for m in sent], "min string").select("min", coerce_minutes("min").alias("n")).collect()
    assert {r["min"]: r.n for r in found} == sent


def test_rows_for_windows_are_dealt_out_by_their_number(spark):
    rows = spark.range(1000).withColumn("team", F.col("id") % 100)
    sizes = [r["count"] for r in dealt(rows, ["team"], 1000, most=50).groupBy(F.spark_partition_id(), "team").count().collect()]
    assert dealt(rows, ["team"], 1000, most=50).rdd.getNumPartitions() == 20 and sizes == [10] * 100
