"""Small cases worked out by hand, made up for the tests."""

import datetime as dt

import pytest

from courtline.functions.scalar import coerce_minutes
from courtline.operators.moments import gaussian_density


def test_minutes_are_decimal_numbers_or_zero(spark):
    texts = ["34", "07", " 31 ", "12.5", "12:34", "Infinity", "12d", "NaN", "DNP", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, min string").select("i", coerce_minutes("min").alias("m"))
    assert [r.m for r in rows.orderBy("i").collect()] == [34, 7, 31, 12.5, 0, 0, 0, 0, 0, 0, 0]


def test_density_of_equal_values_is_null_on_the_whole_grid(spark):
    rows = gaussian_density(spark.createDataFrame([(3.0,)] * 5, "v double"), "v").collect()
    assert len(rows) == 50 and all(r.density is None for r in rows)
