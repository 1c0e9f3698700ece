"""The lenient number rule and the strict year and day rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.functions.buckets import bucket_label, range_bucket
from tidemark.functions.parsing import (
    coerce_double,
    coerce_long_strict,
    is_fractional_number,
    is_strict_day,
    parse_day_strict,
)


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "v string").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize(
    "text,value",
    [
        ("1.5", 1.5),
        (" 0.125", 0.125),
        ("+.5", 0.5),
        ("1.5e1", 15.0),
        ("1.", 1.0),
        ("-3", -3.0),
        ("inf", math.inf),
        ("-Infinity", -math.inf),
        ("INF", math.inf),
    ],
)
def test_numbers_parse(spark, text, value):
    assert _one(spark, coerce_double, text) == value


@pytest.mark.parametrize("text", ["oops", "1d", "0x1p3", "1,000", "--", "?", "NaN ", "NaN", "1e", "", "1.2.3"])
def test_non_numbers_become_null(spark, text):
    assert _one(spark, coerce_double, text) is None


def test_whole_years_convert(spark):
    assert _one(spark, coerce_long_strict, "1993.0") == 1993
    assert _one(spark, coerce_long_strict, "bad") is None
    assert _one(spark, coerce_long_strict, None) is None


@pytest.mark.parametrize("text", ["1993.5", "inf"])
def test_fractional_or_infinite_year_fails(spark, text):
    with pytest.raises(PySparkException, match="fractional or infinite year"):
        _one(spark, coerce_long_strict, text)
    assert _one(spark, is_fractional_number, text) is True


def test_days(spark):
    assert _one(spark, parse_day_strict, "1993-4-5") == dt.date(1993, 4, 5)
    assert _one(spark, parse_day_strict, None) is None
    for bad in ["2020-02-30", "2020/01/05", "2020", "2020-001-05", "15-10-1993", "1993-13-01"]:
        assert _one(spark, is_strict_day, bad) is False
        with pytest.raises(PySparkException, match="malformed day"):
            _one(spark, parse_day_strict, bad)


def test_range_buckets(spark):
    years = [1700, 1849, 1850, 1859, 1993, 2099, 2100, 2300]
    df = spark.createDataFrame([(y,) for y in years], "year bigint")
    got = [r[0] for r in df.select(range_bucket(F.col("year"))).collect()]
    assert got == [1840, 1840, 1850, 1850, 1990, 2090, 2100, 2100]
    assert [bucket_label(y) for y in years] == got
