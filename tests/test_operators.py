"""Generic operators: token nulling, fallback chains, range layouts, run-based windows, id pushdown.

The rows below are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.functions.buckets import range_boundaries, range_bucket
from tidemark.functions.csv_fields import null_tokens
from tidemark.functions.parsing import first_available
from tidemark.operators.series import delta_of_copies, period_delta, rolling_mean, trailing_mean_of_copies
from tidemark.plans.refresh import current_files
from tidemark.sources.fields import data_fields, headers
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table, write_range_partitioned


def test_null_tokens_on_string_columns(spark):
    df = spark.createDataFrame([("NA", 1, "x"), ("", 2, "None")], "a string, n int, b string")
    assert [tuple(r) for r in null_tokens(df).collect()] == [(None, 1, "x"), (None, 2, None)]


def test_first_available(spark):
    df = spark.createDataFrame([(None, 2.0, 3.0), (None, None, 3.0), (1.0, 2.0, 3.0)], "a double, b double, c double")
    assert [r[0] for r in df.select(first_available(F.col("a"), F.col("b"), F.col("c"))).collect()] == [2.0, 3.0, 1.0]


def test_range_layout_with_other_bounds(spark, tmp_root):
    df = spark.createDataFrame([("A", y, float(y)) for y in (5, 15, 25, 99, -3)], "entity string, year bigint, v double")
    target = f"{tmp_root}/t"
    write_range_partitioned(df, target, cluster=["entity", "year"], start=0, end=50, step=25)
    (version,) = os.listdir(target)
    parts = sorted(p for p in os.listdir(f"{target}/{version}") if p.startswith("year_bucket="))
    assert parts == ["year_bucket=-25", "year_bucket=0", "year_bucket=25", "year_bucket=50"]
    assert read_table(spark, target).count() == 5


def test_run_based_windows_equal_plain_windows_with_a_hot_key(spark):
    import tidemark.operators.series as series

    rows = [("HOT", 2000, 0.5)] * 40 + [("HOT", 2001, 0.7)] * 3 + [("HOT", 1999, float("inf"))] + [(None, 1990, 0.1)]
    df = spark.createDataFrame(rows, "entity string, year bigint, a double")
    order = [F.col("year").asc(), F.col("a").desc()]
    chunk = series.EXPAND_CHUNK
    series.EXPAND_CHUNK = 6
    try:
        plain = rolling_mean(df, ["entity"], order, "a", 5, "m").select("entity", "year", "a", "m")
        runs = trailing_mean_of_copies(df, ["entity"], "year", "a", 5, "m")
        assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, runs.collect()), key=repr)
        plain_d = period_delta(df, ["entity"], order, "a", out="d").select("entity", "year", "a", "d")
        runs_d = delta_of_copies(df, ["entity"], "year", "a", out="d")
        norm = lambda rs: sorted((tuple("nan" if isinstance(x, float) and x != x else x for x in r) for r in rs), key=repr)
        assert norm(plain_d.collect()) == norm(runs_d.collect())
    finally:
        series.EXPAND_CHUNK = chunk


def test_buckets_begin_at_their_boundaries(spark):
    edges = spark.range(1).select(F.explode(range_boundaries(0, 40, 10)).alias("edge"))
    found = edges.select("edge", range_bucket(F.col("edge"), 0, 40, 10), range_bucket(F.col("edge") - 1, 0, 40, 10))
    assert [tuple(r) for r in found.orderBy("edge").collect()] == [(e, e, e - 10) for e in range(0, 50, 10)]
