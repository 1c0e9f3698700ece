"""Lakes with defects, changing lakes, and values at the edge of what the facts can hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.pairs import top_correlated_partners
from tidemark.operators.stats import best_two_level_split, exact_mean
from tidemark.plans import dashboard, files
from tidemark.sources.lake import Lake
from tidemark.sources.tables import in_ranges, read_table, replace_table, write_range_partitioned

TEMPERATURE = "entity,code,year,near_surface_temperature_anomaly"
SEA_LEVEL = "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average"


def test_each_defect_is_found(spark, lake_builder):
    # Made up: one file for each defect.
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE.replace("year", "Year"), "X,,1990,1"], object_id=1)
    lake_builder.add("temperature", "b.csv", 1, [TEMPERATURE, "X,,1990.5,1", "X,,1991,1"], object_id=2)
    lake_builder.add("temperature", "c.csv", 1, [TEMPERATURE, "X,,1e30,1"], object_id=3)
    lake_builder.add("sea_level", "d.csv", 1, [SEA_LEVEL, "X,,2020-02-30,1,,", "X,,2020-2-3,1,,"], object_id=4)
    root = lake_builder.write()
    bad = {r.object_id: list(r.reasons) for r in files.quarantine_bad_objects(spark, root).collect()}
    assert bad == {1: ["missing_columns"], 2: ["fractional_year"], 3: ["fractional_year"], 4: ["malformed_day"]}
    renames = [tuple(r) for r in files.header_rename_candidates(spark, root).collect()]
    assert renames == [(1, "year", "Year")]
    assert [(r.object_id, r.raw_year) for r in files.fractional_years(spark, root).collect()] == [(2, "1990.5")]
    assert [(r.object_id, r.raw_day) for r in files.malformed_days(spark, root).collect()] == [(4, "2020-02-30")]
    spans = {r.object_id: (r.first_period, r.last_period) for r in files.generation_summary(spark, root).collect()}
    assert spans[3] == (None, None) and spans[2] == ("1991", "1991")


def test_queries_follow_a_new_generation(spark, lake_builder):
    lake_builder.add("temperature", "global.csv", 1, [TEMPERATURE, "World,,2000,1"])
    root = lake_builder.write()
    assert [tuple(r) for r in dashboard.global_temperature_trend(spark, root).collect()] == [(2000, 1.0)]
    lake_builder.add("temperature", "global.csv", 2, [TEMPERATURE, "World,,2000,3", "World,,2001,5"])
    lake_builder.write()
    assert sorted(map(tuple, dashboard.global_temperature_trend(spark, root).collect())) == [(2000, 3.0), (2001, 4.0)]


def test_a_failed_write_keeps_the_published_table(spark, tmp_root):
    replace_table(spark.range(3), f"{tmp_root}/t")
    try:
        replace_table(spark.range(5).select(F.raise_error(F.lit("stop")).alias("id")), f"{tmp_root}/t")
    except Exception as err:
        assert "stop" in str(err)
    assert read_table(spark, f"{tmp_root}/t").count() == 3


def test_rows_of_an_entity_and_decade_share_a_partition(spark, tmp_root):
    df = spark.createDataFrame([(f"E{i % 9}", 1990 + i % 10) for i in range(900)], "entity string, year int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        laid = in_ranges(df.repartition(7), ["entity", "year"]).withColumn("p", F.spark_partition_id())
        spread = laid.groupBy("year_bucket", "entity").agg(F.count_distinct("p").alias("n"))
        assert spread.filter("n > 1").count() == 0 and laid.select("p").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    write_range_partitioned(df, f"{tmp_root}/t", ["entity", "year"])
    assert read_table(spark, f"{tmp_root}/t").count() == 900


def test_equal_splits_go_to_the_earliest_year(spark):
    # Low, high and low again: a break before or after the high part costs the same.
    values = [0.1] * 5 + [0.7] * 5 + [0.1] * 5
    df = spark.createDataFrame([("X", 1990 + i, v) for i, v in enumerate(values)], "entity string, year int, v double")
    assert best_two_level_split(df, "entity", "year", "v").first().break_year == 1995
    many = df.crossJoin(spark.range(3000)).unionByName(df.withColumn("id", F.lit(0)).where("year between 1995 and 1999"))
    assert best_two_level_split(many, "entity", "year", "v").first().break_year == 1995


def test_partners_rank_by_the_whole_correlation(spark):
    base = [float(i * i % 7 + i) for i in range(30)]
    series = {"X": base, "Z": base, "A": [v + (1e-4 if i == 3 else 0) for i, v in enumerate(base)]}
    rows = [(e, 1990 + i, v) for e, values in series.items() for i, v in enumerate(values)]
    found = top_correlated_partners(spark.createDataFrame(rows, "entity string, year int, value double"), top=1)
    assert {r.entity: r.partner for r in found.collect()}["X"] == "Z"


def test_means_of_huge_values(spark):
    df = spark.createDataFrame([(1e30,), (3e30,)], "v double")
    assert df.agg(exact_mean(F.col("v"))).first()[0] == 2e30
