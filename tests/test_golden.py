"""Hand-worked cases: source files to facts, the dashboard views, and failure handling.

The CSV lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.operators.conform import MissingColumnsError
from tidemark.plans import dashboard
from tidemark.plans.refresh import MartPaths, read_fact_table, refresh, retype_lake
from tidemark.plans.specs import TEMPERATURE_SPEC
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_csv, read_table

T1 = """entity,code,year,near_surface_temperature_anomaly,extra
World,W_WLD,1996,1.0,x
World,W_WLD,1990,0.1,x
World,W_WLD,1991,0.2,x
World,W_WLD,1992,,x
World,W_WLD,1993,0.4,x
World,W_WLD,1994,0.5,x
World,W_WLD,1995,0.8,x
World,W_WLD,bad,9.9,x
Northern Hemisphere,W_NH,1849,-0.5,x
Northern Hemisphere,W_NH,1993.0,0.1234567,x
Northern Hemisphere,W_NH,1994,oops,x
Southern Hemisphere,,1993,-0.25,x
Southern Hemisphere,NA,1994,NaN,x
Southern Hemisphere,,2100,0.75,x""".split("\n")

T1_FACT = {
    (1990, "World", 0.1, 0.1),
    (1991, "World", 0.2, 0.15),
    (1993, "World", 0.4, 0.233333),
    (1994, "World", 0.5, 0.3),
    (1995, "World", 0.8, 0.4),
    (1996, "World", 1.0, 0.58),
    (1849, "Northern Hemisphere", -0.5, -0.5),
    (1993, "Northern Hemisphere", 0.123457, -0.188272),
    (1993, "Southern Hemisphere", -0.25, -0.25),
    (2100, "Southern Hemisphere", 0.75, 0.25),
}

T2 = """entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average
World,W_WLD,1990-10-15,-8.0,-6.0,-7.0
World,W_WLD,1990-04-15,-10.0,,-10.0
World,W_WLD,1991-10-15,-4.5,,
World,W_WLD,1992-04-15,1.0,3.0,2.0
World,W_WLD,1992-10-15,,5.0,
World,W_WLD,1993-10-15,,,3.00004
World,W_WLD,1994-10-15,,,4.00008
World,W_WLD,1995-10-15,8.0,10.0,9.0
World,W_WLD,,1.0,1.0,1.0
Atlantic,,1880-04-15,2.5,,oops""".split("\n")

T2_FACT = {
    (1990, "World", -7.0, None),
    (1991, "World", -4.5, 2.5),
    (1993, "World", 3.0, 7.5),
    (1994, "World", 4.0001, 1.0),
    (1995, "World", 9.0, 4.9999),
    (1880, "Atlantic", 2.5, None),
}


def _rows(df):
    return {tuple(r) for r in df.collect()}


def _both(lake_builder):
    lake_builder.add("temperature", "raw/temperature/global.csv", 1, T1)
    lake_builder.add("sea_level", "raw/sea_level/global.csv", 1, T2)
    return lake_builder.write()


def test_t1_temperature_source_to_fact(spark, lake_builder, tmp_root):
    root = _both(lake_builder)
    paths = MartPaths(f"{tmp_root}/mart")
    counts = refresh(Lake(spark, root), "temperature", paths)
    assert (counts.fetched, counts.normalised, counts.loaded, counts.fact_rows) == (14, 14, 14, 10)
    assert _rows(read_fact_table(spark, paths, "temperature")) == T1_FACT
    staged = read_table(spark, paths.staging("temperature"))
    assert staged.columns == ["entity", "code", "year", "global_temperature_anomaly"]
    # Out-of-range years are stored in the two edge partitions.
    buckets = {r[0] for r in read_table(spark, paths.fact("temperature")).select("year_bucket").distinct().collect()}
    assert buckets == {1840, 1990, 2100}


def test_t2_sea_level_source_to_fact(spark, lake_builder, tmp_root):
    root = _both(lake_builder)
    paths = MartPaths(f"{tmp_root}/mart")
    counts = refresh(Lake(spark, root), "sea_level", paths)
    assert counts.loaded == 10
    assert _rows(read_fact_table(spark, paths, "sea_level")) == T2_FACT


def test_t3_dashboard_queries(spark, lake_builder):
    root = _both(lake_builder)
    q1 = dashboard.global_temperature_trend(spark, root, 1990, 2020).collect()
    assert [tuple(r) for r in q1] == [(1990, 0.1), (1991, 0.15), (1993, 0.233333), (1994, 0.3), (1995, 0.4), (1996, 0.58)]
    q2 = _rows(dashboard.hemisphere_temperature(spark, root, 1990, 2020))
    assert q2 == {(1993, -0.188272, -0.25)}
    q3 = [tuple(r) for r in dashboard.sea_level_trend(spark, root, 1990, 2020).collect()]
    assert q3 == [(1990, -7.0), (1991, -4.5), (1993, 3.0), (1994, 4.0001), (1995, 9.0)]
    q4 = dashboard.indicators_side_by_side(spark, root, 1990, 2020)
    rows = {(r.entity, r.year): r for r in q4.collect()}
    assert len(rows) == 8 and q4.count() == 8
    assert rows[("World", 1996)].sea_level_change is None
    assert rows[("Northern Hemisphere", 1993)].sea_level_change is None
    q5 = _rows(dashboard.indicator_correlation(spark, root, 1990, 2020))
    assert q5 == {("World", 5, 0.976754)}


def test_reordered_columns_give_the_same_fact(spark, lake_builder, tmp_root):
    order = [3, 0, 2, 1, 4]
    lines = [",".join(line.split(",")[i] for i in order) for line in T1]
    lake_builder.add("temperature", "raw/temperature/global.csv", 1, lines)
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    assert _rows(read_fact_table(spark, paths, "temperature")) == T1_FACT


@pytest.mark.parametrize(
    "header,missing",
    [
        ("entity,near_surface_temperature_anomaly", ["code", "year"]),
        ("entity,code,Year,near_surface_temperature_anomaly", ["year"]),
    ],
)
def test_missing_columns_fail_before_writing(spark, lake_builder, tmp_root, header, missing):
    lake_builder.add("temperature", "raw/temperature/global.csv", 1, [header, "World,1990,0.1"])
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    with pytest.raises(MissingColumnsError) as err:
        refresh(Lake(spark, root), "temperature", paths)
    assert err.value.missing == missing
    assert not os.path.exists(paths.lake_csv("temperature"))


def test_fractional_year_fails_and_keeps_previous_output(spark, lake_builder, tmp_root):
    lake_builder.add("temperature", "raw/temperature/global.csv", 1, T1)
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    before = _rows(read_fact_table(spark, paths, "temperature"))
    lake_builder.add("temperature", "raw/temperature/global.csv", 2, T1 + ["World,W_WLD,1997.5,1.1,x"])
    lake_builder.write()
    with pytest.raises(PySparkException, match="fractional or infinite year"):
        refresh(Lake(spark, root), "temperature", paths)
    assert _rows(read_fact_table(spark, paths, "temperature")) == before
    lake_rows = retype_lake(read_csv(spark, paths.lake_csv("temperature")), TEMPERATURE_SPEC)
    assert lake_rows.count() == 14


@pytest.mark.parametrize("day", ["2020-02-30", "2020/01/05", "2020"])
def test_malformed_day_fails_and_keeps_previous_output(spark, lake_builder, tmp_root, day):
    lake_builder.add("sea_level", "raw/sea_level/global.csv", 1, T2)
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "sea_level", paths)
    before = _rows(read_fact_table(spark, paths, "sea_level"))
    lake_builder.add("sea_level", "raw/sea_level/global.csv", 2, T2 + [f"World,W_WLD,{day},1,1,1"])
    lake_builder.write()
    with pytest.raises(PySparkException, match="malformed day"):
        refresh(Lake(spark, root), "sea_level", paths)
    assert _rows(read_fact_table(spark, paths, "sea_level")) == before
    assert read_table(spark, paths.staging("sea_level")).count() == 10


def test_quoted_entity_and_empty_code(spark, lake_builder, tmp_root):
    lines = ["entity,code,year,near_surface_temperature_anomaly", '"Korea, ""S""",,1990,0.5', '"Two\nLines",NA,1991,1']
    lake_builder.add("temperature", "raw/temperature/k.csv", 1, lines)
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    staged = _rows(read_table(spark, paths.staging("temperature")))
    assert staged == {('Korea, "S"', None, 1990, 0.5), ("Two\nLines", None, 1991, 1.0)}


def test_null_text_can_be_spelled(spark):
    from tidemark.functions.parsing import coerce_text

    df = spark.createDataFrame([(None,), ("X",)], "c string")
    assert [r[0] for r in df.select(coerce_text(F.col("c"), null_as="nan")).collect()] == ["nan", "X"]


def test_second_load_with_fewer_decades_replaces_everything(spark, lake_builder, tmp_root):
    lake_builder.add("temperature", "raw/temperature/global.csv", 1, T1)
    root = lake_builder.write()
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    lake_builder.add(
        "temperature", "raw/temperature/global.csv", 2, ["entity,code,year,near_surface_temperature_anomaly", "World,W,2001,0.7"]
    )
    lake_builder.write()
    refresh(Lake(spark, root), "temperature", paths)
    stored = read_table(spark, paths.fact("temperature"))
    assert _rows(stored) == {(2001, "World", 0.7, 0.7, 2000)}
    assert {r.year_bucket for r in stored.collect()} == {2000}


def test_duplicate_days_resolve_the_same_under_any_partitioning(spark):
    from tidemark.plans.refresh import fact_sea_level
    from tidemark.plans.specs import SEA_LEVEL_SPEC

    rows = [
        ("World", "W", dt.date(1990, 12, 31), 1.0, None, None),
        ("World", "W", dt.date(1990, 12, 31), None, 2.0, 5.0),
        ("World", "W", dt.date(1990, 12, 31), 3.0, None, 4.0),
        ("World", "W", dt.date(1990, 6, 1), 9.0, None, 9.0),
    ]
    stg = spark.createDataFrame(rows, SEA_LEVEL_SPEC.staging_schema)
    results = {frozenset(_rows(fact_sea_level(stg.repartition(n)))) for n in (1, 3, 7)}
    assert results == {frozenset({(1990, "World", 5.0, None)})}


def test_constant_series_gives_null_correlation(spark):
    pairs = spark.createDataFrame(
        [("A", 1990, 0.5, 1.0), ("A", 1991, 0.5, 2.0), ("B", 1990, 0.1, 3.0)],
        "entity string, year bigint, temperature_anomaly double, sea_level_change double",
    )
    got = _rows(dashboard.pearson_by_entity(pairs, "temperature_anomaly", "sea_level_change"))
    assert got == {("A", 2, None), ("B", 1, None)}


def test_refresh_twice_changes_nothing(spark, lake_builder, tmp_root):
    root = _both(lake_builder)
    paths = MartPaths(f"{tmp_root}/mart")
    for _ in range(2):
        refresh(Lake(spark, root), "sea_level", paths)
        assert _rows(read_fact_table(spark, paths, "sea_level")) == T2_FACT


def test_restart_from_staging_reads_no_source(spark, lake_builder, tmp_root):
    root = _both(lake_builder)
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    # A lake whose source tables are gone: only the landed CSV remains usable.
    empty = Lake(spark, f"{tmp_root}/no-such-lake")
    refresh(empty, "temperature", paths, start="staging")
    assert _rows(read_fact_table(spark, paths, "temperature")) == T1_FACT


def test_reports_after_a_failing_stage(spark, lake_builder):
    from tidemark.plans.refresh import refresh_climate_mart, stage_row_counts

    lake_builder.add("temperature", "raw/temperature/global.csv", 1, T1 + ["World,W_WLD,1997.5,1.1,x"])
    lake_builder.add("sea_level", "raw/sea_level/global.csv", 1, T2)
    root = lake_builder.write()
    status = {r.dataset: (r.status, r.fact_rows) for r in refresh_climate_mart(spark, root).collect()}
    assert status == {"temperature": ("failed", None), "sea_level": ("skipped", None)}
    counts = {r.dataset: tuple(r)[1:] for r in stage_row_counts(spark, root).collect()}
    assert counts["temperature"] == (15, None, None, None)
    assert counts["sea_level"] == (10, 10, 10, 6)


def test_lake_csv_has_the_normalised_header_and_no_index(spark, lake_builder, tmp_root):
    import glob

    root = _both(lake_builder)
    paths = MartPaths(f"{tmp_root}/mart")
    refresh(Lake(spark, root), "temperature", paths)
    refresh(Lake(spark, root), "sea_level", paths)
    for dataset, header in (
        ("temperature", "entity,code,year,global_temperature_anomaly"),
        ("sea_level", "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_change"),
    ):
        parts = [p for p in glob.glob(f"{paths.lake_csv(dataset)}/version-*/part-*") if os.path.getsize(p) > 0]
        assert parts
        for part in parts:
            with open(part, encoding="utf-8") as fh:
                assert fh.readline().rstrip("\n") == header


def test_facts_ignore_record_order_and_partitioning(spark, data_dir, tmp_root):
    from tidemark.plans.refresh import fact_rows

    source = f"{data_dir}/sf0.001"
    copy = f"{tmp_root}/shuffled"
    spark.read.parquet(f"{source}/lake_objects.parquet").orderBy(F.rand(7)).repartition(3).write.parquet(
        f"{copy}/lake_objects.parquet"
    )
    for ds in ("temperature", "sea_level"):
        spark.read.parquet(f"{source}/{ds}_records.parquet").orderBy(F.rand(11)).repartition(5).write.parquet(
            f"{copy}/{ds}_records.parquet"
        )
    for ds in ("temperature", "sea_level"):
        original = sorted(map(tuple, fact_rows(Lake(spark, source), ds).collect()), key=repr)
        shuffled = sorted(map(tuple, fact_rows(Lake(spark, copy), ds).collect()), key=repr)
        assert original == shuffled
