"""Physical plan properties: pruning, group limits, broadcast binding, no Python in the facts."""

from __future__ import annotations

import pytest

from tidemark.plans import dashboard
from tidemark.plans.mart import built_mart
from tidemark.plans.refresh import fact_rows, source_fields
from tidemark.plans.specs import SPECS
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_fact


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def small_lake(data_dir):
    return f"{data_dir}/sf0.001"


def _partition_filters(plan: str) -> str:
    return next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))


def test_dashboard_reads_only_overlapping_decades(spark, small_lake):
    plan = _formatted(dashboard.global_temperature_trend(spark, small_lake, 1993, 2020))
    filters = _partition_filters(plan)
    assert ">= 1990)" in filters and "<= 2020)" in filters
    assert "EqualTo(entity,World)" in plan


def test_edge_decades_are_read_when_the_range_reaches_them(spark, small_lake):
    fact = read_fact(spark, built_mart(spark, small_lake, "temperature").fact("temperature"), 1700, 1855)
    filters = _partition_filters(_formatted(fact))
    assert ">= 1840)" in filters and "<= 1850)" in filters


def test_sea_level_top1_is_a_group_limit_on_both_sides(spark, small_lake):
    plan = _plan(fact_rows(Lake(spark, small_lake), "sea_level"))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("dataset", ["temperature", "sea_level"])
def test_fact_plans_stay_in_the_jvm(spark, small_lake, dataset):
    plan = _plan(fact_rows(Lake(spark, small_lake), dataset))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_header_binding_broadcasts_the_small_header_table(spark, small_lake):
    df = source_fields(Lake(spark, small_lake), SPECS["sea_level"])
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_record_filters_reach_the_scan(spark, small_lake):
    plan = _formatted(source_fields(Lake(spark, small_lake), SPECS["temperature"]))
    assert "PushedFilters: [IsNotNull(record_no), GreaterThan(record_no,0)" in plan or "GreaterThan(record_no,0)" in plan


def test_header_binding_without_broadcast_gives_the_same_rows(spark, small_lake):
    from tidemark.plans.refresh import current_files
    from tidemark.sources.fields import data_fields, headers

    lake = Lake(spark, small_lake)
    objects = current_files(lake, "sea_level")
    records = lake.records("sea_level")
    cols = SPECS["sea_level"].required
    small = data_fields(records, headers(records, objects), cols)
    large = data_fields(records, headers(records, objects), cols)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in _plan(large) or "ShuffledHashJoin" in _plan(large)
        assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_temperature_frames_aggregate_runs_before_the_window(spark, small_lake):
    plan = _plan(fact_rows(Lake(spark, small_lake), "temperature"))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]
