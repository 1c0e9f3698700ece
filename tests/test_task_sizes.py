"""Work that must not pile up in one task, or be done for rows that nobody needs. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

from tidemark.plans import fact_history, quality
from tidemark.plans.archive import archived
from tidemark.plans.specs import SEA_LEVEL
from tidemark.sources import lake
from tidemark.sources.fields import data_fields, headers

TEMPERATURE_HEADER = "entity,code,year,near_surface_temperature_anomaly"
SEA_LEVEL_HEADER = "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average"


def plan(df, part: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), part)().toString()


def shuffles(df) -> list[str]:
    """The keys of each shuffle by hash, with the number of partitions."""
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan(df))]


def test_archive_moves_records_once_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_TASK", 10)
    rows = [("a", 2, False, "x"), ("a", 1, False, "x"), ("a", 2, False, "x"), ("a", 1, True, "x"), ("b", 1, False, "x")]
    versions = spark.createDataFrame(rows, "object_name string, generation bigint, is_header boolean, record string")
    found = archived(lake.by_keys(versions, ["object_name", "record"], 1000))
    assert shuffles(found) == ["object_name, record, 100"]
    assert sorted(map(tuple, found.collect())) == [("a", False, "x", [1, 2, 2]), ("a", True, "x", [1]), ("b", False, "x", [1])]


def test_repeated_keys_are_counted_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_TASK", 1 / 10)
    staged = {
        "temperature": spark.createDataFrame([(None, 1990, 1.0), (None, 1990, 2.0), ("X", 1990, 1.0)], "entity string, year bigint, global_temperature_anomaly double"),
        "sea_level": spark.createDataFrame([("X", dt.date(2000, 1, 2), 1.0)] * 4, "entity string, day date, sea_level_change double"),
    }
    monkeypatch.setattr(quality, "staging_table", lambda spark, root, ds: staged[ds])
    found = quality.duplicate_keys(spark, "")
    assert shuffles(found) == ["entity, year, 30", "entity, day, 40"]
    assert sorted(map(tuple, found.collect())) == [("sea_level", "X", "2000-01-02", 4, 1), ("temperature", None, "1990", 2, 2)]


def test_only_last_readings_of_a_file_meet_its_states(spark, lake_builder, monkeypatch):
    days = [f"X,,2000-01-{day:02d},{day},," for day in range(1, 31)]
    for generation in (1, 2, 3):
        lake_builder.add("sea_level", "a.csv", generation, [SEA_LEVEL_HEADER, *days])
    counts, build = [], fact_history.FACT_BUILDERS[SEA_LEVEL]
    monkeypatch.setitem(fact_history.FACT_BUILDERS, SEA_LEVEL, lambda rows: counts.append(rows.count()) or build(rows))
    found = fact_history.fact_states(lake.Lake(spark, lake_builder.write()), SEA_LEVEL).collect()
    assert counts == [3] and [(r.year, r.measure, r.valid_to) for r in found] == [(2000, 30.0, None)]


def test_only_records_of_wanted_objects_are_split(spark, lake_builder):
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE_HEADER, "X,,1990,1"])
    lake_builder.add("temperature", "b.csv", 1, [TEMPERATURE_HEADER, "Y,,1990,1"])
    tables = lake.Lake(spark, lake_builder.write())
    records = tables.records("temperature")
    found = data_fields(records, headers(records, tables.objects().where("object_name = 'b.csv'")), ["entity", "year"])
    before_join = plan(found, "optimizedPlan").split("Join", 1)[1]
    assert "split(" not in before_join and [(r.entity, r.year) for r in found.collect()] == [("Y", "1990")]
