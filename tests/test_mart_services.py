"""What stands between the refresh and its readers: named tables, the gate, recovery and the run history."""

from __future__ import annotations

import csv
import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest

from tidemark.functions.csv_fields import NULL_TOKENS
from tidemark.plans import archive, catalogue, gate, schedule
from tidemark.plans.link_test import link_test
from tidemark.plans.refresh import MartPaths, fact_rows
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_table

TEMPERATURE = "entity,code,year,near_surface_temperature_anomaly"
SEA_LEVEL = "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average"


def filled(report) -> dict:
    return {(r.table_name, r.column_name): (r.n_rows, r.n_filled) for r in report.collect()}


def test_names_show_the_latest_valid_tables(spark, lake_builder):
    # Made up: a first version, a revision, and one whose header lost a column.
    fact = "climate_mart.fact_temperature"
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE, "X,,1990,1", "X,,1990,1"])
    lake_builder.add("sea_level", "b.csv", 1, [SEA_LEVEL, "X,,,1,,"])
    first = filled(catalogue.publish_climate_tables(spark, lake_builder.write()))
    assert first[fact, "entity"] == (2, 2) and first["climate_mart.fact_sea_level", "year"] == (0, 0)
    assert first["climate_staging.stg_sea_level", "day"] == (1, 0)
    reader = spark.table(fact)
    assert reader.columns == ["year", "entity", "temperature_anomaly", "anomaly_5yr_avg"]
    lake_builder.add("temperature", "a.csv", 2, [TEMPERATURE, "X,,1990,1", "Y,,2001,3", "Y,,2002,"])
    second = filled(catalogue.publish_climate_tables(spark, lake_builder.write()))
    assert second["climate_staging.stg_temperature", "year"] == (3, 3) and second[fact, "year"] == (2, 2)
    assert reader.count() == 2 and spark.sql(f"SELECT entity FROM {fact} WHERE year = 2001").first().entity == "Y"
    lake_builder.add("temperature", "a.csv", 3, [TEMPERATURE.replace("year", "Year"), "X,,1990,1"])
    lake_builder.add("sea_level", "b.csv", 2, [SEA_LEVEL, "X,,2000-01-01,1,,"])
    third = filled(catalogue.publish_climate_tables(spark, lake_builder.write()))
    assert third[fact, "year"] == (2, 2) and third["climate_mart.fact_sea_level", "year"] == (1, 1)


def test_a_gate_keeps_the_previous_fact(spark, lake_builder, tmp_root):
    paths = MartPaths(f"{tmp_root}/mart")
    lines = [f"X,,{1900 + i},{i / 100}" for i in range(100)]
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE, *lines])
    lake = Lake(spark, lake_builder.write())
    assert all(published for *_, published in gate.gated_refresh(lake, "temperature", paths))
    before = sorted(map(tuple, read_table(spark, paths.fact("temperature")).collect()))
    # Made up: a tenth of the records is gone, and two of the others are damaged.
    lake_builder.add("temperature", "a.csv", 2, [TEMPERATURE, *lines[:88], "X,,1990,400", "X,,1991,oops"])
    lake_builder.write()
    found = {name: (value, passed, out) for _, name, value, _, passed, out in gate.gated_refresh(lake, "temperature", paths)}
    assert found == {"lost_rows": (10 / 90, False, False), "null_rate": (1 / 90, True, False), "out_of_bounds": (1 / 90, False, False)}
    assert sorted(map(tuple, read_table(spark, paths.fact("temperature")).collect())) == before
    wide = gate.Limits(lost_rows=0.2, out_of_bounds=0.2)
    assert gate.gated_refresh(lake, "temperature", paths, wide)[0][-1]
    assert gate.gated_refresh(lake, "sea_level", paths)[0][2:] == (None, 0.05, False, False)


def plain_recovery(root: str, ids: set[int]) -> set[tuple]:
    """The judged records of the given files, from a plain reading of their CSV."""
    listing = pd.read_parquet(f"{root}/lake_objects.parquet").set_index("object_id")["dataset"]
    number = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*", re.I)
    out = set()
    for dataset in ("temperature", "sea_level"):
        records = pd.read_parquet(f"{root}/{dataset}_records.parquet")
        required = (TEMPERATURE if dataset == "temperature" else SEA_LEVEL).split(",")
        for object_id, file in records[records["object_id"].isin(ids)].groupby("object_id"):
            assert listing[object_id] == dataset
            fields = {n: next(csv.reader([r], strict=False), [""]) if "\n" not in r else next(csv.reader(r.splitlines(True)))
                      for n, r in zip(file["record_no"], file["record"])}
            header = fields.pop(0, [])
            place = {}
            for name in required:
                alike = [i for i, h in enumerate(header) if h.strip(" ").lower() == name]
                place[name] = header.index(name) if name in header else alike[0] if len(alike) == 1 else None
            for n, row in fields.items():
                values = {k: row[i] if i is not None and i < len(row) else None for k, i in place.items()}
                values = {k: None if v in ("", *NULL_TOKENS) else v for k, v in values.items()}
                period, sources = required[2], [required[3]] if dataset == "temperature" else [required[5], required[3]]
                reason, when = None, values[period]
                if None in (place["entity"], place[period]) or all(place[s] is None for s in sources):
                    reason = "missing_column"
                elif dataset == "temperature":
                    when = float(when) if when and number.fullmatch(when) else None
                    if when is not None and (when % 1 or abs(when) >= 9.2e18):
                        reason = "bad_period"
                    when = None if reason or when is None else str(int(when))
                elif when is not None:
                    try:
                        when = dt.datetime.strptime(when, "%Y-%m-%d").date().isoformat()
                    except ValueError:
                        reason = "bad_period"
                numbers = [float(values[s]) for s in sources if values[s] and number.fullmatch(values[s])]
                judged = (None, None) if reason else (when, numbers[0] if numbers else None)
                out.add((object_id, n, dataset, values["entity"], values["code"], *judged, reason))
    return out


def test_run_history(spark, lake_builder):
    # Made up: a bad revision blocks two runs; a listing of an older generation arrives late.
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)

    lake_builder.add("temperature", "a.csv", 2, [TEMPERATURE, "X,,1990,1"], listed_at=at(1, 2))
    lake_builder.add("temperature", "a.csv", 3, [TEMPERATURE, "X,,1990.5,1", "X,,1991,1"], listed_at=at(1, 3))
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE], listed_at=at(3, 1))
    lake_builder.add("temperature", "a.csv", 4, [TEMPERATURE, "X,,1990,1"], listed_at=at(3, 5))
    rows = [tuple(r) for r in schedule.scheduled_run_history(spark, lake_builder.write()).orderBy("run_at").collect()]
    runs = [dt.datetime(2025, 3, day, 2) for day in range(1, 5)]
    assert [r[1].replace(tzinfo=None) for r in rows] == runs
    assert [(r[2], r[3], r[4], r[5]) for r in rows] == [
        (1, 1, [], True), (1, 2, ["a.csv"], False), (1, 2, ["a.csv"], False), (1, 1, [], True)
    ]
    assert [r[6].replace(tzinfo=None) for r in rows] == [runs[0]] * 3 + [runs[3]]


def test_links_survive_a_straight_line(spark):
    rng = np.random.default_rng(8)
    x, y = rng.normal(size=(2, 40))
    years = np.arange(1980, 2020)
    series = {"linked": (x, x + y / 3), "tilted": (x + years, 2 - years * 0.5 + x + y / 3), "flat": (0 * x + years, y), "apart": (x, y), "one": (x[:1], y[:1]), "two": (x[:2], y[:2])}
    rows = [(e, int(t), float(a), float(b)) for e, (p, q) in series.items() for t, a, b in zip(years, p, q)]
    pairs = spark.createDataFrame(rows, "entity string, year long, temperature_anomaly double, sea_level_change double")
    found = {r.entity: (r.n_years, r.r, r.p_value) for r in link_test(pairs).collect()}
    assert found["linked"] == found["tilted"] and found["linked"][1] > 0.9 and found["linked"][2] == 0.025
    left = [v - np.polyval(np.polyfit(years, v, 1), years) for v in (x, y)]
    moved = [np.corrcoef(np.roll(left[0], k), left[1])[0, 1] for k in range(40)]
    assert found["apart"] == (40, round(moved[0], 6), round(np.mean(np.abs(moved) >= abs(moved[0]) - 1e-9), 6))
    assert found["flat"] == (40, None, None) and found["one"] == (1, None, None) and found["two"] == (2, None, None)


def test_an_incomplete_archive_is_reported(spark, lake_builder, monkeypatch):
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE, "X,,1990,1", "X,,1990,1"])
    root = lake_builder.write()
    assert {len(r.generations) for r in archive.archive_raw_history(spark, root).collect()} == {1, 2}
    monkeypatch.setattr(archive, "archived", lambda versions, real=archive.archived: real(versions.distinct()))
    with pytest.raises(archive.IncompleteArchiveError, match="a.csv generation 1"):
        archive.archive_raw_history(spark, root)
