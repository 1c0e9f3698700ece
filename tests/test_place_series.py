"""The index built from places, and suspect readings, against plain calculations on rows made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tidemark.operators.stats import median_size
from tidemark.plans.place_index import AGGREGATES, place_index, world_from_places
from tidemark.plans.suspects import expected_levels, suspect_readings

READINGS = "entity string, day date, sea_level_change double, sea_level_church_and_white_2011 double, sea_level_uhslc double"


def plain_index(rows: pd.DataFrame) -> dict:
    """Index by year from a least-squares fit with one unknown for each place and year."""
    rows = rows[~rows["entity"].isin(AGGREGATES)].groupby(["entity", "year"], as_index=False)["value"].mean()
    place, year = (pd.factorize(rows[c])[0] for c in ("entity", "year"))
    years = rows["year"].unique()
    design = np.zeros((len(rows), len(years) + place.max() + 1))
    design[np.arange(len(rows)), year] = design[np.arange(len(rows)), len(years) + place] = 1
    fit = np.linalg.lstsq(design, rows["value"].to_numpy(), rcond=None)[0][: len(years)]
    return dict(zip(years, fit))


def test_index_ignores_places_that_join_or_leave(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{p}", int(y), p * 10 + y / 7 + rng.normal()) for p in range(12) for y in range(1990, 2010) if rng.random() < 0.6]
    rows += [("World", y, y / 7) for y in range(1995, 2015)] + [("Northern Hemisphere", 1990, 500.0), ("p1", 1995, 3.0)]
    apart = [("far", 2050, 1.0), ("far", 2051, 4.0), ("World", 2051, 9.0)]
    odd = [(None, 1990, 9e9), ("p1", 1991, float("inf")), ("p2", 1992, None), ("p3", None, 1.0)]

    def found(more: list[tuple]) -> dict:
        values = spark.createDataFrame([("d", *r) for r in rows + more], "dataset string, entity string, year long, value double")
        return {r.year: (r.place_index, r.world_index, r.n_places) for r in place_index(values).collect()}

    got, want = found(apart + odd), plain_index(pd.DataFrame(rows, columns=["entity", "year", "value"]))
    centre = np.mean(list(want.values()))
    assert got.keys() == want.keys() | {2050, 2051}
    assert all(got[y][0] == pytest.approx(v - centre, abs=1e-5) for y, v in want.items())
    assert got[2050] == (-1.5, None, 1) and got[2051] == (1.5, 1.5, 1)
    both = [v for y, v in got.items() if v[1] is not None and y < 2050]
    assert len(both) == 15 and sum(v[0] - v[1] for v in both) == pytest.approx(0, abs=1e-4)
    rows[:] = [(e, y, v + 100 * (e == "p5")) for e, y, v in rows]
    assert all(v[0] == pytest.approx(got[y][0], abs=1e-5) for y, v in found(apart).items())


def test_index_of_both_facts(spark, data_dir):
    rows = [tuple(r) for r in world_from_places(spark, f"{data_dir}/sf0.001").collect()]
    assert {r[0] for r in rows} <= {"temperature", "sea_level"} and len({r[:2] for r in rows}) == len(rows) > 0


def test_median_size(spark):
    rng = np.random.default_rng(5)
    series = {"a": [0.0] * 7, "b": [0.0, 5.0], "c": list(rng.exponential(size=1001)), None: list(rng.integers(0, 9, 500) / 4), "d": [3.0]}
    df = spark.createDataFrame([(k, float(v)) for k, vs in series.items() for v in vs], "k string, v double")
    assert {r.k: r.m for r in median_size(df, "k", "v", "m").collect()} == pytest.approx({k: np.median(v) for k, v in series.items()})


def test_suspect_readings(spark):
    def readings(shift: float) -> list[tuple]:
        days = [dt.date(1999, 1, 1) + dt.timedelta(days=10 * i) for i in range(200)]
        rows = [("X", d, i % 5 + i / 10 + shift, None, None) for i, d in enumerate(days)]
        wrong = [("X", dt.date(1999, 12, 31), 900 + shift, None, None), ("X", dt.date(2001, 5, 5), None, shift - 900, None)]
        return rows + wrong * 2 + [("X", None, 5000.0, None, None), (None, days[0], float("inf"), None, None), (None, days[1], None, None, 4.0)]

    out = [{tuple(r[:2]) + (r.in_fact,): (r.value_mm, r.expected_mm) for r in suspect_readings(spark.createDataFrame(readings(s), READINGS)).collect()}
           for s in (0.0, 1000.0)]
    assert out[0].keys() == out[1].keys() == {
        ("X", dt.date(1999, 12, 31), True), ("X", dt.date(2001, 5, 5), False), (None, dt.date(1999, 1, 1), False)  # a later reading without a level stands for that year
    }
    assert out[0][None, dt.date(1999, 1, 1), False] == (float("inf"), None)
    for key in (k for k in out[0] if k[0]):
        assert np.subtract(out[1][key], out[0][key]) == pytest.approx([1000, 1000])


def test_expected_levels_of_dense_and_long_series(spark):
    """Medians of thousands of readings at a time, and across the edges of blocks of days."""
    rng = np.random.default_rng(8)
    dense = [("dense", dt.date(2000, 1, 1) + dt.timedelta(days=i % 40), float(i)) for i in range(30_001)]
    days = np.sort(rng.choice(9000, 700, replace=False))
    values = rng.normal(size=700)
    long = [(None, dt.date(1600, 1, 1) + dt.timedelta(days=int(d)), float(v)) for d, v in zip(days, values)]
    found = expected_levels(spark.createDataFrame(dense + long, "entity string, day date, value_mm double")).collect()
    assert len(found) == len(dense) + len(long)
    assert {r.expected_mm for r in found if r.entity} == {15_000.0}
    want = [np.median(values[abs(days - d) <= 45]) for d in days]
    assert [r.expected_mm for r in sorted((r for r in found if not r.entity), key=lambda r: r.day)] == want
