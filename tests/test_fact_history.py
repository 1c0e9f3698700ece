"""At every instant, the history holds exactly the fact that a refresh would have built."""

from __future__ import annotations

import datetime as dt

from tidemark.plans.fact_history import build_fact_history
from tidemark.plans.refresh import fact_rows
from tidemark.sources.lake import Lake

TEMPERATURE = "entity,code,year,near_surface_temperature_anomaly"
SEA_LEVEL = "entity,code,day,sea_level_church_and_white_2011,sea_level_uhslc,sea_level_average"


def test_a_bad_version_leaves_the_one_before_it(spark, lake_builder):
    lake_builder.add("temperature", "a.csv", 1, [TEMPERATURE, "X,,1990,1"])
    lake_builder.add("temperature", "a.csv", 2, [TEMPERATURE, "X,,1990.5,1"])  # made up: no whole year
    rows = build_fact_history(spark, lake_builder.write()).collect()
    assert [(r.entity, r.year, r.copies, r.valid_to) for r in rows] == [("X", 1990, 1, None)]
