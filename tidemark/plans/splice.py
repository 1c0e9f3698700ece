"""One continuous daily sea-level series per place from its reconstruction and its gauge readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.series import round_half_up
from tidemark.operators.stats import exact_mean, is_finite, join_per_key
from tidemark.plans.mart import staging_table
from tidemark.plans.refresh import STAGED_SEA_LEVEL_SQL
from tidemark.plans.specs import SEA_LEVEL
from tidemark.plans.sql_text import sql_exact_mean, sql_round

RECONSTRUCTION, GAUGE = "sea_level_church_and_white_2011", "sea_level_uhslc"


def splice_series(readings: DataFrame) -> DataFrame:
    """Join the two series of `readings(entity, day, ...)`, gauge readings shifted onto the reconstruction.

    The shift is the mean difference over the days that have both, each day counting once. Without such a
    day the two can't be compared, and days with only a gauge reading get no level.
    """
    daily = readings.where(F.col("day").isNotNull()).groupBy("entity", "day").agg(
        exact_mean(F.when(is_finite(F.col(RECONSTRUCTION)), F.col(RECONSTRUCTION))).alias("rebuilt"),
        exact_mean(F.when(is_finite(F.col(GAUGE)), F.col(GAUGE))).alias("gauge"),
    ).where("rebuilt is not null or gauge is not null")
    offsets = daily.groupBy("entity").agg(exact_mean(F.col("rebuilt") - F.col("gauge")).alias("offset"))
    level = F.coalesce("rebuilt", F.col("gauge") + F.col("offset"))
    return join_per_key(daily, offsets, "entity").select(
        "entity", "day", round_half_up(level, 4).alias("level_mm"),
        F.when(F.col("rebuilt").isNotNull(), "reconstruction").otherwise("gauge").alias("source"),
        round_half_up(F.col("offset"), 4).alias("offset_mm"),
    )


def splice_sea_level_series(spark: SparkSession, lake_root: str) -> DataFrame:
    """The spliced daily series of every place in the staged sea-level data."""
    return splice_series(staging_table(spark, lake_root, SEA_LEVEL))


# Test SQL (DuckDB dialect) over the lake views.
SPLICE_SEA_LEVEL_SERIES_SQL = f"""
WITH v AS (
    SELECT entity, day, CASE WHEN isfinite({RECONSTRUCTION}) THEN {RECONSTRUCTION} END AS c,
           CASE WHEN isfinite({GAUGE}) THEN {GAUGE} END AS g
    FROM ({STAGED_SEA_LEVEL_SQL}) s WHERE day IS NOT NULL
),
d AS (SELECT entity, day, {sql_exact_mean("c")} AS c, {sql_exact_mean("g")} AS g FROM v GROUP BY entity, day),
o AS (SELECT *, {sql_exact_mean("(c - g)", "OVER (PARTITION BY entity)")} AS offset_mm FROM d WHERE c IS NOT NULL OR g IS NOT NULL)
SELECT entity, day, {sql_round("coalesce(c, g + offset_mm)", 4)} AS level_mm,
       CASE WHEN c IS NOT NULL THEN 'reconstruction' ELSE 'gauge' END AS source, {sql_round("offset_mm", 4)} AS offset_mm
FROM o
"""
