"""Analyses over the annual facts: rankings, decade means, rebasing, coverage, trends.

Every query reads the facts (or, where unrounded values are called for, the
staging rows they were built from) and groups by entity; NULL entity is one
group throughout, as in SQL GROUP BY and PARTITION BY.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.buckets import range_bucket
from tidemark.operators.pairs import top_correlated_partners
from tidemark.operators.series import delta_of_copies, period_delta, round_half_up
from tidemark.operators.stats import (
    best_two_level_split,
    exact_mean,
    interpolate_gaps,
    is_finite,
    join_per_key,
    ols_slope,
    top_n,
)
from tidemark.plans.dashboard import BUCKET_SQL
from tidemark.plans.mart import fact_table, staging_table
from tidemark.plans.refresh import (
    FACT_SEA_LEVEL_SQL,
    FACT_SEA_LEVEL_UNROUNDED_SQL,
    FACT_TEMPERATURE_SQL,
    FACT_TEMPERATURE_UNROUNDED_SQL,
    fact_sea_level_unrounded,
    temperature_base,
)
from tidemark.plans.sql_text import sql_exact_mean, sql_round
from tidemark.plans.specs import SEA_LEVEL, TEMPERATURE

BASELINE_LO, BASELINE_HI = 1951, 1980


def warmest_years(spark: SparkSession, lake_root: str, n: int = 3) -> DataFrame:
    """Per entity, its `n` warmest years by anomaly (ties by earlier year), whole history."""
    fact = fact_table(spark, lake_root, TEMPERATURE)
    ranked = top_n(fact, ["entity"], [F.col("temperature_anomaly").desc(), F.col("year").asc()], n)
    return ranked.select("entity", F.col("rank").cast("int"), "year", "temperature_anomaly")


def decadal_mean_anomaly(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity and decade bucket: fact rows and mean anomaly."""
    fact = fact_table(spark, lake_root, TEMPERATURE)
    return fact.groupBy("entity", range_bucket(F.col("year")).alias("year_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_up(exact_mean(F.col("temperature_anomaly")), 6).alias("mean_anomaly"),
    )


def decadal_sea_level_rise(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity and decade bucket: fact years with a yearly change, and their mean change in mm."""
    fact = fact_table(spark, lake_root, SEA_LEVEL).where(F.col("yoy_change_mm").isNotNull())
    return fact.groupBy("entity", range_bucket(F.col("year")).alias("year_bucket")).agg(
        F.count(F.lit(1)).alias("n_years"),
        round_half_up(exact_mean(F.col("yoy_change_mm")), 4).alias("mean_change_mm"),
    )


def rebased_temperature_anomaly(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each anomaly restated against the entity's own 1951-1980 mean (one window, no join)."""
    fact = fact_table(spark, lake_root, TEMPERATURE)
    in_base = fact.where(F.col("year").between(BASELINE_LO, BASELINE_HI))
    baseline = in_base.groupBy("entity").agg(exact_mean(F.col("temperature_anomaly")).alias("_baseline"))
    joined = join_per_key(fact, baseline, "entity", how="left")
    return joined.select(
        "entity",
        "year",
        "temperature_anomaly",
        round_half_up(F.col("temperature_anomaly") - F.col("_baseline"), 6).alias("rebased_anomaly"),
    )


def sea_level_rebased(spark: SparkSession, lake_root: str) -> DataFrame:
    """Sea level as the rise since each entity's first fact year."""
    fact = fact_table(spark, lake_root, SEA_LEVEL)
    w = Window.partitionBy("entity")
    return fact.select(
        "entity",
        "year",
        F.min("year").over(w).alias("first_year"),
        round_half_up(
            F.col("sea_level_change") - F.min_by("sea_level_change", "year").over(w), 4
        ).alias("rise_mm"),
    )


def _both_facts(spark: SparkSession, lake_root: str) -> DataFrame:
    t = fact_table(spark, lake_root, TEMPERATURE).select(F.lit(TEMPERATURE).alias("dataset"), "entity", "year")
    s = fact_table(spark, lake_root, SEA_LEVEL).select(F.lit(SEA_LEVEL).alias("dataset"), "entity", "year")
    return t.unionByName(s)


def entity_coverage(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per dataset and entity: year span, distinct years and missing years inside it."""
    cov = _both_facts(spark, lake_root).groupBy("dataset", "entity").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"),
    )
    return cov.withColumn("missing_years", F.col("last_year") - F.col("first_year") + 1 - F.col("n_years"))


def year_gaps(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each run of missing years inside every entity's fact series."""
    years = _both_facts(spark, lake_root).distinct()
    w = Window.partitionBy("dataset", "entity").orderBy("year")
    nxt = years.withColumn("_next", F.lead("year").over(w)).where(F.col("_next") - F.col("year") > 1)
    return nxt.select(
        "dataset",
        "entity",
        (F.col("year") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("year") - 1).alias("gap_years"),
    )


def temperature_yoy_change(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, anomaly minus the previous fact row's, from the unrounded values."""
    base = temperature_base(staging_table(spark, lake_root, TEMPERATURE))
    delta = delta_of_copies(base, ["entity"], "year", "temperature_anomaly", out="change")
    return delta.select(
        "entity",
        "year",
        round_half_up(F.col("temperature_anomaly"), 6).alias("temperature_anomaly"),
        round_half_up(F.col("change"), 6).alias("change"),
    )


def sea_level_rolling_mean(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, a five-row trailing mean of the unrounded annual sea level."""
    fact = fact_sea_level_unrounded(staging_table(spark, lake_root, SEA_LEVEL))
    w = Window.partitionBy("entity").orderBy(F.col("year").asc()).rowsBetween(-4, 0)
    rolled = fact.withColumn("mean_5", exact_mean(F.col("sea_level_change"), w))
    return rolled.select(
        "entity",
        "year",
        round_half_up(F.col("sea_level_change"), 4).alias("sea_level_change"),
        round_half_up(F.col("mean_5"), 4).alias("mean_5"),
    )


def sea_level_acceleration(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, the change in yearly change from one remaining year to the next."""
    fact = fact_sea_level_unrounded(staging_table(spark, lake_root, SEA_LEVEL))
    acc = period_delta(fact, ["entity"], [F.col("year").asc()], "yoy_change_mm", out="acceleration")
    return acc.select(
        "entity",
        "year",
        round_half_up(F.col("yoy_change_mm"), 4).alias("yoy_change_mm"),
        round_half_up(F.col("acceleration"), 4).alias("acceleration"),
    )


def temperature_trend_slope(
    spark: SparkSession, lake_root: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Per entity, the least-squares warming rate in degrees per decade over lo..hi."""
    fact = fact_table(spark, lake_root, TEMPERATURE, lo, hi)
    slopes = ols_slope(fact, ["entity"], "temperature_anomaly", "year", scale=10.0)
    return slopes.select("entity", "n_rows", F.col("slope").alias("slope_per_decade"))


def sea_level_trend_slope(
    spark: SparkSession, lake_root: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Per entity, the least-squares rate of sea-level change in mm per year over lo..hi."""
    fact = fact_table(spark, lake_root, SEA_LEVEL, lo, hi)
    slopes = ols_slope(fact, ["entity"], "sea_level_change", "year", scale=1.0, digits=4)
    return slopes.select("entity", "n_rows", F.col("slope").alias("mm_per_year"))


def yearly_means(fact: DataFrame, value: str = "temperature_anomaly") -> DataFrame:
    """One row per entity and year: the mean of its finite values that year."""
    return fact.where(is_finite(F.col(value))).groupBy("entity", "year").agg(exact_mean(F.col(value)).alias("value"))


def gap_filled_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Linear interpolation of the anomaly for years missing inside each series."""
    yearly = yearly_means(fact_table(spark, lake_root, TEMPERATURE))
    return interpolate_gaps(yearly, ["entity"], "year", "value")


def mean_shift_breakpoint(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, the year that best splits the anomaly series into two flat levels."""
    fact = fact_table(spark, lake_root, TEMPERATURE).where(is_finite(F.col("temperature_anomaly")))
    return best_two_level_split(fact, "entity", "year", "temperature_anomaly")


def cross_entity_correlation(spark: SparkSession, lake_root: str, top: int = 5, min_common: int = 20) -> DataFrame:
    """For every entity, the `top` other entities whose yearly anomaly correlates most with it."""
    fact = fact_table(spark, lake_root, TEMPERATURE).where(
        is_finite(F.col("temperature_anomaly")) & F.col("entity").isNotNull()
    )
    yearly = fact.groupBy("entity", "year").agg(F.avg("temperature_anomaly").alias("value"))
    return top_correlated_partners(yearly, top=top, min_common=min_common)


SIGMA_SCHEMA = "entity string, n_kept bigint, n_removed bigint, rounds int, mean_kept double, std_kept double"


def sigma_clip_series(k: float = 3.0):
    """A grouped pandas function clipping one series at `k` standard deviations until stable.

    Built as a closure so it ships to the Python workers by value.
    """

    def clip(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["yoy_change_mm"].to_numpy(dtype="float64")
        kept = values
        rounds = 0
        while True:
            rounds += 1
            mean = kept.mean()
            std = kept.std()
            keep = abs(kept - mean) <= k * std
            if keep.all():
                break
            kept = kept[keep]
        return pd.DataFrame(
            {
                "entity": [pdf["entity"].iloc[0]],
                "n_kept": [len(kept)],
                "n_removed": [len(values) - len(kept)],
                "rounds": [rounds],
                "mean_kept": [float(kept.mean())],
                "std_kept": [float(kept.std())],
            }
        )

    return clip


def sigma_clipped_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, mean and spread of yearly sea-level change after 3-sigma clipping.

    The loop runs per entity in a grouped pandas function: Spark shuffles the
    annual rows by entity and each group is one bounded annual series.
    """
    fact = fact_sea_level_unrounded(staging_table(spark, lake_root, SEA_LEVEL))
    values = fact.where(is_finite(F.col("yoy_change_mm"))).select("entity", "yoy_change_mm")
    return values.groupBy("entity").applyInPandas(sigma_clip_series(3.0), SIGMA_SCHEMA).select(
        "entity",
        "n_kept",
        "n_removed",
        "rounds",
        round_half_up(F.col("mean_kept"), 4).alias("mean_kept"),
        round_half_up(F.col("std_kept"), 4).alias("std_kept"),
    )


# ---------------------------------------------------------------------------
# Test SQL (DuckDB dialect) over the lake views.

WARMEST_YEARS_SQL = f"""
SELECT entity, CAST(rnk AS INTEGER) AS rank, year, temperature_anomaly FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY temperature_anomaly DESC, year ASC) AS rnk
    FROM ({FACT_TEMPERATURE_SQL}) f
) r WHERE rnk <= 3
"""

DECADAL_MEAN_ANOMALY_SQL = f"""
SELECT entity, CAST({BUCKET_SQL} AS BIGINT) AS year_bucket, count(*) AS n_rows,
       {sql_round(sql_exact_mean("temperature_anomaly"), 6)} AS mean_anomaly
FROM ({FACT_TEMPERATURE_SQL}) f GROUP BY 1, 2
"""

DECADAL_SEA_LEVEL_RISE_SQL = f"""
SELECT entity, CAST({BUCKET_SQL} AS BIGINT) AS year_bucket, count(*) AS n_years,
       {sql_round(sql_exact_mean("yoy_change_mm"), 4)} AS mean_change_mm
FROM ({FACT_SEA_LEVEL_SQL}) f WHERE yoy_change_mm IS NOT NULL GROUP BY 1, 2
"""

REBASED_TEMPERATURE_ANOMALY_SQL = f"""
SELECT entity, year, temperature_anomaly,
       {sql_round("temperature_anomaly - " + sql_exact_mean("CASE WHEN year BETWEEN 1951 AND 1980 THEN temperature_anomaly END", "OVER (PARTITION BY entity)"), 6)} AS rebased_anomaly
FROM ({FACT_TEMPERATURE_SQL}) f
"""

SEA_LEVEL_REBASED_SQL = f"""
SELECT entity, year, min(year) OVER (PARTITION BY entity) AS first_year,
       {sql_round("""sea_level_change - first_value(sea_level_change) OVER (PARTITION BY entity ORDER BY year
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""", 4)} AS rise_mm
FROM ({FACT_SEA_LEVEL_SQL}) f
"""

_BOTH_FACTS_SQL = f"""
SELECT 'temperature' AS dataset, entity, year FROM ({FACT_TEMPERATURE_SQL}) t
UNION ALL
SELECT 'sea_level', entity, year FROM ({FACT_SEA_LEVEL_SQL}) s
"""

ENTITY_COVERAGE_SQL = f"""
SELECT dataset, entity, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years
FROM ({_BOTH_FACTS_SQL}) b GROUP BY 1, 2
"""

YEAR_GAPS_SQL = f"""
SELECT dataset, entity, year + 1 AS gap_start, nxt - 1 AS gap_end, nxt - year - 1 AS gap_years FROM (
    SELECT *, lead(year) OVER (PARTITION BY dataset, entity ORDER BY year) AS nxt
    FROM (SELECT DISTINCT dataset, entity, year FROM ({_BOTH_FACTS_SQL}) b) d
) g WHERE nxt - year > 1
"""

TEMPERATURE_YOY_CHANGE_SQL = f"""
SELECT entity, year, {sql_round("temperature_anomaly", 6)} AS temperature_anomaly,
       {sql_round("""temperature_anomaly - lag(temperature_anomaly) OVER (
             PARTITION BY entity ORDER BY year, temperature_anomaly DESC)""", 6)} AS change
FROM ({FACT_TEMPERATURE_UNROUNDED_SQL}) f
"""

SEA_LEVEL_ROLLING_MEAN_SQL = f"""
SELECT entity, year, {sql_round("sea_level_change", 4)} AS sea_level_change,
       {sql_round(sql_exact_mean("sea_level_change", "OVER (PARTITION BY entity ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"), 4)} AS mean_5
FROM ({FACT_SEA_LEVEL_UNROUNDED_SQL}) f
"""

SEA_LEVEL_ACCELERATION_SQL = f"""
SELECT entity, year, {sql_round("yoy_change_mm", 4)} AS yoy_change_mm,
       {sql_round("yoy_change_mm - lag(yoy_change_mm) OVER (PARTITION BY entity ORDER BY year)", 4)} AS acceleration
FROM ({FACT_SEA_LEVEL_UNROUNDED_SQL}) f
"""

TEMPERATURE_TREND_SLOPE_SQL = f"""
SELECT entity, count(*) AS n_rows,
       CASE WHEN count(DISTINCT year) >= 2
            THEN {sql_round("10 * covar_pop(temperature_anomaly, year) / var_pop(year)", 6)} END AS slope_per_decade
FROM ({FACT_TEMPERATURE_SQL}) f GROUP BY entity
"""

SEA_LEVEL_TREND_SLOPE_SQL = f"""
SELECT entity, count(*) AS n_rows,
       CASE WHEN count(DISTINCT year) >= 2
            THEN {sql_round("covar_pop(sea_level_change, year) / var_pop(year)", 4)} END AS mm_per_year
FROM ({FACT_SEA_LEVEL_SQL}) f GROUP BY entity
"""

GAP_FILLED_TEMPERATURE_SQL = f"""
WITH yearly AS (
    SELECT entity, year, {sql_exact_mean("temperature_anomaly")} AS v FROM ({FACT_TEMPERATURE_SQL}) f
    WHERE isfinite(temperature_anomaly) GROUP BY entity, year
),
pairs AS (
    SELECT entity, year AS y0, v AS v0, lead(year) OVER w AS y1, lead(v) OVER w AS v1
    FROM yearly WINDOW w AS (PARTITION BY entity ORDER BY year)
)
SELECT entity, y AS year,
       {sql_round("(CAST(v0 AS DECIMAL(24, 12)) * (y1 - y) + CAST(v1 AS DECIMAL(24, 12)) * (y - y0)) / (y1 - y0)", 6)} AS filled
FROM pairs, LATERAL (SELECT unnest(range(y0 + 1, y1)) AS y) r
WHERE y1 - y0 > 1
"""

MEAN_SHIFT_BREAKPOINT_SQL = f"""
WITH rows_ AS (
    SELECT entity, year, temperature_anomaly AS a FROM ({FACT_TEMPERATURE_SQL}) f WHERE isfinite(temperature_anomaly)
),
cand AS (SELECT DISTINCT entity, year FROM rows_),
costs AS (
    SELECT c.entity, c.year,
           count(*) FILTER (WHERE r.year < c.year) AS nl,
           count(*) FILTER (WHERE r.year >= c.year) AS nr,
           CAST(avg(CAST(r.a AS DECIMAL(38, 12))) FILTER (WHERE r.year < c.year) AS DOUBLE) AS ml,
           CAST(avg(CAST(r.a AS DECIMAL(38, 12))) FILTER (WHERE r.year >= c.year) AS DOUBLE) AS mr,
           coalesce(var_pop(r.a) FILTER (WHERE r.year < c.year), 0) * count(*) FILTER (WHERE r.year < c.year)
             + coalesce(var_pop(r.a) FILTER (WHERE r.year >= c.year), 0) * count(*) FILTER (WHERE r.year >= c.year) AS cost
    FROM cand c JOIN rows_ r ON c.entity IS NOT DISTINCT FROM r.entity
    GROUP BY c.entity, c.year
)
SELECT entity, year AS break_year, {sql_round("ml", 6)} AS mean_before, {sql_round("mr", 6)} AS mean_after FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY cost, year) AS rn FROM costs WHERE nl >= 5 AND nr >= 5
) b WHERE rn = 1
"""

CROSS_ENTITY_CORRELATION_SQL = f"""
WITH v AS (
    SELECT entity, year, avg(temperature_anomaly) AS a FROM ({FACT_TEMPERATURE_SQL}) f
    WHERE isfinite(temperature_anomaly) AND entity IS NOT NULL GROUP BY entity, year
),
p AS (
    SELECT x.entity, y.entity AS partner, count(*) AS common_years,
           covar_pop(x.a, y.a) / nullif(stddev_pop(x.a) * stddev_pop(y.a), 0) AS r
    FROM v x JOIN v y ON x.year = y.year AND x.entity <> y.entity
    GROUP BY x.entity, y.entity HAVING count(*) >= 20
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY r DESC, partner) AS rk
    FROM p WHERE r IS NOT NULL AND NOT isnan(r)
)
SELECT entity, CAST(rk AS INTEGER) AS rank, partner, common_years, {sql_round("r", 6)} AS r
FROM ranked WHERE rk <= 5
"""
