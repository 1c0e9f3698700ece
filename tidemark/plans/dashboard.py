"""Dashboard series and the comparison of the two indicators.

The three chart series read the fact tables for a year range (default
1993-2020). The range is applied to the finished facts, never before their
windows, and the scans read only the decade partitions that overlap it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.conform import drop_nulls, filter_entities
from tidemark.operators.series import round_half_up
from tidemark.plans.mart import built_mart, fact_table
from tidemark.plans.refresh import FACT_SEA_LEVEL_SQL, FACT_TEMPERATURE_SQL
from tidemark.plans.sql_text import sql_round
from tidemark.plans.specs import SEA_LEVEL, TEMPERATURE
from tidemark.sources.tables import BUCKET, read_table

DEFAULT_LO, DEFAULT_HI = 1993, 2020
WORLD = "World"
NORTH, SOUTH = "Northern Hemisphere", "Southern Hemisphere"


def trend_series(fact: DataFrame, value: str, entity: str = WORLD) -> DataFrame:
    """One entity's `value` by year, ordered by year."""
    return filter_entities(fact, entity).select("year", value).orderBy("year")


def hemisphere_columns(fact: DataFrame, value: str = "anomaly_5yr_avg") -> DataFrame:
    """One row per year with a hemisphere row; the two series side by side (a pivot)."""
    rows = filter_entities(fact, NORTH, SOUTH)
    return rows.groupBy("year").agg(
        round_half_up(F.sum(F.when(F.col("entity") == NORTH, F.col(value))), 6).alias("northern"),
        round_half_up(F.sum(F.when(F.col("entity") == SOUTH, F.col(value))), 6).alias("southern"),
    )


SIDE_BY_SIDE_COLUMNS = ["entity", "year", "temperature_anomaly", "anomaly_5yr_avg", "sea_level_change", "yoy_change_mm"]


def side_by_side(temp: DataFrame, sea: DataFrame) -> DataFrame:
    """Full outer equi-join on entity and year; NULL entities match nothing.

    Written as its two halves, a left outer join plus the sea-level rows whose key
    has no temperature row (an anti join against the distinct temperature keys).
    The result is the full outer join's, but AQE can split a hot key on the
    temperature side, which it cannot do for a full outer join.
    """
    keys = ["entity", "year"]
    left = temp.join(sea, keys, "left").select(*SIDE_BY_SIDE_COLUMNS)
    only_sea = sea.join(temp.select(*keys).distinct(), keys, "left_anti")
    right = only_sea.select(
        "entity",
        "year",
        F.lit(None).cast("double").alias("temperature_anomaly"),
        F.lit(None).cast("double").alias("anomaly_5yr_avg"),
        "sea_level_change",
        "yoy_change_mm",
    )
    return left.unionByName(right)


def pearson_by_entity(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Per entity, complete-pair count and population Pearson r (NULL on zero spread)."""
    complete = drop_nulls(pairs, [x, y])
    return complete.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_years"),
        round_half_up(
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), 6
        ).alias("pearson_r"),
    )


def global_temperature_trend(
    spark: SparkSession, lake_root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI
) -> DataFrame:
    """Smoothed World temperature anomaly by year for lo..hi."""
    return trend_series(fact_table(spark, lake_root, TEMPERATURE, lo, hi), "anomaly_5yr_avg")


def hemisphere_temperature(
    spark: SparkSession, lake_root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI
) -> DataFrame:
    """Smoothed anomaly by year, one column per hemisphere, for lo..hi."""
    return hemisphere_columns(fact_table(spark, lake_root, TEMPERATURE, lo, hi)).orderBy("year")


def hemisphere_gap(
    spark: SparkSession, lake_root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI
) -> DataFrame:
    """Per year with both hemispheres: northern minus southern smoothed anomaly, for lo..hi."""
    both = hemisphere_columns(fact_table(spark, lake_root, TEMPERATURE, lo, hi))
    gap = both.where(F.col("northern").isNotNull() & F.col("southern").isNotNull())
    return gap.select("year", round_half_up(F.col("northern") - F.col("southern"), 6).alias("gap")).orderBy("year")


def sea_level_trend(
    spark: SparkSession, lake_root: str, lo: int = DEFAULT_LO, hi: int = DEFAULT_HI
) -> DataFrame:
    """World sea level change by year for lo..hi."""
    return trend_series(fact_table(spark, lake_root, SEA_LEVEL, lo, hi), "sea_level_change")


def indicators_side_by_side(
    spark: SparkSession, lake_root: str, lo: int | None = DEFAULT_LO, hi: int | None = DEFAULT_HI
) -> DataFrame:
    """Both facts aligned by entity and year for lo..hi, one-sided years kept."""
    return side_by_side(
        fact_table(spark, lake_root, TEMPERATURE, lo, hi), fact_table(spark, lake_root, SEA_LEVEL, lo, hi)
    )


def indicator_correlation(
    spark: SparkSession, lake_root: str, lo: int | None = DEFAULT_LO, hi: int | None = DEFAULT_HI
) -> DataFrame:
    """Per entity, Pearson r of temperature anomaly against sea level change."""
    return pearson_by_entity(
        indicators_side_by_side(spark, lake_root, lo, hi), "temperature_anomaly", "sea_level_change"
    )


WINDOW_COLUMNS = {
    TEMPERATURE: ("temperature_anomaly", "anomaly_5yr_avg"),
    SEA_LEVEL: ("sea_level_change", "yoy_change_mm"),
}


def fact_year_window(
    spark: SparkSession,
    lake_root: str,
    dataset: str = TEMPERATURE,
    lo: int = DEFAULT_LO,
    hi: int = DEFAULT_HI,
) -> DataFrame:
    """Every fact row with lo <= year <= hi, read from the overlapping decades only."""
    measure, window_value = WINDOW_COLUMNS[dataset]
    fact = fact_table(spark, lake_root, dataset, lo, hi)
    return fact.select(
        "year", "entity", F.col(measure).alias("measure"), F.col(window_value).alias("window_value")
    )


def layout_summary(fact_with_bucket: DataFrame, dataset: str) -> DataFrame:
    """Rows, distinct entities (NULL once) and year span per stored decade bucket."""
    return fact_with_bucket.groupBy(BUCKET).agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("fact_rows"),
        (F.count_distinct("entity") + F.max(F.col("entity").isNull().cast("long"))).alias("entities"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def decade_partition_layout(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows per dataset and stored decade partition, with label and year span."""
    parts = []
    for dataset in (TEMPERATURE, SEA_LEVEL):
        stored = read_table(spark, built_mart(spark, lake_root, dataset).fact(dataset))
        parts.append(layout_summary(stored, dataset))
    return parts[0].unionByName(parts[1]).select(
        "dataset", F.col(BUCKET).cast("long").alias("year_bucket"), "fact_rows", "entities", "min_year", "max_year"
    )


# ---------------------------------------------------------------------------
# Test SQL (DuckDB dialect) over the lake views.

BUCKET_SQL = (
    "CASE WHEN year < 1850 THEN 1840 WHEN year >= 2100 THEN 2100 "
    "ELSE 1850 + (year - 1850) // 10 * 10 END"
)

GLOBAL_TEMPERATURE_TREND_SQL = f"""
SELECT year, anomaly_5yr_avg FROM ({FACT_TEMPERATURE_SQL}) f
WHERE entity = 'World' AND year BETWEEN 1993 AND 2020
ORDER BY year
"""

HEMISPHERE_TEMPERATURE_SQL = f"""
SELECT year,
       {sql_round("sum(CASE WHEN entity = 'Northern Hemisphere' THEN anomaly_5yr_avg END)", 6)} AS northern,
       {sql_round("sum(CASE WHEN entity = 'Southern Hemisphere' THEN anomaly_5yr_avg END)", 6)} AS southern
FROM ({FACT_TEMPERATURE_SQL}) f
WHERE entity IN ('Northern Hemisphere', 'Southern Hemisphere') AND year BETWEEN 1993 AND 2020
GROUP BY year
"""

HEMISPHERE_GAP_SQL = f"""
SELECT year, {sql_round("northern - southern", 6)} AS gap FROM ({HEMISPHERE_TEMPERATURE_SQL}) h
WHERE northern IS NOT NULL AND southern IS NOT NULL ORDER BY year
"""

SEA_LEVEL_TREND_SQL = f"""
SELECT year, sea_level_change FROM ({FACT_SEA_LEVEL_SQL}) f
WHERE entity = 'World' AND year BETWEEN 1993 AND 2020
ORDER BY year
"""

INDICATORS_SIDE_BY_SIDE_SQL = f"""
SELECT coalesce(t.entity, s.entity) AS entity, coalesce(t.year, s.year) AS year,
       t.temperature_anomaly, t.anomaly_5yr_avg, s.sea_level_change, s.yoy_change_mm
FROM (SELECT * FROM ({FACT_TEMPERATURE_SQL}) a WHERE year BETWEEN 1993 AND 2020) t
FULL OUTER JOIN (SELECT * FROM ({FACT_SEA_LEVEL_SQL}) b WHERE year BETWEEN 1993 AND 2020) s
  ON t.entity = s.entity AND t.year = s.year
"""

INDICATOR_CORRELATION_SQL = f"""
SELECT entity, count(*) AS n_years,
       {sql_round("""covar_pop(temperature_anomaly, sea_level_change)
             / nullif(stddev_pop(temperature_anomaly) * stddev_pop(sea_level_change), 0)""", 6)} AS pearson_r
FROM ({INDICATORS_SIDE_BY_SIDE_SQL}) p
WHERE temperature_anomaly IS NOT NULL AND sea_level_change IS NOT NULL
GROUP BY entity
"""

FACT_YEAR_WINDOW_SQL = f"""
SELECT year, entity, temperature_anomaly AS measure, anomaly_5yr_avg AS window_value
FROM ({FACT_TEMPERATURE_SQL}) f WHERE year BETWEEN 1993 AND 2020
"""

DECADE_PARTITION_LAYOUT_SQL = f"""
WITH facts AS (
    SELECT 'temperature' AS dataset, year, entity FROM ({FACT_TEMPERATURE_SQL}) t
    UNION ALL
    SELECT 'sea_level', year, entity FROM ({FACT_SEA_LEVEL_SQL}) s
)
SELECT dataset, CAST({BUCKET_SQL} AS BIGINT) AS year_bucket, count(*) AS fact_rows,
       count(DISTINCT entity) + max(CASE WHEN entity IS NULL THEN 1 ELSE 0 END) AS entities,
       min(year) AS min_year, max(year) AS max_year
FROM facts GROUP BY 1, 2
"""
