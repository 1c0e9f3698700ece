"""Checks on the staged rows before the mart is loaded: keys, measures, names, skew.

All of these read the staging tables of a refreshed mart. The approximate
queries use Spark's sketches (HyperLogLog++ for distinct counts, Greenwald-
Khanna for quantiles); heavy entities come from an exact, map-side combined
count, which is as cheap as a sketch at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.buckets import range_bucket
from tidemark.functions.text_fold import fold_name
from tidemark.operators.series import round_half_up
from tidemark.operators.stats import is_finite
from tidemark.plans.mart import fact_table, staging_table
from tidemark.plans.refresh import STAGED_SEA_LEVEL_SQL, STAGED_TEMPERATURE_SQL
from tidemark.plans.sql_text import sql_round
from tidemark.plans.specs import DATASETS, SEA_LEVEL, TEMPERATURE
from tidemark.sources.lake import by_keys

PERIOD = {TEMPERATURE: "year", SEA_LEVEL: "day"}
KEY_MEASURE = {TEMPERATURE: "global_temperature_anomaly", SEA_LEVEL: "sea_level_change"}
QUALITY_MEASURES = {
    TEMPERATURE: ["global_temperature_anomaly", "year"],
    SEA_LEVEL: ["sea_level_church_and_white_2011", "sea_level_uhslc", "sea_level_change"],
}


def _period_text(dataset: str):
    c = F.col(PERIOD[dataset])
    return c.cast("string") if dataset == TEMPERATURE else F.date_format(c, "yyyy-MM-dd")


def duplicate_keys(spark: SparkSession, lake_root: str) -> DataFrame:
    """Staging keys (entity and year or day) that occur more than once."""
    parts = []
    for ds in DATASETS:
        stg = staging_table(spark, lake_root, ds).where(F.col(PERIOD[ds]).isNotNull())
        parts.append(
            by_keys(stg, ["entity", PERIOD[ds]], stg.count()).groupBy("entity", PERIOD[ds])
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY_MEASURE[ds]).alias("n_values"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(ds).alias("dataset"), "entity", _period_text(ds).alias("key_value"), "n_rows", "n_values")
        )
    return parts[0].unionByName(parts[1])


def quality_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per staged measure: rows, NULLs, NULL rate, finite range and infinities."""
    parts = []
    for ds in DATASETS:
        stg = staging_table(spark, lake_root, ds)
        long = stg.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in QUALITY_MEASURES[ds]]
                )
            ).alias("_m")
        ).select("_m.*")
        finite = F.when(is_finite(F.col("v")), F.col("v"))
        parts.append(
            long.groupBy("measure").agg(
                F.lit(ds).alias("dataset"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col("v").isNull()).alias("n_null"),
                F.min(finite).alias("min_value"),
                F.max(finite).alias("max_value"),
                F.count_if(F.abs(F.col("v")) == float("inf")).alias("n_nonfinite"),
            )
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "dataset",
        "measure",
        "n_rows",
        "n_null",
        round_half_up(F.try_divide(F.col("n_null").cast("double"), F.col("n_rows")), 6).alias("null_rate"),
        "min_value",
        "max_value",
        "n_nonfinite",
    )


def entity_name_audit(spark: SparkSession, lake_root: str) -> DataFrame:
    """Entity names that fold (NFC, trim, lower-case) to the same text within a dataset."""
    parts = []
    for ds in DATASETS:
        names = staging_table(spark, lake_root, ds).where(F.col("entity").isNotNull()).select("entity").distinct()
        parts.append(names.select(F.lit(ds).alias("dataset"), "entity", fold_name(F.col("entity")).alias("fold")))
    folded = parts[0].unionByName(parts[1])
    return (
        folded.groupBy("dataset", "fold")
        .agg(F.array_sort(F.collect_set("entity")).alias("variants"))
        .where(F.size("variants") >= 2)
    )


def approx_distinct_entities(spark: SparkSession, lake_root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct entities and entity-period keys per dataset."""
    parts = []
    for ds in DATASETS:
        stg = staging_table(spark, lake_root, ds)
        parts.append(
            stg.agg(
                F.lit(ds).alias("dataset"),
                F.approx_count_distinct("entity", rsd).cast("double").alias("approx_entities"),
                F.approx_count_distinct(F.struct("entity", PERIOD[ds]), rsd).cast("double").alias("approx_keys"),
            )
        )
    return parts[0].unionByName(parts[1])


def approx_heavy_entities(spark: SparkSession, lake_root: str, share: float = 0.01) -> DataFrame:
    """Entities holding at least `share` of a dataset's staged rows, with their row counts.

    Counts are exact: a hash aggregate combines rows map-side, so even an entity
    with a third of all rows costs one partial count per task. The dataset total
    joins back as a one-row-per-dataset table.
    """
    parts = []
    for ds in DATASETS:
        stg = staging_table(spark, lake_root, ds)
        counts = stg.groupBy("entity").agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit(ds))
        total = stg.agg(F.count(F.lit(1)).alias("total")).withColumn("dataset", F.lit(ds))
        heavy = counts.join(F.broadcast(total), "dataset").where(F.col("n") >= F.lit(share) * F.col("total"))
        parts.append(heavy.select("dataset", "entity", F.col("n").cast("double").alias("approx_rows")))
    return parts[0].unionByName(parts[1])


def approx_anomaly_quantiles(spark: SparkSession, lake_root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles 10/50/90 of the anomaly per decade bucket, with exact row counts."""
    fact = fact_table(spark, lake_root, TEMPERATURE).where(is_finite(F.col("temperature_anomaly")))
    q = F.percentile_approx("temperature_anomaly", [0.1, 0.5, 0.9], accuracy)
    agg = fact.groupBy(range_bucket(F.col("year")).alias("year_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q")
    )
    return agg.select(
        "year_bucket", "n_rows", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


# ---------------------------------------------------------------------------
# Test SQL (DuckDB dialect) over the lake views.

DUPLICATE_KEYS_SQL = f"""
SELECT 'temperature' AS dataset, entity, CAST(year AS VARCHAR) AS key_value, count(*) AS n_rows,
       count(DISTINCT global_temperature_anomaly) AS n_values
FROM ({STAGED_TEMPERATURE_SQL}) t WHERE year IS NOT NULL GROUP BY entity, year HAVING count(*) > 1
UNION ALL
SELECT 'sea_level', entity, strftime(day, '%Y-%m-%d'), count(*), count(DISTINCT sea_level_change)
FROM ({STAGED_SEA_LEVEL_SQL}) s WHERE day IS NOT NULL GROUP BY entity, day HAVING count(*) > 1
"""

QUALITY_REPORT_SQL = f"""
WITH long AS (
    SELECT 'temperature' AS dataset, 'global_temperature_anomaly' AS measure, global_temperature_anomaly AS v FROM ({STAGED_TEMPERATURE_SQL}) a
    UNION ALL SELECT 'temperature', 'year', CAST(year AS DOUBLE) FROM ({STAGED_TEMPERATURE_SQL}) b
    UNION ALL SELECT 'sea_level', 'sea_level_church_and_white_2011', sea_level_church_and_white_2011 FROM ({STAGED_SEA_LEVEL_SQL}) c
    UNION ALL SELECT 'sea_level', 'sea_level_uhslc', sea_level_uhslc FROM ({STAGED_SEA_LEVEL_SQL}) d
    UNION ALL SELECT 'sea_level', 'sea_level_change', sea_level_change FROM ({STAGED_SEA_LEVEL_SQL}) e
)
SELECT dataset, measure, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       {sql_round("count(*) FILTER (WHERE v IS NULL) / count(*)", 6)} AS null_rate,
       min(v) FILTER (WHERE isfinite(v)) AS min_value, max(v) FILTER (WHERE isfinite(v)) AS max_value,
       count(*) FILTER (WHERE isinf(v)) AS n_nonfinite
FROM long GROUP BY dataset, measure
"""

ENTITY_NAME_AUDIT_SQL = f"""
WITH names AS (
    SELECT DISTINCT 'temperature' AS dataset, entity FROM ({STAGED_TEMPERATURE_SQL}) t WHERE entity IS NOT NULL
    UNION
    SELECT DISTINCT 'sea_level', entity FROM ({STAGED_SEA_LEVEL_SQL}) s WHERE entity IS NOT NULL
)
SELECT dataset, lower(trim(nfc_normalize(entity))) AS fold, list_sort(list(entity)) AS variants
FROM names GROUP BY 1, 2 HAVING count(*) >= 2
"""

APPROX_HEAVY_ENTITIES_SQL = f"""
WITH rows_ AS (
    SELECT 'temperature' AS dataset, entity FROM ({STAGED_TEMPERATURE_SQL}) t
    UNION ALL SELECT 'sea_level', entity FROM ({STAGED_SEA_LEVEL_SQL}) s
),
c AS (SELECT dataset, entity, count(*) AS n, sum(count(*)) OVER (PARTITION BY dataset) AS total
      FROM rows_ GROUP BY dataset, entity)
SELECT dataset, entity, CAST(n AS DOUBLE) AS approx_rows FROM c WHERE n >= 0.01 * total
"""
