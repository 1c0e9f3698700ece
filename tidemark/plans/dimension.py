"""The place dimension: every entity of either dataset once, with its code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.mart import staging_table
from tidemark.plans.refresh import STAGED_SEA_LEVEL_SQL, STAGED_TEMPERATURE_SQL
from tidemark.plans.specs import DATASETS, SEA_LEVEL, TEMPERATURE
from tidemark.session import fresh_dir
from tidemark.sources.tables import read_table, replace_table


def entity_dimension(staged: dict[str, DataFrame]) -> DataFrame:
    """One row for each non-NULL entity: its most frequent code, and its rows in each dataset.

    Rows are counted by entity and code first, so an entity with a large share of all rows costs one row
    for each of its codes.
    """
    rows = None
    for dataset, table in staged.items():
        part = table.select("entity", "code", F.lit(dataset).alias("dataset"))
        rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if(F.col("dataset") == ds).alias(f"{ds}_rows") for ds in (TEMPERATURE, SEA_LEVEL)]
    by_code = rows.where("entity is not null").groupBy("entity", "code").agg(F.count(F.lit(1)).alias("n"), *counts)
    # The smallest struct has the most rows, then the smallest code.
    best = F.min(F.when(F.col("code").isNotNull(), F.struct((-F.col("n")).alias("n"), "code")))
    return by_code.groupBy("entity").agg(
        best.alias("best"), F.count("code").alias("n_codes"),
        *[F.sum(f"{ds}_rows").alias(f"{ds}_rows") for ds in (TEMPERATURE, SEA_LEVEL)],
    ).select("entity", F.col("best.code").alias("code"), "n_codes", "temperature_rows", "sea_level_rows")


def build_dim_entity(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the place dimension from both staging tables; returns its rows."""
    target = f"{fresh_dir(spark, 'mart')}/mart/dim_entity"
    replace_table(entity_dimension({ds: staging_table(spark, lake_root, ds) for ds in DATASETS}), target)
    return read_table(spark, target)


# Test SQL (DuckDB dialect) over the lake views.
BUILD_DIM_ENTITY_SQL = f"""
WITH r AS (
    SELECT entity, code, 1 AS t, 0 AS s FROM ({STAGED_TEMPERATURE_SQL}) a
    UNION ALL SELECT entity, code, 0, 1 FROM ({STAGED_SEA_LEVEL_SQL}) b
),
c AS (SELECT entity, code, row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, code) AS rn
      FROM r WHERE code IS NOT NULL GROUP BY entity, code)
SELECT entity, any_value(c.code) AS code, count(DISTINCT r.code) AS n_codes, sum(t) AS temperature_rows, sum(s) AS sea_level_rows
FROM r LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (entity)
WHERE entity IS NOT NULL GROUP BY entity
"""
