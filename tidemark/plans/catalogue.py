"""Fixed SQL names for the staging and fact tables, switched to a new version in one step.

Each published version of a table is registered as an external table of its own. The fixed name is a
view that selects the data columns of one such version. Replacing the view is a single change to the
catalogue, so a reader resolves the name to the old rows or to the new ones; a query that
already runs keeps the version it started with.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.mart import built_mart
from tidemark.plans.refresh import (
    FACT_SEA_LEVEL_SQL,
    FACT_TEMPERATURE_SQL,
    STAGED_SEA_LEVEL_SQL,
    STAGED_TEMPERATURE_SQL,
    MartPaths,
    is_job_failure,
)
from tidemark.plans.specs import DATASETS, FACT_COLUMNS, SPECS
from tidemark.sources.tables import BUCKET, current_version, published_schema

log = logging.getLogger("tidemark.catalogue")

STAGING, MART = "climate_staging", "climate_mart"


def table_names(dataset: str) -> list[str]:
    return [f"{STAGING}.stg_{dataset}", f"{MART}.fact_{dataset}"]


def _ensure_database(spark: SparkSession, name: str, paths: MartPaths) -> None:
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{paths.root}/catalogue/{name}'")


def point_name(spark: SparkSession, name: str, uri: str, columns: list[str]) -> None:
    """Let `name` show `columns` of the current version of the table at `uri`.

    The version that the name showed before stays registered, for readers that are just resolving it;
    older ones are dropped from the catalogue. Their files stay.
    """
    database, table = name.split(".")
    folder = current_version(spark, uri)
    version = f"{table}_{folder.rsplit('/', 1)[1].replace('-', '_')}"
    shown = spark.catalog.getTable(name).description if spark.catalog.tableExists(name) else None
    if shown == version:
        return
    if not spark.catalog.tableExists(f"{database}.{version}"):
        schema = published_schema(spark, uri)
        spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitioned = f"PARTITIONED BY ({BUCKET})" if BUCKET in schema.names else ""
        spark.sql(f"CREATE TABLE {database}.{version} ({spec}) USING parquet {partitioned} LOCATION '{folder}'")
        if partitioned:
            spark.sql(f"MSCK REPAIR TABLE {database}.{version}")  # the catalogue has to be told of the folders
    picked = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{version}' AS SELECT {picked} FROM {database}.{version}")
    for other in spark.catalog.listTables(database, f"{table}_version_*"):
        if other.name not in (version, shown):
            spark.sql(f"DROP TABLE {database}.{other.name}")


def publish_dataset(spark: SparkSession, dataset: str, paths: MartPaths) -> None:
    """Point both names of a dataset to the tables that a refresh has written under `paths`."""
    columns = [SPECS[dataset].lake_columns, FACT_COLUMNS[dataset]]
    for name, uri, shown in zip(table_names(dataset), [paths.staging(dataset), paths.fact(dataset)], columns):
        _ensure_database(spark, name.split(".")[0], paths)
        point_name(spark, name, uri, shown)


def _column_report(spark: SparkSession, name: str) -> DataFrame:
    """One row for each column of a named table: its place, type, and how many rows fill it."""
    table = spark.table(name)
    filled = [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(table.schema.fields)]
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("n_rows"), F.col(f"c{i}").alias("n_filled"),
        )
        for i, f in enumerate(table.schema.fields)
    ]
    return table.agg(F.count(F.lit(1)).alias("n_rows"), *filled).select(F.inline(F.array(*rows)))


def publish_climate_tables(spark: SparkSession, lake_root: str) -> DataFrame:
    """Refresh both datasets, publish their tables by name and describe what the names now show.

    A dataset that fails validation keeps what its names showed before.
    """
    for dataset in DATASETS:
        try:
            publish_dataset(spark, dataset, built_mart(spark, lake_root, dataset))
        except Exception as err:
            if not is_job_failure(err):
                raise
            log.warning("%s was not published: %s", dataset, str(err).splitlines()[0])
    report = spark.createDataFrame(
        [], "table_name string, position int, column_name string, data_type string, n_rows bigint, n_filled bigint"
    )
    for name in (n for dataset in DATASETS for n in table_names(dataset)):
        if spark.catalog.tableExists(name):
            report = report.unionByName(_column_report(spark, name))
    return report


# Test SQL (DuckDB dialect) over the lake views.


def _described(name: str, sql: str, columns: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {i + 1} AS position, '{column}' AS column_name, '{kind}' AS data_type, "
        f"count(*) AS n_rows, count({column}) AS n_filled FROM ({sql}) t{i}"
        for i, (column, kind) in enumerate(columns)
    )


PUBLISH_CLIMATE_TABLES_SQL = " UNION ALL ".join(
    _described(name, sql, columns)
    for dataset, staged, fact in zip(
        DATASETS, [STAGED_TEMPERATURE_SQL, STAGED_SEA_LEVEL_SQL], [FACT_TEMPERATURE_SQL, FACT_SEA_LEVEL_SQL]
    )
    for name, sql, columns in zip(
        table_names(dataset), [staged, fact],
        [[(f.name, f.dataType.simpleString()) for f in SPECS[dataset].staging_schema.fields],
         list(zip(FACT_COLUMNS[dataset], ["bigint", "string", "double", "double"]))],
    )
)
