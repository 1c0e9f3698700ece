"""A built mart per lake within one Spark application.

Queries over the fact tables read them from a mart. When a caller names only
the lake, the mart is refreshed into a fresh folder under the session's
checkpoint folder, and later queries of the same application reuse it for as
long as the lake lists the same objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.refresh import MartPaths, read_fact_table, refresh
from tidemark.plans.specs import FACT_COLUMNS
from tidemark.session import fresh_dir
from tidemark.sources.lake import Lake
from tidemark.sources.tables import read_fact, read_table, table_exists

_BUILT: dict[tuple, MartPaths] = {}


def _key(spark: SparkSession, lake_root: str, dataset: str) -> tuple:
    objects = Lake(spark, lake_root).objects()
    row = F.xxhash64(*sorted(objects.columns)).cast("decimal(38,0)")
    listing = objects.agg(F.count("*"), F.sum(row)).first()
    return (spark.sparkContext.applicationId, lake_root.rstrip("/"), dataset, *listing)


def remember(spark: SparkSession, lake_root: str, dataset: str, paths: MartPaths) -> None:
    """Record a mart whose fact for `dataset` was just refreshed from `lake_root`."""
    _BUILT[_key(spark, lake_root, dataset)] = paths


def built_mart(spark: SparkSession, lake_root: str, dataset: str) -> MartPaths:
    """A mart holding a fact table refreshed from `lake_root` in this application."""
    key = _key(spark, lake_root, dataset)
    paths = _BUILT.get(key)
    if paths is None or not table_exists(spark, paths.fact(dataset)):
        paths = MartPaths(fresh_dir(spark, "mart"))
        refresh(Lake(spark, lake_root), dataset, paths)
        _BUILT[key] = paths
    return paths


def fact_table(
    spark: SparkSession, lake_root: str, dataset: str, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """The dataset's fact rows, read with decade pruning when a year range is given."""
    paths = built_mart(spark, lake_root, dataset)
    if lo is None and hi is None:
        return read_fact_table(spark, paths, dataset)
    return read_fact(spark, paths.fact(dataset), lo, hi).select(*FACT_COLUMNS[dataset])


def staging_table(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """The staging rows the mart's fact was built from."""
    return read_table(spark, built_mart(spark, lake_root, dataset).staging(dataset))
