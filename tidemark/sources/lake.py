"""The landed-object listing and the raw CSV records of each object.

A lake is three tables: `lake_objects` (one row per listed object generation)
and one records table per dataset (one row per CSV record of an object, with
record 0 the header). An object name is re-uploaded as new generations; its
current version is its highest generation, and a generation listed twice is
represented by its smallest object_id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows that `by_keys` brings into one task.
ROWS_PER_TASK = 500_000

OBJECT_COLUMNS = ["object_name", "dataset", "object_id", "generation", "uploaded_at", "listed_at"]


@dataclass(frozen=True)
class Lake:
    """Handle on a lake whose tables are Parquet datasets under `root`."""

    spark: SparkSession
    root: str

    def objects(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/lake_objects.parquet")

    def records(self, dataset: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{dataset}_records.parquet")

    def count_records(self, datasets: list[str]) -> int:
        return sum(self.records(ds).count() for ds in datasets)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer tasks than the cluster has cores.

    A large lake is read in many splits and passes through unchanged; a small
    file with a single row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def by_keys(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Bring equal keys together, in more partitions the more `rows` there are.

    For groupings by keys that seldom repeat. Combining such rows before the shuffle saves little, and a
    scan task would hold all keys of its split. A grouping by `keys`, or by more columns, then needs no other shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(rows / ROWS_PER_TASK)), *keys)


def _winner_order() -> list[Column]:
    return [F.col("generation").desc(), F.col("object_id").asc()]


def current_objects(objects: DataFrame, listed_by: Column | None = None) -> DataFrame:
    """One row per object_name: its highest generation, smallest object_id on ties.

    `listed_by` optionally restricts the listing first (e.g. listed_at <= t), which
    gives the files a refresh at that instant would have seen. Arrival order plays
    no part otherwise. The top-1 runs as a window with a group limit, so Spark
    keeps only one candidate per name before and after the shuffle.
    """
    if listed_by is not None:
        objects = objects.where(listed_by)
    w = Window.partitionBy("object_name").orderBy(*_winner_order())
    return (
        objects.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*OBJECT_COLUMNS)
    )


def with_is_current(objects: DataFrame, current: DataFrame) -> DataFrame:
    """Add is_current: true for the listing entries that are current versions."""
    ids = current.select("object_id", F.lit(True).alias("is_current"))
    return objects.join(ids, "object_id", "left").withColumn(
        "is_current", F.coalesce(F.col("is_current"), F.lit(False))
    )


def distinct_generations(objects: DataFrame) -> DataFrame:
    """One entry per (object_name, generation): the listing with the smallest object_id."""
    w = Window.partitionBy("object_name", "generation").orderBy(F.col("object_id").asc())
    return (
        objects.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


# Test SQL (DuckDB dialect, over a view named lake_objects) for the current
# version of every object name; the tests compare `current_objects` with it.
CURRENT_OBJECTS_SQL = """
SELECT object_name, dataset, object_id, generation, uploaded_at, listed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY object_name ORDER BY generation DESC, object_id ASC) AS rn
    FROM lake_objects
) ranked
WHERE rn = 1
"""
