"""All versions of the raw files in one table, each distinct record once.

Lakes delete old files. The archive keeps a record's text once for each file name, with the list of generations
that hold it, so re-uploads that change little cost little, and every version can be written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.specs import DATASETS
from tidemark.session import fresh_dir
from tidemark.sources.lake import Lake, by_keys, distinct_generations
from tidemark.sources.tables import read_table, replace_table


class IncompleteArchiveError(Exception):
    """Some file versions can't be restored from the archive."""


def raw_versions(lake: Lake) -> DataFrame:
    """Every record of every generation: object_name, generation, is_header and record."""
    files = distinct_generations(lake.objects()).select("dataset", "object_id", "object_name", "generation")
    parts = [
        lake.records(ds).join(files.where(F.col("dataset") == ds), "object_id")
        .select("object_name", "generation", (F.col("record_no") == 0).alias("is_header"), "record")
        for ds in DATASETS
    ]
    return parts[0].unionByName(parts[1])


def archived(versions: DataFrame) -> DataFrame:
    """Each distinct record of a file name, with the generations that hold it, as often as they do."""
    return versions.groupBy("object_name", "is_header", "record").agg(
        F.array_sort(F.collect_list("generation")).alias("generations")
    )


def restored(archive: DataFrame) -> DataFrame:
    """The records of every generation, in no particular order."""
    return archive.select("object_name", F.explode("generations").alias("generation"), "is_header", "record")


def _fingerprints(versions: DataFrame) -> DataFrame:
    """Per file version, the number of records and an order-free sum of their hashes."""
    row = F.xxhash64("is_header", "record").cast("decimal(38,0)")
    return versions.groupBy("object_name", "generation").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("h"))


def archive_raw_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the archive, check that every file version can be restored from it, and return its rows."""
    lake, target = Lake(spark, lake_root), f"{fresh_dir(spark, 'archive')}/raw_history"
    versions = raw_versions(lake)
    together = by_keys(versions, ["object_name", "record"], lake.count_records(DATASETS))
    replace_table(archived(together), target)
    archive = read_table(spark, target)
    # Both sides are summed in one aggregate: what is left over names the versions that differ.
    differing = _fingerprints(versions).exceptAll(_fingerprints(restored(archive)))
    lost = [f"{r.object_name} generation {r.generation}" for r in differing.limit(20).collect()]
    if lost:
        raise IncompleteArchiveError("not restorable: " + ", ".join(lost))
    return archive


# Test SQL (DuckDB dialect) over the lake views.
ARCHIVE_RAW_HISTORY_SQL = """
WITH g AS (SELECT dataset, object_name, generation, min(object_id) AS object_id FROM lake_objects GROUP BY ALL),
r AS (
    SELECT 'temperature' AS dataset, * FROM temperature_records UNION ALL SELECT 'sea_level', * FROM sea_level_records
)
SELECT object_name, record_no = 0 AS is_header, record, list(generation ORDER BY generation) AS generations
FROM r JOIN g USING (dataset, object_id) GROUP BY ALL
"""
