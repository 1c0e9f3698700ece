"""Table sinks and scans: full replacement, decade layout, pruned fact reads.

Every replacement writes a new version folder inside the table's folder, once. The write forces
every strict cast and validation. A marker file, created last, makes the version current in one
step, so a failing or interrupted build leaves the previous table as it was, and running readers
keep theirs. Old versions stay until whoever owns the table removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.buckets import END, START, STEP, bucket_label, range_bucket
from tidemark.session import matching_paths, read_text, remove_own_dir, write_text

BUCKET = "year_bucket"

# CSV options for the lake: quoted fields with doubled quotes, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows per lake CSV file: files are read with multiLine (quoted line breaks),
# which makes a file one read task, so their size is bounded here.
LAKE_ROWS_PER_FILE = 2_000_000


MARKER = "_published"


def _versions(spark: SparkSession, uri: str) -> list[str]:
    return [m.rsplit("/", 1)[0] for m in matching_paths(spark, f"{uri.rstrip('/')}/version-*/{MARKER}")]


def table_exists(spark: SparkSession, uri: str) -> bool:
    return bool(_versions(spark, uri))


def _current(spark: SparkSession, uri: str) -> tuple[str, dict]:
    """The folder of the latest published version, and its marker's content."""
    versions = _versions(spark, uri)
    if not versions:
        raise FileNotFoundError(f"no table has been published at {uri}")
    return versions[-1], json.loads(read_text(spark, f"{versions[-1]}/{MARKER}"))


def current_version(spark: SparkSession, uri: str) -> str:
    """The folder of the latest published version."""
    return _current(spark, uri)[0]


def published_schema(spark: SparkSession, uri: str) -> StructType:
    return StructType.fromJson(_current(spark, uri)[1]["schema"])


def table_notes(spark: SparkSession, uri: str) -> dict[str, str]:
    """What the writer of the current version noted beside the data."""
    return _current(spark, uri)[1]["notes"]


def _publish(df: DataFrame, uri: str, write: Callable[[str], None], notes: dict[str, str] | None = None) -> None:
    """Write a new version once, then make it current by creating its marker."""
    spark = df.sparkSession
    versions = _versions(spark, uri)
    number = int(versions[-1].rsplit("version-", 1)[1].split("-")[0]) + 1 if versions else 1
    folder = f"{uri.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    try:
        write(folder)
    except Exception:
        remove_own_dir(spark, folder)
        raise
    write_text(spark, f"{folder}/{MARKER}", json.dumps({"schema": df.schema.jsonValue(), "notes": notes or {}}))


def replace_table(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    beside: dict[str, DataFrame] | None = None,
    notes: dict[str, str] | None = None,
) -> None:
    """CREATE OR REPLACE as Parquet at `target`, leaving the old table on failure.

    The small tables in `beside` are published with it, under names that start with an underscore.
    """

    def write(folder: str) -> None:
        df.write.partitionBy(*partition_by or []).parquet(folder)
        for name, table in (beside or {}).items():
            table.write.parquet(f"{folder}/{name}")

    _publish(df, target, write, notes)


def load_staging(df: DataFrame, schema: StructType, target: str) -> None:
    """Replace a staging table under an explicit schema."""
    replace_table(df.to(schema), target)


def write_lake_csv(df: DataFrame, target: str) -> None:
    """Replace the dataset's lake CSV (header, no index column)."""

    def write(folder: str) -> None:
        df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", LAKE_ROWS_PER_FILE).csv(folder)

    _publish(df, target, write)


def read_csv(spark: SparkSession, uri: str) -> DataFrame:
    """Scan a header CSV as all-STRING columns named by the header; nothing is inferred."""
    folder, marker = _current(spark, uri)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("inferSchema", "false")
    rows = reader.csv(folder)
    if rows.columns:
        return rows
    names = [f["name"] for f in marker["schema"]["fields"]]  # an empty table has no header line
    return spark.createDataFrame([], ", ".join(f"`{n}` string" for n in names))


def read_table(spark: SparkSession, uri: str, beside: str | None = None) -> DataFrame:
    """The current version of a table, or a small table published beside it."""
    folder, marker = _current(spark, uri)
    if beside:
        return spark.read.parquet(f"{folder}/{beside}")
    return spark.read.schema(StructType.fromJson(marker["schema"])).parquet(folder)


def with_year_bucket(
    df: DataFrame, col: str = "year", start: int = START, end: int = END, step: int = STEP, name: str = BUCKET
) -> DataFrame:
    return df.withColumn(name, range_bucket(F.col(col), start, end, step))


def in_ranges(
    df: DataFrame, cluster: list[str], col: str = "year", start: int = START, end: int = END, step: int = STEP
) -> DataFrame:
    """Lay rows out by integer range of `col` (decades by default), then by the first cluster column.

    Rows of one range and cluster value share a partition, and so a file, and each file spans a
    narrow run of values, which lets a filter on them skip the others. The number of partitions
    follows the size of the data.
    """
    return (
        with_year_bucket(df, col, start, end, step)
        .repartitionByRange(BUCKET, cluster[0]).sortWithinPartitions(BUCKET, *cluster)
    )


def write_range_partitioned(
    df: DataFrame,
    target: str,
    cluster: list[str],
    col: str = "year",
    start: int = START,
    end: int = END,
    step: int = STEP,
    beside: dict[str, DataFrame] | None = None,
    notes: dict[str, str] | None = None,
) -> None:
    """Replace a table laid out by `in_ranges`, one folder per range."""
    replace_table(in_ranges(df, cluster, col, start, end, step), target, [BUCKET], beside, notes)


def read_fact(spark: SparkSession, uri: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Scan a fact table for lo <= year <= hi, reading only the decades that overlap.

    Spark does not derive a bucket predicate from a year predicate, so the bucket
    range is added explicitly; it is what prunes partitions. Edge buckets are
    included when the range reaches them. The layout column is dropped.
    """
    fact = read_table(spark, uri)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(BUCKET) >= bucket_label(lo)) & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col(BUCKET) <= bucket_label(hi)) & (F.col("year") <= hi)
    return fact.where(cond).drop(BUCKET)
