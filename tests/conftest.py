"""Shared fixtures: one local Spark session, a scratch folder per session, test lakes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


class LakeBuilder:
    """Writes a small lake (listing plus records tables) from CSV lines given by a test."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.objects: list[tuple] = []
        self.records: dict[str, list[tuple]] = {"temperature": [], "sea_level": []}
        self._next_id = 1

    def add(
        self,
        dataset: str,
        name: str,
        generation: int,
        lines: list[str],
        listed_at: dt.datetime | None = None,
        uploaded_at: dt.datetime | None = None,
        object_id: int | None = None,
    ) -> int:
        oid = object_id if object_id is not None else self._next_id
        self._next_id = max(self._next_id, oid) + 1
        listed_at = listed_at or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=generation)
        uploaded_at = uploaded_at or listed_at - dt.timedelta(minutes=5)
        self.objects.append((oid, dataset, name, generation, uploaded_at, listed_at))
        for i, line in enumerate(lines):
            self.records[dataset].append((oid, i, line))
        return oid

    def write(self) -> str:
        self.spark.createDataFrame(
            self.objects,
            "object_id bigint, dataset string, object_name string, generation bigint, "
            "uploaded_at timestamp, listed_at timestamp",
        ).write.mode("overwrite").parquet(f"{self.root}/lake_objects.parquet")
        for ds, rows in self.records.items():
            self.spark.createDataFrame(rows, "object_id bigint, record_no bigint, record string").write.mode(
                "overwrite"
            ).parquet(f"{self.root}/{ds}_records.parquet")
        return self.root


@pytest.fixture()
def lake_builder(spark, tmp_root):
    return LakeBuilder(spark, f"{tmp_root}/lake")
