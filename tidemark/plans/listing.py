"""The lake listing itself: which version of every object name is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import lake as lake_source


def current_objects(spark: SparkSession, lake_root: str) -> DataFrame:
    """One listing entry per object name: the highest generation, smallest object_id on ties."""
    return lake_source.current_objects(lake_source.Lake(spark, lake_root).objects())
