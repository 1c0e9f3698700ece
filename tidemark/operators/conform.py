"""Validation and shaping: required columns, renames, projections and filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A table or file lacks required columns (matched exactly, case-sensitively)."""

    def __init__(self, missing: list[str], actual: list[str] | None = None, where: str = ""):
        self.missing = missing
        self.actual = actual
        msg = f"missing required columns {missing}"
        if where:
            msg += f" in {where}"
        if actual is not None:
            msg += f"; columns present: {actual}"
        super().__init__(msg)


def missing_columns(actual: Iterable[str], required: Iterable[str]) -> list[str]:
    present = set(actual)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, names: list[str], where: str = "") -> DataFrame:
    """Raise MissingColumnsError listing every absent name; Spark's own lookup ignores case."""
    missing = missing_columns(df.columns, names)
    if missing:
        raise MissingColumnsError(missing, list(df.columns), where)
    return df




def drop_nulls(df: DataFrame, cols: list[str | Column]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) if isinstance(c, str) else c).isNotNull()
    return df.where(cond)


def filter_entities(df: DataFrame, *names: str, col: str = "entity") -> DataFrame:
    """Exact, case- and space-sensitive entity match."""
    return df.where(F.col(col).isin(list(names)))
