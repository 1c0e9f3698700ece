"""Helpers for writing the test SQL (DuckDB dialect) that the tests compare against."""

from __future__ import annotations


def sql_round(expr: str, digits: int) -> str:
    """Round like Spark's round(): the shortest decimal text of the double, halves away from zero.

    DuckDB rounds the binary value instead, which differs on decimal ties. Infinities
    and NaN pass through; -0.0 becomes 0.0.
    """
    return (
        f"coalesce(CAST(round(TRY_CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE), "
        f"({expr}))"
    )


def sql_exact_mean(expr: str, over: str = "") -> str:
    """Mean in exact decimals when every value is finite and moderate, else in doubles.

    Mirrors tidemark.operators.stats.exact_mean; `over` is an optional window clause.
    """
    return (
        f"CASE WHEN coalesce(bool_and(isfinite({expr}) AND abs({expr}) < 1e20) {over}, true) "
        f"THEN CAST(avg(CAST(CASE WHEN isfinite({expr}) AND abs({expr}) < 1e20 THEN {expr} END "
        f"AS DECIMAL(38, 12))) {over} AS DOUBLE) "
        f"ELSE avg({expr}) {over} END"
    )
