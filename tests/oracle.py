"""Run test SQL in DuckDB over a lake folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

LAKE_TABLES = ["lake_objects", "temperature_records", "sea_level_records"]


def run_sql(sql: str, lake_root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LAKE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_root}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, 9) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat().replace("T00:00:00", "")
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat().replace("T00:00:00", "")
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return str(v)


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_value(v) for v in r) for r in df.itertuples(index=False))


def compare(spark_df, sql: str, lake_root: str) -> tuple[Counter, Counter]:
    """Multisets of rows only in the Spark result and only in the SQL result."""
    got = spark_df.toPandas()
    want = run_sql(sql, lake_root)
    want = want[list(got.columns)]
    a, b = rows(got), rows(want)
    return a - b, b - a
