"""Are temperature and sea level related beyond the trend they share?

Both series of an entity lose their own straight line over the years. What remains is correlated, and then
correlated again with one series moved round by every number of places. If the years themselves
carry no link, the true order is just one of these, so the share of orders that correlate at least as
strongly is a p-value. It needs no assumption on how the remainders are distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.series import round_half_up
from tidemark.operators.stats import is_finite
from tidemark.plans.dashboard import INDICATORS_SIDE_BY_SIDE_SQL, indicators_side_by_side
from tidemark.plans.sql_text import sql_round

FLAT = 1e-9


def link_test(pairs: DataFrame) -> DataFrame:
    """Per entity of `pairs(entity, year, temperature_anomaly, sea_level_change)`: n_years, r and p_value.

    Only an entity's yearly means leave the aggregate, so a task holds one row for each of its years.
    """
    both = pairs.where(is_finite(F.col("temperature_anomaly")) & is_finite(F.col("sea_level_change")))
    yearly = both.groupBy("entity", "year").agg(
        F.avg("temperature_anomaly").alias("temperature"), F.avg("sea_level_change").alias("sea_level")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        t = rows["year"].to_numpy(float) - rows["year"].mean()
        left = []
        for name in ("temperature", "sea_level"):  # what the least-squares line over the years leaves
            v = rows[name].to_numpy(float) - rows[name].mean()
            v = v - t * (t @ v) / (t @ t or 1)
            left.append(v - v.mean())
        (x, y), r, p_value = left, None, None
        if max(abs(x)) > FLAT and max(abs(y)) > FLAT:
            # Against x moved by 0, 1, 2 ... places; all places are covered, whichever way it moves.
            moved = np.correlate(np.concatenate([x, x[:-1]]), y, "valid") / np.sqrt((x @ x) * (y @ y))
            r, p_value = moved[0], np.mean(abs(moved) >= abs(moved[0]) - 1e-9)
        return pd.DataFrame({"entity": [rows["entity"].iloc[0]], "n_years": [len(rows)], "r": [r], "p_value": [p_value]})

    found = yearly.groupBy("entity").applyInPandas(link, "entity string, n_years bigint, r double, p_value double")
    return found.select("entity", "n_years", *[round_half_up(F.nanvl(c, F.lit(None)), 6).alias(c) for c in ("r", "p_value")])


def indicator_link_test(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per entity, how strongly both indicators are linked beyond their trends, and how likely by chance."""
    return link_test(indicators_side_by_side(spark, lake_root, None, None))


# Test SQL (DuckDB dialect) over the lake views.
INDICATOR_LINK_TEST_SQL = f"""
WITH m AS (
    SELECT entity, CAST(year AS DOUBLE) AS year, avg(temperature_anomaly) AS t, avg(sea_level_change) AS s
    FROM ({INDICATORS_SIDE_BY_SIDE_SQL.replace("WHERE year BETWEEN 1993 AND 2020", "")}) p
    WHERE isfinite(temperature_anomaly) AND isfinite(sea_level_change) GROUP BY entity, year
),
c AS (SELECT entity, year - avg(year) OVER e AS year, t - avg(t) OVER e AS t, s - avg(s) OVER e AS s FROM m
      WINDOW e AS (PARTITION BY entity)),
d AS (
    SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY year) - 1 AS i, count(*) OVER e AS n,
           t - coalesce(year * sum(year * t) OVER e / nullif(sum(year * year) OVER e, 0), 0) AS t,
           s - coalesce(year * sum(year * s) OVER e / nullif(sum(year * year) OVER e, 0), 0) AS s
    FROM c WINDOW e AS (PARTITION BY entity)
),
shifts AS (
    SELECT a.entity, (b.i - a.i + a.n) % a.n AS k, sum(a.t * b.s) / sqrt(sum(a.t * a.t) * sum(b.s * b.s)) AS r
    FROM d a JOIN d b USING (entity)
    WHERE a.entity IN (SELECT entity FROM d GROUP BY entity HAVING max(abs(t)) > 1e-9 AND max(abs(s)) > 1e-9)
    GROUP BY ALL
),
own AS (SELECT entity, r FROM shifts WHERE k = 0),
p AS (SELECT entity, any_value(own.r) AS r, avg(CAST(abs(shifts.r) >= abs(own.r) - 1e-9 AS INTEGER)) AS p_value
      FROM shifts JOIN own USING (entity) GROUP BY entity)
SELECT n.entity, n.n_years, {sql_round("r", 6)} AS r, {sql_round("p_value", 6)} AS p_value
FROM (SELECT entity, count(*) AS n_years FROM m GROUP BY entity) n LEFT JOIN p USING (entity)
"""
