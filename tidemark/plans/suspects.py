"""Sea-level readings that can't be right beside their neighbours in time.

A reading is judged by its distance from the median of its place's readings of the weeks around it.
What distance is usual differs by place, so the place's median distance is the yardstick. Medians hardly move
when some readings are wrong, and a shift of a whole series moves nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import first_available
from tidemark.operators.stats import is_finite, join_per_key, median_size
from tidemark.plans.mart import staging_table
from tidemark.plans.refresh import STAGED_SEA_LEVEL_SQL, last_readings
from tidemark.plans.specs import SEA_LEVEL

AROUND = 45  # days on either side
MOST = 10  # usual distances
# Days that one task reads for a place, so that no long series is a single task.
BLOCK = 3600
# Doubles that should be equal may differ by this much after a subtraction.
NOISE = 1e-9


def expected_levels(readings: DataFrame, around: int = AROUND) -> DataFrame:
    """Adds expected_mm to `readings(entity, day, value_mm)`: the median of the finite values up to `around` days away.

    Series are cut into blocks of days. Readings near an edge also go to the block beyond it, as neighbours only.
    Within a block the values around a reading stay in order from one reading to the next, so that a median
    costs little more than the few values that come and go.
    """
    at = F.unix_date("day")
    block = [F.floor((at + step) / BLOCK) for step in (0, -around, around)]
    spread = readings.withColumn("at", at).withColumn("own", block[0]).withColumn("block", F.explode(F.array_distinct(F.array(*block))))
    finite = F.when(is_finite(F.col("value_mm")), F.col("value_mm")).alias("finite")

    def medians(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        days = pd.to_timedelta(rows["at"] - rows["at"].iloc[0], unit="D")
        near = pd.Series(rows["finite"].to_numpy("float64"), index=pd.TimedeltaIndex(days))
        middle = near.rolling(pd.Timedelta(days=2 * around), min_periods=1, center=True, closed="both").median()
        rows["expected_mm"] = middle.to_numpy()
        return rows.loc[rows["own"] == rows["block"], ["entity", "at", "value_mm", "expected_mm"]]

    found = spread.select("entity", "at", "value_mm", finite, "own", "block").groupBy("entity", "block").applyInPandas(
        medians, "entity string, at int, value_mm double, expected_mm double"
    )
    known = F.when(~F.isnan("expected_mm"), F.col("expected_mm"))
    return found.select("entity", F.date_from_unix_date("at").alias("day"), "value_mm", known.alias("expected_mm"))


def suspect_readings(stg: DataFrame, around: int = AROUND, most: float = MOST) -> DataFrame:
    """Readings of staged sea levels that are infinite, or over `most` usual distances from what is expected.

    Repeated readings count once; rows without a day or a level are no readings. in_fact tells whether
    the annual fact takes its value for the year from the reading.
    """
    level = first_available(F.col("sea_level_change"), F.col("sea_level_church_and_white_2011")).alias("value_mm")
    readings = stg.select("entity", "day", level).where("day is not null and value_mm is not null").distinct()
    off = F.abs(F.col("value_mm") - F.col("expected_mm"))
    judged = expected_levels(readings, around).withColumn("off", F.when(is_finite(F.col("value_mm")), off))
    usual = median_size(judged.where("off is not null"), "entity", "off", "usual")
    suspect = join_per_key(judged, usual, "entity", "left").where(
        F.col("off").isNull() | (F.col("off") > most * F.col("usual") + NOISE)
    )
    used = last_readings(stg).select(
        F.col("entity").alias("place"), F.col("day").alias("last"), F.col("sea_level_change").alias("level")
    )
    same = F.col("entity").eqNullSafe(F.col("place")) & (F.col("day") == F.col("last")) & (F.col("value_mm") == F.col("level"))
    return suspect.join(used, same, "left").select(
        "entity", "day", "value_mm", "expected_mm", F.col("last").isNotNull().alias("in_fact")
    )


def suspect_sea_levels(spark: SparkSession, lake_root: str) -> DataFrame:
    """The suspect readings among the staged sea levels."""
    return suspect_readings(staging_table(spark, lake_root, SEA_LEVEL))


# Test SQL (DuckDB dialect) over the lake views.
SUSPECT_SEA_LEVELS_SQL = f"""
WITH s AS (
    SELECT *, coalesce(sea_level_change, sea_level_church_and_white_2011) AS v
    FROM ({STAGED_SEA_LEVEL_SQL}) t WHERE day IS NOT NULL
),
e AS (
    SELECT *, quantile_cont(CASE WHEN isfinite(v) THEN v END, 0.5) OVER (
        PARTITION BY entity ORDER BY day RANGE BETWEEN INTERVAL 45 DAYS PRECEDING AND INTERVAL 45 DAYS FOLLOWING) AS m
    FROM (SELECT DISTINCT entity, day, v FROM s WHERE v IS NOT NULL) d
),
u AS (SELECT *, quantile_cont(CASE WHEN isfinite(v) THEN abs(v - m) END, 0.5) OVER (PARTITION BY entity) AS usual FROM e),
f AS (
    SELECT entity, day, v FROM s
    QUALIFY row_number() OVER (PARTITION BY entity, year(day) ORDER BY day DESC, sea_level_change DESC NULLS LAST,
                               sea_level_church_and_white_2011 DESC NULLS LAST) = 1
)
SELECT u.entity, u.day, u.v AS value_mm, m AS expected_mm, f.day IS NOT NULL AS in_fact
FROM u LEFT JOIN f ON u.entity IS NOT DISTINCT FROM f.entity AND u.day = f.day AND u.v = f.v
WHERE NOT isfinite(u.v) OR abs(u.v - m) > 10 * usual + 1e-9
"""
