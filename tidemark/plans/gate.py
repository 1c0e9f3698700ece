"""A refresh behind a gate: the fact is replaced only if its data looks like data.

Land and stage run as usual. Before the fact is touched, three shares of the data records in the
current files are compared with their limits: records lost since each file's previous generation, rows
without a measure, and rows whose measure is infinite or out of bounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.parsing import first_available
from tidemark.plans.mart import remember
from tidemark.plans.refresh import (
    STAGED_SEA_LEVEL_SQL,
    STAGED_TEMPERATURE_SQL,
    MartPaths,
    StageCounts,
    build,
    is_job_failure,
    land,
    stage,
)
from tidemark.plans.specs import DATASETS, SEA_LEVEL, SPECS, TEMPERATURE
from tidemark.session import fresh_dir
from tidemark.sources.lake import Lake, distinct_generations
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class Limits:
    """The largest share of records allowed to fail each check, and the measure's bound by dataset."""

    lost_rows: float = 0.05
    null_rate: float = 0.5
    out_of_bounds: float = 0.01
    bounds: dict[str, float] = field(default_factory=lambda: {TEMPERATURE: 20.0, SEA_LEVEL: 1000.0})


CHECKS = ["lost_rows", "null_rate", "out_of_bounds"]


def measure(dataset: str) -> Column:
    """The staged value that the fact rests on."""
    if dataset == TEMPERATURE:
        return F.col("global_temperature_anomaly")
    return first_available(F.col("sea_level_change"), F.col("sea_level_church_and_white_2011"))


def lost_records(lake: Lake, dataset: str) -> tuple[int, int]:
    """Records by which current files fall short of their previous generation, and records in current files."""
    generations = distinct_generations(lake.objects().where(F.col("dataset") == dataset))
    nth = F.row_number().over(Window.partitionBy("object_name").orderBy(F.desc("generation")))
    latest = generations.select("object_id", "object_name", nth.alias("nth")).where("nth <= 2")
    data = lake.records(dataset).where(F.col("record_no") > 0)
    counts = data.groupBy("object_id").agg(F.count(F.lit(1)).alias("n"))
    files = latest.join(counts, "object_id", "left").groupBy("object_name").agg(
        F.coalesce(F.sum(F.when(F.col("nth") == 1, F.col("n"))), F.lit(0)).alias("now"),
        F.coalesce(F.sum(F.when(F.col("nth") == 2, F.col("n"))), F.lit(0)).alias("before"),
    )
    lost, now = files.agg(F.sum(F.greatest(F.col("before") - F.col("now"), F.lit(0))), F.sum("now")).first()
    return lost or 0, now or 0


def check_staged(lake: Lake, dataset: str, paths: MartPaths, limits: Limits) -> dict[str, float | None]:
    """The share of data records that each check finds; None without records."""
    value = measure(dataset)
    rows, missing, outside = read_table(lake.spark, paths.staging(dataset)).agg(
        F.count(F.lit(1)), F.count_if(value.isNull()),
        F.count_if(F.isnan(value) | (F.abs(value) > limits.bounds[dataset])),
    ).first()
    lost, _ = lost_records(lake, dataset)
    return {name: n / rows if rows else None for name, n in zip(CHECKS, (lost, missing, outside))}


def gated_refresh(lake: Lake, dataset: str, paths: MartPaths, limits: Limits = Limits()) -> list[tuple]:
    """Refresh a dataset, leaving its fact alone unless every check passes.

    Returns (dataset, check_name, value, max_share, passed, published) for each check. A failing stage
    leaves the values empty.
    """
    spec, counts = SPECS[dataset], StageCounts()
    shares: dict[str, float | None] = dict.fromkeys(CHECKS)
    try:
        land(lake, spec, paths, counts)
        stage(lake.spark, spec, paths, counts)
        shares = check_staged(lake, dataset, paths, limits)
    except Exception as err:
        if not is_job_failure(err):
            raise
    allowed = {name: getattr(limits, name) for name in CHECKS}
    passed = {name: share is not None and share <= allowed[name] for name, share in shares.items()}
    published = all(passed.values())
    if published:
        build(lake.spark, spec, paths, counts)
    return [(dataset, name, shares[name], allowed[name], passed[name], published) for name in CHECKS]


def gated_climate_refresh(spark: SparkSession, lake_root: str, limits: Limits = Limits()) -> DataFrame:
    """Refresh both datasets behind the gate; one row for each dataset and check."""
    lake, paths, rows = Lake(spark, lake_root), MartPaths(fresh_dir(spark, "mart")), []
    for dataset in DATASETS:
        rows += gated_refresh(lake, dataset, paths, limits)
        if rows[-1][-1]:
            remember(spark, lake_root, dataset, paths)
    return spark.createDataFrame(
        rows, "dataset string, check_name string, value double, max_share double, passed boolean, published boolean"
    )


# Test SQL (DuckDB dialect) over the lake views, for lakes whose current files are valid.


def _gate_sql(dataset: str, staged: str, value: str, bound: float) -> str:
    return f"""
SELECT '{dataset}' AS dataset, u.* FROM (
    WITH g AS (
        SELECT object_name, object_id, row_number() OVER (PARTITION BY object_name ORDER BY generation DESC) AS nth
        FROM (SELECT object_name, generation, min(object_id) AS object_id FROM lake_objects
              WHERE dataset = '{dataset}' GROUP BY ALL) d
    ),
    n AS (SELECT object_id, count(*) AS n FROM {dataset}_records WHERE record_no > 0 GROUP BY ALL),
    f AS (SELECT object_name, coalesce(sum(n) FILTER (nth = 1), 0) AS now, coalesce(sum(n) FILTER (nth = 2), 0) AS before
          FROM g LEFT JOIN n USING (object_id) GROUP BY ALL),
    s AS (SELECT count(*) AS n, count_if({value} IS NULL) AS missing, count_if(abs({value}) > {bound}) AS outside
          FROM ({staged}) q)
    SELECT 'lost_rows' AS check_name, (SELECT sum(greatest(before - now, 0)) FROM f) / nullif(n, 0) AS value, 0.05 AS max_share FROM s
    UNION ALL SELECT 'null_rate', missing / nullif(n, 0), 0.5 FROM s
    UNION ALL SELECT 'out_of_bounds', outside / nullif(n, 0), 0.01 FROM s
) u
"""


GATED_CLIMATE_REFRESH_SQL = f"""
SELECT *, coalesce(value <= max_share, false) AS passed,
       bool_and(coalesce(value <= max_share, false)) OVER (PARTITION BY dataset) AS published
FROM ({_gate_sql(TEMPERATURE, STAGED_TEMPERATURE_SQL, "global_temperature_anomaly", 20)}
      UNION ALL {_gate_sql(SEA_LEVEL, STAGED_SEA_LEVEL_SQL, "coalesce(sea_level_change, sea_level_church_and_white_2011)", 1000)}) c
"""
