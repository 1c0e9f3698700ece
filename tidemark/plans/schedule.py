"""The daily refresh replayed over the lake's history.

A file is current in a span of time: from the listing that made it its name's highest generation to
the listing that replaced it. A span adds its file to the counts of its first run and takes it away after its
last, so counts by run are running sums, however long the history is. Only the spans of bad files are spread
over their runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.files import QUARANTINE_BAD_OBJECTS_SQL, bad_objects
from tidemark.sources.lake import Lake

RUN_HOUR = 2
_HOUR, _DAY = 3_600_000_000, 86_400_000_000


def run_number(instant: Column, hour: int = RUN_HOUR) -> Column:
    """The first daily run at or after an instant, as days since 1970 (UTC)."""
    return F.ceil((F.unix_micros(instant) - hour * _HOUR).cast("decimal(20,0)") / _DAY).cast("long")


def run_time(number: Column, hour: int = RUN_HOUR) -> Column:
    return F.timestamp_micros(number * _DAY + hour * _HOUR)


def current_spans(objects: DataFrame) -> DataFrame:
    """When each file was its name's current version: dataset, object_name, object_id, listed_at, replaced_at.

    Listings that arrive after a newer generation change nothing, nor does a repeated listing with a
    larger object_id.
    """
    rank = F.struct("generation", (-F.col("object_id")).alias("first"))
    arrivals = objects.groupBy("dataset", "object_name", "listed_at").agg(F.max(rank).alias("rank"))
    by_name = Window.partitionBy("dataset", "object_name").orderBy("listed_at")
    best = arrivals.withColumn("best", F.max("rank").over(by_name.rowsBetween(Window.unboundedPreceding, 0)))
    changes = best.withColumn("before", F.lag("best").over(by_name)).where(~F.col("best").eqNullSafe(F.col("before")))
    return changes.select(
        "dataset", "object_name", (-F.col("best.first")).alias("object_id"), "listed_at",
        F.lead("listed_at").over(by_name).alias("replaced_at"),
    )


def run_history(lake: Lake, hour: int = RUN_HOUR) -> DataFrame:
    """One row for each dataset and daily run: its files, records and blocking files, and what it left on show."""
    objects = lake.objects()
    ends = objects.groupBy("dataset").agg(
        run_number(F.min("listed_at"), hour).alias("first"), run_number(F.max("listed_at"), hour).alias("last")
    )
    runs = ends.select("dataset", F.explode(F.sequence("first", "last")).alias("run"))
    datasets = [r[0] for r in ends.select("dataset").collect()]  # at most the known datasets
    counts = None
    for dataset in datasets:
        data = lake.records(dataset).where(F.col("record_no") > 0).groupBy("object_id").agg(F.count(F.lit(1)).alias("n"))
        counts = data if counts is None else counts.unionByName(data)
    if counts is None:
        counts = lake.spark.createDataFrame([], "object_id bigint, n bigint")

    spans = current_spans(objects).select(
        "dataset", "object_name", "object_id",
        run_number(F.col("listed_at"), hour).alias("start"), run_number(F.col("replaced_at"), hour).alias("stop"),
    ).where("stop is null or stop > start")
    steps = spans.join(counts, "object_id", "left").select(
        "dataset",
        F.inline(F.array(
            F.struct(F.col("start").alias("run"), F.lit(1).alias("files"), F.coalesce("n", F.lit(0)).alias("records")),
            F.struct(F.col("stop").alias("run"), F.lit(-1).alias("files"), (-F.coalesce("n", F.lit(0))).alias("records")),
        )),
    )
    steps = steps.groupBy("dataset", "run").agg(F.sum("files").alias("files"), F.sum("records").alias("records"))
    bad = spans.join(bad_objects(lake).select("object_id"), "object_id").join(ends.select("dataset", "last"), "dataset")
    blocking = (
        bad.select("dataset", "object_name", F.explode(F.sequence("start", F.coalesce(F.col("stop") - 1, "last"))).alias("run"))
        .groupBy("dataset", "run").agg(F.array_sort(F.collect_set("object_name")).alias("blocking"))
    )
    so_far = Window.partitionBy("dataset").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    ok = F.size("blocking") == 0
    return (
        runs.join(steps, ["dataset", "run"], "left").join(blocking, ["dataset", "run"], "left")
        .withColumn("blocking", F.coalesce("blocking", F.array().cast("array<string>")))
        .select(
            "dataset", run_time(F.col("run"), hour).alias("run_at"),
            F.sum("files").over(so_far).alias("n_files"), F.sum("records").over(so_far).alias("n_records"),
            "blocking", ok.alias("ok"),
            run_time(F.last(F.when(ok, F.col("run")), ignorenulls=True).over(so_far), hour).alias("served_from"),
        )
    )


def scheduled_run_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Which daily runs would have failed, on which files, and how old the served data was."""
    return run_history(Lake(spark, lake_root))


# Test SQL (DuckDB dialect) over the lake views.
SCHEDULED_RUN_HISTORY_SQL = f"""
WITH bad AS (SELECT object_id FROM ({QUARANTINE_BAD_OBJECTS_SQL}) q),
n AS (SELECT object_id, count(*) AS n FROM (SELECT * FROM temperature_records UNION ALL SELECT * FROM sea_level_records) r
      WHERE record_no > 0 GROUP BY ALL),
ends AS (
    SELECT dataset, time_bucket(INTERVAL 1 DAY, min(listed_at) - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 26 HOUR AS a,
           time_bucket(INTERVAL 1 DAY, max(listed_at) - INTERVAL 2 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 26 HOUR AS b
    FROM lake_objects GROUP BY dataset
),
runs AS (SELECT dataset, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS run_at FROM ends),
files AS (
    SELECT r.dataset, r.run_at, o.object_name, o.object_id, row_number() OVER (
        PARTITION BY r.dataset, r.run_at, o.object_name ORDER BY o.generation DESC, o.object_id) AS rn
    FROM runs r JOIN lake_objects o ON o.dataset = r.dataset AND o.listed_at <= r.run_at
),
per_run AS (
    SELECT dataset, run_at, count(*) AS n_files, sum(coalesce(n, 0)) AS n_records,
           coalesce(list(object_name ORDER BY object_name) FILTER (b.object_id IS NOT NULL), []) AS blocking
    FROM files f LEFT JOIN n USING (object_id) LEFT JOIN bad b USING (object_id) WHERE rn = 1 GROUP BY dataset, run_at
)
SELECT *, len(blocking) = 0 AS ok,
       max(CASE WHEN len(blocking) = 0 THEN run_at END) OVER (PARTITION BY dataset ORDER BY run_at) AS served_from
FROM per_run
"""
