"""Window operators over keyed series: trailing means, latest per period, deltas.

All run as Spark window expressions partitioned by the series key. NULL keys
form one group, as in SQL PARTITION BY. Values are carried unrounded and
rounded once at the end (`round_half_up`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int) -> Column:
    """Round halves away from zero; NaN and infinities pass through."""
    return F.round(value, digits)


def round_measures(df: DataFrame, cols: list[str], digits: int) -> DataFrame:
    return df.withColumns({c: round_half_up(F.col(c), digits) for c in cols})


def rolling_mean(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    rows: int = 5,
    out: str = "rolling_mean",
) -> DataFrame:
    """Mean of `value` over the current row and the `rows - 1` rows before it.

    The frame counts rows, not time: across a gap it reaches further back, and a
    series' first rows average what exists.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(F.col(value)).over(w))


def latest_per_period(
    df: DataFrame,
    keys: list[str],
    time: str,
    period: Column,
    tiebreak: list[Column] = (),
    period_name: str = "period",
) -> DataFrame:
    """The whole row with the latest `time` per key and period (top-1 per group).

    Ties on `time` are broken by `tiebreak`. Spark plans the row_number filter as
    a group limit on both sides of the shuffle, so each map task sends at most
    one row per group.
    """
    with_period = df.withColumn(period_name, period)
    w = Window.partitionBy(*keys, period_name).orderBy(F.col(time).desc(), *tiebreak)
    return (
        with_period.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def period_delta(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    offset: int = 1,
    out: str = "delta",
) -> DataFrame:
    """`value` minus the value `offset` rows before; NULL on a series' first rows."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.col(value) - F.lag(F.col(value), offset).over(w))


# ---------------------------------------------------------------------------
# Row-frame windows that stay balanced when one key holds a huge number of
# repeated rows. Identical (key, time, value) rows collapse into runs with a
# count (a map-side combined aggregate); the per-key window then orders runs,
# not rows, and each run is expanded back into its rows at the end.

EXPAND_CHUNK = 100_000


def _runs(df: DataFrame, keys: list[str], time: str, value: str, frame: int) -> DataFrame:
    """Runs of identical rows in (time asc, value desc) order with their preceding values.

    Adds `_n` (copies in the run) and `_tail`: the last `frame` values before the
    run, oldest first.
    """
    runs = df.groupBy(*keys, time, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc(), F.col(value).desc())
    before = F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))).over(
        w.rowsBetween(-frame, -1)
    )
    expanded = F.flatten(F.transform(before, lambda x: F.array_repeat(x["v"], F.least(x["n"], F.lit(frame)).cast("int"))))
    tail = F.slice(expanded, F.greatest(F.size(expanded) - frame + 1, F.lit(1)), frame)
    return runs.select(
        *keys,
        time,
        value,
        "_n",
        tail.alias("_tail"),
    )


def _repeat(df: DataFrame, count: Column, chunk: int | None = None) -> DataFrame:
    """Each row `count` times; large counts are cut into chunks spread over tasks."""
    chunk = EXPAND_CHUNK if chunk is None else chunk
    chunks = F.explode(F.sequence(F.lit(0), ((count - 1) / chunk).cast("long")))
    pieces = df.withColumn("_total", count).where(F.col("_total") > 0).withColumn("_chunk", chunks)
    size = F.least(F.lit(chunk), F.col("_total") - F.col("_chunk") * chunk).cast("int")
    big = pieces.where(F.col("_total") > chunk).repartition("_chunk")
    small = pieces.where(F.col("_total") <= chunk)
    both = small.unionByName(big)
    return both.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), size))).drop("_total", "_chunk", "_rep")


def trailing_mean_of_copies(
    df: DataFrame, keys: list[str], time: str, value: str, rows: int = 5, out: str = "rolling_mean"
) -> DataFrame:
    """Per key, the mean of each row and up to `rows - 1` rows before it, in (time, value desc) order.

    The same rows as `rolling_mean` with order (time asc, value desc), and the
    same floating-point sums (frame values are added oldest first), computed
    over runs of identical rows so that repeated copies cost one row each.
    """
    frame = rows - 1
    runs = _runs(df, keys, time, value, frame)
    v = F.col(value)
    # The first `frame` copies of a run reach back into earlier runs.
    j = F.explode(F.sequence(F.lit(0), (F.least(F.col("_n"), F.lit(frame)) - 1).cast("int")))
    edge = runs.withColumn("_j", j)
    take = F.least(F.lit(frame) - F.col("_j"), F.size("_tail"))
    prior = F.slice(F.col("_tail"), F.size("_tail") - take + 1, take)
    window = F.concat(F.when(take > 0, prior).otherwise(F.array().cast("array<double>")), F.array_repeat(v, F.col("_j") + 1))
    total = F.aggregate(window, F.lit(0.0), lambda acc, x: acc + x)
    edge_rows = edge.select(*keys, time, value, (total / F.size(window)).alias(out))
    # Later copies see only copies of themselves: their mean is the sum of `rows` copies over `rows`.
    inner = runs.where(F.col("_n") > frame)
    same = F.aggregate(F.array_repeat(v, rows), F.lit(0.0), lambda acc, x: acc + x) / rows
    inner_rows = _repeat(inner.select(*keys, time, value, same.alias(out), "_n"), F.col("_n") - frame).drop("_n")
    return edge_rows.unionByName(inner_rows)


def delta_of_copies(df: DataFrame, keys: list[str], time: str, value: str, out: str = "delta") -> DataFrame:
    """Per key, each row's value minus the previous row's in (time, value desc) order, over runs.

    The first copy of a run subtracts the last value before the run (NULL for a
    key's first row); later copies subtract a copy of themselves.
    """
    runs = _runs(df, keys, time, value, 1)
    v = F.col(value)
    previous = F.when(F.size("_tail") > 0, F.element_at(F.col("_tail"), -1))
    first = runs.select(*keys, time, value, (v - previous).alias(out))
    later = _repeat(runs.select(*keys, time, value, (v - v).alias(out), "_n"), F.col("_n") - 1).drop("_n")
    return first.unionByName(later)
