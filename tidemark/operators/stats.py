"""Per-series statistics expressed as Spark aggregates and windows.

Each operator groups by the series key, so the work spreads over series; one
series (an entity's annual rows) is bounded by the span of years.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.series import round_half_up


# Exact arithmetic for means of decimal-valued measures: sums do not depend on
# row order or partitioning, and decimal ties round away from zero as stated.
EXACT = "decimal(38,12)"


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _not_exact(c: Column) -> Column:
    """True for values decimal arithmetic cannot hold: NaN, infinities, magnitudes of 1e20 and up."""
    return F.isnan(c) | ~(F.abs(c) < 1e20)


def _exact(c: Column) -> Column:
    """The value as a decimal, or NULL where it does not fit."""
    return F.when(~_not_exact(c), c).cast(EXACT)


def exact_mean(c: Column, window=None) -> Column:
    """Mean of `c` in exact decimal arithmetic; IEEE doubles when any value is infinite or NaN.

    With `window`, the mean is taken over that window instead of a group.
    """
    bad = F.count_if(_not_exact(c))
    exact = F.avg(_exact(c))
    plain = F.avg(c)
    if window is not None:
        bad, exact, plain = bad.over(window), exact.over(window), plain.over(window)
    return F.when(bad == 0, exact.cast("double")).otherwise(plain)


def join_per_key(df: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a one-row-per-key table back onto `df`, NULL keys matching NULL keys.

    Spark chooses the join by the size of the per-key side; when both sides are
    shuffled, adaptive execution splits a hot key's partition.
    """
    side = per_key.withColumnRenamed(key, "_key")
    return df.join(side, df[key].eqNullSafe(side["_key"]), how).drop("_key")


def median_size(df: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """Per key, the exact median of a column of values from 0 up; the mean of the middle two if their number is even.

    Values are counted by size class first. Only the classes around the middle are then ordered, each
    by itself, so that no task holds all values of a key.
    """
    counts = df.groupBy(F.col(key).alias("_k"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_size", F.when(F.col("_v") > 0, F.floor(F.log2(F.least("_v", F.lit(1e308))) * 16)).otherwise(-(1 << 20)))
    sizes = counts.groupBy(F.col("_k").alias(key), F.col("_size").alias("_class")).agg(F.sum("_n").alias("_in"))
    whole = Window.partitionBy(key)
    below = F.sum("_in").over(whole.orderBy("_class")) - F.col("_in")
    sizes = sizes.withColumn("_below", below).withColumn("_all", F.sum("_in").over(whole))
    low, high = F.expr("(_all - 1) div 2"), F.expr("_all div 2")
    middle = sizes.where((F.col("_below") <= high) & (F.col("_below") + F.col("_in") > low))
    inside = counts.join(middle, F.col("_k").eqNullSafe(F.col(key)) & (F.col("_size") == F.col("_class")))
    end = F.col("_below") + F.sum("_n").over(Window.partitionBy(key, "_class").orderBy("_v"))
    inside = inside.withColumn("_end", end)
    low, high = (F.max(F.when((F.col("_end") - F.col("_n") <= at) & (at < F.col("_end")), F.col("_v"))) for at in (low, high))
    return inside.groupBy(key).agg((low / 2 + high / 2).alias(out))


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first `n` rows per key by `order`, numbered 1..n (ties numbered in turn)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def ols_slope(df: DataFrame, keys: list[str], y: str, x: str, scale: float = 1.0, digits: int = 6) -> DataFrame:
    """Per key: row count and `scale` times the least-squares slope of y on x.

    NULL when x takes fewer than two distinct values.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.when(
            F.count_distinct(x) >= 2,
            round_half_up(F.lit(scale) * F.covar_pop(F.col(y), F.col(x).cast("double")) / F.var_pop(F.col(x).cast("double")), digits),
        ).alias("slope"),
    )


def interpolate_gaps(yearly: DataFrame, keys: list[str], time: str, value: str, digits: int = 6) -> DataFrame:
    """Linear interpolation for every missing integer time strictly inside a series.

    `yearly` holds one row per key and time. Each pair of neighbours more than
    one step apart expands into the missing steps between them.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    pairs = (
        yearly.withColumn("_t1", F.lead(time).over(w))
        .withColumn("_v1", F.lead(value).over(w))
        .where(F.col("_t1") - F.col(time) > 1)
    )
    filled = pairs.select(
        *keys,
        F.col(time).alias("_t0"),
        F.col(value).alias("_v0"),
        "_t1",
        "_v1",
        F.explode(F.sequence(F.col(time) + 1, F.col("_t1") - 1)).alias(time),
    )
    # (v0 * (t1 - t) + v1 * (t - t0)) / (t1 - t0), in exact decimals for moderate values.
    t, t0, t1 = (F.col(c).cast("int") for c in (time, "_t0", "_t1"))
    d0, d1 = F.col("_v0").cast("decimal(24,12)"), F.col("_v1").cast("decimal(24,12)")
    exact = ((d0 * (t1 - t) + d1 * (t - t0)) / (t1 - t0)).cast("double")
    plain = (F.col("_v0") * (t1 - t) + F.col("_v1") * (t - t0)) / (t1 - t0)
    small = (F.abs(F.col("_v0")) < 1e11) & (F.abs(F.col("_v1")) < 1e11)
    value = F.when(small, exact).otherwise(plain)
    return filled.select(*keys, F.col(time), round_half_up(value, digits).alias("filled"))


def best_two_level_split(
    df: DataFrame, key: str, time: str, value: str, min_side: int = 5, digits: int = 6
) -> DataFrame:
    """Per key, the time that best splits the series into two flat levels.

    Candidate t splits rows into time < t and time >= t, both with at least
    `min_side` rows; the best has the smallest summed squared deviation from each
    side's mean, and ties go to the earliest time. Spark sums the rows of every time, exactly for
    values below 1e20, so a task compares one row for each time of a series, however many rows there are.
    """
    per_time = df.groupBy(key, F.col(time).cast("long").alias("time")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(value).alias("s"),
        F.when(F.count_if(_not_exact(F.col(value))) == 0, F.sum(_exact(F.col(value)))).alias("exact"),
    )

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        """The best split of one series, compared as exact fractions."""
        rows = rows.sort_values("time")
        sums = [Fraction(s if exact is None else exact) for s, exact in zip(rows["s"], rows["exact"])]
        n_all, s_all = int(rows["n"].sum()), sum(sums)
        best, most, n, s = [], None, 0, Fraction(0)
        for at, more, value in zip(rows["time"], rows["n"], sums):
            if n >= min_side and n_all - n >= min_side:
                before, after = s / n, (s_all - s) / (n_all - n)
                # The least squared deviation leaves the most to the means.
                explained = s * before + (s_all - s) * after
                if most is None or explained > most:
                    best, most = [(rows[key].iloc[0], at, float(before), float(after))], explained
            n, s = n + int(more), s + value
        return pd.DataFrame(best, columns=[key, "break_year", "mean_before", "mean_after"])

    kind = df.schema[key].dataType.simpleString()
    found = per_time.groupBy(key).applyInPandas(split, f"`{key}` {kind}, break_year long, mean_before double, mean_after double")
    return found.select(
        key, "break_year", *[round_half_up(F.col(c), digits).alias(c) for c in ("mean_before", "mean_after")]
    )
