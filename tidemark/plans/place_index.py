"""The world's series rebuilt from single places.

A plain mean over places jumps when a warm place joins or a cold one leaves. Here every place has a level of
its own and every year an index, fitted together by least squares, so only changes within
places move the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.series import round_half_up
from tidemark.operators.stats import is_finite
from tidemark.plans.mart import fact_table
from tidemark.plans.specs import SEA_LEVEL, TEMPERATURE

WORLD = "World"
AGGREGATES = [WORLD, "Northern Hemisphere", "Southern Hemisphere"]
MEASURES = {TEMPERATURE: "temperature_anomaly", SEA_LEVEL: "sea_level_change"}
# Places whose years are held as one table of numbers.
CHUNK = 1000


def _equations():
    """What places contribute to the equations between years once their own levels are eliminated."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                for dataset, rows in batch.iloc[start : start + CHUNK].groupby("dataset"):
                    place = np.repeat(np.arange(len(rows)), rows["years"].map(len))
                    years, year = np.unique(np.concatenate(rows["years"].to_list()), return_inverse=True)
                    has, off = np.zeros((2, len(rows), len(years)))
                    has[place, year] = 1
                    off[place, year] = np.concatenate([v - np.mean(v) for v in rows["levels"]])
                    shared = has.T @ (has / has.sum(axis=1, keepdims=True))
                    a, b = np.nonzero(shared)
                    same = a == b
                    yield pd.DataFrame({
                        "dataset": dataset, "year": years[a], "other": years[b], "shared": shared[a, b],
                        "n": np.where(same, has.sum(axis=0)[a], 0).astype(np.int64), "off": np.where(same, off.sum(axis=0)[a], 0),
                    })

    return run


def _solve(rows: pd.DataFrame) -> pd.DataFrame:
    """The index of every year of a dataset, averaging 0 over each group of years that places connect."""
    years, cell = np.unique(rows[["year", "other"]].to_numpy(), return_inverse=True)
    a, b = cell.reshape(-1, 2).T
    shared = np.zeros((len(years), len(years)))
    shared[a, b] = rows["shared"]
    n, off = (np.bincount(a, rows[c], len(years)) for c in ("n", "off"))
    group, index = np.full(len(years), -1), np.zeros(len(years))
    for first in range(len(years)):
        if group[first] < 0:
            edge = np.arange(len(years)) == first
            while edge.any():
                group[edge] = first
                edge = (shared[edge] > 0).any(axis=0) & (group < 0)
            own = np.flatnonzero(group == first)
            # Equations fix the index up to a constant; the added mean makes that constant 0.
            index[own] = np.linalg.solve(np.diag(n[own]) - shared[np.ix_(own, own)] + 1 / len(own), off[own])
    return pd.DataFrame({"dataset": rows["dataset"].iloc[0], "year": years, "n_places": n.astype(np.int64), "connected": group, "index": index})


def place_index(values: DataFrame) -> DataFrame:
    """Index by year from `values(dataset, entity, year, value)`, beside the published world series.

    An entity's value for a year is the mean of its finite rows. Hemispheres are no places; rows without an entity
    are left out. Places are summed up where they lie; one task then solves the equations of a dataset, with
    one row for each pair of years that share a place, however many places there are.
    """
    known = values.where(F.col("entity").isNotNull() & F.col("year").isNotNull() & is_finite(F.col("value")))
    yearly = known.groupBy("dataset", "entity", "year").agg(F.avg("value").alias("value"))
    series = F.array_sort(F.collect_list(F.struct("year", "value")))
    places = yearly.where(~F.col("entity").isin(AGGREGATES)).groupBy("dataset", "entity").agg(series.alias("s"))
    parts = places.select("dataset", F.col("s.year").alias("years"), F.col("s.value").alias("levels")).mapInPandas(
        _equations(), "dataset string, year long, other long, shared double, n long, off double"
    )
    sums = parts.groupBy("dataset", "year", "other").agg(*[F.sum(c).alias(c) for c in ("shared", "n", "off")])
    index = sums.groupBy("dataset").applyInPandas(_solve, "dataset string, year long, n_places long, connected long, index double")
    world = yearly.where(F.col("entity") == WORLD).select("dataset", "year", F.col("value").alias("world"))
    group = Window.partitionBy("dataset", "connected")
    shift = F.avg(F.when(F.col("world").isNotNull(), F.col("index"))).over(group) - F.avg("world").over(group)
    return index.join(world, ["dataset", "year"], "left").select(
        "dataset", "year", "n_places", round_half_up(F.col("index"), 6).alias("place_index"),
        round_half_up(F.col("world") + shift, 6).alias("world_index"),
    )


def world_from_places(spark: SparkSession, lake_root: str) -> DataFrame:
    """Both facts' world series, rebuilt from their places."""
    facts = [
        fact_table(spark, lake_root, dataset).select(F.lit(dataset).alias("dataset"), "entity", "year", F.col(measure).alias("value"))
        for dataset, measure in MEASURES.items()
    ]
    return place_index(reduce(DataFrame.unionAll, facts))
