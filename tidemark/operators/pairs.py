"""Blocked all-pairs statistics between series, keeping only the best partners.

Series are hashed into blocks; each pair of blocks meets once, in one task, which
computes every pairwise Pearson correlation over common times at once with masked
matrix products and keeps the best `top` partners of the series on both sides. No pair rows are ever
materialised: the shuffle carries each series as one row of arrays (replicated once per block) and the
small per-block candidate lists. A group
holds at most two blocks of series, whatever the number of series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRIP = 128
CANDIDATE_SCHEMA = "entity string, partner string, common_years long, r double"


def _block_correlations(top: int, min_common: int):
    """A grouped pandas function for one block pair; built as a closure so it ships by value."""

    def best(names: np.ndarray, others: np.ndarray, n: np.ndarray, r: np.ndarray, valid: np.ndarray) -> Iterator[tuple]:
        for i in range(len(names)):
            js = np.nonzero(valid[i])[0]
            if len(js) > top:
                js = js[r[i, js] >= np.partition(r[i, js], -top)[-top]]
            for j in sorted(js, key=lambda j: (-r[i, j], others[j]))[:top]:
                yield names[i], others[j], int(n[i, j]), float(r[i, j])

    def table(side: pd.DataFrame, years: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Names, values (0 where missing) and presence (0 or 1) of the series, by name and year."""
        side = side.sort_values("entity")
        x = np.full((len(side), len(years)), np.nan)
        at = np.repeat(np.arange(len(side)), side["years"].map(len))
        x[at, np.searchsorted(years, np.concatenate(side["years"].to_list()))] = np.concatenate(side["series"].to_list())
        # Centring each series on its own mean leaves every correlation unchanged
        # and keeps the sums below well conditioned.
        x -= np.nanmean(x, axis=1, keepdims=True)
        present = ~np.isnan(x)
        return side["entity"].to_numpy(), np.where(present, x, 0.0), present.astype("float64")

    def correlations(xl: np.ndarray, ml: np.ndarray, xr: np.ndarray, mr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = ml @ mr.T
        sx, sy = xl @ mr.T, ml @ xr.T
        sxx, syy, sxy = (xl * xl) @ mr.T, ml @ (xr * xr).T, xl @ xr.T
        with np.errstate(divide="ignore", invalid="ignore"):
            mx, my = sx / n, sy / n
            vx, vy = sxx / n - mx * mx, syy / n - my * my
            cov = sxy / n - mx * my
            flat = (vx <= 1e-12 * (sxx / n)) | (vy <= 1e-12 * (syy / n))
            r = np.where(flat, np.nan, cov / np.sqrt(vx * vy))
        return n, np.clip(r, -1.0, 1.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        columns = ["entity", "partner", "common_years", "r"]
        sides = [pdf[pdf["_block"] == pdf[side]] for side in ("_low", "_high")]
        if any(side.empty for side in sides):
            return pd.DataFrame([], columns=columns)
        years = np.unique(np.concatenate(pdf["years"].to_list()))
        (names_l, xl, ml), (names_r, xr, mr) = (table(side, years) for side in sides)
        n, r = np.empty((2, len(xl), len(xr)))
        # A strip of series at a time, as the sums behind r take many times the room of r itself.
        for i in range(0, len(xl), STRIP):
            strip = slice(i, i + STRIP)
            n[strip], r[strip] = correlations(xl[strip], ml[strip], xr, mr)
        valid = (n >= min_common) & ~np.isnan(r) & (names_l[:, None] != names_r[None, :])
        out = list(best(names_l, names_r, n, r, valid))
        if pdf["_low"].iloc[0] != pdf["_high"].iloc[0]:
            out += best(names_r, names_l, n.T, r.T, valid.T)
        return pd.DataFrame(out, columns=columns)

    return run


def top_correlated_partners(
    series: DataFrame, top: int = 5, min_common: int = 20, digits: int = 6, block_size: int = 2048
) -> DataFrame:
    """For each entity, its `top` partners by Pearson r over at least `min_common` common years.

    `series` has one row per (entity, year) with a finite `value`. Partners rank by
    r descending, then by name, and r is rounded last; constant overlaps give no r.
    """
    n_entities = series.select("entity").distinct().count()
    blocks = max(1, math.ceil(n_entities / block_size))
    block = F.pmod(F.xxhash64("entity"), F.lit(blocks))
    points = F.collect_list(F.struct("year", "value"))
    whole = series.where("entity is not null and year is not null and value is not null").groupBy("entity").agg(points.alias("p"))
    rows = whole.select("entity", F.col("p.year").alias("years"), F.col("p.value").alias("series"), block.alias("_block"))
    met = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = met.withColumn("_low", F.least("_block", "_other")).withColumn("_high", F.greatest("_block", "_other"))
    candidates = cells.groupBy("_low", "_high").applyInPandas(_block_correlations(top, min_common), CANDIDATE_SCHEMA)
    w = Window.partitionBy("entity").orderBy(F.col("r").desc(), F.col("partner").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        "entity", F.col("rank").cast("int"), "partner", "common_years", F.round("r", digits).alias("r")
    )
