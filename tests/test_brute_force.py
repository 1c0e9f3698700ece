"""Queries without an exact statement, checked against brute force or stated bounds."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.pairs import _block_correlations, top_correlated_partners
from tidemark.plans import analytics, models, quality
from tidemark.plans.mart import fact_table, staging_table



@pytest.fixture(scope="module")
def lake(data_dir):
    return f"{data_dir}/sf0.001"


def test_approx_distinct_within_five_percent(spark, lake):
    got = {r.dataset: r for r in quality.approx_distinct_entities(spark, lake).collect()}
    for ds, period in (("temperature", "year"), ("sea_level", "day")):
        stg = staging_table(spark, lake, ds)
        ents = stg.where(F.col("entity").isNotNull()).select("entity").distinct().count()
        keys = stg.select("entity", period).distinct().count()
        assert abs(got[ds].approx_entities - ents) <= 0.05 * ents
        assert abs(got[ds].approx_keys - keys) <= 0.05 * keys


def test_heavy_entities_bounds(spark, lake):
    got = {(r.dataset, r.entity): r.approx_rows for r in quality.approx_heavy_entities(spark, lake).collect()}
    for ds in ("temperature", "sea_level"):
        stg = staging_table(spark, lake, ds)
        total = stg.count()
        for r in stg.groupBy("entity").count().collect():
            share = r["count"] / total
            if share >= 0.01:
                assert abs(got[(ds, r.entity)] - r["count"]) <= 0.001 * total
            if share < 0.005:
                assert (ds, r.entity) not in got


def test_quantiles_within_rank_tolerance(spark, lake):
    fact = fact_table(spark, lake, "temperature").toPandas()
    fact = fact[np.isfinite(fact.temperature_anomaly)]
    fact["b"] = fact.year.map(lambda y: 1840 if y < 1850 else (2100 if y >= 2100 else 1850 + (y - 1850) // 10 * 10))
    for r in quality.approx_anomaly_quantiles(spark, lake).collect():
        vals = np.sort(fact[fact.b == r.year_bucket].temperature_anomaly.to_numpy())
        assert r.n_rows == len(vals)
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def _clip(values):
    kept, rounds = np.asarray(values, dtype=float), 0
    while True:
        rounds += 1
        keep = np.abs(kept - kept.mean()) <= 3 * kept.std()
        if keep.all():
            return kept, rounds
        kept = kept[keep]


def test_sigma_clipping_matches_brute_force(spark, lake):
    from tidemark.plans.refresh import fact_sea_level_unrounded

    fact = fact_sea_level_unrounded(staging_table(spark, lake, "sea_level")).toPandas()
    fact = fact[np.isfinite(fact.yoy_change_mm.astype(float))]
    got = {r.entity: r for r in analytics.sigma_clipped_sea_level(spark, lake).collect()}
    for entity, g in fact.groupby("entity", dropna=False):
        kept, rounds = _clip(g.yoy_change_mm.to_numpy())
        r = got[None if (isinstance(entity, float) and math.isnan(entity)) else entity]
        assert (r.n_kept, r.n_removed, r.rounds) == (len(kept), len(g) - len(kept), rounds)
        assert r.mean_kept == pytest.approx(kept.mean(), abs=1e-4)


def test_sigma_clipping_on_a_made_up_series(spark):
    from tidemark.plans.analytics import SIGMA_SCHEMA, sigma_clip_series

    values = [1.0, 1.1, 0.9, 1.05, 0.95] * 6 + [50.0]
    df = spark.createDataFrame([("X", v) for v in values], "entity string, yoy_change_mm double")
    r = df.groupBy("entity").applyInPandas(sigma_clip_series(3.0), SIGMA_SCHEMA).first()
    assert (r.n_kept, r.n_removed, r.rounds) == (30, 1, 2)


def test_blocked_correlation_equals_single_block(spark):
    rng = np.random.default_rng(3)
    rows = []
    for e in range(23):
        base = rng.normal(size=60)
        for y in range(60):
            if rng.random() < 0.15:
                continue
            rows.append((f"E{e:02d}", 1950 + y, float(base[y] + (e % 4) * 0.01 * y)))
    rows += [("FLAT", 1950 + y, 0.5) for y in range(60)]
    series = spark.createDataFrame(rows, "entity string, year bigint, value double")
    one = {tuple(r) for r in top_correlated_partners(series, block_size=1000).collect()}
    many = {tuple(r) for r in top_correlated_partners(series, block_size=4).collect()}
    assert one == many and len(one) == 23 * 5
    assert not any(r[2] == "FLAT" or r[0] == "FLAT" for r in one)


def test_sea_level_model_beats_persistence(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    pred = models.sea_level_from_temperature(spark, lake).toPandas()
    from tidemark.plans.dashboard import indicators_side_by_side

    pairs = indicators_side_by_side(spark, lake, None, None).toPandas().dropna(
        subset=["temperature_anomaly", "sea_level_change", "entity"]
    )
    train, test = pairs[pairs.year <= 2010], pairs[pairs.year > 2010]
    last = train.sort_values("year").groupby("entity").sea_level_change.last()
    test = test[test.entity.isin(last.index)].merge(pred, on=["entity", "year"])
    assert len(test) == len(pred) > 0
    rmse = math.sqrt(((test.predicted - test.sea_level_change) ** 2).mean())
    base = math.sqrt(((test.entity.map(last) - test.sea_level_change) ** 2).mean())
    assert rmse <= base


def test_forecast_and_clusters_cover_every_entity(spark, lake):
    fact = fact_table(spark, lake, "temperature").where(F.col("entity").isNotNull())
    entities = {r[0] for r in fact.select("entity").distinct().collect()}
    fc = models.anomaly_forecast(spark, lake).toPandas()
    assert set(fc.entity) <= entities | {None} and (fc.groupby("entity").size() == 10).all()
    cl = models.entity_clusters(spark, lake).toPandas()
    assert set(cl.entity) == entities and cl.cluster.between(0, 3).all()


def test_partners_across_blocks(spark):
    """Series in many small blocks find the same partners as one correlation matrix."""
    values = np.random.default_rng(11).normal(size=(40, 30))
    rows = [(f"e{i:02}", 1990 + t, float(v)) for i, series in enumerate(values) for t, v in enumerate(series)]
    series = spark.createDataFrame(rows, "entity string, year int, value double")
    found = {(r.entity, r["rank"]): (r.partner, r.common_years, r.r) for r in top_correlated_partners(series, 3, block_size=6).collect()}
    matrix = np.corrcoef(values)
    np.fill_diagonal(matrix, -2)
    assert len(found) == 120
    for i in range(40):
        for rank, j in enumerate(np.argsort(-matrix[i])[:3], start=1):
            partner, common, r = found[f"e{i:02}", rank]
            assert (partner, common) == (f"e{j:02}", 30) and abs(r - matrix[i, j]) < 1e-6


def test_one_block_takes_little_more_room_than_its_correlations():
    n = 1000
    values = np.random.default_rng(12).normal(size=(n, 30))
    block = pd.DataFrame({
        "entity": [f"e{i:04}" for i in range(n)], "years": [np.arange(1990, 2020)] * n, "series": list(values),
        "_block": 0, "_low": 0, "_high": 0,
    })
    tracemalloc.start()
    found = _block_correlations(3, 20)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * 8 * n * n
    matrix = np.corrcoef(values)
    np.fill_diagonal(matrix, -2)
    assert found["partner"].to_list() == [f"e{j:04}" for row in matrix for j in np.argsort(-row)[:3]]
