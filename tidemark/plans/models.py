"""Learned views of the facts: sea level from the years before, forecasts, clusters.

Every fit is per entity and runs as grouped Spark aggregates (least squares
from regr_* aggregates), so it scales with the number of series; clustering
uses MLlib's distributed k-means on per-entity decade profiles.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.buckets import END, START, STEP, range_bucket
from tidemark.operators.conform import drop_nulls
from tidemark.operators.stats import is_finite
from tidemark.plans.dashboard import indicators_side_by_side
from tidemark.plans.mart import fact_table
from tidemark.plans.specs import TEMPERATURE

TRAIN_LAST_YEAR = 2010
VALIDATION_YEARS = 10


def _warming_fit(rows: DataFrame) -> DataFrame:
    """Per entity: least squares of sea level on temperature and year, and the latest value.

    The temperature term is the slope between what the trends over time leave of both series.
    """
    t, x, y = F.col("year").cast("double"), F.col("temperature_anomaly"), F.col("sea_level_change")
    tt, tx, ty = F.nullif(F.var_pop(t), F.lit(0.0)), F.covar_pop(x, t), F.covar_pop(y, t)
    left = F.var_pop(x) - tx * tx / tt
    warming = F.when(left > 1e-9, (F.covar_pop(x, y) - tx * ty / tt) / left).otherwise(0.0)
    return rows.groupBy("entity").agg(
        warming.alias("per_degree"),
        ((ty - warming * tx) / tt).alias("per_year"),
        F.avg(t).alias("mean_year"), F.avg(x).alias("mean_anomaly"), F.avg(y).alias("mean_level"),
        F.max_by(y, t).alias("last_value"),
        F.count("*").alias("n"),
    )


def _fitted() -> Column:
    return (
        F.col("mean_level")
        + F.col("per_degree") * (F.col("temperature_anomaly") - F.col("mean_anomaly"))
        + F.col("per_year") * (F.col("year") - F.col("mean_year"))
    )


def sea_level_from_temperature(spark: SparkSession, lake_root: str, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    """Predict sea level after `train_last_year` from each entity's temperature and the year.

    The model is fitted per entity on its complete years up to then. An entity keeps its latest
    training value instead where that was closer over the last ten training years, for a model
    fitted on the years before them.
    """
    pairs = drop_nulls(indicators_side_by_side(spark, lake_root, None, None), ["temperature_anomaly", "sea_level_change"])
    pairs = pairs.where(F.col("entity").isNotNull())
    train = pairs.where(F.col("year") <= train_last_year)
    cut = train_last_year - VALIDATION_YEARS
    early = _warming_fit(train.where(F.col("year") <= cut))
    errors = train.where(F.col("year") > cut).join(early, "entity").groupBy("entity").agg(
        F.avg(F.pow(F.col("sea_level_change") - _fitted(), 2)).alias("model"),
        F.avg(F.pow(F.col("sea_level_change") - F.col("last_value"), 2)).alias("latest"),
    )
    choice = errors.select("entity", (F.col("model") <= F.col("latest")).alias("closer"))
    later = pairs.where(F.col("year") > train_last_year).select("entity", "year", "temperature_anomaly")
    fit = _warming_fit(train).join(choice, "entity", "left")
    use = F.coalesce(F.col("closer"), F.col("n") >= 5) & _fitted().isNotNull()
    return later.join(fit, "entity").select("entity", "year", F.when(use, _fitted()).otherwise(F.col("last_value")).alias("predicted"))


def anomaly_forecast(
    spark: SparkSession, lake_root: str, horizon: int = 10, half_life: float = 15.0
) -> DataFrame:
    """Forecast each entity's anomaly for the `horizon` years after its last fact year.

    The forecast is the weighted least-squares trend of the entity's yearly mean anomaly over
    its whole series. A year's weight halves with every `half_life` years before the last one.
    With a single year, its value persists. The slope is reported per decade.
    """
    fact = fact_table(spark, lake_root, TEMPERATURE).where(is_finite(F.col("temperature_anomaly")))
    yearly = fact.groupBy("entity", "year").agg(F.avg("temperature_anomaly").alias("value"))
    last = F.max("year").over(Window.partitionBy("entity"))
    aged = yearly.withColumn("_age", (F.col("year") - last).cast("double"))
    aged = aged.withColumn("_w", F.pow(F.lit(2.0), F.col("_age") / half_life))
    w, x, y = F.col("_w"), F.col("_age"), F.col("value")
    sums = F.sum(w), F.sum(w * x), F.sum(w * y), F.sum(w * x * x), F.sum(w * x * y)
    spread = sums[0] * sums[3] - sums[1] * sums[1]
    slope = F.when(F.count("*") > 1, (sums[0] * sums[4] - sums[1] * sums[2]) / F.nullif(spread, F.lit(0.0)))
    fit = aged.groupBy("entity").agg(
        F.max("year").alias("last_year"),
        slope.alias("slope"),
        ((sums[2] - slope * sums[1]) / sums[0]).alias("level"),
        F.max_by("value", "year").alias("last_value"),
        F.count(F.lit(1)).alias("basis_years"),
    )
    ahead = fit.withColumn("year", F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)))
    forecast = F.when(
        F.col("slope").isNotNull(), F.col("level") + F.col("slope") * (F.col("year") - F.col("last_year"))
    ).otherwise(F.col("last_value"))
    return ahead.select(
        "entity",
        "year",
        F.round(forecast, 6).alias("forecast"),
        F.round(F.coalesce(F.col("slope"), F.lit(0.0)) * 10, 6).alias("trend_per_decade"),
        "basis_years",
    )


def _decade_profiles(fact: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per entity: mean anomaly per decade, gaps filled with the entity's mean."""
    buckets = list(range(START - STEP, END + STEP, STEP))  # with the edge buckets for years outside
    means = fact.groupBy("entity", range_bucket(F.col("year")).alias("b")).agg(F.avg("temperature_anomaly").alias("m"))
    wide = means.groupBy("entity").pivot("b", buckets).agg(F.first("m"))
    cols = [str(b) for b in buckets]
    overall = fact.groupBy("entity").agg(F.avg("temperature_anomaly").alias("_mean"), F.count(F.lit(1)).alias("n_rows"))
    filled = wide.join(overall, "entity").select(
        "entity", "n_rows", *[F.coalesce(F.col(f"`{c}`"), F.col("_mean")).alias(f"d{c}") for c in cols]
    )
    return filled, [f"d{c}" for c in cols]


def entity_clusters(spark: SparkSession, lake_root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group entities whose decade-by-decade anomaly trajectories look alike (k-means).

    Features are the entity's mean anomaly per decade bucket, standardised
    across entities; decades without data take the entity's overall mean.
    """
    fact = fact_table(spark, lake_root, TEMPERATURE).where(
        is_finite(F.col("temperature_anomaly")) & F.col("entity").isNotNull()
    )
    profiles, features = _decade_profiles(fact)
    profiles = profiles.where(F.col("n_rows") > 0)
    n_entities = profiles.count()
    vec = VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=max(1, min(k, n_entities)), seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    means = [F.avg(c).alias(c) for c in features]
    centre = out.groupBy("cluster").agg(*means)
    level = out.join(centre.select("cluster", F.round(sum(F.col(c) for c in features[-4:]) / 4, 6).alias("recent_level")), "cluster")
    return level.select("entity", F.col("cluster").cast("int").alias("cluster"), "n_rows", "recent_level")
