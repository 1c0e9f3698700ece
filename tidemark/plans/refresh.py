"""The refresh pipeline: current source files -> lake CSV -> staging -> decade-partitioned fact.

Stages exchange data only through storage, as the three writes of one Spark
application:

* land: bind the current files' records to their headers, validate (required
  columns per file, whole years, strict days), type, and replace the lake CSV;
* stage: re-read the lake CSV by column name, re-validate and re-type, and
  replace the staging table under its explicit schema;
* build: compute the annual fact with window expressions and replace the fact
  table, partitioned by decade and clustered by entity.

Each replacement is validate-then-publish (`tidemark.sources.tables`), so a
failing stage leaves its previous output intact while earlier stages' outputs
stay. Row counts are collected with `DataFrame.observe` on the writes, with no
extra scans.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.csv_fields import null_if_token
from tidemark.functions.parsing import NUMBER_PATTERN as _NUM
from tidemark.functions.parsing import (
    coerce_double,
    coerce_long_strict,
    coerce_text,
    extract_year,
    first_available,
    parse_day_strict,
)
from tidemark.operators.conform import MissingColumnsError, drop_nulls, require_columns
from tidemark.operators.series import (
    latest_per_period,
    period_delta,
    round_measures,
    trailing_mean_of_copies,
)
from tidemark.plans.sql_text import sql_round
from tidemark.plans.specs import FACT_COLUMNS, SEA_LEVEL, SPECS, TEMPERATURE, DatasetSpec
from tidemark.sources.fields import data_fields, headers
from tidemark.sources.fields import fields_sql as _fields_sql
from tidemark.sources.lake import CURRENT_OBJECTS_SQL as _CURRENT
from tidemark.sources.lake import Lake, current_objects
from tidemark.sources.tables import (
    BUCKET,
    in_ranges,
    load_staging,
    read_csv,
    read_table,
    replace_table,
    write_lake_csv,
)

log = logging.getLogger("tidemark.refresh")

# ---------------------------------------------------------------------------
# Source side


def current_files(lake: Lake, dataset: str, listed_by: Column | None = None) -> DataFrame:
    """The dataset's current objects (optionally as of a listing cutoff)."""
    return current_objects(lake.objects(), listed_by).where(F.col("dataset") == dataset)


def missing_required(header: Column, required: list[str]) -> Column:
    """ARRAY<STRING> of required names absent from a header list, in required order."""
    names = F.array(*[F.lit(c) for c in required])
    present = F.coalesce(header, F.array().cast("array<string>"))
    return F.filter(names, lambda c: ~F.array_contains(present, c))


def validate_headers(header_table: DataFrame, spec: DatasetSpec) -> None:
    """Raise MissingColumnsError naming every required column some file lacks.

    Only a bounded summary reaches the driver: the distinct missing names (at
    most the required list) and a few example objects with the columns they have.
    """
    bad = header_table.select(
        "object_name", "header", missing_required(F.col("header"), spec.required).alias("missing")
    ).where(F.size("missing") > 0)
    # The set of missing-name lists is bounded by the required list's subsets.
    missing_sets = bad.agg(F.array_distinct(F.flatten(F.collect_set("missing"))).alias("m")).collect()[0]["m"]
    if missing_sets:
        examples = {r[0]: r[1] for r in bad.select("object_name", "header").orderBy("object_name").limit(20).collect()}
        missing = [c for c in spec.required if c in set(missing_sets)]
        raise MissingColumnsError(missing, where=f"{spec.name} files such as {examples}")


def source_fields(
    lake: Lake,
    spec: DatasetSpec,
    objects: DataFrame | None = None,
    tokens_to_null: bool = True,
) -> DataFrame:
    """Data records of `objects` (default: current files) with the required fields as text."""
    objects = current_files(lake, spec.name) if objects is None else objects
    records = lake.records(spec.name)
    return data_fields(records, headers(records, objects), spec.required, tokens_to_null)


def type_temperature(df: DataFrame, anomaly: str, keep: list[str] = ()) -> DataFrame:
    return df.select(
        *keep,
        coerce_text(F.col("entity")).alias("entity"),
        coerce_text(F.col("code")).alias("code"),
        coerce_long_strict(F.col("year")).alias("year"),
        coerce_double(F.col(anomaly)).alias("global_temperature_anomaly"),
    )


def type_sea_level(df: DataFrame, average: str, keep: list[str] = ()) -> DataFrame:
    return df.select(
        *keep,
        coerce_text(F.col("entity")).alias("entity"),
        coerce_text(F.col("code")).alias("code"),
        parse_day_strict(F.col("day")).alias("day"),
        coerce_double(F.col("sea_level_church_and_white_2011")).alias("sea_level_church_and_white_2011"),
        coerce_double(F.col("sea_level_uhslc")).alias("sea_level_uhslc"),
        coerce_double(F.col(average)).alias("sea_level_change"),
    )


def normalise(fields: DataFrame, spec: DatasetSpec, keep: list[str] = ()) -> DataFrame:
    """Rename and type bound source fields; every row is kept, strict casts fail the job.

    Columns named in `keep` come first, as they are.
    """
    if spec.name == TEMPERATURE:
        return type_temperature(fields, "near_surface_temperature_anomaly", keep)
    return type_sea_level(fields, "sea_level_average", keep)


def retype_lake(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Type the all-string lake CSV columns by name, with the same rules as the source."""
    raw = raw.select(*[null_if_token(F.col(c)).alias(c) for c in spec.lake_columns])
    if spec.name == TEMPERATURE:
        return type_temperature(raw, "global_temperature_anomaly")
    return type_sea_level(raw, "sea_level_change")


def staged_rows(lake: Lake, spec: DatasetSpec, objects: DataFrame | None = None) -> DataFrame:
    """Typed staging rows computed straight from the source files (no lake round trip).

    The lake CSV round trip is exact (doubles print in round-trip form), so these
    equal the rows a refresh loads into staging.
    """
    objects = current_files(lake, spec.name) if objects is None else objects
    records = lake.records(spec.name)
    head = headers(records, objects)
    validate_headers(head, spec)
    return normalise(data_fields(records, head, spec.required), spec)


# ---------------------------------------------------------------------------
# Facts


def temperature_order() -> list[Column]:
    """Row order within an entity's temperature series: year, then anomaly descending."""
    return [F.col("year").asc(), F.col("temperature_anomaly").desc()]


def temperature_base(stg: DataFrame) -> DataFrame:
    """Staging rows with a year and an anomaly, as (year, entity, temperature_anomaly)."""
    return drop_nulls(stg, ["year", "global_temperature_anomaly"]).select(
        "year", "entity", F.col("global_temperature_anomaly").alias("temperature_anomaly")
    )


def fact_temperature_unrounded(stg: DataFrame) -> DataFrame:
    """The temperature fact before its final rounding.

    The five-row frame runs over runs of identical rows (see
    `trailing_mean_of_copies`), so an entity with a huge number of repeated
    records does not pile into one sort; the result equals the plain window.
    """
    return trailing_mean_of_copies(
        temperature_base(stg), ["entity"], "year", "temperature_anomaly", rows=5, out="anomaly_5yr_avg"
    ).select("year", "entity", "temperature_anomaly", "anomaly_5yr_avg")


def fact_temperature(stg: DataFrame) -> DataFrame:
    """Valid rows with a five-row trailing mean per entity, rounded to six places.

    Per entity, rows are ordered by year, then anomaly descending; repeated rows
    are not collapsed. Rounding happens after averaging.
    """
    smoothed = fact_temperature_unrounded(stg)
    return round_measures(smoothed, ["temperature_anomaly", "anomaly_5yr_avg"], 6).select(
        *FACT_COLUMNS[TEMPERATURE]
    )


def last_rows(stg: DataFrame, keys: list[str]) -> DataFrame:
    """The staging row of the last day in each year, per `keys`."""
    return latest_per_period(
        drop_nulls(stg, ["day"]),
        keys,
        "day",
        extract_year(F.col("day")),
        tiebreak=[
            F.col("sea_level_change").desc_nulls_last(),
            F.col("sea_level_church_and_white_2011").desc_nulls_last(),
            F.col("sea_level_uhslc").desc_nulls_last(),
        ],
        period_name="year",
    )


def last_readings(stg: DataFrame) -> DataFrame:
    """The reading that stands for each entity and year, with its day.

    Order matters: rank on the last day first, then resolve the value from that one
    row (blended series, else Church and White), then drop years without a value.
    """
    return last_rows(stg, ["entity"]).select(
        "entity",
        "year",
        "day",
        first_available(F.col("sea_level_change"), F.col("sea_level_church_and_white_2011")).alias("sea_level_change"),
    ).where(F.col("sea_level_change").isNotNull())


def fact_sea_level_unrounded(stg: DataFrame) -> DataFrame:
    """Last reading per entity and year, and its change from the previous remaining year.

    Rounding comes after the difference.
    """
    annual = last_readings(stg).drop("day")
    return period_delta(annual, ["entity"], [F.col("year").asc()], "sea_level_change", out="yoy_change_mm")


def fact_sea_level(stg: DataFrame) -> DataFrame:
    """The sea-level fact, rounded to four places after differencing."""
    delta = fact_sea_level_unrounded(stg)
    return round_measures(delta, ["sea_level_change", "yoy_change_mm"], 4).select(*FACT_COLUMNS[SEA_LEVEL])


FACT_BUILDERS = {TEMPERATURE: fact_temperature, SEA_LEVEL: fact_sea_level}


def fact_rows(lake: Lake, dataset: str, objects: DataFrame | None = None) -> DataFrame:
    """The fact a refresh would write, computed in one plan from the source files."""
    return FACT_BUILDERS[dataset](staged_rows(lake, SPECS[dataset], objects))


# ---------------------------------------------------------------------------
# Refresh


@dataclass(frozen=True)
class MartPaths:
    """Where one mart keeps its layers; all under a root chosen by the caller."""

    root: str

    def lake_csv(self, dataset: str) -> str:
        return f"{self.root}/lake/raw/{dataset}"

    def staging(self, dataset: str) -> str:
        return f"{self.root}/staging/stg_{dataset}"

    def fact(self, dataset: str) -> str:
        return f"{self.root}/mart/fact_{dataset}"

    def quarantine(self) -> str:
        return f"{self.root}/mart/quarantine"


@dataclass
class StageCounts:
    fetched: int | None = None
    normalised: int | None = None
    loaded: int | None = None
    fact_rows: int | None = None
    extra: dict = field(default_factory=dict)


def _count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def land(lake: Lake, spec: DatasetSpec, paths: MartPaths, counts: StageCounts) -> None:
    """Validate, rename and type the current source files; replace the lake CSV."""
    objects = current_files(lake, spec.name)
    records = lake.records(spec.name)
    try:
        head = headers(records, objects)
        validate_headers(head, spec)
        fields, fetched = _count(data_fields(records, head, spec.required), f"fetched_{spec.name}")
        typed, normalised = _count(normalise(fields, spec), f"normalised_{spec.name}")
        write_lake_csv(typed, paths.lake_csv(spec.name))
    except Exception:
        # The write's observation never completed: count the fetched records on their own.
        data = records.where(F.col("record_no") > 0).join(objects.select("object_id"), "object_id", "left_semi")
        counts.fetched = data.count()
        raise
    counts.fetched = fetched.get["rows"]
    counts.normalised = normalised.get["rows"]
    log.info("%s: fetched %d rows, normalised %d rows into %s", spec.name, counts.fetched, counts.normalised, paths.lake_csv(spec.name))


def stage(spark: SparkSession, spec: DatasetSpec, paths: MartPaths, counts: StageCounts) -> None:
    """Re-read the lake CSV by name, re-validate and re-type it, replace staging."""
    uri = paths.lake_csv(spec.name)
    raw = require_columns(read_csv(spark, uri), spec.lake_columns, where=uri)
    raw, read = _count(raw, f"read_{spec.name}")
    typed, loaded = _count(retype_lake(raw, spec), f"loaded_{spec.name}")
    load_staging(typed, spec.staging_schema, paths.staging(spec.name))
    counts.extra["read"] = read.get["rows"]
    counts.loaded = loaded.get["rows"]
    log.info("%s: read %d lake rows, loaded %d staging rows", spec.name, counts.extra["read"], counts.loaded)


def build(spark: SparkSession, spec: DatasetSpec, paths: MartPaths, counts: StageCounts) -> None:
    """Compute the fact from staging and replace it in the decade layout."""
    stg = read_table(spark, paths.staging(spec.name))
    laid = in_ranges(FACT_BUILDERS[spec.name](stg), ["entity", "year"])
    fact, written = _count(laid, f"fact_{spec.name}")
    replace_table(fact, paths.fact(spec.name), [BUCKET])
    counts.fact_rows = written.get["rows"]
    log.info("%s: wrote %d fact rows to %s", spec.name, counts.fact_rows, paths.fact(spec.name))


def refresh(
    lake: Lake, dataset: str, paths: MartPaths, start: str = "source", counts: StageCounts | None = None
) -> StageCounts:
    """Rebuild lake CSV, staging and fact for one dataset, stopping at the first failure.

    `start="staging"` restarts from the existing lake CSV without reading any
    source file.
    """
    spec = SPECS[dataset]
    counts = StageCounts() if counts is None else counts
    if start not in ("source", "staging"):
        raise ValueError(f"start must be 'source' or 'staging', not {start!r}")
    if start == "source":
        land(lake, spec, paths, counts)
    stage(lake.spark, spec, paths, counts)
    build(lake.spark, spec, paths, counts)
    return counts


def read_fact_table(spark: SparkSession, paths: MartPaths, dataset: str) -> DataFrame:
    return read_table(spark, paths.fact(dataset)).select(*FACT_COLUMNS[dataset])


# ---------------------------------------------------------------------------
# Test SQL (DuckDB dialect, over views lake_objects, temperature_records and
# sea_level_records). The tests compare the Spark jobs with these statements.



def _current_of(dataset: str) -> str:
    return f"SELECT * FROM ({_CURRENT}) c WHERE dataset = '{dataset}'"


def _number_sql(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{_NUM}') THEN TRY_CAST({col} AS DOUBLE) END"


def _day_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"
    )


SOURCE_FIELDS_TEMPERATURE_SQL = _fields_sql(
    _current_of("temperature"), "temperature_records", SPECS[TEMPERATURE].required
)
SOURCE_FIELDS_SEA_LEVEL_SQL = _fields_sql(
    _current_of("sea_level"), "sea_level_records", SPECS[SEA_LEVEL].required
)

STAGED_TEMPERATURE_SQL = f"""
SELECT entity, code,
       CAST({_number_sql('year')} AS BIGINT) AS year,
       {_number_sql('near_surface_temperature_anomaly')} AS global_temperature_anomaly
FROM ({SOURCE_FIELDS_TEMPERATURE_SQL}) f
"""

STAGED_SEA_LEVEL_SQL = f"""
SELECT entity, code, {_day_sql('day')} AS day,
       {_number_sql('sea_level_church_and_white_2011')} AS sea_level_church_and_white_2011,
       {_number_sql('sea_level_uhslc')} AS sea_level_uhslc,
       {_number_sql('sea_level_average')} AS sea_level_change
FROM ({SOURCE_FIELDS_SEA_LEVEL_SQL}) f
"""

FACT_TEMPERATURE_UNROUNDED_SQL = f"""
SELECT year, entity, a AS temperature_anomaly,
       avg(a) OVER (PARTITION BY entity ORDER BY year, a DESC
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS anomaly_5yr_avg
FROM (
    SELECT year, entity, global_temperature_anomaly AS a
    FROM ({STAGED_TEMPERATURE_SQL}) s
    WHERE year IS NOT NULL AND global_temperature_anomaly IS NOT NULL
) base
"""

FACT_TEMPERATURE_SQL = f"""
SELECT year, entity, {sql_round("temperature_anomaly", 6)} AS temperature_anomaly,
       {sql_round("anomaly_5yr_avg", 6)} AS anomaly_5yr_avg
FROM ({FACT_TEMPERATURE_UNROUNDED_SQL}) u
"""

FACT_SEA_LEVEL_UNROUNDED_SQL = f"""
WITH ranked AS (
    SELECT *, CAST(year(day) AS BIGINT) AS yr,
           row_number() OVER (
               PARTITION BY entity, year(day)
               ORDER BY day DESC, sea_level_change DESC NULLS LAST,
                        sea_level_church_and_white_2011 DESC NULLS LAST,
                        sea_level_uhslc DESC NULLS LAST) AS rn
    FROM ({STAGED_SEA_LEVEL_SQL}) s
    WHERE day IS NOT NULL
),
kept AS (
    SELECT entity, yr AS year, coalesce(sea_level_change, sea_level_church_and_white_2011) AS v
    FROM ranked WHERE rn = 1 AND coalesce(sea_level_change, sea_level_church_and_white_2011) IS NOT NULL
)
SELECT year, entity, v AS sea_level_change,
       v - lag(v) OVER (PARTITION BY entity ORDER BY year) AS yoy_change_mm
FROM kept
"""

FACT_SEA_LEVEL_SQL = f"""
SELECT year, entity, {sql_round("sea_level_change", 4)} AS sea_level_change,
       {sql_round("yoy_change_mm", 4)} AS yoy_change_mm
FROM ({FACT_SEA_LEVEL_UNROUNDED_SQL}) u
"""


# ---------------------------------------------------------------------------
# Jobs over a lake root: each takes (spark, lake_root) and returns its result.


def _fresh_mart(spark: SparkSession) -> MartPaths:
    from tidemark.session import fresh_dir

    return MartPaths(fresh_dir(spark, "mart"))


def _remember(spark: SparkSession, lake_root: str, dataset: str, paths: MartPaths) -> None:
    from tidemark.plans.mart import remember

    remember(spark, lake_root, dataset, paths)


def source_fields_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current temperature files split into header-bound text fields, one row per data record."""
    return source_fields(Lake(spark, lake_root), SPECS[TEMPERATURE]).drop("n_fields")


def source_fields_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current sea-level files split into header-bound text fields, one row per data record."""
    return source_fields(Lake(spark, lake_root), SPECS[SEA_LEVEL]).drop("n_fields")


def _land_job(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    paths = _fresh_mart(spark)
    land(Lake(spark, lake_root), SPECS[dataset], paths, StageCounts())
    return retype_lake(read_csv(spark, paths.lake_csv(dataset)), SPECS[dataset])


def land_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the normalised temperature lake CSV; returns its rows, re-read by name."""
    return _land_job(spark, lake_root, TEMPERATURE)


def land_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the normalised sea-level lake CSV; returns its rows, re-read by name."""
    return _land_job(spark, lake_root, SEA_LEVEL)


def _stage_job(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    paths = _fresh_mart(spark)
    counts = StageCounts()
    land(Lake(spark, lake_root), SPECS[dataset], paths, counts)
    stage(spark, SPECS[dataset], paths, counts)
    return read_table(spark, paths.staging(dataset))


def stage_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Land, then load stg_temperature from the lake CSV; returns the staging rows."""
    return _stage_job(spark, lake_root, TEMPERATURE)


def stage_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Land, then load stg_sea_level from the lake CSV; returns the staging rows."""
    return _stage_job(spark, lake_root, SEA_LEVEL)


def _refresh_job(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    paths = _fresh_mart(spark)
    refresh(Lake(spark, lake_root), dataset, paths)
    _remember(spark, lake_root, dataset, paths)
    return read_fact_table(spark, paths, dataset)


def refresh_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Full temperature refresh into a fresh mart; returns the fact rows written."""
    return _refresh_job(spark, lake_root, TEMPERATURE)


def refresh_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Full sea-level refresh into a fresh mart; returns the fact rows written."""
    return _refresh_job(spark, lake_root, SEA_LEVEL)


def build_fact_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """fact_temperature as the refresh builds and lays it out; returns its rows."""
    return _refresh_job(spark, lake_root, TEMPERATURE)


def build_fact_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """fact_sea_level as the refresh builds and lays it out; returns its rows."""
    return _refresh_job(spark, lake_root, SEA_LEVEL)


def _restage_job(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    paths = _fresh_mart(spark)
    lake = Lake(spark, lake_root)
    # The precondition: a lake CSV landed from the current files.
    land(lake, SPECS[dataset], paths, StageCounts())
    refresh(lake, dataset, paths, start="staging")
    return read_fact_table(spark, paths, dataset)


def restage_temperature(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rebuild stg_temperature and fact_temperature from the landed lake CSV alone."""
    return _restage_job(spark, lake_root, TEMPERATURE)


def restage_sea_level(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rebuild stg_sea_level and fact_sea_level from the landed lake CSV alone."""
    return _restage_job(spark, lake_root, SEA_LEVEL)


def refresh_all(lake: Lake, paths: MartPaths) -> dict[str, tuple[str, StageCounts]]:
    """Refresh temperature, then sea level, stopping at the first failure."""
    outcome: dict[str, tuple[str, StageCounts]] = {}
    failed = False
    for dataset in (TEMPERATURE, SEA_LEVEL):
        counts = StageCounts()
        if failed:
            outcome[dataset] = ("skipped", counts)
            continue
        try:
            refresh(lake, dataset, paths, counts=counts)
            outcome[dataset] = ("ok", counts)
        except Exception as err:  # a failed stage: report it and stop
            if not is_job_failure(err):
                raise
            outcome[dataset] = ("failed", counts)
            failed = True
    return outcome


def is_job_failure(err: Exception) -> bool:
    """Whether a stage failed on its data or in Spark, rather than by a fault in the calling code."""
    from pyspark.errors import PySparkException

    return isinstance(err, (MissingColumnsError, PySparkException)) or "Py4J" in type(err).__name__


def refresh_climate_mart(spark: SparkSession, lake_root: str) -> DataFrame:
    """Refresh both datasets in order and report each one's status and fact rows."""
    paths = _fresh_mart(spark)
    outcome = refresh_all(Lake(spark, lake_root), paths)
    for dataset, (status, _) in outcome.items():
        if status == "ok":
            _remember(spark, lake_root, dataset, paths)
    rows = [
        (dataset, status, counts.fact_rows if status == "ok" else None)
        for dataset, (status, counts) in outcome.items()
    ]
    return spark.createDataFrame(rows, "dataset string, status string, fact_rows bigint")


def stage_row_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows fetched, normalised, loaded and written per dataset in one refresh of each."""
    lake = Lake(spark, lake_root)
    paths = _fresh_mart(spark)
    rows = []
    for dataset in (TEMPERATURE, SEA_LEVEL):
        counts = StageCounts()
        try:
            refresh(lake, dataset, paths, counts=counts)
            _remember(spark, lake_root, dataset, paths)
        except Exception as err:
            if not is_job_failure(err):
                raise
        rows.append((dataset, counts.fetched, counts.normalised, counts.loaded, counts.fact_rows))
    return spark.createDataFrame(
        rows, "dataset string, fetched bigint, normalised bigint, loaded bigint, fact_rows bigint"
    )


# Test SQL for the job reports (expected on a lake whose current files are valid).
REFRESH_CLIMATE_MART_SQL = f"""
SELECT 'temperature' AS dataset, 'ok' AS status, (SELECT count(*) FROM ({FACT_TEMPERATURE_SQL}) t) AS fact_rows
UNION ALL
SELECT 'sea_level', 'ok', (SELECT count(*) FROM ({FACT_SEA_LEVEL_SQL}) s)
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'temperature' AS dataset,
       (SELECT count(*) FROM ({SOURCE_FIELDS_TEMPERATURE_SQL}) a) AS fetched,
       (SELECT count(*) FROM ({STAGED_TEMPERATURE_SQL}) b) AS normalised,
       (SELECT count(*) FROM ({STAGED_TEMPERATURE_SQL}) c) AS loaded,
       (SELECT count(*) FROM ({FACT_TEMPERATURE_SQL}) d) AS fact_rows
UNION ALL
SELECT 'sea_level',
       (SELECT count(*) FROM ({SOURCE_FIELDS_SEA_LEVEL_SQL}) a),
       (SELECT count(*) FROM ({STAGED_SEA_LEVEL_SQL}) b),
       (SELECT count(*) FROM ({STAGED_SEA_LEVEL_SQL}) c),
       (SELECT count(*) FROM ({FACT_SEA_LEVEL_SQL}) d)
"""
