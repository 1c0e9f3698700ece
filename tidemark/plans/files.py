"""Checks on the landed files themselves: headers, record shapes and bad values.

These read every listed object, current or superseded, unless stated, and mark
`is_current` for the versions a refresh would read. They find the defects that
make a refresh fail (missing columns, fractional years, malformed days) before
a refresh meets them, and profile what each object holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.csv_fields import NULL_TOKENS
from tidemark.functions.parsing import coerce_double, is_fractional_number, is_invalid_year, is_number, is_strict_day, parse_day_lenient
from tidemark.plans.refresh import (
    SOURCE_FIELDS_SEA_LEVEL_SQL,
    SOURCE_FIELDS_TEMPERATURE_SQL,
    MartPaths,
    source_fields,
)
from tidemark.plans.specs import DATASETS, SEA_LEVEL, SPECS, TEMPERATURE
from tidemark.session import fresh_dir
from tidemark.sources.fields import NULL_TOKENS_SQL, SPLIT_RECORD_SQL, data_fields, fields_sql, headers
from tidemark.sources.lake import CURRENT_OBJECTS_SQL, Lake, current_objects, with_is_current
from tidemark.sources.tables import replace_table, read_table

LISTING = ["object_id", "dataset", "object_name", "generation", "is_current"]


def listed_objects(lake: Lake) -> DataFrame:
    """Every listing entry with is_current."""
    objects = lake.objects()
    return with_is_current(objects, current_objects(objects))


def _required_array(dataset: Column) -> Column:
    return F.when(dataset == TEMPERATURE, F.array(*[F.lit(c) for c in SPECS[TEMPERATURE].required])).otherwise(
        F.array(*[F.lit(c) for c in SPECS[SEA_LEVEL].required])
    )


def all_headers(lake: Lake, objects: DataFrame | None = None) -> DataFrame:
    """Every listed object (or those given) with its header field list (NULL without record 0)."""
    objects = listed_objects(lake) if objects is None else objects
    parts = [
        headers(lake.records(ds), objects.where(F.col("dataset") == ds)) for ds in DATASETS
    ]
    return parts[0].unionByName(parts[1])


def header_check(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each listed object's header against its dataset's required columns (exact match)."""
    head = all_headers(Lake(spark, lake_root))
    required = _required_array(F.col("dataset"))
    present = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda c: ~F.array_contains(present, c))
    extra = F.filter(present, lambda h: ~F.array_contains(required, h))
    return head.select(
        *LISTING,
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("ok"),
    )


def header_rename_candidates(spark: SparkSession, lake_root: str) -> DataFrame:
    """Header names equal to a missing required column apart from case or surrounding spaces."""
    head = all_headers(Lake(spark, lake_root))
    present = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(_required_array(F.col("dataset")), lambda c: ~F.array_contains(present, c))
    per_missing = head.select("object_id", present.alias("_header"), F.explode(missing).alias("required_column"))
    candidates = per_missing.select(
        "object_id",
        "required_column",
        F.explode(
            F.filter(F.col("_header"), lambda h: F.lower(F.trim(h)) == F.lower(F.trim(F.col("required_column"))))
        ).alias("found_column"),
    )
    return candidates.distinct()


def _all_fields(
    lake: Lake, dataset: str, columns: list[str], tokens_to_null: bool = True, objects: DataFrame | None = None
) -> DataFrame:
    """Data records of every listed object of a dataset (or those given), bound to `columns`."""
    objects = (listed_objects(lake) if objects is None else objects).where(F.col("dataset") == dataset)
    records = lake.records(dataset)
    head = headers(records, objects).withColumn("header_fields", F.size("header"))
    return data_fields(
        records, head, columns, tokens_to_null, keep=["header_fields", "is_current", "header"]
    )


def record_shape_check(spark: SparkSession, lake_root: str) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    lake = Lake(spark, lake_root)
    parts = []
    for ds in DATASETS:
        rows = _all_fields(lake, ds, [])
        parts.append(
            rows.where(F.col("header").isNotNull() & (F.col("n_fields") != F.col("header_fields"))).select(
                "object_id",
                "record_no",
                F.col("header_fields").cast("int").alias("header_fields"),
                F.col("n_fields").cast("int").alias("record_fields"),
                F.when(F.col("n_fields") < F.col("header_fields"), "short").otherwise("long").alias("kind"),
                "is_current",
            )
        )
    return parts[0].unionByName(parts[1])


def fractional_year_rows(lake: Lake, objects: DataFrame | None = None) -> DataFrame:
    rows = _all_fields(lake, TEMPERATURE, ["year"], objects=objects)
    has_year = F.array_contains(F.col("header"), "year")
    return rows.where(has_year & is_fractional_number(F.col("year"))).select(
        "object_id", "record_no", F.col("year").alias("raw_year"), "is_current"
    )


def fractional_years(spark: SparkSession, lake_root: str) -> DataFrame:
    """Temperature records whose year is a number but not a finite whole one."""
    return fractional_year_rows(Lake(spark, lake_root))


def malformed_day_rows(lake: Lake, objects: DataFrame | None = None) -> DataFrame:
    rows = _all_fields(lake, SEA_LEVEL, ["day"], objects=objects)
    has_day = F.array_contains(F.col("header"), "day")
    return rows.where(has_day & F.col("day").isNotNull() & ~is_strict_day(F.col("day"))).select(
        "object_id", "record_no", F.col("day").alias("raw_day"), "is_current"
    )


def malformed_days(spark: SparkSession, lake_root: str) -> DataFrame:
    """Sea-level records whose day is present but not a real Y-M-D date."""
    return malformed_day_rows(Lake(spark, lake_root))


def bad_objects(lake: Lake, objects: DataFrame | None = None) -> DataFrame:
    """Every listed object (or those given) that would fail a refresh, with sorted distinct reasons.

    `objects` needs the listing columns and is_current. Per dataset, one header
    table serves both the missing-column check and the value check, in one pass
    over the records.
    """
    objects = listed_objects(lake) if objects is None else objects
    reasons = None
    for ds in DATASETS:
        objs = objects.where(F.col("dataset") == ds)
        records = lake.records(ds)
        head = headers(records, objs)
        present = F.coalesce(F.col("header"), F.array().cast("array<string>"))
        required = F.array(*[F.lit(c) for c in SPECS[ds].required])
        missing = head.where(F.size(F.filter(required, lambda c: ~F.array_contains(present, c))) > 0).select(
            "object_id", F.lit("missing_columns").alias("reason")
        )
        period = "year" if ds == TEMPERATURE else "day"
        rows = data_fields(records, head, [period], keep=["header"])
        has_col = F.array_contains(F.col("header"), period)
        if ds == TEMPERATURE:
            bad, label = F.coalesce(is_invalid_year(F.col(period)), F.lit(False)), "fractional_year"
        else:
            bad, label = F.col(period).isNotNull() & ~is_strict_day(F.col(period)), "malformed_day"
        values = rows.where(has_col & bad).select("object_id", F.lit(label).alias("reason")).distinct()
        part = missing.unionByName(values)
        reasons = part if reasons is None else reasons.unionByName(part)
    grouped = reasons.groupBy("object_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    return objects.join(grouped, "object_id").select(*LISTING, "reasons")


def quarantine_bad_objects(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write the quarantine table of objects that would fail a refresh; returns its rows."""
    paths = MartPaths(fresh_dir(spark, "mart"))
    replace_table(bad_objects(Lake(spark, lake_root)), paths.quarantine())
    return read_table(spark, paths.quarantine())


def null_token_census(spark: SparkSession, lake_root: str) -> DataFrame:
    """How often each missing-value token (and the empty field) occurs per required column."""
    lake = Lake(spark, lake_root)
    tokens = ["", *NULL_TOKENS]
    parts = []
    for ds in DATASETS:
        spec = SPECS[ds]
        raw = source_fields(lake, spec, tokens_to_null=False)
        long = raw.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in spec.required])
            ).alias("_f")
        ).select("_f.*")
        parts.append(
            long.where(F.col("token").isin(tokens))
            .groupBy("column_name", "token")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(ds).alias("dataset"), "column_name", "token", "n")
        )
    return parts[0].unionByName(parts[1])


NUMERIC_COLUMNS = {
    TEMPERATURE: ["year", "near_surface_temperature_anomaly"],
    SEA_LEVEL: ["sea_level_church_and_white_2011", "sea_level_uhslc", "sea_level_average"],
}


def unparsed_numbers(spark: SparkSession, lake_root: str) -> DataFrame:
    """Numeric fields of the current files that are present but not numbers (silently NULL)."""
    lake = Lake(spark, lake_root)
    parts = []
    for ds in DATASETS:
        rows = source_fields(lake, SPECS[ds])
        long = rows.select(
            "object_id",
            "record_no",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in NUMERIC_COLUMNS[ds]])
            ).alias("_f"),
        ).select("object_id", "record_no", "_f.*")
        parts.append(long.where(F.col("raw_text").isNotNull() & ~is_number(F.col("raw_text"))))
    return parts[0].unionByName(parts[1])


def generation_summary(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per listed object: data records, distinct entities and the valid period span."""
    lake = Lake(spark, lake_root)
    parts = []
    for ds in DATASETS:
        period = "year" if ds == TEMPERATURE else "day"
        rows = _all_fields(lake, ds, ["entity", period])
        if ds == TEMPERATURE:
            d = coerce_double(F.col("year"))
            valid = F.when(d.isNotNull() & ~is_invalid_year(F.col("year")), d.cast("long"))
            first, last = F.min(valid).cast("string"), F.max(valid).cast("string")
        else:
            valid = parse_day_lenient(F.col("day"))
            first = F.date_format(F.min(valid), "yyyy-MM-dd")
            last = F.date_format(F.max(valid), "yyyy-MM-dd")
        parts.append(
            rows.groupBy("object_id").agg(
                F.count(F.lit(1)).alias("n_records"),
                (F.count_distinct("entity") + F.max(F.col("entity").isNull().cast("long"))).alias("n_entities"),
                first.alias("first_period"),
                last.alias("last_period"),
            )
        )
    stats = parts[0].unionByName(parts[1])
    listing = lake.objects().select("object_id", "dataset")
    out = listing.join(stats, "object_id", "left")
    return out.select(
        "object_id",
        "dataset",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_entities", F.lit(0)).cast("long").alias("n_entities"),
        "first_period",
        "last_period",
    )


def late_listings(spark: SparkSession, lake_root: str, max_lag: int = 3600) -> DataFrame:
    """Listings that arrived more than `max_lag` seconds late or after a newer generation."""
    from pyspark.sql import Window

    objects = Lake(spark, lake_root).objects()
    lag = F.floor((F.unix_micros("listed_at") - F.unix_micros("uploaded_at")) / F.lit(1_000_000)).cast("long")
    newer = Window.partitionBy("object_name").orderBy(F.col("generation").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    flagged = objects.select(
        "object_id",
        "object_name",
        "generation",
        lag.alias("lag_seconds"),
        (lag > max_lag).alias("late"),
        F.coalesce(F.min("listed_at").over(newer) < F.col("listed_at"), F.lit(False)).alias("out_of_order"),
    )
    return flagged.where(F.col("late") | F.col("out_of_order"))


# ---------------------------------------------------------------------------
# Test SQL (DuckDB dialect) over the lake views.

_LISTED_SQL = f"""
SELECT o.object_id, o.dataset, o.object_name, o.generation, o.listed_at, o.uploaded_at,
       c.object_id IS NOT NULL AS is_current
FROM lake_objects o LEFT JOIN ({CURRENT_OBJECTS_SQL}) c USING (object_id)
"""

_REQUIRED_SQL = (
    "CASE WHEN dataset = 'temperature' THEN ['entity', 'code', 'year', 'near_surface_temperature_anomaly'] "
    "ELSE ['entity', 'code', 'day', 'sea_level_church_and_white_2011', 'sea_level_uhslc', 'sea_level_average'] END"
)

_HEADERS_SQL = f"""
WITH h AS (
    SELECT object_id, {SPLIT_RECORD_SQL.format(record='record')} AS header FROM temperature_records WHERE record_no = 0
    UNION
    SELECT object_id, {SPLIT_RECORD_SQL.format(record='record')} AS header FROM sea_level_records WHERE record_no = 0
)
SELECT l.*, h.header, {_REQUIRED_SQL} AS required FROM ({_LISTED_SQL}) l LEFT JOIN h USING (object_id)
"""

HEADER_CHECK_SQL = f"""
SELECT object_id, dataset, object_name, generation, is_current,
       list_filter(required, lambda c: NOT list_contains(coalesce(header, []), c)) AS missing_columns,
       list_filter(coalesce(header, []), lambda h: NOT list_contains(required, h)) AS extra_columns,
       len(list_filter(required, lambda c: NOT list_contains(coalesce(header, []), c))) = 0 AS ok
FROM ({_HEADERS_SQL}) x
"""

HEADER_RENAME_CANDIDATES_SQL = f"""
SELECT DISTINCT object_id, required_column, found_column FROM (
    SELECT object_id, required_column, unnest(list_filter(coalesce(header, []),
           lambda h: lower(trim(h)) = lower(trim(required_column)))) AS found_column
    FROM (SELECT object_id, header, unnest(missing) AS required_column FROM (
        SELECT object_id, header,
               list_filter(required, lambda c: NOT list_contains(coalesce(header, []), c)) AS missing
        FROM ({_HEADERS_SQL}) x) m) u
) c
"""


def _all_fields_sql(dataset: str, columns: list[str], tokens_to_null: bool = True) -> str:
    objects = f"SELECT * FROM ({_LISTED_SQL}) l WHERE dataset = '{dataset}'"
    return fields_sql(objects, f"{dataset}_records", columns, tokens_to_null)


_NUM = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*$"

FRACTIONAL_YEARS_SQL = f"""
WITH f AS ({_all_fields_sql('temperature', ['year'])}),
hdr AS (SELECT object_id FROM ({_HEADERS_SQL}) x WHERE list_contains(coalesce(header, []), 'year')),
v AS (SELECT f.*, CASE WHEN regexp_matches(year, '{_NUM}') THEN TRY_CAST(year AS DOUBLE) END AS d FROM f)
SELECT v.object_id, v.record_no, v.year AS raw_year, l.is_current
FROM v JOIN hdr USING (object_id) JOIN ({_LISTED_SQL}) l USING (object_id)
WHERE d IS NOT NULL AND (NOT isfinite(d) OR d <> floor(d))
"""

MALFORMED_DAYS_SQL = f"""
WITH f AS ({_all_fields_sql('sea_level', ['day'])}),
hdr AS (SELECT object_id FROM ({_HEADERS_SQL}) x WHERE list_contains(coalesce(header, []), 'day'))
SELECT f.object_id, f.record_no, f.day AS raw_day, l.is_current
FROM f JOIN hdr USING (object_id) JOIN ({_LISTED_SQL}) l USING (object_id)
WHERE f.day IS NOT NULL AND NOT (regexp_matches(f.day, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
                                 AND try_strptime(f.day, '%Y-%m-%d') IS NOT NULL)
"""

QUARANTINE_BAD_OBJECTS_SQL = f"""
WITH r AS (
    SELECT object_id, 'missing_columns' AS reason FROM ({HEADER_CHECK_SQL}) h WHERE NOT ok
    UNION ALL SELECT object_id, 'fractional_year' FROM ({FRACTIONAL_YEARS_SQL}) f
    UNION ALL SELECT object_id, 'malformed_day' FROM ({MALFORMED_DAYS_SQL}) m
)
SELECT l.object_id, l.dataset, l.object_name, l.generation, l.is_current, list_sort(list_distinct(list(r.reason))) AS reasons
FROM r JOIN ({_LISTED_SQL}) l USING (object_id)
GROUP BY ALL
"""

RECORD_SHAPE_CHECK_SQL = f"""
WITH rec AS (
    SELECT object_id, record_no, len({SPLIT_RECORD_SQL.format(record='record')}) AS n FROM temperature_records
    UNION ALL
    SELECT object_id, record_no, len({SPLIT_RECORD_SQL.format(record='record')}) AS n FROM sea_level_records
),
hdr AS (SELECT DISTINCT object_id, n AS header_fields FROM rec WHERE record_no = 0),
data AS (SELECT DISTINCT * FROM rec WHERE record_no > 0)
SELECT d.object_id, d.record_no, CAST(h.header_fields AS INTEGER) AS header_fields,
       CAST(d.n AS INTEGER) AS record_fields,
       CASE WHEN d.n < h.header_fields THEN 'short' ELSE 'long' END AS kind, l.is_current
FROM (SELECT object_id, record_no, n FROM rec WHERE record_no > 0) d
JOIN hdr h USING (object_id) JOIN ({_LISTED_SQL}) l USING (object_id)
WHERE d.n <> h.header_fields
"""

NULL_TOKEN_CENSUS_SQL = f"""
WITH t AS ({fields_sql(f"SELECT * FROM ({CURRENT_OBJECTS_SQL}) c WHERE dataset = 'temperature'", 'temperature_records', SPECS[TEMPERATURE].required, False)}),
s AS ({fields_sql(f"SELECT * FROM ({CURRENT_OBJECTS_SQL}) c WHERE dataset = 'sea_level'", 'sea_level_records', SPECS[SEA_LEVEL].required, False)}),
long AS (
    SELECT 'temperature' AS dataset, column_name, token FROM (UNPIVOT t ON entity, code, year, near_surface_temperature_anomaly INTO NAME column_name VALUE token) u
    UNION ALL
    SELECT 'sea_level', column_name, token FROM (UNPIVOT s ON entity, code, day, sea_level_church_and_white_2011, sea_level_uhslc, sea_level_average INTO NAME column_name VALUE token) v
)
SELECT dataset, column_name, token, count(*) AS n FROM long
WHERE token IN ({NULL_TOKENS_SQL}) GROUP BY ALL
"""

UNPARSED_NUMBERS_SQL = f"""
WITH t AS ({SOURCE_FIELDS_TEMPERATURE_SQL}), s AS ({SOURCE_FIELDS_SEA_LEVEL_SQL}),
long AS (
    SELECT object_id, record_no, column_name, raw_text FROM (UNPIVOT (SELECT object_id, record_no, year, near_surface_temperature_anomaly FROM t)
        ON year, near_surface_temperature_anomaly INTO NAME column_name VALUE raw_text) u
    UNION ALL
    SELECT object_id, record_no, column_name, raw_text FROM (UNPIVOT (SELECT object_id, record_no, sea_level_church_and_white_2011, sea_level_uhslc, sea_level_average FROM s)
        ON sea_level_church_and_white_2011, sea_level_uhslc, sea_level_average INTO NAME column_name VALUE raw_text) v
)
SELECT * FROM long WHERE raw_text IS NOT NULL AND NOT regexp_matches(raw_text, '{_NUM}')
"""

GENERATION_SUMMARY_SQL = f"""
WITH t AS ({_all_fields_sql('temperature', ['entity', 'year'])}),
s AS ({_all_fields_sql('sea_level', ['entity', 'day'])}),
tv AS (SELECT object_id, entity, CASE WHEN regexp_matches(year, '{_NUM}') THEN TRY_CAST(year AS DOUBLE) END AS d FROM t),
ts AS (
    SELECT object_id, count(*) AS n_records,
           count(DISTINCT entity) + max(CASE WHEN entity IS NULL THEN 1 ELSE 0 END) AS n_entities,
           CAST(min(CASE WHEN isfinite(d) AND d = floor(d) THEN CAST(d AS BIGINT) END) AS VARCHAR) AS first_period,
           CAST(max(CASE WHEN isfinite(d) AND d = floor(d) THEN CAST(d AS BIGINT) END) AS VARCHAR) AS last_period
    FROM tv GROUP BY object_id
),
sv AS (SELECT object_id, entity,
              CASE WHEN regexp_matches(day, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS d
       FROM s),
ss AS (
    SELECT object_id, count(*) AS n_records,
           count(DISTINCT entity) + max(CASE WHEN entity IS NULL THEN 1 ELSE 0 END) AS n_entities,
           strftime(min(d), '%Y-%m-%d') AS first_period, strftime(max(d), '%Y-%m-%d') AS last_period
    FROM sv GROUP BY object_id
),
st AS (SELECT * FROM ts UNION ALL SELECT * FROM ss)
SELECT o.object_id, o.dataset, coalesce(st.n_records, 0) AS n_records, coalesce(st.n_entities, 0) AS n_entities,
       st.first_period, st.last_period
FROM lake_objects o LEFT JOIN st USING (object_id)
"""

LATE_LISTINGS_SQL = """
SELECT * FROM (
    SELECT object_id, object_name, generation,
           CAST(floor((epoch_us(listed_at) - epoch_us(uploaded_at)) / 1000000.0) AS BIGINT) AS lag_seconds,
           CAST(floor((epoch_us(listed_at) - epoch_us(uploaded_at)) / 1000000.0) AS BIGINT) > 3600 AS late,
           EXISTS (SELECT 1 FROM lake_objects n WHERE n.object_name = o.object_name
                   AND n.generation > o.generation AND n.listed_at < o.listed_at) AS out_of_order
    FROM lake_objects o
) x WHERE late OR out_of_order
"""
