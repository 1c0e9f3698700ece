"""Bind CSV records to their file's header, by exact column name.

Each object's record 0 is its header. Data records are split into fields
(`tidemark.functions.split_fields`) and each wanted column takes the field at
the position of its name in the header: exact, case-sensitive match, first
occurrence on repeats. Missing trailing fields and columns absent from the
header are NULL; surplus fields are ignored.

Scale: the header table has one row per object, far smaller than the records.
It is written out once, so Spark knows its size in bytes and broadcasts it when it
is small. Otherwise both sides are shuffled, and adaptive execution splits the
partition of a hot object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.csv_fields import NULL_TOKENS, null_if_token, split_fields
from tidemark.session import fresh_dir
from tidemark.sources.lake import spread

def headers(records: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per object in `objects`: object_id and its header field list (NULL if absent)."""
    head = records.where(F.col("record_no") == 0).select(
        "object_id", split_fields(F.col("record")).alias("header")
    )
    # Repeated record 0 rows are copies; keep one.
    head = head.dropDuplicates(["object_id"])
    # Kept as a file: read once for validation and binding, and Spark knows its size in bytes.
    path = fresh_dir(records.sparkSession, "headers")
    objects.join(head, "object_id", "left").write.parquet(path)
    return records.sparkSession.read.parquet(path)


def data_fields(
    records: DataFrame,
    header_table: DataFrame,
    columns: list[str],
    tokens_to_null: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Data records of the objects in `header_table`, with `columns` bound by header name.

    Output: object_id, record_no, the header-table columns listed in `keep`, one
    STRING column per name in `columns`, and `n_fields` (the record's field count).
    With `tokens_to_null`, empty fields and missing-value tokens become NULL.
    """
    keep = keep or []
    positions = header_table.select(
        "object_id",
        *keep,
        *[F.array_position(F.col("header"), name).alias(f"_pos_{i}") for i, name in enumerate(columns)],
    )
    # Joined first, so that only records of the wanted objects are split.
    data = spread(records.where(F.col("record_no") > 0)).join(positions, "object_id")
    bound = data.withColumn("_fields", split_fields(F.col("record")))
    cols = []
    for i, name in enumerate(columns):
        # array_position is 1-based and 0 when absent; get() is 0-based and NULL outside.
        value = F.get(F.col("_fields"), F.col(f"_pos_{i}").cast("int") - 1)
        cols.append((null_if_token(value) if tokens_to_null else value).alias(name))
    return bound.select(
        "object_id", "record_no", *keep, *cols, F.size("_fields").alias("n_fields")
    )


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Test SQL fragments (DuckDB dialect). FIELDS_SQL splits and unquotes every
# record of the objects selected by {objects}, binds the data records to their
# header by exact name and turns empty fields and missing-value tokens into NULL.
SPLIT_RECORD_SQL = (
    "list_transform(regexp_extract_all(',' || {record}, "
    "',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)"
)

NULL_TOKENS_SQL = _sql_list(["", *NULL_TOKENS])

FIELDS_SQL = """
WITH objs AS ({objects}),
rec AS (
    SELECT r.object_id, r.record_no, """ + SPLIT_RECORD_SQL.format(record="r.record") + """ AS fields
    FROM {records} r JOIN objs USING (object_id)
),
hdr AS (SELECT DISTINCT object_id, fields AS header FROM rec WHERE record_no = 0),
raw AS (
    SELECT rec.object_id, rec.record_no, len(rec.fields) AS n_fields, {picks}
    FROM rec LEFT JOIN hdr USING (object_id)
    WHERE rec.record_no > 0
)
SELECT object_id, record_no, {nullified} FROM raw
"""


def fields_sql(objects_sql: str, records: str, columns: list[str], tokens_to_null: bool = True) -> str:
    """Render FIELDS_SQL for the given object selection and columns."""
    picks = ", ".join(f"rec.fields[list_position(hdr.header, '{c}')] AS {c}" for c in columns)
    if tokens_to_null:
        nullified = ", ".join(
            f"CASE WHEN {c} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" for c in columns
        )
    else:
        nullified = ", ".join(columns)
    return FIELDS_SQL.format(objects=objects_sql, records=records, picks=picks, nullified=nullified)
