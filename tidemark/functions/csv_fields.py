"""Split one CSV record held in a string column into its fields.

A record is one logical CSV line (it may contain quoted line breaks). Fields
are separated by commas; a field wrapped in double quotes may hold commas,
line breaks and doubled quotes. Splitting runs as JVM regex and higher-order
array expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens read as NULL (the default NA tokens of pandas.read_csv),
# besides the empty field.
NULL_TOKENS = [
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# One field, introduced by the comma we prepend to every record: either a
# properly closed quoted field followed by a delimiter or the end, or any run
# of non-comma characters. Possessive quantifiers keep java.util.regex
# iterative on long quoted annotations.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def unquote_field(field: Column) -> Column:
    """Remove wrapping quotes and collapse doubled quotes; other text is unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(record: Column) -> Column:
    """ARRAY<STRING> of the record's unquoted fields; nothing is trimmed.

    Records without a double quote (most of them) take a plain comma split;
    only quoted records go through the field pattern and unquoting.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1), unquote_field)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ",", -1))


def null_if_token(value: Column, tokens: list[str] | None = None) -> Column:
    """NULL for an empty field or one that equals a missing-value token exactly."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when((value != "") & ~value.isin(tokens), value)


def null_tokens(df, tokens: list[str] | None = None, columns: list[str] | None = None):
    """Apply `null_if_token` to every string column of `df` (or the listed ones)."""
    names = columns or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in names})
