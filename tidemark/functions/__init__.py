"""Column-level functions: CSV field splitting, lenient and strict parsing, range buckets."""

from tidemark.functions.csv_fields import NULL_TOKENS, null_if_token, null_tokens, split_fields, unquote_field
from tidemark.functions.parsing import (
    NUMBER_PATTERN,
    coerce_text,
    coerce_double,
    is_number,
    coerce_long_strict,
    first_available,
    is_fractional_number,
    parse_day_strict,
    is_strict_day,
    parse_day_lenient,
    extract_year,
)
from tidemark.functions.buckets import range_bucket, bucket_label, range_boundaries

__all__ = [
    "NULL_TOKENS",
    "split_fields",
    "unquote_field",
    "null_if_token",
    "null_tokens",
    "first_available",
    "NUMBER_PATTERN",
    "coerce_text",
    "coerce_double",
    "is_number",
    "coerce_long_strict",
    "is_fractional_number",
    "parse_day_strict",
    "is_strict_day",
    "parse_day_lenient",
    "extract_year",
    "range_bucket",
    "bucket_label",
    "range_boundaries",
]
