"""Lenient number parsing and strict year and day typing.

Numbers: a field that matches NUMBER_PATTERN becomes that double, anything else
NULL (so `1d`, `0x1p3`, `1,000` and `NaN ` are NULL, while ` 0.125`, `+.5`,
`1.5e1` and `inf` parse). Years must be whole and finite and days must be real
calendar dates written Y-M-D; violations raise an error inside the Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, or a signed infinity, with optional
# surrounding white space, matched without regard to case.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*$"

# A four-digit year, one- or two-digit month and day, joined by hyphens.
DAY_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def coerce_text(value: Column, null_as: str | None = None) -> Column:
    """Text as is; NULL stays NULL unless `null_as` names a replacement."""
    text = value.cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))


def is_number(value: Column) -> Column:
    return value.rlike(NUMBER_PATTERN)


def coerce_double(value: Column) -> Column:
    """DOUBLE for text that passes the number rule, else NULL; the row stays."""
    return F.when(is_number(value), F.trim(value).try_cast("double"))


def is_fractional_number(value: Column) -> Column:
    """True when the text is a number but not a finite whole one (e.g. 1993.5, inf)."""
    d = coerce_double(value)
    return d.isNotNull() & (F.isnan(d) | (F.abs(d) == float("inf")) | (d % 1 != 0))


def is_invalid_year(value: Column) -> Column:
    """True for a number that no whole year column can hold: fractional, infinite or huge."""
    return is_fractional_number(value) | (F.abs(coerce_double(value)) >= 9.2e18)


def coerce_long_strict(value: Column, what: str = "year") -> Column:
    """BIGINT for whole numbers, NULL for missing or non-numeric text.

    A fractional, infinite or huge value fails the Spark job, naming the text.
    """
    d = coerce_double(value)
    bad = is_invalid_year(value)
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"fractional or infinite {what}: "), value)),
    ).otherwise(d.cast("long"))


def is_strict_day(value: Column) -> Column:
    """True for text that is a real calendar date written as Y-M-D."""
    return value.rlike(DAY_PATTERN) & F.try_to_date(value, "yyyy-M-d").isNotNull()


def parse_day_lenient(value: Column) -> Column:
    """DATE for strict day text, NULL otherwise (used by profiling queries)."""
    return F.when(value.rlike(DAY_PATTERN), F.try_to_date(value, "yyyy-M-d"))


def parse_day_strict(value: Column) -> Column:
    """DATE; NULL passes, any other text that is not a real Y-M-D date fails the job."""
    return F.when(value.isNull(), F.lit(None).cast("date")).when(
        is_strict_day(value), F.try_to_date(value, "yyyy-M-d")
    ).otherwise(
        F.raise_error(F.concat(F.lit("malformed day: "), value)).cast("date")
    )


def extract_year(day: Column) -> Column:
    return F.year(day).cast("long")


def first_available(*cols: Column) -> Column:
    """The first non-NULL of the given series, in order (the fallback chain)."""
    return F.coalesce(*cols)
