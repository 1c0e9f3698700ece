"""Integer range buckets: the decade layout of the fact tables.

`range_bucket` mirrors a RANGE_BUCKET over the boundaries start, start+step,
..., end: values in [start, end) fall in half-open ranges labelled by their
start, earlier values in one edge bucket labelled start-step and values from
end on in one labelled end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START, END, STEP = 1850, 2100, 10


def range_boundaries(start: int = START, end: int = END, step: int = STEP) -> Column:
    """ARRAY<BIGINT> of the inclusive boundaries start..end."""
    return F.sequence(F.lit(start).cast("long"), F.lit(end).cast("long"), F.lit(step).cast("long"))


def range_bucket(value: Column, start: int = START, end: int = END, step: int = STEP) -> Column:
    """BIGINT label of the range that holds `value`."""
    n = (end - start) // step
    idx = F.width_bucket(value, F.lit(start), F.lit(end), F.lit(n))
    return (F.lit(start - step) + F.lit(step) * idx).cast("long")


def bucket_label(value: int, start: int = START, end: int = END, step: int = STEP) -> int:
    """The same label for a Python integer, used to prune partitions for a year range."""
    if value < start:
        return start - step
    if value >= end:
        return end
    return start + (value - start) // step * step
