"""Numeric expressions with the blank-aware semantics of report measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b`` as a double; NULL when either side is NULL or ``b`` is 0."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def blank_subtract(a: Column, b: Column) -> Column:
    """``a - b`` where a missing side counts as 0, NULL only when both are missing."""
    return F.coalesce(a - b, a, -b)


def count_distinct_with_null(c: Column) -> Column:
    """Exact distinct count in which a NULL, when present, counts as one more value."""
    return (F.count_distinct(c) + F.max(c.isNull().cast("int"))).cast("long")


def null_if_zero_rows(value: Column, rows: Column) -> Column:
    return F.when(rows > 0, value)
