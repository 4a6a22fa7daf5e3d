"""Date expressions: integer date keys, French month names, date buckets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December, as the mart's calendar shows them (French, lower case).
FRENCH_MONTH_NAMES = ("janvier", "février", "mars", "avril", "mai", "juin",
                      "juillet", "août", "septembre", "octobre", "novembre", "décembre")


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name_fr(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in FRENCH_MONTH_NAMES]), F.month(d))


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def date_literal_array(dates: Sequence[date]) -> Column:
    return F.array(*[F.lit(d) for d in dates])


def bucket_index(x: Column, dates: Sequence[date]) -> Column:
    """Index (0-based) of the first of the sorted ``dates`` that is on or after ``x``.

    Equals ``len(dates)`` when ``x`` is after every date. An event dated ``x``
    counts at date ``i`` exactly when ``i >= bucket_index(x)``. Written as a
    balanced binary search of ``CASE`` branches: about log2(len(dates))
    comparisons per row, all inside whole-stage code generation.
    """
    ds = sorted(set(dates))

    def search(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]; hi == len(ds) means "after every date".
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x <= F.lit(ds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(ds))
