"""Latest version per key, as a skew-safe aggregation.

Keeping the newest row per key is usually written as a ``row_number`` window,
which sends every version of a key to one task. Here the ordering is encoded
in a struct and the best row is a grouped ``min`` of that struct, which Spark
pre-aggregates on the map side, so a key with a huge number of versions
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last(c: Column) -> list[Column]:
    """Sort keys under which a smaller struct means a later, non-NULL time.

    The time is compared as the distance back to a fixed date without a time zone, so that a
    change of the clocks in the session's zone cannot swap two times.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return [c.isNull(), F.coalesce(epoch - c.cast("timestamp_ntz"), epoch - epoch)]


def asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), F.coalesce(c, F.lit(""))]


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` keys are smallest.

    ``order`` is a list of sort-key columns compared in turn (see
    :func:`desc_nulls_last` and :func:`asc_nulls_last`); fully identical rows
    are interchangeable. Returns ``key`` and the ``payload`` columns.
    """
    sort_fields = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    packed = F.struct(*sort_fields, *[F.col(p).alias(p) for p in payload])
    return (
        df.groupBy(key).agg(F.min(packed).alias("_best"))
        .select(key, *[F.col(f"_best.{p}").alias(p) for p in payload])
    )
