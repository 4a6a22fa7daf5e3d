"""Many-to-one lookups that stay balanced when the lookup key is often NULL.

A NULL key matches nothing, but a shuffle join still hashes every NULL-key row
to the same partition: when a third of the facts have no client or no
application, one task would receive all of them. Before the join, a NULL key
is replaced by a value that is distinct per row and can never match a real
key (a negative number for integer keys, a text starting with a control
character for text keys), derived from the row itself so that recomputation
is deterministic. When the dimension is small, adaptive execution broadcasts
it and no shuffle happens at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPREAD = 1_000_003


def spread_null_key(key: Column, salt: Column, key_type: T.DataType) -> Column:
    """``key``, or for a NULL key a never-matching value spread by ``salt``."""
    if isinstance(key_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        spread = -(F.pmod(F.xxhash64(salt), F.lit(_SPREAD)) + 1)
        return F.coalesce(key.cast("long"), spread)
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0001"), F.xxhash64(salt).cast("string")))


def lookup(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], salt: Sequence[str],
           dim_key: str | None = None) -> DataFrame:
    """Left join ``df`` to the unique-keyed ``dim`` on ``key``, adding ``columns``.

    ``salt`` names columns of ``df`` that tell its rows apart (the row's own
    identifier), used only to spread rows with a NULL key.
    """
    dim_key = dim_key or key
    key_type = df.schema[key].dataType
    spread = spread_null_key(F.col(key), F.concat_ws("|", *[F.col(s).cast("string") for s in salt]), key_type)
    probe_type = "long" if isinstance(key_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) else "string"
    right = dim.select(F.col(dim_key).cast(probe_type).alias("_lookup_key"),
                       *[F.col(c) for c in columns])
    out = df.withColumn("_lookup_key", spread).join(right, "_lookup_key", "left").drop("_lookup_key")
    return out
