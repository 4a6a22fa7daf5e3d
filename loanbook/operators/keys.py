"""Dense surrogate keys numbered by business-key order.

``row_number()`` over an unpartitioned window would pull the whole table
into one task. Instead the table is range-partitioned on the business key and
sorted within partitions; every row gets its position inside its partition,
and the per-partition counts (one number per partition, collected) give each
partition its offset. Keys are 1..n in business-key order, so a rerun on the
same input gives the same keys however the data is partitioned.

The range bounds come from sampling, and a recomputed input may arrive in
another order, so the numbered rows are checkpointed (to the session's
checkpoint folder) before positions and counts are read: both then come from
the same partitioning, and the lineage is cut for any later recovery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def dense_key(df: DataFrame, business_key: Sequence[str], key_name: str, key_type: str = "int",
              partitions: int | None = None) -> DataFrame:
    """Add ``key_name``: 1 for the smallest ``business_key``, then 2, 3 ...

    ``business_key`` must be unique in ``df``.
    """
    keys = list(business_key)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    )
    numbered = reliable_checkpoint(numbered)
    # One small row per partition: the counts come back to the driver as an offset table.
    counts = dict(numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt")).collect())
    offsets, running = [], 0
    for part in range(n):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part").cast("int") + 1)
    return (
        numbered.withColumn(key_name, (offset + F.col("_pos") + 1).cast(key_type))
        .drop("_mid", "_part", "_pos")
    )


def kept_key(df: DataFrame, business_key: Sequence[str], key_name: str, numbered: DataFrame, above: int = 0) -> DataFrame:
    """Add ``key_name``: the number that a row's ``business_key`` has in ``numbered``, else a new one.

    New numbers follow the largest in ``numbered``, or ``above`` if that is larger, in business-key order.
    ``business_key`` must be unique in both tables and never null.
    """
    keys = list(business_key)
    found = reliable_checkpoint(df.join(numbered.select(*keys, key_name), keys, "left"))
    last = max(above, numbered.agg(F.max(key_name)).first()[0] or 0)
    new = dense_key(found.where(F.col(key_name).isNull()).drop(key_name), keys, key_name, key_type="bigint")
    new = new.withColumn(key_name, (F.col(key_name) + last).cast(numbered.schema[key_name].dataType))
    return found.where(F.col(key_name).isNotNull()).unionByName(new)
