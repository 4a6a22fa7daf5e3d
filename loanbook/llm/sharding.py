"""Shards of nearly equal bytes for documents whose copies must stay together.

Equal texts form one indivisible group. The groups are placed by multiway Karmarkar-Karp
differencing: every item starts as a partial partition with one filled shard, and the two
partial partitions with the largest spread are combined in opposite order until one is left.

Differencing needs all its items in one place, so Spark first reduces the corpus to a number of
items that does not depend on its size. A group above ``1 / (shards * bundles)`` of all bytes is
an item of its own (there can be at most that many); the others are summed into as many bundles
by the hash of their text. Only these sums reach the driver, and documents find their shard by
looking up the group or the bundle.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import stored


def difference(sizes: Sequence[int], shards: int) -> list[int]:
    """The shard of each item, by multiway Karmarkar-Karp differencing.

    Ties go to the earlier item. No items give an empty list.
    """
    heap = []
    for i, size in enumerate(sizes):
        heap.append((-size, i, [0] * (shards - 1) + [size], [[] for _ in range(shards - 1)] + [[i]]))
    heapq.heapify(heap)
    order = len(sizes)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        joined = []
        for total, own, other_total, other in zip(sums, members, reversed(other_sums), reversed(other_members)):
            if len(own) < len(other):
                own, other = other, own
            own.extend(other)
            joined.append((total + other_total, own))
        joined.sort(key=lambda x: x[0])
        sums, members = [x[0] for x in joined], [x[1] for x in joined]
        heapq.heappush(heap, (sums[0] - sums[-1], order, sums, members))
        order += 1
    out = [0] * len(sizes)
    for shard, items in enumerate(heap[0][3] if heap else []):
        for i in items:
            out[i] = shard
    return out


def byte_balanced_shards(docs: DataFrame, shards: int, bundles: int = 256) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and slot, the row's
    place in its shard, without gaps from 0. Equal texts share a shard, and a null text counts as an
    empty one. A group larger than a fair share gets a shard to itself.
    Repeated rows and repeated ids are placed like any other row; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = shards * bundles
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("copies"),
    ).withColumn("bundle", F.pmod(F.xxhash64("copies"), F.lit(parts)).cast("int")), "shard-sizes")

    total = rows.agg(F.sum("size")).first()[0] or 0
    large = [r.asDict() for r in rows.groupBy("copies", "bundle").agg(F.sum("size").alias("size"))
             .where(F.col("size") * parts > total).orderBy("copies").collect()]
    bundled = dict(rows.groupBy("bundle").agg(F.sum("size")).collect())
    for group in large:
        bundled[group["bundle"]] -= group["size"]
    small = sorted(b for b, size in bundled.items() if size)
    placed = difference([g["size"] for g in large] + [bundled[b] for b in small], shards)

    own = spark.createDataFrame([(g["copies"], s) for g, s in zip(large, placed)], "copies string, own_shard int")
    shared = spark.createDataFrame(list(zip(small, placed[len(large):])), "bundle int, bundle_shard int")
    sharded = (rows.join(F.broadcast(own), "copies", "left").join(F.broadcast(shared), "bundle", "left")
               .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard")))
    return _numbered(sharded)


def _numbered(sharded: DataFrame) -> DataFrame:
    """Add slot. Each task numbers its own rows; a small table of counts gives each task its offsets."""
    place = F.monotonically_increasing_id()
    rows = stored(sharded.sortWithinPartitions("shard").withColumn("place", place)
                  .withColumn("task", F.shiftright("place", 33)), "shard-rows")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
               .select("shard", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (rows.join(offsets, ["shard", "task"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")))
