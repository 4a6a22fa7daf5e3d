"""The prefix tree of conversations: which opening turns are shared, and what storing them once saves.

A node is a distinct sequence of opening turns. Each turn is reduced to a 16-byte digest before
anything is shuffled, and a conversation's prefixes are digests of the prefix before and the next
turn. A count-min sketch of all prefix digests then screens them: its estimate is never too low, so
an estimate of one proves that no other conversation begins like this. Everything below such a
prefix is the conversation's own tail and is returned on the spot; only prefixes that may be
shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import stored, workers_import_this

_ROOT = bytes(16)
_ROWS_AT_ONCE = 1 << 15
_CHUNK = 1 << 16
#: Nodes with at least this share of all prefixes are looked up in a broadcast table; there can be no more than its inverse.
_HOT = 1 / 4096
#: Conversation ids that end at one node are listed in blocks of this many consecutive numbers.
_BLOCK = 4096

_PREFIX = "conv_id long, depth long, node_a long, node_b long, parent_a long, parent_b long, size long, ends boolean"


def _turn_rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One small row a turn, and one without a digest for each listed conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.substr(1, 24).alias("start"), digest.alias("digest"),
                        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.where(F.col("conv_id").isNotNull())


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of conversations whose turns follow each other; one row is held back to know where they end."""
    kept: list[tuple] = []

    def rows(found: list[tuple]) -> pa.RecordBatch:
        conv, depth, node, parent, size, ends = zip(*found)
        lanes = [np.frombuffer(b"".join(x), np.int64).reshape(-1, 2) for x in (node, parent)]
        columns = [conv, depth, *(pa.array(np.ascontiguousarray(lane[:, i])) for lane in lanes for i in (0, 1)), size, ends]
        kinds = [pa.int64()] * 7 + [pa.bool_()]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["conv_id", "depth", "node_a", "node_b", "parent_a", "parent_b", "size", "ends"])

    last, node = None, _ROOT
    for batch in batches:
        for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "size"))):
            if last is None or last[0] != conv:
                if last is not None:
                    kept.append((*last, True))
                last, node = (conv, 0, _ROOT, _ROOT, 0), _ROOT
            if digest is not None:
                kept.append((*last, False))
                below = xxhash.xxh3_128_digest(node + digest)
                last, node = (conv, last[1] + 1, below, node, size), below
        if len(kept) >= _ROWS_AT_ONCE:
            yield rows(kept)
            kept = []
    if last is not None:
        yield rows([*kept, (*last, True)])


class SharedPrefixes:
    """A count-min sketch that only tells whether a digest was counted more than once: two rows of bits."""

    def __init__(self, bits: list[np.ndarray]):
        self.bits = bits

    def maybe(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether digests may have been counted more than once; no is certain."""
        held = [row[(at := lane & (8 * len(row) - 1)) >> 3] >> (at & 7).astype(np.uint8) & 1 for row, lane in zip(self.bits, (a, b))]
        return (held[0] & held[1]).astype(bool)


def screen(prefixes: DataFrame, most_cells: int) -> SharedPrefixes:
    """Count all nodes of ``prefixes`` in two rows of cells, four for each prefix but at most ``most_cells`` a row.

    Each task counts its own rows, up to two; the tables are added up by chunks, and one bit a cell comes back.
    """
    width = max(1 << 12, min(most_cells, 1 << (4 * prefixes.count()).bit_length()))

    def emit(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        flat = cells.reshape(-1)
        for at in range(0, len(flat), _CHUNK):
            if (part := flat[at:at + _CHUNK]).any():
                yield pa.RecordBatch.from_arrays([pa.array([at // _CHUNK]), pa.array([part.tobytes()], pa.binary())], ["chunk", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((2, width), np.uint8)
        for batch in batches:
            for row, lane in zip(cells, ("node_a", "node_b")):
                at, n = np.unique(batch.column(lane).to_numpy() & (width - 1), return_counts=True)
                row[at] = np.minimum(row[at] + np.minimum(n, 2), 2)
        yield from emit(cells)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(*(batch.column(c).to_pylist() for c in ("chunk", "cells"))):
                counted = np.frombuffer(part, np.uint8)
                sums[chunk] = np.minimum(sums[chunk] + counted, 2) if chunk in sums else counted
        for chunk, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary())],
                                             ["chunk", "cells"])

    kind = "chunk long, cells binary"
    bits = np.zeros(2 * width // 8, np.uint8)
    for row in prefixes.select("node_a", "node_b").mapInArrow(count, kind).repartition("chunk").mapInArrow(add, kind).collect():
        part = np.frombuffer(row.cells, np.uint8)
        bits[row.chunk * _CHUNK // 8:][:len(part)] = part
    return SharedPrefixes(list(bits.reshape(2, -1)))


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids in ``ends`` (node_a, node_b, conv_id), ascending and comma-joined.

    Ids are joined in bounded blocks, which a task then reads in order, so that no list is ever held whole.
    """
    blocks = ends.groupBy("node_a", "node_b", F.floor(F.col("conv_id") / _BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[int, int, str]] = []
        node, state = None, None
        for batch in batches:
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "ids"))):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if len(done) > _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node_a", "node_b", "ids"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, (*node, state.hexdigest()))], ["node_a", "node_b", "ids"])

    return (blocks.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "block")
            .mapInArrow(digest, "node_a long, node_b long, ids string"))


def _shared_nodes(prefixes: DataFrame) -> DataFrame:
    """The exact nodes of ``prefixes``: every row of theirs is grouped, and hot nodes are summed before the shuffle.

    A node belongs to its smallest conversation. Its children, leaves and savings are sums over its
    conversations, since each conversation counts only the nodes that belong to it.
    """
    node = ["node_a", "node_b"]
    common = stored(prefixes.groupBy(*node).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner"), F.min("ends").alias("leaf"))
                    .where("n > 1"), "common-prefixes")
    hot = F.col("n") >= _HOT * prefixes.count()
    rename = {"n": "hot_n", "owner": "hot_owner", "leaf": "hot_leaf"}
    found = prefixes.join(F.broadcast(common.where(hot).withColumnsRenamed(rename)), node, "left")
    # Rows of hot nodes have their answer; another key keeps them from meeting in one task.
    key = F.when(F.col("hot_n").isNull(), F.col("node_a")).otherwise(F.xxhash64("conv_id", "depth"))
    cold = common.where(~hot).withColumnsRenamed({"node_a": "key_a", "node_b": "key_b"})
    found = found.withColumns({"key_a": key, "key_b": F.col("node_b")}).join(cold, ["key_a", "key_b"], "left").select(
        "conv_id", "depth", *node, "size", "ends", F.coalesce("hot_n", "n", F.lit(1)).alias("n"),
        F.coalesce("hot_owner", "owner", "conv_id").alias("owner"), F.coalesce("hot_leaf", "leaf", "ends").alias("leaf"))

    path = Window.partitionBy("conv_id").orderBy("depth")
    whole = path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    own = F.col("owner") == F.col("conv_id")
    # Where the next prefix is missing here, it was returned as part of the conversation's own tail.
    near = lambda step, move: F.when(move("depth").over(path) == F.col("depth") + step, move("owner").over(path)).otherwise(F.col("conv_id"))
    rows = found.select(
        *node, "conv_id", "depth",
        F.when(own & (F.col("depth") > 0), near(-1, F.lag)).alias("parent"),
        F.when(~F.col("ends") & (near(1, F.lead) == F.col("conv_id")), 1).otherwise(0).alias("children"),
        F.when(F.max("ends").over(whole), F.max(F.when(F.col("ends") & F.col("leaf") & own, 1).otherwise(0)).over(whole)).otherwise(1).alias("leaves"),
        F.sum(F.when(own, (F.col("n") - 1) * F.col("size")).otherwise(0)).over(below).alias("saved"))
    ids = _digests_of_ids(prefixes.where("ends").select(*node, "conv_id"))
    return rows.unionByName(ids, allowMissingColumns=True).groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent_conv_id"),
        F.count("conv_id").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.coalesce(F.max("ids"), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")).drop(*node)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 26) -> DataFrame:
    """The distinct opening sequences of the conversations in ``turns`` (conv_id, turn, role, text), one row each.

    Turns follow by number, those without one first; equal numbers follow by role, then by the start of
    the text. A null role or text is empty, and repeated rows are turns of their own. Rows without a
    conv_id belong to no conversation and are left out; other columns are ignored. ``conversations``
    (conv_id) may name conversations that have no turn. Without any conversation there is no node.

    Returns conv_id (the smallest conversation that begins like this) and depth (turns), which tell nodes
    apart; parent_conv_id (of the node one turn shorter; null for the root, which has no turn); n_convs;
    n_children; n_leaves (nodes without children in the subtree, itself included); saved_tokens (bytes of
    text that the subtree saves by storing shared turns once); and ends_sha256, the SHA-256 of the ids of
    conversations with no further turn, ascending and comma-joined.

    The sketch takes at most ``most_cells`` bits a row. Where a larger corpus fills it, more prefixes are
    grouped exactly and the result stays the same.
    """
    spark = turns.sparkSession
    workers_import_this(spark)
    order = ["conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "role", "start", "digest"]
    rows = _turn_rows(turns, conversations).repartition("conv_id").sortWithinPartitions(*order)
    prefixes = stored(rows.select("conv_id", "digest", "size").mapInArrow(_walk, _PREFIX), "prefixes")
    sent = spark.sparkContext.broadcast(screen(prefixes, most_cells))

    @F.pandas_udf("boolean")
    def may_be_shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(sent.value.maybe(a.to_numpy(), b.to_numpy()))

    # A child of a prefix that only one conversation has is in that conversation's own tail.
    screened = prefixes.withColumn("shared", (F.col("depth") == 0) | may_be_shared("parent_a", "parent_b"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = screened.where("not shared").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("ends"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(F.lit("")).cast("binary"), 256).alias("ends_sha256"))
    kept = stored(screened.where("shared").drop("shared", "parent_a", "parent_b"), "shared-prefixes")
    return _shared_nodes(kept).select(*tails.columns).unionByName(tails)
