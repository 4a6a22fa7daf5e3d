"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every distinct fingerprint gets a row of a pivot table: its Hamming distances to fixed reference
fingerprints. By the triangle inequality, two fingerprints within d bits differ by at most d in
every coordinate, so a pair whose largest coordinate difference is above d is discarded without
being compared, and only survivors are verified bit by bit.

Fingerprints of unrelated texts lie at about the same distance from any reference, so coordinates
alone cannot deal pairs out to tasks. That is done by blocks of bits: of b blocks, d differing
bits touch at most d, so a linked pair agrees on some b - d whole blocks and meets under that key.
No link is lost and no group is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import dealt_by_key, stored, unused_name, workers_import_this

PIVOTS = 16
_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text as a signed number; 0 for a text without words.

    ASCII letters are lower-cased. A bit is set where over half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), _AT_ONCE):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles[at:at + _AT_ONCE], repeat(42)))
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int) -> Column:
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of, "long")(text)


def links(fingerprints: DataFrame, most_bits: int, blocks: int = 6) -> DataFrame:
    """All pairs a < b of the distinct values of ``fingerprints`` (fingerprint) at most ``most_bits`` apart."""
    value = F.col("fingerprint")
    table = []
    for start in range(0, PIVOTS, 8):
        row = F.lit(0).cast("long")
        for i in range(8):
            distance = F.bit_count(value.bitwiseXOR(F.xxhash64(F.lit(start + i)))).cast("long")
            row = row.bitwiseOR(F.shiftleft(distance, 8 * i))
        table.append(row.alias(f"pivots{start // 8}"))
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, kept in enumerate(combinations(range(blocks), blocks - most_bits)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(value.bitwiseAND(F.lit(mask)), F.lit(n)))
    keyed = fingerprints.select("fingerprint", *table, F.explode(F.array(*keys)).alias("key"))

    near = F.lit(True)
    for p in range(PIVOTS // 8):
        for i in range(8):
            one, other = (F.shiftright(F.col(f"{side}.pivots{p}"), 8 * i).bitwiseAND(F.lit(255)) for side in "ab")
            near = near & (F.abs(one - other) <= most_bits)
    apart = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint")))
    pairs = dealt_by_key(keyed.alias("a")).join(keyed.alias("b"), (F.col("a.key") == F.col("b.key"))
                                  & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & (apart <= most_bits))
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node that each node of ``pairs`` (a, b) can reach: node, root.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Each step keeps components whole and at most as
    many pairs as before, and the rounds grow with the logarithm of the largest component.
    """
    pairs = stored(pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")), "links")

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    before = summary(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = stored(both.groupBy("high").agg(F.min("low").alias("least")).select(
            "high", F.least("high", "least").alias("least")), "least-neighbours")
        pairs = (dealt_by_key(both.where("low > high")).join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .where("high > low").distinct())
        pairs = stored(pairs, "links")
        least = stored(pairs.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours")
        smaller = dealt_by_key(pairs).join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = stored(smaller.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links")
        after = summary(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("root"))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _grouped(docs: DataFrame, shingle_words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their fingerprint instead of text, and the root and component_id of each fingerprint.

    The root, the smallest fingerprint of a group, tells groups apart. A component_id need not: ids can be null or repeated.
    """
    workers_import_this(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    rows = stored(docs.select(*others, fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = stored(components(links(distinct.select("fingerprint"), most_bits)), "components")
    rooted = dealt_by_key(distinct).join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows, stored(dealt_by_key(rooted).join(smallest, "root").select("fingerprint", "root", "component_id"), "named-fingerprints")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns fingerprint (a signed long) and component_id, the smallest doc_id of the group, with all columns but text.
    Texts without words, null ones included, have the fingerprint 0 and are linked like any other.
    Repeated rows stay; a null doc_id never becomes a component_id unless its group has no other.
    """
    rows, named = _grouped(docs, shingle_words, most_bits)
    others = [c for c in docs.columns if c != "text"]
    return dealt_by_key(rows).join(named.drop("root"), "fingerprint").select(*others, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3) -> DataFrame:
    """Keep one row of each group: the one with the smallest doc_id. All columns of ``docs`` stay as they are.

    Of rows that repeat the same id and text one is kept; null ids come last.
    """
    same = unused_name(docs, "text_hash")
    hashed = docs.withColumn(same, F.xxhash64("text"))
    rows, named = _grouped(hashed.select("doc_id", "text", F.col(same).alias("text_hash")), shingle_words, most_bits)
    groups = dealt_by_key(rows).join(named, "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    chosen = groups.groupBy("root").agg(first.alias("first")).select("first.id", "first.hash")
    rows = groups.groupBy("doc_id", "text_hash").count().withColumnRenamed("doc_id", "row_id").withColumnRenamed("text_hash", "row_hash")
    kept = stored(dealt_by_key(chosen).join(rows, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("hash") == F.col("row_hash")))
                  .select("id", "hash", (F.col("count") > 1).alias("repeated")), "kept-documents")

    def matching(repeated: bool) -> DataFrame:
        wanted = kept.where(F.col("repeated") == repeated)
        return dealt_by_key(hashed).join(wanted, (hashed[same] == wanted["hash"]) & hashed["doc_id"].eqNullSafe(wanted["id"]), "left_semi")

    return matching(False).unionByName(matching(True).dropDuplicates(["doc_id", same])).drop(same)
