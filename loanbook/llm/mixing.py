"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Blocks of equal numbers of words are allocated to the sources by highest quotients
``votes / (2k - 1)``, a source's votes being its target. Documents are dealt to shards by a seeded hash,
and each shard has its part of a source's blocks, in proportion to the source's words there. Parts are
rounded as running totals, so that they add up to the source's blocks however thinly its documents are
spread. In each shard a source fills its part in seeded order: whole passes first, then words from the
front of the line.

Only quotients that can decide a seat are listed. With ``n`` sources, the divisor
``votes / (blocks - n/2)`` hands out no more blocks than there are and ``votes / (blocks + n/2)``
no fewer, so the seats between those two, about two for each source, are ranked and the rest
are given at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import WORD, dealt_by_key, stored, unused_name
from loanbook.operators.keys import dense_key


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add target (words) to ``sources`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all
    words. A target stops at ``most`` times its source's size and the excess goes to the others by
    weight, until none is above.
    """
    ranked = dense_key(sources.withColumn("no_name", F.col("source").isNull()), ["no_name", "source"], "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    weighed = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("cap")
        total, held, free = weighed.agg(
            F.sum("source_size") * share, F.sum(F.when(full, F.col("cap"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            break
        higher = (total - (held or 0)) / free
        if higher <= level:
            break
        level = higher
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(level), "cap").alias("target"))


def block_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """The quota (blocks) of each row of ``sources`` (source, votes) by Sainte-Laguë's method."""
    votes, n = sources.agg(F.sum("votes"), F.count(F.lit(1))).first()
    votes, half = votes or 0.0, n / 2
    blocks = int(votes / block_words + 0.5)
    seats = lambda divisor: F.floor(F.col("votes") / F.lit(divisor) + 0.5)
    sure = F.greatest(seats(votes / (blocks - half)) - 1, F.lit(0)) if votes and blocks > half else F.lit(0)
    most = F.when(F.col("votes") > 0, seats(votes / (blocks + half)) + 1).otherwise(0) if votes else F.lit(0)
    bounds = sources.select("source", "votes", sure.cast("long").alias("sure"), most.cast("long").alias("most"))
    left = blocks - (bounds.agg(F.sum("sure")).first()[0] or 0)
    seated = (
        bounds.where(F.col("most") > F.col("sure")).withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .select("source", "seat", F.col("source").isNull().alias("no_name"), (-F.col("votes") / (2 * F.col("seat") - 1)).alias("order"))
    )
    won = dense_key(seated, ["order", "no_name", "source", "seat"], "place", "long").where(F.col("place") <= left)
    return (bounds.select("source", F.col("sure").alias("blocks")).unionByName(won.select("source", F.lit(1).cast("long").alias("blocks")))
            .groupBy("source").agg(F.sum("blocks").alias("quota")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 64, shard_words: int = 250_000, seed: int = 7) -> DataFrame:
    """How many words of each row of ``docs`` (doc_id, text, source) a mix of the sources takes.

    Returns doc_id, source, size (words), source_size, target (its source's words in the mix) and
    taken, at most ``most`` times size. Reruns agree. A null text has no words and gives none; null
    sources are one source, the last. Repeated rows count each time; an empty table gives an empty result.
    """
    rows = stored(docs.select(
        "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("line")), "mix-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = stored(sources, "mix-targets")
    shards = -(-(rows.agg(F.sum("size")).first()[0] or 1) // shard_words)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("line"), F.lit(shards)))

    quotas = block_quotas(sources.select("source", F.coalesce("target", F.lit(0.0)).alias("votes")), block_words)
    quotas = (sources.alias("s").join(quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source")))
              .select("s.source", "source_size", "target",
                      F.least(F.col("quota") * block_words, F.floor(F.col("source_size") * most)).alias("words")))
    until = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = rows.groupBy("shard", "source").agg(F.sum("size").alias("cell_size")).withColumn("reached", F.sum("cell_size").over(until))
    cells = cells.alias("c").join(quotas.alias("q"), F.col("c.source").eqNullSafe(F.col("q.source"))).select(
        "shard", "c.source", "cell_size", "reached", "source_size", "target", F.coalesce("words", F.lit(0)).cast("decimal(19,0)").alias("words"))
    # Decimals, since these products can pass 64 bits.
    part = lambda until: F.coalesce(F.expr(f"(words * cast({until} as decimal(19,0))) div nullif(source_size, 0)"), F.lit(0))
    cells = stored(cells.select("shard", "source", "cell_size", "source_size", "target",
                                (part("reached") - part("reached - cell_size")).alias("quota")), "mix-cells")

    line = Window.partitionBy("r.shard", "r.source").orderBy("line", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(line), F.lit(0))
    passes = F.coalesce(F.floor(F.try_divide("quota", "cell_size")), F.lit(0))
    rest = F.col("quota") - passes * F.col("cell_size")
    same = (F.col("r.shard") == F.col("c.shard")) & F.col("r.source").eqNullSafe(F.col("c.source"))
    return (rows.alias("r").join(cells.alias("c"), same)
            .select("doc_id", "r.source", "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.least(rest - before, "size"), F.lit(0))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, in whole documents: none, once or more.

    All columns stay. ``mix`` are parameters of ``mix_sources``.
    """
    copies, same = unused_name(docs, "copies"), unused_name(docs, "text_hash")
    taken = mix_sources(docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text", "source"), **mix)
    times = taken.groupBy("doc_id").agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times")).where("times > 0")
    times = stored(times.select(F.col("doc_id.doc_id").alias("id"), "doc_id.hash", "times"), "mix-copies")
    hashed = docs.withColumn(same, F.xxhash64("text"))
    joined = dealt_by_key(hashed).join(times, (hashed[same] == times["hash"]) & hashed["doc_id"].eqNullSafe(times["id"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias(copies)).drop(copies)
