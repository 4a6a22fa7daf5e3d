"""Source mixes on invented documents: quotas against a plain count of seats, and the mix inside each shard."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanbook.llm.mixing import block_quotas, mix_sources


def test_quotas_equal_a_plain_count_of_seats(spark):
    rng = random.Random(3)
    votes = {name: rng.choice([0.0, 5.0, rng.random() * 5000]) for name in "abcdefghijk"} | {None: 700.0}
    seats = Counter()
    for _ in range(int(sum(votes.values()) / 64 + 0.5)):
        seats[min(votes, key=lambda s: (-votes[s] / (2 * seats[s] + 1), s is None, s or ""))] += 1
    rows = block_quotas(spark.createDataFrame(list(votes.items()), "source string, votes double"), 64).collect()
    assert {r.source: r.quota for r in rows if r.quota} == dict(seats)


@pytest.mark.parametrize("shard_words", [3000, 10**9])
def test_every_shard_has_its_share_of_each_source(spark, shard_words):
    rng = random.Random(8)
    rows = [(i, "w " * rng.choice([1, 10, 90]), rng.choice("aaaaaaab") if i % 100 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, shard_words=shard_words).collect()
    assert all(0 <= r.taken <= 2 * r.size for r in mixed) and len(mixed) == len(rows)
    size, taken = Counter(), Counter()
    for r in mixed:
        size[r.source] += r.size
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 64 for r in mixed)
    shards = -(-sum(size.values()) // shard_words)
    text = {i: (t, s) for i, t, s in rows}
    placed = spark.createDataFrame([(r.doc_id, text[r.doc_id][0], r.source, r.size, r.taken) for r in mixed],
                                   "doc_id long, text string, source string, size long, taken long")
    shard = F.pmod(F.xxhash64(F.xxhash64("doc_id", "text", F.lit(7))), F.lit(shards))
    for r in placed.groupBy(shard.alias("shard"), "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.size * taken[r.source] / size[r.source]) <= 1
