"""Toxic passages as maximum-scoring segments of word log-odds.

Words are scored by how much likelier they are in toxic than in clean texts. The log-odds ratio has
an informative Dirichlet prior, the words' frequency in both classes together, and counts only where
it is large against its standard error. Every other word costs the little that its absence of
evidence is worth, so the expected score of a clean text is negative.

A linear scan then finds all maximal segments: those that cannot be extended or split for a higher
score. Their scores are log-likelihood ratios, for which extreme-value theory gives the number of
segments at least as high in a clean text of the same length: K * words * exp(-score). A document's
score weighs the chance of its best passage against the share of toxic texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import hash_share, stored, workers_import_this

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicWords:
    """The scores of telling words, the cost of any other word, K, and the share of toxic texts."""

    scores: dict[str, float]
    cost: float
    k: float
    share: float


def fit(docs: DataFrame, labels: DataFrame, rows: int = 8000, prior: float = 0.05, least_z: float = 3.0,
        least_texts: int = 3) -> ToxicWords:
    """Learn word scores from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    About ``rows`` labelled documents of each class are used, chosen by a hash of their id. The prior
    weighs ``prior`` times as much as the counts. A word counts once for each text, and texts that agree on
    the four words of lowest hash count as one, so that copies of a text prove nothing: near copies nearly
    always agree on them, and different texts do not. Equal rows give the same model in any order.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    classes = dict(known.groupBy("toxic").count().collect())
    share = (classes.get(1, 0) + 1) / (sum(classes.values()) + 2)
    part = F.when(F.col("toxic") == 1, rows / max(classes.get(1, 0), 1)).otherwise(rows / max(classes.get(0, 0), 1))
    chosen = known.where(hash_share(F.xxhash64("doc_id"), part))
    split = (docs.join(F.broadcast(chosen), "doc_id").where("text is not null")
             .select("toxic", F.array_remove(F.split(F.lower("text"), r"[^\p{L}]+"), "").alias("words"))
             .select("toxic", F.size("words").alias("n"), F.array_distinct("words").alias("words")))
    lowest = F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 4)
    texts = split.withColumn("copies", F.xxhash64(lowest))
    one = texts.groupBy("copies", "toxic").agg(F.min(F.struct("n", F.array_sort("words").alias("words"))).alias("first")).select("toxic", "first.*")
    one = stored(one, "labelled-texts")
    totals = {r["toxic"]: (r["texts"], r["words"], r["distinct"]) for r in one.groupBy("toxic").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("n").alias("words"), F.sum(F.size("words")).alias("distinct")).collect()}
    if len(totals) < 2:
        return ToxicWords({}, 0.0, 1.0, share)
    (_, words1, n1), (_, _, n0) = totals[1], totals[0]
    counts = (one.select("toxic", F.explode("words").alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("y1"), F.sum(1 - F.col("toxic")).alias("y0")))
    base, mass = (F.col("y1") + F.col("y0")) * prior, (n1 + n0) * prior
    a, b = F.col("y1") + base, F.col("y0") + base
    odds = F.log(a / (n1 + mass - a)) - F.log(b / (n0 + mass - b))
    sure = (counts.withColumn("odds", odds).withColumn("z", odds / F.sqrt(1 / a + 1 / b))
            .where((F.col("z") >= least_z) & (F.col("y1") >= least_texts)).orderBy(F.desc("z"), "word").collect())
    rate = sum(r["y1"] for r in sure) / max(words1, 1)
    clean = sum(r["y1"] / max(words1, 1) * math.exp(-r["odds"]) for r in sure)
    cost = math.log((1 - min(clean, 0.5)) / (1 - min(rate, 0.6)))
    return ToxicWords({r["word"]: r["odds"] for r in sure}, max(cost, 1e-6), max(rate, 1e-9), share)


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a line of words.

    ``hits`` are the places and positive scores of the telling words in order; any other word counts
    ``-cost``. Each candidate remembers the nearest earlier one that starts lower, so that every
    candidate is passed over once.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest lower
    total, after = 0.0, 0
    for place, score in hits:
        total -= cost * (place - after)
        start, low, total, after = place, total, total + score, place + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, after, low, total, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, high - low) for start, end, low, high, _ in found]


def chance(score: float, words: int, k: float) -> float:
    """The chance that a clean text of ``words`` words has a segment of at least ``score``."""
    return -math.expm1(-k * words * math.exp(-score))


def toxic_passages(text: Column, model: ToxicWords, significance: float = 0.05) -> Column:
    """A struct of score (0 to 1) and passages: start and end in words, score and p_value of each.

    Texts without a telling word, empty and null ones included, get the share of toxic texts as their score.
    """
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        telling = model.scores.keys()
        for batch in batches:
            out = []
            for value in batch:
                words = _LETTERS.findall(value.lower()) if value else []
                present = telling & set(words)
                if not present:
                    out.append((min(model.share, 0.49), []))
                    continue
                hits = [(i, model.scores[w]) for i, w in enumerate(words) if w in present]
                rated = [(a, b, s, chance(s, len(words), model.k)) for a, b, s in maximal_segments(hits, model.cost)]
                least = min(p for *_, p in rated)
                out.append((model.share / (model.share + (1 - model.share) * least), [
                    {"start": a, "end": b, "score": s, "p_value": p} for a, b, s, p in rated if p <= significance]))
            yield pd.DataFrame(out, columns=["score", "passages"])

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(of, "score double, passages array<struct<start:int,end:int,score:double,p_value:double>>")(text)


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """doc_id, score and passages of each row of ``docs`` (doc_id, text).

    Repeated rows each have a result, other columns are ignored, and an empty table gives an empty one.
    """
    workers_import_this(docs.sparkSession)
    return docs.select("doc_id", toxic_passages(F.col("text"), model).alias("found")).select("doc_id", "found.*")
