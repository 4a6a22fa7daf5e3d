"""Scores of the interpolated model against a plain count, wherever occurrences are counted."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import language_model


def test_occurrences_travel_in_few_bytes():
    rng = np.random.default_rng(1)
    context, word, row = np.sort(rng.integers(0, 1 << 17, 20_000)), rng.integers(0, 1 << 17, 20_000), rng.integers(0, 1000, 20_000)
    packed = language_model._packed(context, word, row)
    assert len(packed) < 6 * len(row)
    assert (language_model._unpacked(packed, 3, len(row)) == [context, word, row]).all()


@pytest.mark.parametrize("common", [1, 1 << 7, 1 << 20])
def test_scores_match_a_plain_count(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(40))) for _ in range(120)] + [None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").repartition(3)
    learned = F.col("doc_id") % 4 != 0
    model = language_model.fit(docs.where(learned))

    lines = {i: ["\n", *(t or "").split(), "\n"] for i, t in enumerate(texts)}
    words, pairs = Counter(), Counter()
    for i in [*lines, 3]:
        if i % 4:
            words.update(lines[i][1:])
            pairs.update(zip(lines[i], lines[i][1:]))
    total = sum(words.values())

    def chance(context, word):
        pair, single, any_word = model.weights[int(math.log2(max(words[context], 1)))]
        return pair * pairs[context, word] / max(words[context], 1) + single * words[word] / total + any_word / (len(words) + 1)

    found = language_model.score_documents(docs, learned, model).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        line = lines[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(*pair)) for pair in zip(line, line[1:])))


def test_sums_of_many_rows_come_back_in_one(spark):
    words = random.Random(2)
    docs = spark.createDataFrame([(i, " ".join(f"w{words.randrange(90)}" for _ in range(9))) for i in range(400)], "doc_id long, text string").coalesce(1)
    model = language_model.fit(docs)
    added, rows = language_model.judged_occurrences(docs, F.lit(True), model, language_model._row_scores, "block long, size long, sums binary")
    assert rows.count() == 400 and added.count() <= 2
