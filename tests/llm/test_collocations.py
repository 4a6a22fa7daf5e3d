"""Phrase mining against a plain count, with and without room in the trie."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import collocations as collocations_module
from loanbook.llm.collocations import Trie, collocations

SCHEMA = "doc_id long, lang string, text string, n string"


def made_up_rows():
    """Invented texts: repeated phrases, every kind of break, null texts and languages, and a language that has a hot phrase."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "delta", "é", "x" * 40, "the", "the"]
    joins = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", " ! ", " "]
    rows = [(i, rng.choice(["en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randrange(60))), "x")
            for i in range(150)]
    return rows + [(1, "en", None, "x"), (None, "en", "", "x"), (2, "de", "hot phrase " * 500, "x"), (2, "de", "hot phrase " * 500, "x")]


def plain_collocations(rows, most, least):
    counts, n = defaultdict(Counter), Counter()
    for _, lang, text, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * c[q]}
        cuts = {p: min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p))) for p, a in phrases.items()}
        best = sorted((p for p in phrases if p not in inside), key=lambda p: (-cuts[p][0], -phrases[p], " ".join(p).encode()))
        out += [(lang, i, " ".join(p), phrases[p], cuts[p][2], cuts[p][3], n[lang], cuts[p][0]) for i, p in enumerate(best[:most], 1)]
    return out


@pytest.mark.parametrize("trie_phrases", [1 << 20, 12, 0])
def test_same_as_a_plain_count(spark, trie_phrases):
    rows = made_up_rows()
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), most=40, trie_phrases=trie_phrases).collect()
    assert sorted(map(tuple, got)) == sorted(plain_collocations(rows, 40, 10)) and len(got) > 40


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_trie_finds_its_phrases_and_no_others():
    phrases = [("en", "")] + [("en", f"w{i}") for i in range(300)] + [("en", f"w{i} w{i * j % 300}") for i in range(40) for j in range(1, 1 + i)]
    phrases = sorted(set(phrases))
    trie = Trie(phrases)
    assert sorted(trie.number[trie.number > 0]) == list(range(1, len(phrases) + 1))
    start = trie.step(np.array([1]), np.array([trie.langs[b"en"]]))
    alive = sum(int(np.count_nonzero(trie.step(trie.step(np.repeat(start, 300), np.full(300, a)), np.arange(300)))) for a in range(300))
    assert alive == sum(" " in p for _, p in phrases)


def test_rare_phrases_of_frequent_parts_are_told_by_their_hashes(spark):
    # Invented texts: "a b" and "b c" are frequent, "a b c" is not, "d e f" is.
    texts = ["a b"] * 10 + ["b c"] * 10 + ["a b c"] + ["d e f"] * 10
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(4)
    words = collocations_module.first_counts(docs, 3, 10, 3).where("part is not null").select("part", "size", "packed")
    frequent = collocations_module.frequent_phrases(docs, words, 3, 10, 3)
    found = collocations_module.Words(pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["a b c", "d e f"]}))
    *_, (key, whole) = found.phrases(3)
    assert collocations_module._is_set(frequent, key[whole]).tolist() == [False, True]


def test_counts_of_hashes_travel_in_few_bytes():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 200_000))
    _, _, packed = collocations_module._packed_counts([(keys, np.ones(len(keys), np.int64))], 4)
    assert len(packed) == 4 and sum(map(len, packed.to_pylist())) < 4 * len(keys)
