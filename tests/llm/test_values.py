"""Values of the corpus operators against plain Python on invented texts, and the pipeline from end to end."""

import math
import os
import random
import re
import uuid
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanbook.llm import language_id, language_model, packing, sharding, sketches

DOCS = "doc_id long, text string"


def _texts(seed, n, words=60, letters="abcdefghij"):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(rng.randrange(1, words))) for _ in range(n)]


def _tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_shards_hold_all_copies_of_a_text_in_gapless_slots(spark):
    texts = [*_texts(1, 200), *_texts(1, 50), None, "", None, "été", "été"]
    rows = sharding.byte_balanced_shards(spark.createDataFrame(list(enumerate(texts)), DOCS), 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        shards[raw].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(found) == 1 for found in shards.values())
    assert sorted(slots) == list(range(5)) and all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_pieces_are_the_documents_tokens_in_order(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_tokenizer())
    texts = [*_texts(2, 60), None, "", "L'été, 漢字 x²!"]
    pieces = defaultdict(list)
    for r in packing.packed_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), _tokenizer(), 64).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [ids[i:i + 64] for i in range(0, len(ids), 64)]
        assert sorted(pieces[doc_id]) == [
            (i, 64 * i, len(part), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))) for i, part in enumerate(cut)]


def _containment(a, b):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", text)
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    a, b = shingles(a), shingles(b)
    return len(a & b) / min(len(a), len(b)) if a and b else float(not a and not b)


def test_full_sketches_give_the_exact_containment_and_smaller_ones_estimate_it(spark):
    texts = [*_texts(3, 30), "", None, "one", " ".join(_texts(4, 60))]
    texts += [f"{texts[0]} and more", texts[-1] + texts[5]]
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], DOCS).repartition(5)
    plain = [t or "" for t in texts]
    for keep_one_in, error in ((1, 1e-12), (4, 0.12)):
        rows = {r.doc_id // 7: r for r in sketches.compare_with_next(docs, keep_one_in).collect()}
        for i, text in enumerate(plain):
            following = plain[(i + 1) % len(plain)]
            half = len(text) // 2
            assert rows[i].edited == text[:len(text) - half] + following[:half]
            if keep_one_in == 1 or min(len(text), len(following)) > 5000:
                assert rows[i].near_edited == pytest.approx(_containment(text, rows[i].edited), abs=error)
                assert rows[i].near_next == pytest.approx(_containment(text, following), abs=error)


def test_languages_of_texts_not_learned_from_are_named(spark):
    # Two invented languages share their letters and differ in how syllables are built.
    rng = random.Random(5)
    syllables = {"xa": ["ka", "to", "mi", "ru"], "xb": ["ak", "ot", "im", "ur"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang) for i, lang in enumerate(["xa", "xb"] * 200)]
    docs = spark.createDataFrame([*rows, (900, "12 34", "xa"), (901, None, "xa")], f"{DOCS}, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, docs.where("doc_id < 300")).collect()}
    assert found[900] == found[901] == "und"
    assert sum(found[i] == lang for i, _, lang in rows[300:]) >= 98


def test_base_scores_match_a_plain_count(spark):
    texts = [*_texts(6, 80, letters="abc"), None, "", "Ab aB É é"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    learned = F.col("doc_id") % 3 != 0
    model = language_model.fit(docs.where(learned))
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^ \t-\r]+", t or "")] + ["\n"] for t in texts]
    counts = Counter(w for i, line in enumerate(tokens) if i % 3 for w in line)
    total = sum(counts.values())
    assert (model.tokens, model.types) == (total, len(counts))
    for r in language_model.score_documents(docs, learned, model).collect():
        line = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(line), sum(w in counts for w in line))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in line))


def test_the_pipeline_keeps_one_of_each_clean_document(spark, work_dir):
    _tokenizer()
    texts = [" ".join(_texts(seed, 8)) for seed in range(10, 50)]
    rows = [*enumerate(texts), (100, texts[3]), (101, texts[3]), (102, "2024 -- 17"), (103, None)]
    folder = f"{work_dir}/corpus-{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(i, t, "xa", "web", len(t or "")) for i, t in rows], f"{DOCS}, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    assert len(kept & {3, 100, 101}) == 1 and kept - {100, 101} | {3} == set(range(40))
    ends = Counter()
    for r in found:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 4096
