"""Scoring documents with an n-gram model by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood estimates: of the pair, of the
word alone, and of any word at all. The mixture weights depend on how frequent the context is. They
are learned by expectation-maximisation on held-out counts: every occurrence is judged with itself
deleted from the counts.

All words and all pairs are counted, and their numbers grow with the corpus. The most common words (up to
``COMMON``) are sent to the tasks, and so are pairs above ``1 / FREQUENT`` of all, which tasks judge on
the spot. Occurrences of all other pairs travel once, packed by the text they come from, to where they meet:
by the context if that is a rare word, else by the word if that is rare, else by the pair. So no key is hot, and
a rare word is counted where it is the context. Only the second of two rare words is looked up afterwards,
for which these occurrences travel packed once more. What occurrences add to the scores comes back packed as well,
one row for a block of texts instead of one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import packed_numbers as _packed
from loanbook.llm.tables import stored, workers_import_this
from loanbook.llm.tables import unpacked_numbers as _unpacked

COMMON = 1 << 18
FREQUENT = 1 << 10
EXACT = 1 << 18
_END = b"\n"
_TEXT_AT_ONCE = 2 << 20
#: Bytes of text whose occurrences meet in one task at a time.
_TEXT_PER_PART = 8 << 20
_BUCKETS = 64
#: Rows whose sums travel together: 2 to this power.
_BLOCK_BITS = 14
#: Set in the numbers of rare words, which are hashes; those of common words are their places in the model.
_RARE = np.int64(-1 << 63)
_MIX = np.int64(-7046029254386353131)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words' hashes, each token's index among them, and the tokens of each text.

    Texts follow each other and each ends with the end token, so that a token's context is always the one before it.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in [*distinct, _END]], np.uint64).view(np.int64)
    # A text without words is split into one empty word, which the end token replaces.
    sizes = pc.list_value_length(words).to_numpy().astype(np.int64) + 1
    index = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(sizes - 1), len(distinct))
    if b"" in distinct:
        empty = distinct.index(b"")
        sizes -= np.add.reduceat(index == empty, np.cumsum(sizes) - sizes)
        index = index[index != empty]
        hashes, index = np.delete(hashes, empty), index - (index > empty)
    return hashes, index, sizes


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with a bounded amount of text, or of a single row."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        size += length or 0
        if size > _TEXT_AT_ONCE:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _end_hash() -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(_END)).view(np.int64))


def _before(line: np.ndarray) -> np.ndarray:
    """The token before each token; before the first text comes an end token, like the last one of ``line``."""
    return np.concatenate([line[-1:], line[:-1]])


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context * _MIX ^ word


def _totals(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many of the ``counted`` have each place's key; then the distinct keys, ascending, and their totals."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])[0]
    totals = np.add.reduceat(counted[order], first, dtype=np.int64) if len(keys) else np.array([], np.int64)
    of_each = np.empty(len(keys), np.int64)
    of_each[order] = np.repeat(totals, np.diff(np.append(first, len(keys))))
    return of_each, keys[first], totals


def _bucket(count: np.ndarray) -> np.ndarray:
    """The whole part of log2 of a count; 0 for 0."""
    return np.frexp(np.maximum(count, 1).astype(float))[1] - 1


@dataclass
class Interpolated:
    """Counts and weights of a model."""

    tokens: int
    types: int
    words: np.ndarray  # hashes of the common words, ascending
    counts: np.ndarray  # and their counts
    pairs: np.ndarray  # keys of the frequent pairs, ascending
    pair_counts: np.ndarray  # and their counts
    weights: np.ndarray  # for each bucket of context counts: pair, single word, any word
    all_words: DataFrame | None  # the hashes and counts n of all words


def count_words(docs: DataFrame) -> DataFrame:
    """Counts n of all words, by their hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in _parts(b)):
            hashes, index, _ = _tokens(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.bincount(index, minlength=len(hashes)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_frequent_pairs(docs: DataFrame, model: Interpolated) -> DataFrame:
    """The pairs above ``1 / FREQUENT`` of all, as places of context and word in the model, with their counts n."""
    # Both words of such a pair are at least as frequent, and there are few of these.
    frequent = np.nonzero(model.counts * FREQUENT >= model.tokens)[0]
    words = model.words[frequent]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in _parts(b)):
            hashes, index, _ = _tokens(batch.column("text"))
            line = _lookup(words, np.arange(len(words)), hashes, -1)[index]
            before = _before(line)
            pairs, n = np.unique((before * len(words) + line)[(before >= 0) & (line >= 0)], return_counts=True)
            columns = [frequent[pairs // max(len(words), 1)], frequent[pairs % max(len(words), 1)], n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "word", "n"])

    counts = docs.select("text").mapInArrow(count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") * FREQUENT >= model.tokens)


def learn_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, times: np.ndarray, types: int, rounds: int = 30) -> np.ndarray:
    """Mixture weights for each bucket of contexts, from the estimates of occurrences that are deleted from the counts."""
    weights = np.full((_BUCKETS, 3), 1 / 3)
    everything = np.stack([pair, word, np.full(len(pair), 1 / (types + 1))], axis=1)
    for b in np.unique(bucket)[::-1]:
        estimates, n = everything[bucket == b], times[bucket == b]
        mixed = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = estimates * mixed
            parts *= (n / parts.sum(1))[:, None]
            mixed = (parts.sum(0) + 1e-3) / (n.sum() + 3e-3)
        weights[b] = weights[0] = mixed
    # A context seen once or never says nothing about the word after it.
    weights[0, 0] = 0
    weights[0] /= weights[0].sum()
    return weights


def fit(docs: DataFrame) -> Interpolated:
    """Count all of ``docs`` (text) and learn the mixture weights. A null text is an empty one."""
    workers_import_this(docs.sparkSession)
    words = stored(count_words(docs), "word-counts")
    tokens, types = (x or 0 for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    sizes = words.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    least = sizes["n"][sizes["count"].cumsum() <= COMMON].min() if len(sizes) and sizes["count"].iloc[0] <= COMMON else tokens + 1
    common = words.where((F.col("n") >= int(least)) | (F.col("word") == _end_hash())).toPandas().sort_values("word")
    none = np.array([], np.int64)
    model = Interpolated(tokens, types, common["word"].to_numpy(np.int64), common["n"].to_numpy(np.int64), none, none,
                         np.full((_BUCKETS, 3), 1 / 3), words)
    context, word, n = (x.to_numpy(np.int64) for _, x in count_frequent_pairs(docs, model).toPandas().items())
    keys = _pair_keys(context, word)
    order = np.argsort(keys)
    model.pairs, model.pair_counts = keys[order], n[order]
    before, single = model.counts[context], model.counts[word]

    # Other occurrences with the same counts, or with nearly equal estimates if their pairs are rare, are taken together.
    near, _ = judged_occurrences(docs, F.lit(True), model, _near_estimates, "alike long, bucket long, pair double, word double, n long")
    near = near.groupBy("alike", "bucket").agg(*[F.sum(c).alias(c) for c in ("pair", "word", "n")]).toPandas()
    times = near["n"].to_numpy(np.int64)
    both = lambda one, other: np.concatenate([one, np.asarray(other)])
    model.weights = learn_weights(both(_bucket(before), near["bucket"]).astype(int), both((n - 1) / np.maximum(before - 1, 1), near["pair"] / times),
                                  both((single - 1) / max(tokens - 1, 1), near["word"] / times), both(n, times), types)
    return model


def _near_estimates(m: Interpolated, found: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Sums of the estimates of occurrences deleted from the counts, by context bucket and what is alike.

    Those are the counts of pairs above ``1 / EXACT`` of all, and the sizes of both estimates for other pairs.
    """
    pair = (found["together"] - 1) / np.maximum(found["before"] - 1, 1)
    word = (found["single"] - 1) / max(m.tokens - 1, 1)
    size = lambda x: np.rint(4 * np.log2(np.maximum(x, 2.0 ** -60))).astype(np.int64) + 240
    bucket, together = _bucket(found["before"]).astype(np.int64), found["together"]
    exact = (together > 1) & (together * EXACT >= m.tokens)
    counts = _pair_keys(_pair_keys(found["before"], found["single"]), together) | _RARE
    alike, first, back = np.unique(np.where(exact, counts, (bucket * 256 + size(pair)) * 256 + size(word)), return_index=True, return_inverse=True)
    return [alike, bucket[first], np.bincount(back, pair).astype(float), np.bincount(back, word).astype(float), np.bincount(back)]


def _chance(m: Interpolated, before: np.ndarray, single: np.ndarray, together: np.ndarray) -> np.ndarray:
    bucket, (pair, word, any_word) = _bucket(before), m.weights.T
    return pair[bucket] * together / np.maximum(before, 1) + word[bucket] * single / max(m.tokens, 1) + any_word[bucket] / (m.types + 1)


def _row_scores(m: Interpolated, found: dict[str, np.ndarray]) -> list[np.ndarray | pa.Array]:
    """What occurrences add to the scores of their rows, packed by block; common words are in n_known and base_score already."""
    rows, back = np.unique(found["row"], return_inverse=True)
    single = np.where(found["rare"], found["single"], 0)
    full = np.log10(_chance(m, found["before"], found["single"], found["together"]))
    sums = [rows, np.bincount(back, single > 0).astype(np.int64), np.bincount(back, np.log10(single + 1.0)).astype(float).view(np.int64),
            np.bincount(back, full).astype(float).view(np.int64)]
    blocks, first, sizes = np.unique(rows >> _BLOCK_BITS, return_index=True, return_counts=True)
    return [blocks, sizes, pa.array([_packed(*(x[at:at + n] for x in sums)) for at, n in zip(first, sizes)], pa.binary())]


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of a block's rows with what occurrences add to them."""
    known, base, score = np.zeros(1 << _BLOCK_BITS, np.int64), np.zeros(1 << _BLOCK_BITS), np.zeros(1 << _BLOCK_BITS)
    lines = []
    for batch in batches:
        lines.append(batch.column("doc").filter(pc.is_valid(batch.column("doc"))))
        for size, sums in zip(batch.column("size").to_pylist(), batch.column("sums").to_pylist()):
            if sums is not None:
                row, *added = _unpacked(sums, 4, size)
                row &= (1 << _BLOCK_BITS) - 1
                known[row] += added[0]
                base[row] += added[1].view(float)
                score[row] += added[2].view(float)
    for part in lines:
        row, doc_id, n_tokens, *own = part.flatten()
        at = row.to_numpy() & (1 << _BLOCK_BITS) - 1
        sums = [pa.array(x.to_numpy() + more[at]) for x, more in zip(own, (known, base, score))]
        yield pa.RecordBatch.from_arrays([doc_id, n_tokens, *sums], ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def judged_occurrences(docs: DataFrame, learned: Column, model: Interpolated, judge: Callable[[Interpolated, dict[str, np.ndarray]], list[np.ndarray]],
                       schema: str) -> tuple[DataFrame, DataFrame]:
    """What ``judge`` makes of all occurrences of pairs that are not frequent, and a line for each row of ``docs`` (doc_id, text).

    ``judge`` gets many occurrences at a time: row, rare (whether the word is), and the counts in the rows where ``learned``
    holds: before (of the context), single (of the word) and together (of the pair). It returns the columns of ``schema``.
    The lines of rows have the results of the row's common words and frequent pairs.
    """
    sent = docs.sparkSession.sparkContext.broadcast(replace(model, all_words=None))
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _TEXT_PER_PART
    late_parts = 1 + parts // 16
    names = [c.split()[0] for c in schema.split(", ")]
    doc_type = pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("base_score", pa.float64()), ("score", pa.float64())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in (part for b in batches for part in _parts(b)):
            hashes, index, sizes = _tokens(batch.column("text"))
            starts, rows = np.cumsum(sizes) - sizes, row + np.arange(len(sizes))
            place = _lookup(m.words, np.arange(len(m.words)), hashes, -1)
            line, single = np.where(place < 0, hashes | _RARE, place)[index], np.append(m.counts, 0)[place][index]
            before, keys = _before(line), _pair_keys(_before(line), line)
            often = single >= m.pair_counts.min(initial=m.tokens)
            often = np.nonzero(often & _before(often))[0]
            together = np.full(len(line), -1)
            together[often] = _lookup(m.pairs, m.pair_counts, keys[often], -1)
            often, full = often[together[often] >= 0], np.zeros(len(line))
            full[often] = np.log10(_chance(m, _before(single)[often], single[often], together[often]))
            base = np.log10(single + 1.0) - np.log10(m.tokens + m.types + 1.0)
            doc = pa.StructArray.from_arrays([pa.array(rows), batch.column("doc_id"), pa.array(sizes), *(
                pa.array(np.add.reduceat(x, starts)) for x in ((single > 0).astype(np.int64), base, full))], fields=list(doc_type))

            rest = np.nonzero(together < 0)[0]
            meeting = np.where(before < 0, before, np.where(line < 0, line, keys))[rest]
            part = (meeting * _MIX >> 32) % parts
            order = np.argsort(part << 40 | before[rest] & (1 << 40) - 1)
            train = np.array(batch.column("learned").to_pylist(), bool)
            of = np.repeat(2 * np.arange(len(sizes)) + train, sizes)
            rest, (to, first, n) = rest[order], np.unique(part[order], return_index=True, return_counts=True)
            packed = [_packed(*(x[rest[at:at + size]] for x in (before, line, of))) for at, size in zip(first, n)]
            columns = [(rows % parts, to), (rows, np.full(len(to), row)), (rows * 0, n)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.concatenate(c)) for c in columns), pa.concat_arrays([pa.nulls(len(rows), pa.binary()), pa.array(packed, pa.binary())]),
                 pa.concat_arrays([doc, pa.nulls(len(to), doc.type)])], ["part", "row", "size", "packed", "doc"])
            row += len(sizes)

    def meet(lines: pa.Table) -> pa.Table:
        m = sent.value
        docs, groups = lines.filter(pc.is_valid(lines["doc"])).select(["doc"]), lines.filter(pc.is_valid(lines["packed"]))
        ends = np.cumsum(groups["size"].to_numpy())
        before, line, row = columns = np.empty((3, ends[-1] if len(ends) else 0), np.int64)
        train, start = np.empty(len(row), bool), 0
        for packed, first_row, end in zip(groups["packed"], groups["row"].to_pylist(), ends):
            columns[:, start:end] = _unpacked(packed.as_py(), 3, end - start)
            train[start:end] = row[start:end] & 1
            row[start:end] = first_row + (row[start:end] >> 1)
            start = end
        pairs = _totals(_pair_keys(before, line), train)[0]
        rare = before < 0
        _, contexts, n = _totals(before[rare], train[rare])
        count = lambda words: np.where(words < 0, _lookup(contexts, n, words, 0), m.counts[np.maximum(words, 0)] if len(m.counts) else 0)
        late, contexts_of = rare & (line < 0), count(before)
        to = line[late] % late_parts
        order = np.argsort(to)
        late_columns = [x[late][order] for x in (row, contexts_of, pairs, line)]
        to, first, sizes = np.unique(to[order], return_index=True, return_counts=True)
        packed = [_packed(*(x[at:at + size] for x in late_columns)) for at, size in zip(first, sizes)]
        waiting = pa.table([to, sizes, pa.array(packed, pa.binary())], ["late", "late_size", "waiting"])
        rest = np.nonzero(~late)[0]
        found = {"row": row[rest], "rare": line[rest] < 0, "before": contexts_of[rest], "single": count(line[rest]), "together": pairs[rest]}
        del before, line, row, columns, pairs, contexts_of, late_columns
        columns = judge(m, found)
        out = pa.concat_tables([pa.table(columns, names), waiting, docs], promote_options="default")
        return out.select([*names, "late", "late_size", "waiting", "doc"])

    doc_schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double".replace(" ", ":").replace(",:", ", ")
    lines = docs.select(F.col("doc_id").cast("long") if "doc_id" in docs.columns else F.lit(None).cast("long").alias("doc_id"),
                        "text", learned.alias("learned")).mapInArrow(send, f"part long, row long, size long, packed binary, doc struct<{doc_schema}>")
    found = stored(lines.groupBy("part").applyInArrow(
        meet, f"{schema}, late long, late_size long, waiting binary, doc struct<{doc_schema}>"), "occurrences")

    def judge_late(lines: pa.Table, words: pa.Table) -> pa.Table:
        columns = [_unpacked(packed, 4, size) for packed, size in zip(lines["waiting"].to_pylist(), lines["late_size"].to_pylist())]
        row, before, together, word = np.concatenate([np.empty((4, 0), np.int64), *columns], axis=1)
        words = words.sort_by("word")
        single = _lookup(words["word"].to_numpy(), words["n"].to_numpy(), word, 0)
        return pa.table(judge(sent.value, {"row": row, "rare": np.ones(len(row), bool), "before": before, "single": single, "together": together}), names)

    words = model.all_words.select(F.col("word").bitwiseOR(F.lit(int(_RARE))).alias("word"), "n")
    words = words.withColumn("late", F.pmod("word", F.lit(late_parts)))
    late = found.where("waiting is not null").select("late", "late_size", "waiting").groupBy("late").cogroup(words.groupBy("late"))
    return (found.where(F.col(names[0]).isNotNull()).select(names).unionByName(late.applyInArrow(judge_late, schema)),
            found.where("doc is not null").select("doc.*"))


def score_documents(docs: DataFrame, learned: Column, model: Interpolated) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text); ``learned`` tells whether the model was fitted on the row.

    Returns doc_id, n_tokens, n_known, base_score (log10 probability under add-one single-word counts)
    and score (under the model). An empty or null text is the end token alone.
    """
    workers_import_this(docs.sparkSession)
    added, rows = judged_occurrences(docs, learned, model, _row_scores, "block long, size long, sums binary")
    lines = rows.select(F.shiftright("row", _BLOCK_BITS).alias("block"), F.struct(*rows.columns).alias("doc"))
    return added.unionByName(lines, allowMissingColumns=True).groupBy("block").applyInArrow(
        _add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
