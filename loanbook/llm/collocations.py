"""Phrases whose words belong together, mined level by level.

A phrase can only be frequent if its parts are. So words are counted first, then pairs of frequent
words, and so on. These counts are of hashes, packed, since most phrases are rare and their texts would
take far more room than the documents. The phrases whose hashes are frequent are the candidates. They go into a double-array
trie that every task receives. There, all places of a text advance by one word at a time, and the states
that are still alive are the candidates found, which are counted by state. The trie has a fixed size and takes
candidates that single parts of the texts already make frequent, the most widespread first. The others, each
rare, are counted in the same pass by grouping their occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import packed_numbers, stored, text_slices, unpacked_numbers, workers_import_this

#: Phrases end at these characters.
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", b"\xff" * 10)
_BREAK = b"\xff"
_BITS = 1 << 27
_BITS_AT_ONCE = 1 << 19
_TEXT_AT_ONCE = 4 << 20
_PARTS = 64
#: How many places of a trie's array are tried for a family of children before it goes to the end.
_TRIES = 512
_COUNTS = "lang string, phrase string, n long"
_PACKED = "part long, size long, packed binary"
#: The last bits of a phrase's hash, which are counted to tell whether it may be frequent.
_KEY_BITS = 40
_KEYS_AT_ONCE = 1 << 21
#: Bytes of text whose hashes are added up in one task at a time.
_TEXT_PER_PART = 16 << 20
#: Parts of phrases with at least this share of all words are looked up in a broadcast table.
_HOT = 1 / 4096


class Words:
    """The words of some texts in one line, with a break after every piece of text."""

    def __init__(self, batch: pa.RecordBatch):
        line, sizes = [], []
        for text in batch.column("text").to_pylist():
            before = len(line)
            line += (text or "").encode().lower().translate(_BREAKS).replace(_BREAK, b" \xff ").split()
            line.append(_BREAK)
            sizes.append(len(line) - before)
        coded = pa.array(line, pa.large_binary()).dictionary_encode()
        langs = batch.column("lang").dictionary_encode()
        self.coded, self.lang_names = coded.dictionary.cast(pa.binary()), langs.dictionary
        self.words = coded.dictionary.to_pylist()
        self.index = coded.indices.to_numpy().astype(np.int64)
        self.hashes = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), sizes)
        self.lang_hashes = np.array([xxhash.xxh64_intdigest(x.encode(), 1) for x in self.langs], np.uint64)
        self.is_word = self.index != self.words.index(_BREAK) if self.words else np.zeros(0, bool)

    def phrases(self, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2 ... words: the hash of the phrase, with its language, that begins at each place, and whether there is one."""
        word = self.hashes[self.index]
        key, whole = self.lang_hashes[self.lang] if len(self.lang) else word, np.ones(len(word), bool)
        for n in range(most_words):
            key = (key[:len(key) - (n > 0)] ^ word[n:]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            whole = whole[:len(key)] & self.is_word[n:]
            yield key, whole

    def texts(self, places: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
        """The languages and the texts of the phrases of ``size`` words at ``places``."""
        words = [self.coded.take(pa.array(self.index[places + i])) for i in range(size)]
        return self.lang_names.take(pa.array(self.lang[places])), pc.binary_join_element_wise(*words, b" ").cast(pa.string())

    def candidates(self, frequent: np.ndarray, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: that number, the hashes, and at which places the phrase's parts are all frequent.

        ``frequent`` has a set bit for each frequent phrase of fewer than ``most_words`` words.
        """
        parts = None
        for size, (key, whole) in enumerate(self.phrases(most_words), 1):
            passed = whole if parts is None else whole & parts[:-1] & parts[1:]
            parts = passed & _is_set(frequent, key) if size < most_words else passed
            yield size, key, parts


def _is_set(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    at = key & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_table(keys: DataFrame, bits: int = _BITS) -> np.ndarray:
    """A table of ``bits`` bits in which those of ``keys`` (key) are set: parts are made by tasks of their own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column("at").to_numpy()
            for part in np.unique(at // _BITS_AT_ONCE):
                parts.setdefault(part, np.zeros(_BITS_AT_ONCE, bool))[at[at // _BITS_AT_ONCE == part] % _BITS_AT_ONCE] = True
        for part, some in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(some, bitorder="little").tobytes()])], ["part", "bits"])

    at = F.col("key").bitwiseAND(F.lit(bits - 1))
    table = np.zeros(bits // 8, np.uint8)
    packed = keys.select(at.alias("at")).repartition(F.floor(F.col("at") / _BITS_AT_ONCE)).mapInArrow(pack, "part long, bits binary")
    for row in packed.collect():
        part = np.frombuffer(row.bits, np.uint8)
        table[row.part * _BITS_AT_ONCE // 8:][:len(part)] = part
    return table


def _distinct(key: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of ``places`` for each distinct key there, and how many there are."""
    _, first, n = np.unique(key[places], return_index=True, return_counts=True)
    return places[first], n


def _packed_counts(counts: list[tuple[np.ndarray, np.ndarray]], parts: int) -> list[pa.Array]:
    """Hashes of phrases with their counts, added up and packed by the part of the hashes' range in which they lie: part, size, packed."""
    keys, n = _added_up(*(np.concatenate(x) for x in zip(*counts)))
    part, first, sizes = np.unique(keys * parts >> _KEY_BITS, return_index=True, return_counts=True)
    packed = [packed_numbers(np.diff(keys[at:at + size], prepend=0), n[at:at + size]) for at, size in zip(first, sizes)]
    return [pa.array(part), pa.array(sizes), pa.array(packed, pa.binary())]


def _added_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, with their totals."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.nonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])[0]
    return keys[first], np.add.reduceat(n[order], first) if len(keys) else n


def _short(key: np.ndarray) -> np.ndarray:
    return (key & np.uint64((1 << _KEY_BITS) - 1)).view(np.int64)


def first_counts(docs: DataFrame, most_words: int, least: int, parts: int) -> DataFrame:
    """Packed counts of words (part, size, packed), and the phrases that a single part of the texts makes frequent (lang, phrase)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = []
        for part in (s for b in batches for s in text_slices(b, _TEXT_AT_ONCE)):
            found = Words(part)
            texts = [(found.lang_names, pa.array([""] * len(found.langs), pa.string()))]
            for size, (key, whole) in enumerate(found.phrases(most_words), 1):
                places, n = _distinct(key, np.nonzero(whole)[0])
                if size == 1:
                    words.append((_short(key[places]), n))
                texts.append(found.texts(places[n >= least], size))
            langs, phrases = (pa.concat_arrays(c) for c in zip(*texts))
            none = pa.nulls(len(langs), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(langs), pa.binary()), langs, phrases], names)
            if sum(len(keys) for keys, _ in words) > _KEYS_AT_ONCE:
                yield packed(words)
                words = []
        if words:
            yield packed(words)

    def packed(words: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        columns = _packed_counts(words, parts)
        return pa.RecordBatch.from_arrays([*columns, *[pa.nulls(len(columns[0]), pa.string())] * 2], names)

    names = ["part", "size", "packed", "lang", "phrase"]
    return stored(docs.mapInArrow(count, f"{_PACKED}, lang string, phrase string"), "word-counts")


def frequent_phrases(docs: DataFrame, words: DataFrame, most_words: int, least: int, parts: int) -> np.ndarray:
    """A bit table of all phrases of up to ``most_words`` words that occur ``least`` times or more in a language.

    ``words`` has the packed counts of single words. Longer phrases are only counted where their parts were frequent. Phrases
    whose hashes have the same last bits are taken together, so the table may have others too, but it misses none.
    """
    def total(lines: pa.Table) -> pa.Table:
        columns = [unpacked_numbers(packed, 2, size) for packed, size in zip(lines["packed"].to_pylist(), lines["size"].to_pylist())]
        keys, n = _added_up(np.concatenate([np.cumsum(keys) for keys, _ in columns]), np.concatenate([n for _, n in columns]))
        return pa.table([keys[n >= least]], ["key"])

    frequent = np.zeros(_BITS // 8, np.uint8)
    counts = words
    for size in range(1, most_words + 1):
        if size > 1:
            sent = docs.sparkSession.sparkContext.broadcast(frequent)

            def count(batches: Iterator[pa.RecordBatch], size: int = size, sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
                found = []
                for part in (s for b in batches for s in text_slices(b, _TEXT_AT_ONCE)):
                    *_, (_, key, passed) = Words(part).candidates(sent.value, size)
                    found.append(np.unique(_short(key[passed]), return_counts=True))
                    if sum(len(keys) for keys, _ in found) > _KEYS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays(_packed_counts(found, parts), ["part", "size", "packed"])
                        found = []
                if found:
                    yield pa.RecordBatch.from_arrays(_packed_counts(found, parts), ["part", "size", "packed"])

            counts = docs.mapInArrow(count, _PACKED)
        frequent = frequent | _bit_table(counts.groupBy("part").applyInArrow(total, "key long"))
    return frequent


class Trie:
    """A double-array trie of phrases: the child of a state by a word is at its base plus the word's code, if that slot names the state.

    The first step from the root is by language. Slot 0 stands for no state. ``phrases`` (lang, phrase) have all their beginnings among them.
    """

    def __init__(self, phrases: list[tuple[str, str]]):
        split = [(lang.encode(), phrase.encode().split(b" ") if phrase else []) for lang, phrase in phrases]
        known = np.unique(np.array([xxhash.xxh64_intdigest(w) for w in {w for _, p in split for w in p}], np.uint64))
        langs = {lang: len(known) + i for i, lang in enumerate(sorted({lang for lang, _ in split}))}
        self.words, self.langs = known, langs
        depth = 1 + max((len(p) for _, p in split), default=0)
        codes = np.full((len(split), depth), -1, np.int64)
        for level in range(1, depth):
            at = [i for i, (_, p) in enumerate(split) if len(p) >= level]
            codes[at, level] = np.searchsorted(known, np.array([xxhash.xxh64_intdigest(split[i][1][level - 1]) for i in at], np.uint64))
        codes[:, 0] = [langs[lang] for lang, _ in split]
        self.base, self.check = np.zeros(2, np.int32), np.full(2, -1, np.int32)
        state = np.ones(len(split), np.int64)
        for level in range(depth):
            on = np.nonzero(codes[:, level] >= 0)[0]
            state[on] = self._add(state[on], codes[on, level])
        self.phrases = phrases
        self.number = np.zeros(len(self.check), np.int32)  # of each state's phrase, from 1
        self.number[state] = np.arange(1, len(phrases) + 1)

    def _add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give every distinct child of ``parents`` a slot, large families first, and return the children's states."""
        width = len(self.words) + len(self.langs) + 1
        pairs, back = np.unique(parents * width + codes, return_inverse=True)
        parent, code = pairs // width, pairs % width
        states, first, sizes = np.unique(parent, return_index=True, return_counts=True)
        start = len(self.check)
        free = np.ones(2 * len(pairs) + 2 * width, bool)  # slots from start on
        bases = np.zeros(len(states), np.int64)
        end, places = 0, np.random.default_rng(0)
        for i in np.argsort(-sizes, kind="stable"):
            if sizes[i] == 1:
                break
            shape = code[first[i]:first[i] + sizes[i]] - code[first[i]]
            # The place where a child falls on a taken slot is no use; the end always is.
            tried = np.append(places.integers(0, end + 1, _TRIES), end)
            for child in shape[:: max(len(shape) // 8, 1)]:
                tried = tried[free[tried + child]]
            at = next(int(x) for x in tried if free[x + shape].all())
            end = max(end, at + int(shape[-1]) + 1)
            free[at + shape] = False
            if end + 2 * width > len(free):
                free = np.concatenate([free, np.ones(len(free) + 2 * width, bool)])
            bases[i] = start + at - code[first[i]]
        # Any free slot does for an only child.
        single = np.nonzero(sizes == 1)[0]
        slots = np.nonzero(free)[0][:len(single)]
        if len(slots) < len(single):
            slots = np.concatenate([slots, len(free) + np.arange(len(single) - len(slots))])
        bases[single] = start + slots - code[first[single]]
        child = np.repeat(bases, sizes) + code
        size = int(child.max(initial=start - 1)) + 1
        self.base = np.concatenate([self.base, np.zeros(size - start, np.int32)])
        self.check = np.concatenate([self.check, np.full(size - start, -1, np.int32)])
        self.base[states] = bases
        self.check[child] = parent
        return child[back]

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states after one more word; 0 where there is none."""
        to = self.base[state] + code
        to = np.where((state > 0) & (code >= 0) & (to >= 0) & (to < len(self.check)), to, 0)
        return np.where(self.check[to] == state, to, 0) * (state > 0)

    def codes(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """The code of each word in the line, and of its language; -1 if the trie has none."""
        at = np.minimum(np.searchsorted(self.words, found.hashes), max(len(self.words) - 1, 0))
        same = self.words[at] == found.hashes if len(self.words) else np.zeros(len(at), bool)
        word = np.where(found.is_word, np.where(same, at, -1)[found.index], -1)
        langs = np.array([self.langs.get(x.encode(), -1) for x in found.langs], np.int64)
        return word, langs[found.lang] if len(langs) else word


def count_phrases(docs: DataFrame, most_words: int, least: int, trie_phrases: int) -> DataFrame:
    """How often every phrase that occurs ``least`` times or more does: lang, phrase and n; the phrase "" has all words.

    ``docs`` has text and lang, which is not null.
    """
    context = docs.sparkSession.sparkContext
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _TEXT_PER_PART
    first = first_counts(docs, most_words, least, parts)
    words = first.where("part is not null").select("part", "size", "packed")
    frequent = context.broadcast(frequent_phrases(docs, words, most_words, least, parts))
    # Where a part of the texts makes a phrase frequent it also does so for its beginnings, so a least spread keeps all of them.
    spread = stored(first.where("phrase is not null").groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("parts")), "phrases")
    kept, limit = 0, 0
    for parts, n in sorted(spread.groupBy("parts").count().collect(), reverse=True):
        kept += n
        if kept > trie_phrases:
            limit = parts
            break
    trie = context.broadcast(Trie([tuple(r) for r in spread.where(F.col("parts") > limit).select("lang", "phrase").toArrow().to_pandas().itertuples(index=False)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = trie.value
        totals = np.zeros(len(t.phrases) + 1, np.int64)
        for part in (s for b in batches for s in text_slices(b, _TEXT_AT_ONCE)):
            found = Words(part)
            word, lang = t.codes(found)
            start = t.step(np.ones(len(lang), np.int64), lang)
            totals += np.bincount(t.number[start[found.is_word]], minlength=len(totals))
            state = start
            for size, key, passed in found.candidates(frequent.value, most_words):
                state = t.step(state[:len(key)], word[size - 1:])
                totals += np.bincount(t.number[state], minlength=len(totals))
                rest = np.nonzero(passed & (state == 0))[0]
                rest, n = _distinct(key, rest[_is_set(frequent.value, key[rest])])
                yield pa.RecordBatch.from_arrays([*found.texts(rest, size), pa.array(n)], ["lang", "phrase", "n"])
            if limit and len(none := np.nonzero(found.is_word & (start == 0))[0]):
                langs, n = np.unique(found.lang[none], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([found.langs[i] for i in langs], pa.string()), pa.array([""] * len(n), pa.string()), pa.array(n)],
                                                 ["lang", "phrase", "n"])
        n = totals[1:]
        seen = np.nonzero(n)[0]
        for at in range(0, len(seen), 1 << 16):
            some = seen[at:at + (1 << 16)]
            langs, phrases = zip(*(t.phrases[i] for i in some))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(n[some])], ["lang", "phrase", "n"])

    return docs.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _with_count(df: DataFrame, counts: DataFrame, part: str, name: str, hot: Column) -> DataFrame:
    """Add ``name``, the count of the phrase ``part`` in the row's lang; parts of very many phrases are looked up without a shuffle."""
    few = counts.where(hot).select("lang", F.col("phrase").alias(part), F.col("n").alias("hot_n"))
    others = counts.where(~hot).select(F.col("lang").alias("key_lang"), F.col("phrase").alias("key"), F.col("n").alias("other_n"))
    key = F.when(F.col("hot_n").isNull(), F.col(part)).otherwise(F.concat(F.lit(" "), F.xxhash64("phrase", "k").cast("string")))
    found = df.join(F.broadcast(few), ["lang", part], "left").withColumns({"key": key, "key_lang": F.col("lang")})
    return found.join(others, ["key_lang", "key"], "left").withColumn(name, F.coalesce("hot_n", "other_n")).drop(
        "key", "key_lang", "hot_n", "other_n")


def collocations(docs: DataFrame, most: int = 2000, most_words: int = 3, least: int = 10, trie_phrases: int = 1 << 18) -> DataFrame:
    """The ``most`` best phrases of two to ``most_words`` words in each language of ``docs`` (lang, text).

    Words are lower-cased (A to Z) and phrases end at punctuation and line ends. A phrase that occurs ``least``
    times or more is cut where its parts say least about each other: its score is the lowest of
    1,000,000 * a * a / (l * r), rounded down, with a, l and r the counts of the phrase and of both parts.
    A phrase is dropped if at least half of it lies inside one longer phrase.

    Returns lang, rank (by score, then a, then phrase), phrase, a, l, r, n (all words of the language) and score.
    A null lang is "und"; null and empty texts have no words; repeated rows count each time, and other columns are
    ignored. An empty table gives an empty result.
    """
    workers_import_this(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(count_phrases(docs, most_words, least, trie_phrases), "phrase-counts")
    whole = counts.where("phrase = ''")
    words = F.split("phrase", " ")
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"))

    join = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"), join(F.col("k") + 1, F.size(words)).alias("rest"))
    hot = F.col("n") >= _HOT * (whole.agg(F.sum("n")).first()[0] or 1)
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = _with_count(cuts, counts, part, name, hot & (F.col("phrase") != ""))
    exact = lambda c: F.col(c).cast("decimal(14,0)")
    cuts = cuts.withColumns({"over": exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact("l") * exact("r")})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    def inside(size: int) -> DataFrame:
        """The parts of ``size`` words of all longer phrases."""
        parts = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: join(at, F.lit(size)))
        return phrases.where(F.size(words) > size).select("lang", F.explode(parts).alias("phrase"), "a")

    longer = reduce(DataFrame.unionByName, map(inside, range(2, most_words)), phrases.where("false"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (2 * F.col("inside") < F.col("cut.a")))
    # The best of each language are among the best of its parts, so no task ranks all phrases of a language.
    ranked = kept
    for part in ([F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))], []):
        best = Window.partitionBy("lang", *part).orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(whole.select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
