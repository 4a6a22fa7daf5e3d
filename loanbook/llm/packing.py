"""Packing tokenised documents into sequences of a fixed length, with a proof of how good the packing is.

Documents are dealt to groups of bounded size and each group is packed best-fit decreasing. Dual
feasible functions give a lower bound on the sequences a group needs: where the packing meets
it, it is optimal. Groups with a gap exchange their documents, together with the emptiest
sequence of every other group, and are packed again; a new packing is kept only when it is
shorter. The rounds end when the total meets the bound for the whole corpus.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import stored, workers_import_this

#: Words of ASCII and Latin-1 letters, for which the tokenizer's clean-up is lower-casing alone.
_PLAIN = regex.compile("[!-~À-ÖØ-öø-ÿ]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins words across white space.

    Remembers the ids of up to ``remembered`` words, since most of a text is words seen before.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: bytes_as_letters.pre_tokenize_str(chr(i))[0][0] for i in range(0xC0, 0x100)}
        self.remembered = remembered
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if not _PLAIN.fullmatch(text) or "<|" in text:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        out = b""
        for piece in _PIECES.findall(text.lower()):
            known = self.pieces.get(piece)
            if known is None:
                ids = [t.id for t in self.model.tokenize(piece.translate(self.letters))]
                known = self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
            out += known
        return out

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        split = text.encode().split()
        words = self.words
        try:
            return b"".join(map(words.__getitem__, split))
        except KeyError:
            if len(words) > self.remembered:
                words.clear()
            if len(self.pieces) > self.remembered:
                self.pieces.clear()
            for word in set(split).difference(words):
                words[word] = self._word(word)
            return b"".join(map(words.__getitem__, split))


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut what is longer than ``length`` tokens.

    ``end_id`` follows the ids of each document. Returns doc_id, piece, start, length and ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers). A null text counts as empty and gives
    one piece with the end id alone.
    """
    workers_import_this(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and the offset of each item, and the number of bins.

    Open bins are kept by free space; a bit mask of the spaces in use finds the tightest fit.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, used = 0, 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, used
            used += 1
        bins[i], offsets[i] = chosen, capacity - space
        if space > size:
            by_space[space - size].append(chosen)
            spaces |= 1 << (space - size)
    return bins, offsets, used


def bins_needed(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``counts[x]`` items of each size x up to ``capacity``.

    The largest bound from two families of dual feasible functions: one drops items under a
    threshold and rounds up those over its complement, the other rounds sizes to multiples of 1/k.
    """
    sizes = np.arange(capacity + 1)
    bound = -(-int(counts @ sizes) // capacity)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    low = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - low]
    middle = volume[capacity - low] - volume[low - 1]
    bound = max(bound, int((large + -(-middle // capacity)).max(initial=0)))
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        parts = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        bound = max(bound, -(-int(counts @ parts) // (k * capacity)))
    return bound


def pack_sequences(pieces: DataFrame, capacity: int, group_rows: int = 50_000, rounds: int = 4) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (any columns, with a length of 1 to ``capacity``).

    No two pieces overlap and offsets in a sequence have no gap from 0. Repeated rows are packed
    each time; an empty table gives an empty result.
    """
    workers_import_this(pieces.sparkSession)
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    packed_schema = f"{schema}, bin long, offset long, fill long, gap int"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths, minlength=used).astype(np.int64)
        gap = used - bins_needed(np.bincount(lengths, minlength=capacity + 1), capacity)
        keep = group.drop(columns=["group"])
        return keep.assign(bin=bins + (int(group["group"].iloc[0]) << 32), offset=offsets, fill=fill[bins], gap=gap)

    def packed(rows: DataFrame, n: int, salt: int) -> DataFrame:
        groups = max(1, -(-n // group_rows))
        dealt = rows.withColumn("group", F.pmod(F.xxhash64(*pieces.columns, F.lit(salt)), F.lit(groups)))
        return stored(dealt.groupBy("group").applyInPandas(lambda g: pack(g), packed_schema), "packing")

    def count_bins(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    lengths = dict(pieces.groupBy("length").count().collect())
    counts = np.array([lengths.get(x, 0) for x in range(capacity + 1)])
    goal = bins_needed(counts, capacity)
    done, current = [], packed(pieces, int(counts.sum()), 0)
    for salt in range(1, rounds + 1):
        settled = sum(count_bins(x) for x, _ in done)
        bins = count_bins(current)
        if settled + bins <= goal:
            break
        # The emptiest sequence of each group, by group number in the upper half of the bin.
        emptiest = current.groupBy(F.shiftright("bin", 32).alias("group")).agg(F.min_by("bin", "fill").alias("bin")).select("bin")
        loose = current.join(emptiest.withColumn("last", F.lit(True)), "bin", "left").withColumn(
            "open", (F.col("gap") > 0) | F.coalesce("last", F.lit(False)))
        loose = stored(loose.drop("last"), "packing-open")
        opened = loose.where("open")
        n = opened.count()
        again = packed(opened.select(*pieces.columns), n, salt)
        if count_bins(again) >= count_bins(opened):
            break
        done.append((loose.where("not open"), salt))
        current = again
    out = None
    for part, salt in [*done, (current, 0)]:
        part = part.select(*pieces.columns, (F.col("bin") + F.lit(salt << 56)).alias("sequence_id"), "offset")
        out = part if out is None else out.unionByName(part)
    return out


def packed_documents(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack all of them into sequences of at most ``length`` tokens."""
    return pack_sequences(stored(token_pieces(docs, tokenizer_file, length), "token-pieces"), length)
