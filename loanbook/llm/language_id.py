"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the lower-cased UTF-8 bytes of a window, the strongest response
of each filter is kept, and a softmax layer turns these into languages. The network is trained with
numpy on a bounded sample of labelled text and sent to the tasks, which cut every text whole into
windows of a fixed length and average the log probabilities of its windows by their bytes.

As a filter's response to a byte is a constant, a filter is a table with a row for each of 256
bytes and each place in its width. Rows of neighbouring places are added up front into tables for
pairs of bytes, so that a window costs a few look-ups a byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import hash_share, unused_name, workers_import_this

UNDETERMINED = "und"
WIDTHS = (2, 3, 4)
WINDOW = 256
_LETTER = re.compile(r"[^\W\d_]")
_BLANK = 32


@dataclass
class ByteNetwork:
    """Filters of each width (place, byte, filter), their biases, and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each width, tables for the bytes at places 0 and 1, then 2 and 3, then a last odd place."""
        out = []
        for f in self.filters:
            pairs = [(f[i][:, None, :] + f[i + 1][None, :, :]).reshape(65536, -1) for i in range(0, len(f) - 1, 2)]
            out.append(pairs + ([f[-1]] if len(f) % 2 else []))
        return out


def windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``data`` as rows of WINDOW bytes, the last padded with blanks, and the bytes in each."""
    n = max(1, -(-len(data) // WINDOW))
    sizes = np.full(n, WINDOW)
    sizes[-1] = max(1, len(data) - WINDOW * (n - 1))
    return np.frombuffer(data.ljust(n * WINDOW, b" "), np.uint8).reshape(n, WINDOW), sizes


def responses(tables: list[list[np.ndarray]], x: np.ndarray) -> list[np.ndarray]:
    """The response of every filter at every place of the windows ``x``."""
    pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
    out = []
    for width, parts in zip(WIDTHS, tables):
        last = WINDOW - width + 1
        total = parts[0].take(pairs[:, :last], axis=0)
        for i, part in enumerate(parts[1:], 1):
            total += part.take(pairs[:, 2 * i:2 * i + last] if len(part) > 256 else x[:, 2 * i:2 * i + last], axis=0)
        out.append(total)
    return out


def log_probabilities(network: ByteNetwork, tables: list[list[np.ndarray]], x: np.ndarray) -> np.ndarray:
    pooled = np.concatenate([r.max(axis=1) + b for r, b in zip(responses(tables, x), network.biases)], axis=1)
    scores = np.maximum(pooled, 0) @ network.weights + network.offset
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(texts: list[str], labels: list[str], filters: int = 12, epochs: int = 8, seed: int = 5) -> ByteNetwork:
    """Train on windows of ``texts`` by stochastic gradient descent with Adam. Only the places that
    won the pooling get a gradient."""
    languages = sorted(set(labels))
    cut = [windows(t.encode().lower())[0] for t in texts]
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages, [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
        [np.zeros(filters, np.float32) for _ in WIDTHS],
        rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    if not cut:
        return net
    x = np.concatenate(cut)
    y = np.repeat([languages.index(c) for c in labels], [len(c) for c in cut])
    parameters = [*net.filters, *net.biases, net.weights, net.offset]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 256)):
            xs, step = x[rows], step + 1
            best, pooled = [], []
            for f, b in zip(net.filters, net.biases):
                total = sum(part.take(xs[:, i:WINDOW - len(f) + 1 + i], axis=0) for i, part in enumerate(f))
                best.append(total.argmax(axis=1))
                pooled.append(total.max(axis=1) + b)
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            scores = hidden @ net.weights + net.offset
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = (p @ net.weights.T) * (hidden > 0)
            gradients = []
            for k, (f, places) in enumerate(zip(net.filters, best)):
                own = back[:, k * filters:(k + 1) * filters]
                g = np.zeros_like(f)
                for i in range(len(f)):
                    np.add.at(g[i], (np.take_along_axis(xs, places + i, axis=1), np.arange(filters)[None, :]), own)
                gradients.append(g)
            gradients += [back[:, k * filters:(k + 1) * filters].sum(0) for k in range(len(WIDTHS))]
            gradients += [hidden.T @ p, p.sum(0)]
            for q, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                q -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_sample(labelled: DataFrame, rows: int, characters: int) -> tuple[list[str], list[str]]:
    """About ``rows`` passages of ``characters`` characters for each language of ``labelled`` (text, lang).

    Rows and places are chosen by a hash of the text, so that copies count once and reruns agree.
    A language with fewer texts gives them all.
    """
    known = labelled.where("text is not null and lang is not null")
    texts = known.groupBy("lang").count().collect()
    if not texts:
        return [], []
    part = F.element_at(F.create_map(*[F.lit(x) for r in texts for x in (r["lang"], rows / r["count"])]), F.col("lang"))
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    chosen = (known.where(hash_share(order, part)).groupBy("lang", order.alias("order"))
              .agg(F.min(F.col("text").substr(start, F.lit(characters))).alias("passage")).orderBy("lang", "order").collect())
    return [r["passage"] for r in chosen], [r["lang"] for r in chosen]


def fit(labelled: DataFrame, rows: int = 800, characters: int = 1024) -> ByteNetwork:
    """A network for the languages of ``labelled`` (text, lang), from about ``rows`` passages of each."""
    return train(*labelled_sample(labelled, rows, characters))


def identify(text: Column, network: ByteNetwork) -> Column:
    """The language of a text and its probability: a struct of lang_pred and score.

    A null text, one without a letter and any text under a network that learned no language are
    ``und`` with the score 0.
    """
    tables: list = []

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not tables:
            tables.extend(network.pair_tables())
        for batch in batches:
            out = []
            for value in batch:
                if not network.languages or not value or not _LETTER.search(value):
                    out.append((UNDETERMINED, 0.0))
                    continue
                x, sizes = windows(value.encode().lower())
                total = np.zeros(len(network.languages))
                for at in range(0, len(x), 64):
                    total += sizes[at:at + 64] @ log_probabilities(network, tables, x[at:at + 64])
                p = np.exp((total - total.max()) / sizes.sum())
                out.append((network.languages[int(total.argmax())], float(1 / p.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(of, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score of each row of ``docs`` (doc_id, text), learned from ``labelled`` (text, lang)."""
    workers_import_this(docs.sparkSession)
    return docs.select("doc_id", identify(F.col("text"), fit(labelled)).alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, labelled: DataFrame, least_score: float = 0.35) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language: all but ``und`` and scores near a blind guess."""
    workers_import_this(docs.sparkSession)
    name = unused_name(docs, "language")
    found = docs.withColumn(name, identify(F.col("text"), fit(labelled)))
    return found.where((F.col(name)["lang_pred"] != UNDETERMINED) & (F.col(name)["score"] >= least_score)).drop(name)
