"""Helpers shared by the text operators: reading tables, keeping results, words of a text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import reliable_checkpoint

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and blank.
WHITE_SPACE = r"[ \t-\r]+"
WORD = r"[^ \t-\r]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` with its rows fixed and its lineage cut, for several later passes (see :func:`reliable_checkpoint`)."""
    return reliable_checkpoint(df, purpose)


def dealt_by_key(df: DataFrame) -> DataFrame:
    """``df`` for a join that deals out both sides by their keys.

    Spark judges by the size of compressed files whether a table is small enough to go to all tasks through its driver. One with
    a few bytes for each document still passes when its rows, and the hash tables made of them, take many times as much memory there.
    """
    return df.hint("merge")


def workers_import_this(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process did."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def words(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def crc32_bucket(doc_id: Column, buckets: int) -> Column:
    """The remainder of the CRC-32 of a document id written as text; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_share(order: Column, share: Column) -> Column:
    """Whether a 64-bit hash lies in the lowest ``share`` (0 to 1) of its range: a repeatable random sample."""
    return order.cast("double") <= share * float(1 << 64) - float(1 << 63)


def text_slices(batch: pa.RecordBatch, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``most`` bytes in the column text, or of a single row."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist()):
        size += length or 0
        if size > most:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def packed_numbers(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed; bytes of the same rank lie together, since neighbours share the high ones."""
    ranks = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(ranks.tobytes(), codec="zstd", asbytes=True)


def unpacked_numbers(packed: bytes, columns: int, size: int) -> np.ndarray:
    ranks = np.frombuffer(pa.decompress(packed, 8 * columns * size, codec="zstd", asbytes=True), np.uint8)
    return ranks.reshape(columns, 8, size).transpose(0, 2, 1).copy().view("<i8")[..., 0]
