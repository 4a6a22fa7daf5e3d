"""From raw documents to training sequences, in five stages.

Each stage takes the documents its predecessor kept, as a stored table, and all but the last return
them with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.language_id import keep_identified
from loanbook.llm.mixing import mixed_documents
from loanbook.llm.near_duplicates import drop_near_duplicates
from loanbook.llm.packing import packed_documents
from loanbook.llm.secrets import mask_secrets
from loanbook.llm.tables import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the labelled ones teach."""
    return keep_identified(docs, docs.select("text", "lang"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts and bring n_chars up to date."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their share of the words."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 4096 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 4096)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
