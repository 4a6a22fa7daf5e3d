"""One job for each text operator, over a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import language_id, language_model, mixing, packing, quality, secrets, sharding, sketches, toxicity
from loanbook.llm.collocations import collocations
from loanbook.llm.near_duplicates import near_duplicate_groups
from loanbook.llm.tables import crc32_bucket, read_table
from loanbook.llm.web_pages import extract_text

SEQUENCE_TOKENS = 4096
SHARDS = 24


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes, copies of a text together."""
    out = sharding.byte_balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(read_table(spark, folder, "documents"), tokenizer, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words a mix of the sources takes from each document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("source")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secrets.scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.spans_text(base).cast("binary"), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles differ by at most three bits."""
    out = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"), shingle_words=3, most_bits=3)
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for each document."""
    return quality.judge(read_table(spark, folder, "documents"))


def sketch_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's sketch, compared with a half-edited version of it and with the next document."""
    out = sketches.compare_with_next(read_table(spark, folder, "documents"))
    return out.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                      sketches.sketch_text(F.col("sketch")).alias("fingerprint"),
                      sketches.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(crc32_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(crc32_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under an interpolated n-gram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda c: F.coalesce(crc32_bucket(F.col(c), 7) == 2, F.lit(False))
    model = language_model.fit(docs.where(~held_out("doc_id")))
    out = language_model.score_documents(docs, ~held_out("doc_id"), model)
    return out.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known",
                      F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def leading_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words most belong together."""
    return collocations(read_table(spark, folder, "documents"), most=2000, most_words=3, least=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
