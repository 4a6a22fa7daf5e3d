"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. The same shingle is kept
in every text or in none, so sketches of texts of very unequal length can be compared, and the sketch
of joined texts is the union of their sketches. A text that would keep nothing keeps its
smallest hash, so that short texts can be compared too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.tables import partitions, unused_name, words

SHINGLE_WORDS = 5


def with_sketch(df: DataFrame, text: str, name: str, keep_one_in: int = 4, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``name``: the shingle hashes of the column ``text`` in the lowest ``1 / keep_one_in`` of their range.

    The hashes are ascending, each once. A text of fewer than ``shingle_words`` words is one
    shingle; one without words, or a null one, has an empty sketch. The steps are columns of their
    own so that words are split once, not for each shingle.
    """
    split, hashes, kept = (unused_name(df, f"{name}_{step}") for step in ("words", "hashes", "kept"))
    runs = F.sequence(F.lit(1), F.greatest(F.size(split) - (shingle_words - 1), F.lit(1)))
    hashed = df.withColumn(split, words(F.col(text))).withColumn(hashes, F.when(
        F.size(split) > 0, F.transform(runs, lambda i: F.xxhash64(F.slice(split, i, F.lit(shingle_words)))))
        .otherwise(F.array().cast("array<bigint>")))
    highest = -(1 << 63) + (1 << 64) // keep_one_in - 1
    low = hashed.withColumn(kept, F.filter(hashes, lambda h: h <= highest))
    smallest = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return low.withColumn(name, F.array_sort(F.array_distinct(F.when(F.size(kept) == 0, smallest).otherwise(F.col(kept))))).drop(
        split, hashes, kept)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other has too; 1 for two empty texts."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(smaller == 0, 0.0).otherwise(
        F.size(F.array_intersect(a, b)) / smaller)


def sketch_text(values: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, 16 digits each, joined by blanks."""
    return F.array_join(F.transform(values, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), " ")


def with_next_text(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add next_text, the text of the following row by doc_id; the first row follows the last.

    Rows go to ranges of ids of about equal size. The first id of each range is also sent to the range
    before it, so that the last row there finds its successor. Equal ids follow by their text; null
    ids come last. ``docs`` has doc_id and text, not null.
    """
    buckets = buckets or 4 * partitions(docs.sparkSession)
    last = (1 << 63) - 1
    ordered = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(last)).alias("line"))
    shares = [i / buckets for i in range(buckets)]
    bounds = ordered.agg(F.min("line"), F.percentile_approx("line", shares, 100 * buckets)).first()
    starts = sorted({bounds[0], *(bounds[1] or [])}) if bounds[1] else [0]
    known = F.array(*[F.lit(x).cast("long") for x in starts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))])
    bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step < len(starts)) & (F.get(known, F.least(at + step, F.lit(len(starts) - 1))) <= F.col("line")), at + step).otherwise(at))
    placed = ordered.withColumn("bucket", bucket)
    first = F.get(known, F.col("bucket")) == F.col("line")
    guest = F.struct(F.pmod(F.col("bucket") - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("guest"))
    own = F.struct("bucket", F.lit(False).alias("guest"))
    sent = (placed.withColumn("to", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
            .select("doc_id", "text", "line", "to.bucket", "to.guest"))
    following = Window.partitionBy("bucket").orderBy("guest", "line", F.xxhash64("text"))
    return sent.withColumn("next_text", F.lead("text").over(following)).where("not guest").drop("line", "bucket", "guest")


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with the last half of its code points, rounded down, replaced by the first as many of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(text.substr(F.lit(1), F.length(text) - half), other.substr(F.lit(1), half))


def compare_with_next(docs: DataFrame, keep_one_in: int = 4) -> DataFrame:
    """Sketch each row of ``docs`` (doc_id, text), its text half replaced by the next, and the next text.

    Returns doc_id, text, edited (text), sketch, edited_sketch, near_edited and near_next. Null texts count as empty.
    """
    pairs = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    edited = pairs.withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    for source, name in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch")):
        edited = with_sketch(edited, source, name, keep_one_in)
    return edited.select("doc_id", "text", "edited", "sketch", "edited_sketch",
                         containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                         containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
