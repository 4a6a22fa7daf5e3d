"""Finding credentials in texts: fixed patterns, and random-looking strings by their entropy.

Three patterns find assignments of secrets, cloud access keys and long hexadecimal strings. Beyond
them, every candidate string, a long run of token characters with both letters and digits, is
rid of its words and scanned with a sliding window. The Shannon entropy of the window is kept up to date from the
counts of the character that enters and the one that leaves, and compared with a threshold for the
string's character class. An allow-list keeps known harmless strings out.

All of it is built-in Spark SQL: a pattern's places are the running lengths of the texts between
its matches, so only documents with a match do more than one regular-expression scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import unused_name

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
#: Runs of at least 20 token characters with a letter and a digit anywhere in them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: Character classes from narrow to wide, each with the bits a character that a random window exceeds.
CLASSES = (("^[0-9a-fA-F]+$", 2.9), ("^[A-Za-z0-9]+$", 3.6), ("^[A-Za-z0-9+/_=-]+$", 3.7))
#: Strings that look random but give nothing away: examples, runs of the alphabet or of digits.
ALLOWED = ("(?i)example|sample|placeholder|dummy|xxxx", "(?i)abcdefgh|01234567|12345678")
#: Parts of a string that are no secret, whatever stands beside them: UUIDs, words of paths and names, numbers, the sign after a name.
PLAIN_PARTS = (
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:[A-Z]{3,15}|[A-Za-z][a-z]{2,14})(?:[A-Z][a-z]{1,14}){0,3}[0-9]{0,4}|[0-9]{6,})(?![A-Za-z0-9])|=+(?=[^=])"
)
KINDS = ("assign", "access", "hex", "entropy")


_SPANS = "array<struct<start:int,kind:int,end:int>>"
_AT_ONCE = 256


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """The matches of ``pattern`` that pass ``keep``, as (start, kind, end) in code points.

    Findings are gathered in small blocks, so that adding one does not copy all before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern)
    none = F.array().cast(_SPANS)

    def place(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        full = F.size(acc["block"]) >= _AT_ONCE
        block = F.when(full, none).otherwise(acc["block"])
        return F.struct(end.alias("at"), F.when(x["hit"].isNotNull() & keep(x["hit"]), F.concat(block, span)).otherwise(block).alias("block"),
                        F.when(full, F.concat(acc["blocks"], F.array(acc["block"]))).otherwise(acc["blocks"]).alias("blocks"))

    placed = F.aggregate(
        F.arrays_zip(between.alias("gap"), found.alias("hit")),
        F.struct(F.lit(0).alias("at"), none.alias("block"), F.array().cast(f"array<{_SPANS}>").alias("blocks")), place,
        lambda acc: F.flatten(F.concat(acc["blocks"], F.array(acc["block"]))))
    return F.when(F.rlike(text, F.lit(pattern)), placed).otherwise(none)


def window_entropy(value: Column, width: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``width`` characters of ``value``.

    ``value`` has at least ``width`` characters. With the sum of c * log2(c) over the counts c in the
    window, the entropy is log2(width) - sum / width; a step changes only two of the counts.
    """
    def count(window: Column, char: Column) -> Column:
        return (F.length(window) - F.length(F.replace(window, char, F.lit("")))).cast("double")

    def weight(c: Column) -> Column:
        return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))

    first = value.substr(F.lit(1), F.lit(width))
    start = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0), lambda acc, c: acc + weight(count(first, c)))
    def step(acc: Column, entered: Column) -> Column:
        window, rest = acc["window"], acc["window"].substr(2, width - 1)
        left = window.substr(1, 1)
        now = (acc["now"] - weight(count(window, left)) + weight(count(rest, left))
               - weight(count(rest, entered)) + weight(count(rest, entered) + 1))
        return F.struct(F.concat(rest, entered).alias("window"), now.alias("now"), F.least(acc["least"], now).alias("least"))

    # The string is split into characters once; each step sees only the window and the character that enters it.
    entering = F.slice(F.split(value, ""), F.lit(width + 1), F.length(value) - width)
    least = F.aggregate(entering, F.struct(first.alias("window"), start.alias("now"), start.alias("least")), step, lambda acc: acc["least"])
    return F.log2(F.lit(float(width))) - least / width


def random_looking(value: Column, width: int = 20, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate string has a random part.

    What is left between its plain parts is random if it has a letter and a digit, passes its class's entropy threshold
    and matches no allow-list pattern. Harmless words beside a secret do not hide it.
    """
    def random(part: Column) -> Column:
        threshold = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            threshold = F.when(F.rlike(part, F.lit(pattern)), F.lit(bits)).otherwise(threshold)
        harmless = F.lit(False)
        for pattern in allowed:
            harmless = harmless | F.rlike(part, F.lit(pattern))
        return (F.rlike(part, F.lit("[0-9]")) & F.rlike(part, F.lit("[A-Za-z]")) & ~harmless
                & (window_entropy(part, width) >= threshold))

    parts = F.regexp_extract_all(F.regexp_replace(value, F.lit(PLAIN_PARTS), F.lit(" ")), F.lit(f"[^ ]{{{width},}}"), F.lit(0))
    return F.exists(parts, random)


def secret_spans(text: Column) -> Column:
    """All findings in a text, by start and then kind: structs of start, kind (index in KINDS) and end.

    Offsets count code points and the end is exclusive. A null text counts as empty and has none.
    """
    text = F.coalesce(text, F.lit(""))
    everything = F.concat(
        _spans(text, ASSIGNMENT, 0, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 6),
        _spans(text, ACCESS_KEY, 1, lambda hit: F.length(hit) >= 20),
        _spans(text, HEX, 2, lambda hit: F.lit(True)),
        _spans(text, CANDIDATE, 3, random_looking))
    return F.array_sort(everything)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The findings in each row of ``docs`` (doc_id, text): doc_id, text and spans.

    Repeated rows each have a result, other columns are ignored, and an empty table gives an empty one.
    """
    return docs.select("doc_id", "text", secret_spans(F.col("text")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in its column text replaced by ``mask``; overlapping findings give one mask."""
    name = unused_name(docs, "spans")
    text = F.col("text")
    masked = F.aggregate(
        name, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))))
    return docs.withColumn(name, secret_spans(text)).withColumn("text", F.when(F.size(name) > 0, masked).otherwise(text)).drop(name)
