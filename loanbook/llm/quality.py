"""Quality rules with robust multivariate outliers.

Two fixed rules reject texts that are too short or repeat themselves. The others are judged as
vectors of transformed statistics against documents of the same language and source: the minimum
covariance determinant gives the centre and covariance of the densest three quarters of a group, and
a document far from that centre by Mahalanobis distance is rejected.

The estimate starts from medians and median deviations and is refined by concentration steps: take
the rows nearest to the centre, compute their mean and covariance, measure again. Every step is a
grouped aggregation over one narrow row for each document; distances come from the Cholesky factor of
each group's covariance, so that everything stays in built-in functions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.tables import stored, words

#: The statistics of a text that are compared, each with the least spread that counts as normal.
#: The floors keep groups where a statistic is almost always zero from rejecting harmless traces of it.
#: They are low enough for each statistic to reject a text by itself.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
}


_FEW_GROUPS = 100_000


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace text by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words inside any run of three words that occurs twice or more in the
    text. Runs are compared by hash. To find equal ones and keep their places, each hash is cut to
    make room for the position and the numbers are sorted. A null text counts as empty.
    """
    others = [c for c in docs.columns if c != "text"]
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    split = docs.select(*others, F.coalesce("text", F.lit("")).alias("text")).select(
        *others, words(F.col("text")).alias("w"), lines.alias("lines"), F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    runs = F.transform(F.slice("w", F.lit(1), F.greatest(F.size("w") - 2, F.lit(0))),
                       lambda x, i: F.xxhash64(x, F.get("w", i + 1), F.get("w", i + 2)))
    counted = split.select(
        *others, F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), runs.alias("runs"))
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("runs"))))
    marked = counted.withColumn("room", room).withColumn("sorted", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda h, i: h.bitwiseAND(-F.col("room")).bitwiseOR(i.cast("long")))))
        .otherwise(F.array().cast("array<bigint>"))).drop("runs")
    same = lambda x, i: x.bitwiseXOR(F.coalesce(F.get("sorted", i), F.bitwise_not(x))).bitwiseAND(-F.col("room")) == 0
    places = F.sort_array(F.transform(F.filter("sorted", lambda x, i: same(x, i + 1) | ((i > 0) & same(x, i - 1))),
                                      lambda x: x.bitwiseAND(F.col("room") - 1)))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(places, F.struct(zero.alias("end"), zero.alias("n")), lambda acc, at: F.struct(
        (at + 3).alias("end"), (acc["n"] + at + 3 - F.greatest(acc["end"], at)).alias("n")), lambda acc: acc["n"])
    return marked.withColumn("n_repeat_words", covered).drop("sorted", "room")


def chi_square(share: float, degrees: int) -> float:
    """The quantile of the chi-square distribution, by the Wilson-Hilferty approximation."""
    from statistics import NormalDist

    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(share) * spread ** 0.5) ** 3


def _factored(estimates: DataFrame, scale: Column) -> DataFrame:
    """Turn covariances c_i_j into the Cholesky factor l_i_j, with the floors on the diagonal."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * scale - reduce(add, [F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)], F.lit(0.0))
            floor = list(STATISTICS.values())[i][1] ** 2
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates


def _distance() -> Column:
    """The squared Mahalanobis distance of x_i from m_i, by forward substitution."""
    solved: list[Column] = []
    for i in range(len(STATISTICS)):
        known = reduce(add, [F.col(f"l_{i}_{k}") * y for k, y in enumerate(solved)], F.lit(0.0))
        solved.append((F.col(f"x_{i}") - F.col(f"m_{i}") - known) / F.col(f"l_{i}_{i}"))
    return reduce(add, [y * y for y in solved])


def _with_peers(rows: DataFrame, groups: DataFrame, peers: str = "peers", how: str = "inner") -> DataFrame:
    """``rows`` with what the stored table ``groups`` says of their group, without dealing them by group while groups are few."""
    return rows.join(F.broadcast(groups) if groups.count() <= _FEW_GROUPS else groups, peers, how)


def robust_estimates(rows: DataFrame, core: float = 0.75, steps: int = 4) -> DataFrame:
    """Minimum-covariance-determinant estimates of x_0, x_1 ... for each peers value of ``rows``."""
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i + 1)]
    medians = stored(rows.groupBy("peers").agg(*[F.percentile_approx(f"x_{i}", 0.5).alias(f"m_{i}") for i in range(n)]), "medians")
    deviations = _with_peers(rows, medians).groupBy("peers").agg(
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5).alias(f"d_{i}") for i in range(n)])
    start = medians.join(deviations, "peers")
    for i, j in pairs:
        start = start.withColumn(f"c_{i}_{j}", (1.4826 * F.col(f"d_{i}")) ** 2 if i == j else F.lit(0.0))
    estimates = stored(_factored(start, F.lit(1.0)), "estimates")
    for _ in range(steps):
        measured = _with_peers(rows, estimates).select("peers", *[f"x_{i}" for i in range(n)], _distance().alias("distance"))
        limits = stored(measured.groupBy("peers").agg(F.percentile_approx("distance", core).alias("limit")), "limits")
        near = _with_peers(measured, limits).where(F.col("distance") <= F.col("limit"))
        moments = near.groupBy("peers").agg(
            F.max("limit").alias("limit"), *[F.avg(f"x_{i}").alias(f"m_{i}") for i in range(n)],
            *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i, j in pairs])
        # The densest part understates the spread of the whole; its radius under normality corrects that.
        estimates = stored(_factored(moments, F.greatest(F.col("limit") / chi_square(core, n), F.lit(1.0))), "estimates")
    return estimates


def judge(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, accepted: float = 0.99999,
          half_trusted: int = 200) -> DataFrame:
    """Judge each row of ``docs`` (doc_id, text, lang, source) by its text.

    Returns doc_id, the statistics of ``text_statistics``, base_failed, distance (squared, null where
    base_failed) and kept. A document is compared with those of its language and source that pass the
    fixed rules, and with all of its language. The more documents its source has, the more its own
    distance counts: half with ``half_trusted`` of them. Null languages and sources are values like any
    other; repeated rows each have a result and count each time, and an empty table gives an empty one.
    """
    counts = stored(text_statistics(docs.select("doc_id", "text", "lang", "source")).withColumn(
        "base_failed", (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))), "statistics")
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-"))
    rows = counts.withColumn("own", F.to_json(F.array(name("lang"), name("source")))).withColumn("wider", F.to_json(F.array(name("lang"))))
    vector = [f"x_{i}" for i in range(len(STATISTICS))]
    rows = stored(rows.select(*counts.columns, "own", "wider", *[
        F.when(~F.col("base_failed"), F.expr(x)).alias(v) for v, (x, _) in zip(vector, STATISTICS.values())]), "vectors")
    passed = rows.where("not base_failed").select(F.explode(F.array("own", "wider")).alias("peers"), *vector)
    estimates = stored(robust_estimates(passed).join(passed.groupBy("peers").agg(F.count(F.lit(1)).alias("n")), "peers"), "peer-estimates")

    def measured(df: DataFrame, peers: str) -> DataFrame:
        far = _with_peers(df, estimates.withColumnRenamed("peers", peers), peers, "left")
        return far.select(*df.columns, _distance().alias(f"{peers}_distance"), F.col("n").alias(f"{peers}_n"))

    trust = F.col("own_n") / (F.col("own_n") + half_trusted)
    distance = trust * F.col("own_distance") + (1 - trust) * F.col("wider_distance")
    judged = measured(measured(rows, "own"), "wider").withColumn("distance", F.when(~F.col("base_failed"), distance))
    kept = ~F.col("base_failed") & (F.col("distance") <= chi_square(accepted, len(STATISTICS)))
    return judged.select(*[c for c in counts.columns if c not in ("lang", "source")], "distance", F.coalesce(kept, F.lit(False)).alias("kept"))
