"""Top n per group with ties, without sending a whole group to one task.

``rank() <= n`` keeps every row tied at the boundary. A row has rank <= n
exactly when its value is at least the n-th largest value of its group
(counted with repetition). That threshold is found with ``row_number() <= n``,
which Spark evaluates as a group limit on the map side before the shuffle, so
each task sends at most n rows per group; rows are then kept by comparing
with the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nth_largest(df: DataFrame, by: Sequence[str], value: str, n: int) -> DataFrame:
    """Per group: the n-th largest ``value`` (or the smallest when the group has fewer rows)."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return (
        df.select(*by, value).where(F.col(value).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .groupBy(*by).agg(F.min(value).alias("_threshold"))
    )


def top_n_with_ties(df: DataFrame, by: Sequence[str], value: str, n: int, rank_name: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank (1 + rows of the group with a strictly larger value) is <= n.

    A NULL group key is a group like any other. Adds ``rank_name``. The final ranking window only sees the kept rows.
    """
    thresholds = nth_largest(df, by, value, n)
    thresholds = thresholds.select(*[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)], "_threshold")
    same_group = F.lit(True)
    for i, c in enumerate(by):
        same_group = same_group & df[c].eqNullSafe(F.col(f"_by_{i}"))
    kept = df.join(thresholds, same_group & (df[value] >= F.col("_threshold")), "left_semi")
    return kept.withColumn(rank_name, F.rank().over(Window.partitionBy(*by).orderBy(F.col(value).desc())))
