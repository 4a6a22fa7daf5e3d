"""Year-on-year comparison of aggregated measures.

A measure at the snapshot of year ``y`` is compared with the same measure at
the snapshot of year ``y - 1``, keeping every other grouping column. Each row of
the aggregate is sent to its own snapshot and, as its prior value, to the next
year's; one grouping then puts both side by side. The aggregate is computed once,
and groups that appear or vanish keep their row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_prior_year(agg: DataFrame, snapshots: DataFrame, by: Sequence[str], measures: Sequence[str],
                    suffix: str = "_prior_year") -> DataFrame:
    """Pair each snapshot's groups with the previous year's values.

    ``agg`` has ``snapshot_id``, the ``by`` columns and the ``measures``.
    ``snapshots`` is the snapshot dimension (``snapshot_id``, ``snapshot_year``).
    Returns one row per snapshot of ``snapshots`` and group present at that
    snapshot or at the previous year's: the current measures (NULL when the
    group has no row) and ``<measure><suffix>`` (NULL without such a row or
    snapshot). A year with two snapshots is not a single prior value, so
    such a year gives no prior.
    """
    years = snapshots.select("snapshot_id", "snapshot_year")
    one_per_year = years.groupBy("snapshot_year").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("snapshot_id").alias("_sid"))
    prior_map = (
        years.alias("c")
        .join(one_per_year.alias("p"), F.col("p.snapshot_year") == F.col("c.snapshot_year") - 1, "left")
        .select(F.col("c.snapshot_id").alias("snapshot_id"),
                F.when(F.col("p._n") == 1, F.col("p._sid")).alias("_prior_sid"))
    )
    sent = (years.select("snapshot_id", F.col("snapshot_id").alias("_target"), F.lit(False).alias("_prior"))
            .unionByName(prior_map.where(F.col("_prior_sid").isNotNull())
                         .select(F.col("_prior_sid").alias("snapshot_id"), F.col("snapshot_id").alias("_target"),
                                 F.lit(True).alias("_prior"))))
    # Two rows at most for each snapshot of a short list: broadcast by construction.
    rows = agg.join(F.broadcast(sent), "snapshot_id", "inner").drop("snapshot_id")
    # There is one row of each kind in a group, so max only picks it.
    return rows.groupBy(F.col("_target").alias("snapshot_id"), *by).agg(
        *[F.max(F.when(~F.col("_prior"), F.col(m))).alias(m) for m in measures],
        *[F.max(F.when(F.col("_prior"), F.col(m))).alias(m + suffix) for m in measures])
