"""Stock measures kept as a small table that can be summed up by any of its dimensions, distinct borrowers included.

Distinct counts cannot be added up, so each cell keeps a theta sketch of its borrowers; sketches of several
cells merge into the sketch of all their borrowers. Reports on the stored table read no fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import safe_divide
from loanbook.plans.mart import MartFrames
from loanbook.plans.reports import flagged, msum, par_sum, with_client, with_officer

DIMENSIONS = ("snapshot_id", "branch_code", "product_code", "class_id", "officer_type", "nature", "gender")
#: Up to 2**12 borrowers are counted exactly, more within about 2%.
_SKETCH_SIZE = 12


def summary_cells(m: MartFrames) -> DataFrame:
    """One row for each combination of DIMENSIONS that occurs, with sums and a sketch of the borrowers."""
    rows = flagged(m, "client_id", "officer_id", "product_code")
    rows = with_officer(with_client(rows, m, cols=("nature", "gender")), m, cols=("officer_type",))
    return rows.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("active_loans"), msum("outstanding").alias("outstanding"), par_sum("is_par30").alias("par30_amount"),
        F.theta_sketch_agg("client_id", _SKETCH_SIZE).alias("borrowers_sketch"), F.max(F.col("client_id").isNull()).alias("without_client"))


def store_summary(m: MartFrames, path: str) -> DataFrame:
    """Write :func:`summary_cells` to ``path``, by snapshot, and return the stored table."""
    cells = summary_cells(m)
    cells.write.mode("overwrite").partitionBy("snapshot_id").parquet(path)
    return m.spark.read.schema(cells.schema).parquet(path)


def summarise(cells: DataFrame, by: Sequence[str], filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Stock measures by any of DIMENSIONS under ``filters`` (column -> allowed values), from stored cells alone.

    Loans without a client count as one more borrower, as in the exact measure.
    """
    unknown = [c for c in [*by, *(filters or {})] if c not in DIMENSIONS]
    if unknown:
        raise ValueError(f"the summary has no dimension {', '.join(unknown)}; it has {', '.join(DIMENSIONS)}")
    for column, values in (filters or {}).items():
        cells = cells.where(F.col(column).isin(*values))
    merged = F.theta_sketch_estimate(F.theta_union_agg("borrowers_sketch", _SKETCH_SIZE))
    return cells.groupBy(*by).agg(
        F.sum("active_loans").alias("active_loans"), (merged + F.max(F.col("without_client").cast("int"))).cast("double").alias("borrowers_estimate"),
        msum("outstanding").alias("outstanding"), msum("par30_amount").alias("par30_amount"),
        safe_divide(msum("par30_amount"), msum("outstanding")).alias("par30_ratio"))
