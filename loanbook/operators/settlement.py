"""Payments matched to instalments in order of due date, whatever they are booked against.

Both sides are running totals: principal due up to each due date, and principal paid by each date. The
oldest unpaid due date is the first whose total lies above what was paid. So the totals of a loan are put
on one line, and each payment total takes the due date next above it: one sort per loan, without joining
instalments to dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import date_literal_array
from loanbook.operators.positions import SUM_TYPE


def settle_oldest_first(events: DataFrame, grid: DataFrame, dates: Sequence[date], tolerance: Decimal) -> DataFrame:
    """For each row of ``grid`` (loan_id, date_idx): overdue and oldest_unpaid at that date if payments settle the oldest instalment.

    ``events`` comes from :func:`loanbook.operators.positions.ledger_events` for the same ``dates``. overdue is principal due
    by the date minus all principal paid by it, at least 0. oldest_unpaid is the first due date up to which more than
    ``tolerance`` is unpaid; null if there is none.
    """
    by_loan = Window.partitionBy("loan_id")
    until = by_loan.orderBy("date_idx", "is_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = events.groupBy("loan_id", F.col("_e").alias("date_idx")).agg(F.sum("_s").alias("due"), F.sum("_p").alias("paid"))
    cells = totals.withColumn("is_cell", F.lit(False)).unionByName(
        grid.select("loan_id", "date_idx", F.lit(True).alias("is_cell")), allowMissingColumns=True)
    running = lambda c: F.coalesce(F.sum(c).over(until), F.lit(0)).cast(SUM_TYPE)
    cells = cells.select("loan_id", "date_idx", "is_cell", running("due").alias("due"), running("paid").alias("paid")).where("is_cell")

    # A total that falls back, after a negative line, hides no earlier due date: what counts is the highest one so far.
    ordered = by_loan.orderBy("due_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = events.where(F.col("due_date").isNotNull() & F.col("_s").isNotNull() & (F.col("_e") < len(dates)))
    lines = (lines.groupBy("loan_id", "due_date").agg(F.sum("_s").alias("due")).withColumn("level", F.sum("due").over(ordered))
             .select("loan_id", "due_date", F.max("level").over(ordered).cast(SUM_TYPE).alias("level")))
    line = lines.unionByName(cells.withColumn("level", (F.col("paid") + F.lit(tolerance)).cast(SUM_TYPE)), allowMissingColumns=True)
    # From the highest level down, with a payment before instalments of its own level: the last due date seen is the next above.
    above = (by_loan.orderBy(F.desc("level"), F.desc_nulls_last("is_cell"), F.desc("due_date"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = line.withColumn("next", F.last("due_date", ignorenulls=True).over(above)).where("is_cell")
    as_of = F.element_at(date_literal_array(list(dates)), F.col("date_idx") + 1)
    return found.select("loan_id", "date_idx", F.greatest(F.col("due") - F.col("paid"), F.lit(0)).cast(SUM_TYPE).alias("overdue"),
                        F.when(F.col("next") <= as_of, F.col("next")).alias("oldest_unpaid"))
