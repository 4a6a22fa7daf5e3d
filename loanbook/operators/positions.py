"""Loan positions at a list of dates: outstanding principal, arrears and class.

The position of a loan at a date ``A`` needs, for every due date ``d <= A``,
the scheduled principal on ``d`` minus the payments booked against ``d`` and
made by ``A``; and for the loan as a whole, all its scheduled principal minus
every payment made by ``A``.

Joining each ledger row to every date on which its loan is live multiplies
the largest tables by the number of dates. Instead, every event is put in the
*bucket* of the first date on or after it, and schedule lines and payments
are aggregated together, once, per (loan, due date, bucket) before any
shuffle; everything below is derived from that one aggregate:

* payments per (loan, bucket), then a running sum per loan over at most
  ``len(dates) + 1`` rows;
* per (loan, due date), the scheduled principal and the payments booked
  against it per bucket, then a running sum over at most ``len(dates) + 1``
  rows, which gives the buckets during which the instalment is unpaid;
* only unpaid intervals are expanded to their dates, and the oldest unpaid
  due date per (loan, date) is a grouped minimum.

All grouping goes through partial (map-side) aggregation, so a loan holding a
large share of all schedule and payment rows never lands whole in one task;
the windows only ever see pre-aggregated rows, bounded by the number of dates.

For a few dates, such as the snapshots of a mart, balances at each date are plain columns
instead: two groupings, by due date and by loan, give the same positions in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import bucket_index, date_key, date_literal_array
from loanbook.session import reliable_checkpoint

SUM_TYPE = "decimal(29,4)"
#: Up to so many dates, the balances at each of them are columns of one row.
FEW_DATES = 6


def _sorted_dates(dates: Sequence[date]) -> list[date]:
    out = sorted(set(dates))
    if not out:
        raise ValueError("at least one date is needed")
    return out


def arrears_class(dpd: Column, bounds: Sequence[int]) -> Column:
    """Class 1 for ``dpd <= bounds[0]``, 2 for ``<= bounds[1]`` ... and the last class above."""
    expr = None
    for i, b in enumerate(bounds):
        expr = (F.when(dpd <= b, F.lit(i + 1)) if expr is None else expr.when(dpd <= b, F.lit(i + 1)))
    return expr.otherwise(F.lit(len(bounds) + 1)).cast("tinyint")


def live_grid(loan: DataFrame, dates: Sequence[date], live_statuses: Sequence[str],
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per (date index, loan) for every date at which the loan is live.

    Live at ``A``: status in ``live_statuses``, ``effective_date <= A`` and
    ``settled_date`` NULL or later than ``A``. The live dates of a loan form a
    contiguous run of the sorted dates, so they are generated by an ``explode``
    of an index range: no join and no shuffle.
    """
    ds = _sorted_dates(dates)
    n = len(ds)
    lo = bucket_index(F.col("effective_date"), ds)
    hi = F.when(F.col("settled_date").isNull(), F.lit(n - 1)).otherwise(
        bucket_index(F.col("settled_date"), ds) - 1)
    cols = ["loan_id", *[c for c in keep if c != "loan_id"]]
    return (
        loan.where(F.col("status").isin(*live_statuses) & F.col("effective_date").isNotNull())
        .select(*cols, lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select(*cols, F.explode(F.sequence("_lo", "_hi")).alias("date_idx"))
    )


def _ledger_lines(schedule: DataFrame, repayment: DataFrame, ds: Sequence[date]) -> DataFrame:
    """Schedule lines, and payments made by the last date, under each other with their date buckets."""
    sched = (
        schedule.select("loan_id", "due_date", F.col("principal").alias("_s"),
                        F.lit(None).cast("decimal(19,4)").alias("_p"),
                        bucket_index(F.col("due_date"), ds).alias("_e"), F.lit(1).alias("_is_sched"))
    )
    pays = (
        repayment.select("loan_id", "due_date", F.lit(None).cast("decimal(19,4)").alias("_s"),
                         F.col("principal_paid").alias("_p"),
                         bucket_index(F.col("paid_date"), ds).alias("_e"), F.lit(0).alias("_is_sched"))
        .where(F.col("_e") < len(ds))
    )
    return sched.unionByName(pays)


def ledger_events(schedule: DataFrame, repayment: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Schedule lines and payments aggregated per (loan, due date, date bucket).

    ``_s`` is scheduled principal (bucket of the due date, any date, future
    lines included) and ``_p`` principal paid by the last date (bucket of the
    payment date); the due date of a payment may be NULL. Both raw tables are
    read once, and everything else about positions is derived from this.
    """
    return (
        _ledger_lines(schedule, repayment, _sorted_dates(dates))
        .groupBy("loan_id", "due_date", "_e")
        .agg(F.sum("_s").alias("_s"), F.sum("_p").alias("_p"), F.max("_is_sched").alias("_is_sched"))
    )


def timeline_from_events(events: DataFrame, n: int) -> DataFrame:
    """Instalment balances over runs of dates, from :func:`ledger_events`."""
    # All three windows share one partitioning and one sort order, so Spark sorts once.
    ordered = Window.partitionBy("loan_id", "due_date").orderBy("_e")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.where(F.col("due_date").isNotNull())
        .withColumn("scheduled", F.sum("_s").over(whole).cast(SUM_TYPE))
        .withColumn("_due_idx", F.min(F.when(F.col("_is_sched") == 1, F.col("_e"))).over(whole))
        .withColumn("paid", F.coalesce(F.sum("_p").over(running), F.lit(0)).cast(SUM_TYPE))
        .withColumn("_next", F.lead("_e").over(ordered))
        .where(F.col("_due_idx").isNotNull() & (F.col("_e") >= F.col("_due_idx")) & (F.col("_e") < n))
        .select("loan_id", "due_date", "scheduled", "paid",
                F.col("_e").alias("start_idx"),
                F.coalesce(F.col("_next") - 1, F.lit(n - 1)).alias("end_idx"))
    )


def due_date_timeline(schedule: DataFrame, repayment: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Balance of every scheduled (loan, due date) over runs of consecutive dates.

    Returns ``loan_id, due_date, scheduled, paid, start_idx, end_idx``: from date
    index ``start_idx`` to ``end_idx`` inclusive, the instalment on ``due_date``
    has ``scheduled`` principal and ``paid`` booked against it by that date.
    Only dates on or after the due date appear. Payments with a NULL or an
    unscheduled due date do not appear.
    """
    ds = _sorted_dates(dates)
    return timeline_from_events(ledger_events(schedule, repayment, ds), len(ds))


def oldest_unpaid(timeline: DataFrame, tolerance: Decimal) -> DataFrame:
    """Per (loan, date index), the oldest due date whose balance exceeds ``tolerance``."""
    unpaid = timeline.where((F.col("scheduled") - F.col("paid")) > F.lit(tolerance))
    return (
        unpaid.select("loan_id", "due_date",
                      F.explode(F.sequence("start_idx", "end_idx")).alias("date_idx"))
        .groupBy("loan_id", "date_idx")
        .agg(F.min("due_date").alias("oldest_unpaid_due"))
    )


def paid_to_date_from_events(events: DataFrame, grid: DataFrame) -> DataFrame:
    """Per row of ``grid`` (loan, date index), all principal paid on or before that date."""
    per_bucket = (
        events.where(F.col("_p").isNotNull())
        .groupBy("loan_id", F.col("_e").alias("date_idx")).agg(F.sum("_p").alias("_amt"))
        .select("loan_id", "date_idx", F.col("_amt").cast(SUM_TYPE).alias("_amt"), F.lit(0).alias("_kind"))
    )
    # Grid rows are unique per (loan, date index) by construction.
    cells = grid.select("loan_id", "date_idx", F.lit(None).cast(SUM_TYPE).alias("_amt"), F.lit(1).alias("_kind"))
    running = (Window.partitionBy("loan_id").orderBy("date_idx", "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        per_bucket.unionByName(cells)
        .withColumn("paid_to_date", F.coalesce(F.sum("_amt").over(running), F.lit(0)).cast(SUM_TYPE))
        .where(F.col("_kind") == 1)
        .select("loan_id", "date_idx", "paid_to_date")
    )


def balances_at_few(schedule: DataFrame, repayment: DataFrame, dates: Sequence[date], tolerance: Decimal) -> DataFrame:
    """Per loan, all scheduled principal, and arrays with the principal paid by each date and the oldest due date unpaid then."""
    ds = _sorted_dates(dates)
    at = range(len(ds))
    by_due_date = _ledger_lines(schedule, repayment, ds).groupBy("loan_id", "due_date").agg(
        F.sum("_s").alias("_s"), *[F.sum(F.when(F.col("_e") <= i, F.col("_p"))).alias(f"_p{i}") for i in at])
    owed = lambda i: F.col("_s") - F.coalesce(F.col(f"_p{i}"), F.lit(0))
    unpaid = lambda i: (F.col("due_date") <= F.lit(ds[i])) & (owed(i) > F.lit(tolerance))
    by_loan = by_due_date.groupBy("loan_id").agg(
        F.sum("_s").alias("_sched_total"), *[F.sum(f"_p{i}").cast(SUM_TYPE).alias(f"_p{i}") for i in at],
        *[F.min(F.when(unpaid(i), F.col("due_date"))).alias(f"_d{i}") for i in at])
    return by_loan.select("loan_id", "_sched_total", F.array(*[f"_p{i}" for i in at]).alias("_paid"),
                          F.array(*[f"_d{i}" for i in at]).alias("_oldest"))


def positions_at(loan: DataFrame, schedule: DataFrame, repayment: DataFrame, dates: Sequence[date],
                 *, live_statuses: Sequence[str], tolerance: Decimal, class_bounds: Sequence[int],
                 keep: Sequence[str] = (), materialise: bool = True) -> DataFrame:
    """Position of every live loan at every date of ``dates``.

    See :func:`live_grid` for the loans and :func:`positions_of` for the columns; ``keep`` names
    columns of ``loan`` to add.
    """
    return positions_of(live_grid(loan, dates, live_statuses, keep), schedule, repayment, dates, tolerance=tolerance,
                        class_bounds=class_bounds, materialise=materialise)


def positions_of(grid: DataFrame, schedule: DataFrame, repayment: DataFrame, dates: Sequence[date],
                 *, tolerance: Decimal, class_bounds: Sequence[int], materialise: bool = True,
                 events: DataFrame | None = None) -> DataFrame:
    """Position of every (loan, date index) of ``grid``, whose rows are unique.

    Returns ``as_of, snapshot_id, loan_id, outstanding, oldest_unpaid_due,
    days_past_due, class_id`` plus the other columns of ``grid``.
    ``outstanding`` is all scheduled principal (future lines included) minus
    all principal paid by ``as_of``; a missing side is 0 and there is no floor.
    ``days_past_due`` runs from the oldest due date whose remaining balance is
    above ``tolerance``; a payment only settles the due date it is booked
    against, and overpayments do not carry over.

    The schedule and the payments are read and aggregated once, for up to
    ``FEW_DATES`` dates by :func:`balances_at_few`, else by
    :func:`ledger_events`; with ``materialise`` that aggregate is
    checkpointed, so whatever needs positions reads the reduced rows rather than the raw tables,
    and a lost executor does not rescan them. Ledger rows of loans live at no
    date drop out at the joins with the grid, after aggregation. ``events``
    passes that aggregate in where the caller already has it.
    """
    ds = _sorted_dates(dates)
    keep = [c for c in grid.columns if c not in ("loan_id", "date_idx")]
    if events is None and len(ds) <= FEW_DATES:
        balances, at = balances_at_few(schedule, repayment, ds, tolerance), F.col("date_idx") + 1
        found = (grid.join(reliable_checkpoint(balances) if materialise else balances, "loan_id", "left")
                 .withColumn("paid_to_date", F.element_at("_paid", at)).withColumn("oldest_unpaid_due", F.element_at("_oldest", at)))
    else:
        if events is None:
            events = ledger_events(schedule, repayment, ds)
            if materialise:
                events = reliable_checkpoint(events)
        sched_total = (events.where(F.col("_s").isNotNull()).groupBy("loan_id")
                       .agg(F.sum("_s").alias("_sched_total")))
        paid = paid_to_date_from_events(events, grid)
        oldest = oldest_unpaid(timeline_from_events(events, len(ds)), tolerance)
        found = (grid.join(sched_total, "loan_id", "left").join(paid, ["loan_id", "date_idx"], "left")
                 .join(oldest, ["loan_id", "date_idx"], "left"))
    as_of = F.element_at(date_literal_array(ds), F.col("date_idx") + 1)
    out = (
        found.withColumn("as_of", as_of)
        .withColumn("outstanding",
                    (F.coalesce(F.col("_sched_total"), F.lit(0)) - F.coalesce(F.col("paid_to_date"), F.lit(0)))
                    .cast(SUM_TYPE))
        .withColumn("days_past_due",
                    F.coalesce(F.datediff(F.col("as_of"), F.col("oldest_unpaid_due")), F.lit(0)).cast("int"))
    )
    return out.select(
        "as_of",
        date_key(F.col("as_of")).alias("snapshot_id"),
        "loan_id",
        *keep,
        "outstanding",
        "oldest_unpaid_due",
        "days_past_due",
        arrears_class(F.col("days_past_due"), class_bounds).alias("class_id"),
    )


def installment_balances_at(loan: DataFrame, schedule: DataFrame, repayment: DataFrame,
                            dates: Sequence[date], *, live_statuses: Sequence[str]) -> DataFrame:
    """Every due date on or before each date, for every loan live at that date.

    Returns ``as_of, snapshot_id, loan_id, due_date, scheduled, paid, balance``.
    """
    ds = _sorted_dates(dates)
    grid = live_grid(loan, ds, live_statuses)
    timeline = due_date_timeline(schedule, repayment, ds)
    cells = timeline.select("loan_id", "due_date", "scheduled", "paid",
                            F.explode(F.sequence("start_idx", "end_idx")).alias("date_idx"))
    as_of = F.element_at(date_literal_array(ds), F.col("date_idx") + 1)
    return (
        cells.join(grid, ["loan_id", "date_idx"], "inner")
        .select(as_of.alias("as_of"), date_key(as_of).alias("snapshot_id"), "loan_id", "due_date",
                "scheduled", "paid", (F.col("scheduled") - F.col("paid")).cast(SUM_TYPE).alias("balance"))
    )
