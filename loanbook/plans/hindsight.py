"""Snapshots judged with what is known besides today's status and ledger.

The snapshot fact uses a loan's current status, its current officer and every posting keyed in so
far. These reports put back what was true at the time: the status a loan had then, the officer who
granted it, and the postings that were already keyed in.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.config import MartConfig
from loanbook.functions.dates import date_key
from loanbook.functions.numeric import safe_divide
from loanbook.operators.joins import lookup
from loanbook.operators.latest import asc_nulls_last, desc_nulls_last
from loanbook.operators.positions import live_grid, positions_of
from loanbook.plans.facts import latest_application, loan_positions
from loanbook.plans.mart import MartFrames
from loanbook.session import reliable_checkpoint

SUM = "decimal(29,4)"
RUNNING_STATUS = "DC"


# ---------------------------------------------------------------- status at the time

def status_grid(loan: DataFrame, history: DataFrame, dates: Sequence[date], cfg: MartConfig) -> DataFrame:
    """Every (loan, date index) at which the loan was live: by its status history, by today's status, or both.

    By history a loan is live while its last change up to the date says it runs; of two changes on
    one day the one recorded last counts. A loan without any history follows today's status.
    """
    ds = sorted(set(dates))
    change = F.struct("changed_on", "change_id", "status")
    last = [F.max(F.when(F.col("changed_on") <= F.lit(d), change))["status"] for d in ds]
    then = history.groupBy("loan_id").agg(F.array(*last).alias("statuses"))
    cells = []
    for i, d in enumerate(ds):
        today = (F.col("status").isin(*cfg.live_statuses) & (F.col("effective_date") <= F.lit(d))
                 & (F.col("settled_date").isNull() | (F.col("settled_date") > F.lit(d))))
        by_history = F.when(F.col("statuses").isNull(), today).otherwise(F.get("statuses", F.lit(i)) == RUNNING_STATUS)
        cells.append(F.struct(F.lit(i).alias("date_idx"), F.coalesce(by_history, F.lit(False)).alias("by_history"),
                              F.coalesce(today, F.lit(False)).alias("by_status")))
    return (loan.join(then, "loan_id", "left").select("loan_id", F.inline(F.array(*cells)))
            .where("by_history or by_status"))


def positions_by_history(m: MartFrames) -> DataFrame:
    """Loan positions at the snapshots with by_history and by_status, from :func:`status_grid`."""
    cfg = m.cfg
    grid = status_grid(m.source("loan"), m.source("loan_status_history"), cfg.snapshot_dates, cfg)
    return positions_of(grid, m.source("schedule"), m.source("repayment"), cfg.snapshot_dates,
                        tolerance=cfg.unpaid_tolerance, class_bounds=cfg.class_bounds)


def par_with_status_history(m: MartFrames) -> DataFrame:
    """Live loans, outstanding and PAR 30 per snapshot and branch, by the status loans had then and by today's.

    The difference is what today's status hides: loans that ran at the snapshot and were written off since.
    """
    late = F.col("days_past_due") > m.cfg.par_thresholds[0]
    aggregates = []
    for flag, prefix in (("by_history", ""), ("by_status", "today_")):
        live = F.col(flag)
        aggregates += [F.count_if(live).alias(f"{prefix}live_loans"),
                       F.sum(F.when(live, F.col("outstanding"))).cast(SUM).alias(f"{prefix}outstanding"),
                       F.sum(F.when(live & late, F.col("outstanding"))).cast(SUM).alias(f"{prefix}par30_amount")]
    out = positions_by_history(m).groupBy("snapshot_id", F.substring("loan_id", 1, 3).alias("branch_code")).agg(*aggregates)
    columns = ["snapshot_id", "branch_code"]
    for prefix in ("", "today_"):
        amount, total = F.col(f"{prefix}par30_amount"), F.col(f"{prefix}outstanding")
        columns += [f"{prefix}live_loans", total, amount, safe_divide(amount, total).alias(f"{prefix}par30_ratio")]
    return out.select(*columns)


def _a_year_later(d: date) -> date:
    return d.replace(year=d.year + 1, day=28) if (d.month, d.day) == (2, 29) else d.replace(year=d.year + 1)


def provision_backtest(m: MartFrames) -> DataFrame:
    """Provisions due at each snapshot per arrears class, against what was written off in the year after it.

    Loans are those live by their status history. Of several rates for one class the highest counts;
    a class without a rate has no provision. The last year is incomplete until the register covers it.
    """
    ds = sorted(set(m.cfg.snapshot_dates))
    spans = [F.when((F.col("write_off_date") > F.lit(d)) & (F.col("write_off_date") <= F.lit(_a_year_later(d))), date_key(F.lit(d)))
             for d in ds]
    lost = (m.source("write_off").select("loan_id", "written_off_amount", F.explode(F.array_compact(F.array(*spans))).alias("snapshot_id"))
            .groupBy("loan_id", "snapshot_id").agg(F.sum("written_off_amount").alias("lost")))
    classes = (positions_by_history(m).where("by_history").join(lost, ["loan_id", "snapshot_id"], "left")
               .groupBy("snapshot_id", "class_id")
               .agg(F.count(F.lit(1)).alias("live_loans"), F.sum("outstanding").cast(SUM).alias("outstanding"),
                    F.coalesce(F.sum("lost"), F.lit(0)).cast(SUM).alias("written_off")))
    rates = m.source("provision_rate").groupBy(F.col("class_id").cast("tinyint").alias("class_id")).agg(F.max("rate").alias("rate"))
    # Narrower types keep all eight decimals of the product, so that it is rounded only once.
    provision = F.round(F.col("outstanding").cast("decimal(28,4)") * F.col("rate").cast("decimal(9,4)"), 4).cast(SUM)
    return (classes.join(rates, "class_id", "left").withColumn("provision", provision)
            .select("snapshot_id", "class_id", "live_loans", "outstanding", "provision", "written_off",
                    safe_divide(F.col("provision"), F.col("written_off")).alias("coverage")))


def write_off_reconciliation(m: MartFrames) -> DataFrame:
    """Loans whose write-off entries disagree with their status or with the principal left unpaid.

    A loan has the first finding that applies: unknown_loan, no_entry (written off without an
    entry), not_written_off (an amount is registered but the status is another) or amount_differs
    (by more than the unpaid tolerance).
    """
    entries = m.source("write_off").groupBy("loan_id").agg(
        F.sum(F.coalesce("written_off_amount", F.lit(0))).cast(SUM).alias("registered_amount"),
        F.min("write_off_date").alias("first_date"))
    written_off = F.col("status") == m.cfg.loss_status
    loans = m.source("loan").select("loan_id", "status", F.lit(True).alias("known"))
    checked = loans.join(entries, "loan_id", "full_outer").where(F.col("registered_amount").isNotNull() | written_off)

    # Payments are summed by day first, so that a loan with very many of them brings few rows to the join.
    by_day = m.source("repayment").groupBy("loan_id", "paid_date").agg(F.sum("principal_paid").alias("paid"))
    paid = (by_day.join(checked.select("loan_id", "first_date"), "loan_id")
            .where(F.col("first_date").isNull() | (F.col("paid_date") <= F.col("first_date")))
            .groupBy("loan_id").agg(F.sum("paid").alias("paid")))
    due = m.source("schedule").groupBy("loan_id").agg(F.sum("principal").alias("due"))
    unpaid = (F.coalesce("due", F.lit(0)) - F.coalesce("paid", F.lit(0))).cast(SUM)
    difference = (F.col("registered_amount") - F.col("unpaid_principal")).cast(SUM)
    finding = (F.when(F.col("known").isNull(), "unknown_loan")
               .when(written_off & F.col("registered_amount").isNull(), "no_entry")
               .when(~F.coalesce(written_off, F.lit(False)) & (F.col("registered_amount") != 0), "not_written_off")
               .when(written_off & (F.abs("difference") > F.lit(m.cfg.unpaid_tolerance)), "amount_differs"))
    return (checked.join(due, "loan_id", "left").join(paid, "loan_id", "left")
            .withColumn("unpaid_principal", unpaid).withColumn("difference", difference).withColumn("finding", finding)
            .where("finding is not null")
            .select("loan_id", "finding", "registered_amount", "unpaid_principal", "difference"))


# ---------------------------------------------------------------- postings known at the time

def snapshot_completeness(m: MartFrames, dates: Sequence[date], lags: Sequence[int]) -> DataFrame:
    """Outstanding and PAR 30 of the whole book at each date, as known ``lags`` days later and as known today.

    Every pair of a date and a lag is a view of the ledger: payments made by the date and keyed in
    by the day the lag ends. The ledger is read once. A payment is described by the shortest lag that
    shows it at each date, and payments of an instalment with the same description are summed, so that
    what tasks hold of an instalment does not depend on the number of views.
    """
    ds, cfg = sorted(set(dates)), m.cfg
    views = [(i, lag) for i in range(len(ds)) for lag in (*lags, None)]
    waits = sorted(set(lags))

    def shown_from(d: date):
        """The place in ``waits`` of the shortest lag that shows a payment at ``d``; one more for today alone, null for never."""
        longer = sum((F.when(F.to_date("entered_at") <= F.lit(d + timedelta(days=lag)), 0).otherwise(1) for lag in waits), F.lit(0))
        return F.when(F.col("paid_date") <= F.lit(d), longer)

    none = F.lit(None)
    instalments = (
        m.source("schedule").select("loan_id", "due_date", F.col("principal").alias("due"), none.cast("decimal(19,4)").alias("paid"),
                                    none.cast("array<int>").alias("shown"))
        .unionByName(m.source("repayment").select(
            "loan_id", "due_date", none.cast("decimal(19,4)").alias("due"), F.col("principal_paid").alias("paid"),
            F.array(*[shown_from(d) for d in ds]).alias("shown")))
        # Dealt out before they are summed: nearly every row is an instalment of its own, and a part of a file can hold millions.
        .repartition("loan_id", "due_date")
        .groupBy("loan_id", "due_date", "shown").agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"))
        .groupBy("loan_id", "due_date")
        .agg(F.coalesce(F.sum("due"), F.lit(0)).cast(SUM).alias("due"), F.max(F.col("shown").isNull()).alias("scheduled"),
             F.collect_list(F.when(F.col("shown").isNotNull() & F.col("paid").isNotNull(), F.struct("shown", F.col("paid").cast(SUM).alias("paid")))).alias("payments"))
    )
    listed_views = F.array(*[F.struct(F.lit(i).alias("date_idx"), F.lit(len(waits) if lag is None else waits.index(lag)).alias("wait"))
                             for i, lag in views])

    def balance(view):
        counted = lambda total, p: F.when(F.get(p["shown"], view["date_idx"]) <= view["wait"], total + p["paid"]).otherwise(total).cast(SUM)
        return F.col("due") - F.aggregate("payments", F.lit(0).cast(SUM), counted)

    late = lambda as_of, left: (F.col("scheduled") & (F.col("due_date") <= as_of) & (left > F.lit(cfg.unpaid_tolerance))
                                & (F.datediff(as_of, "due_date") > cfg.par_thresholds[0]))
    # All instalments of a loan meet in one task, so that a loan's sums for all views are held once.
    left = instalments.repartition("loan_id").select(
        "loan_id", "due_date", "scheduled", F.transform(listed_views, balance).alias("left"))
    at = lambda v: F.get("left", F.lit(v))
    loans = left.groupBy("loan_id").agg(F.array(*[
        F.struct(F.sum(at(v)).cast(SUM).alias("outstanding"), F.max(late(F.lit(ds[i]), at(v))).alias("late"))
        for v, (i, _) in enumerate(views)]).alias("views"))
    numbers = F.sequence(F.col("date_idx") * (len(lags) + 1), F.col("date_idx") * (len(lags) + 1) + len(lags))
    live = live_grid(m.source("loan"), ds, cfg.live_statuses).join(loans, "loan_id", "left").select("views", F.explode(numbers).alias("view"))
    found = live.select("view", F.get("views", F.col("view")).alias("found")).select(
        "view", F.coalesce("found.outstanding", F.lit(0)).alias("outstanding"), "found.late")
    totals = found.groupBy("view").agg(F.sum("outstanding").cast(SUM).alias("outstanding"),
                                       F.sum(F.when(F.col("late"), F.col("outstanding"))).cast(SUM).alias("par30_amount"))

    # One short row for each view; the view of today is the last of its date and goes to the others.
    listed = m.spark.createDataFrame([(v, ds[i], lag) for v, (i, lag) in enumerate(views)], "view int, snapshot_date date, lag_days int")
    known = listed.join(totals, "view", "left")
    today = F.max(F.when(F.col("lag_days").isNull(), F.struct("outstanding", "par30_amount")))
    by_date = known.groupBy("snapshot_date").agg(
        today.alias("final"), F.collect_list(F.when(F.col("lag_days").isNotNull(), F.struct("lag_days", "outstanding", "par30_amount"))).alias("known"))
    ratio = safe_divide(F.col("par30_amount"), F.col("outstanding"))
    final_ratio = safe_divide(F.col("final.par30_amount"), F.col("final.outstanding"))
    return by_date.select("snapshot_date", "final", F.inline("known")).select(
        "snapshot_date", "lag_days", "outstanding", "par30_amount", ratio.alias("par30_ratio"),
        F.col("final.outstanding").alias("final_outstanding"), F.col("final.par30_amount").alias("final_par30_amount"),
        final_ratio.alias("final_par30_ratio"))


# ---------------------------------------------------------------- officer at the time

def granting_officers(application: DataFrame, started: DataFrame) -> DataFrame:
    """The officer (granting) of the version in force at each application_id and effective_date of ``started``."""
    order = [*desc_nulls_last(F.col("validated_at")), *[k for c in ("officer_code", "product_code", "member_code")
                                                        for k in asc_nulls_last(F.col(c))]]
    ranked = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(order)], "officer_code")
    # The best version of each day is enough, and bounds what one application brings to the join.
    versions = (application.where("application_id is not null and validated_at is not null")
                .groupBy("application_id", F.to_date("validated_at").alias("day")).agg(F.min(ranked).alias("version")))
    return (started.join(versions, "application_id").where("day <= effective_date")
            .groupBy("application_id", "effective_date").agg(F.min("version")["officer_code"].alias("granting")))


def positions_on_days(days: DataFrame, schedule: DataFrame, repayment: DataFrame, tolerance) -> DataFrame:
    """Outstanding and days_past_due of each (loan_id, day) of ``days``, which may differ from loan to loan.

    Balances of an instalment hold from one payment day to the next, so only those that are unpaid on a wanted day are matched with it.
    """
    wanted = days.select("loan_id").distinct()
    lines = schedule.join(wanted, "loan_id", "left_semi").groupBy("loan_id", "due_date").agg(F.sum("principal").alias("due"))
    paid = (repayment.join(wanted, "loan_id", "left_semi").groupBy("loan_id", "due_date", F.col("paid_date").alias("day"))
            .agg(F.sum("principal_paid").alias("paid")))
    # What was paid by each day, over the payment days and the wanted days of a loan together.
    until = Window.partitionBy("loan_id").orderBy("day", "is_wanted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = paid.groupBy("loan_id", "day").agg(F.sum("paid").alias("paid")).withColumn("is_wanted", F.lit(False))
    totals = (by_day.unionByName(days.select("loan_id", "day", F.lit(True).alias("is_wanted")), allowMissingColumns=True)
              .withColumn("paid", F.coalesce(F.sum("paid").over(until), F.lit(0))).where("is_wanted").select("loan_id", "day", "paid"))

    changes = lines.select("loan_id", "due_date", F.lit(None).cast("date").alias("day"), "due").unionByName(
        paid.where("due_date is not null"), allowMissingColumns=True)
    line = Window.partitionBy("loan_id", "due_date").orderBy(F.col("day").asc_nulls_first())
    held = changes.select("loan_id", "due_date", F.greatest("day", "due_date").alias("since"), F.lead("day").over(line).alias("next"),
                          F.sum("due").over(line).alias("due"), F.coalesce(F.sum("paid").over(line), F.lit(0)).alias("paid"))
    unpaid = held.where((F.col("due") - F.col("paid") > F.lit(tolerance)) & (F.col("next").isNull() | (F.col("since") < F.col("next"))))
    oldest = (unpaid.join(days, "loan_id").where((F.col("since") <= F.col("day")) & (F.col("next").isNull() | (F.col("day") < F.col("next"))))
              .groupBy("loan_id", "day").agg(F.min("due_date").alias("oldest")))
    principal = lines.groupBy("loan_id").agg(F.sum("due").alias("principal"))
    return (totals.join(principal, "loan_id", "left").join(oldest, ["loan_id", "day"], "left")
            .select("loan_id", "day", (F.coalesce("principal", F.lit(0)) - F.col("paid")).cast(SUM).alias("outstanding"),
                    F.coalesce(F.datediff("day", "oldest"), F.lit(0)).alias("days_past_due")))


def officer_handovers(m: MartFrames) -> DataFrame:
    """For each officer: loans granted, loans taken over from others after disbursement, and how many of those were already late.

    Officers who take over mostly late loans work as a recovery desk, whatever they are declared to be. A loan is handed over
    when a later version of its application names another officer than the version before it.
    """
    end, cfg = F.lit(m.cfg.installment_end), m.cfg
    loans = m.source("loan").where(F.col("status").isin(*cfg.flow_statuses) & (F.col("effective_date") <= end)).select(
        "loan_id", "application_id", "effective_date")
    versions = (m.source("application").where(F.col("application_id").isNotNull() & F.col("officer_code").isNotNull() & (F.to_date("validated_at") <= end))
                .groupBy("application_id", "validated_at").agg(F.min("officer_code").alias("officer_code")))
    before = F.lag("officer_code").over(Window.partitionBy("application_id").orderBy("validated_at"))
    moves = versions.withColumn("before", before).where(F.col("before") != F.col("officer_code")).select(
        "application_id", "officer_code", F.to_date("validated_at").alias("day"))
    handed = reliable_checkpoint(loans.join(moves, "application_id").where("day > effective_date").select("loan_id", "officer_code", "day"))
    positions = positions_on_days(handed.select("loan_id", "day").distinct(), m.source("schedule"), m.source("repayment"), cfg.unpaid_tolerance)
    taken = handed.join(positions, ["loan_id", "day"]).groupBy("officer_code").agg(
        F.count(F.lit(1)).alias("handovers"), F.sum("outstanding").cast(SUM).alias("handover_outstanding"),
        F.count_if(F.col("days_past_due") > cfg.par_thresholds[0]).alias("late_handovers"))

    started = loans.where("application_id is not null").groupBy("application_id", "effective_date").agg(F.count(F.lit(1)).alias("loans"))
    granted = (granting_officers(m.source("application"), started.select("application_id", "effective_date"))
               .join(started, ["application_id", "effective_date"]).groupBy(F.col("granting").alias("officer_code"))
               .agg(F.sum("loans").alias("granted_loans")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (m.dim_officer.select("officer_code", "officer_type").join(granted, "officer_code", "left").join(taken, "officer_code", "left")
            .select("officer_code", "officer_type", count("granted_loans"), count("handovers"), "handover_outstanding", count("late_handovers")))


def risk_by_granting_officer(m: MartFrames) -> DataFrame:
    """Outstanding and PAR 30 per snapshot by the officer of the application version in force at disbursement.

    moved_outstanding is what another officer carries now. Loans without a known granting officer
    form a group of their own, with officer_code NULL.
    """
    cfg = m.cfg
    positions = loan_positions(m.src, cfg.snapshot_dates, cfg, keep=("application_id", "effective_date"))
    started = m.source("loan").where("application_id is not null").select("application_id", "effective_date").distinct()
    granted = (granting_officers(m.source("application"), started)
               .select(F.concat_ws("|", "application_id", "effective_date").alias("grant"), "granting"))
    officers = m.source("officer").where("officer_code is not null").select(F.col("officer_code").alias("code")).distinct()

    current = latest_application(m.source("application")).select("application_id", F.col("officer_code").alias("carrying"))
    rows = lookup(positions, current, "application_id", ["carrying"], salt=["loan_id"])
    rows = rows.withColumn("grant", F.concat("application_id", F.lit("|"), F.col("effective_date").cast("string")))
    rows = lookup(rows, granted, "grant", ["granting"], salt=["loan_id"])
    for role in ("carrying", "granting"):
        known = officers.select("code", F.col("code").alias(f"{role}_officer"))
        rows = lookup(rows, known, role, [f"{role}_officer"], salt=["loan_id"], dim_key="code")
    late = F.col("days_past_due") > cfg.par_thresholds[0]
    moved = ~F.col("carrying_officer").eqNullSafe(F.col("granting_officer"))
    out = rows.groupBy("snapshot_id", F.col("granting_officer").alias("officer_code")).agg(
        F.count(F.lit(1)).alias("active_loans"), F.sum("outstanding").cast(SUM).alias("outstanding"),
        F.sum(F.when(late, F.col("outstanding"))).cast(SUM).alias("par30_amount"),
        F.sum(F.when(moved, F.col("outstanding"))).cast(SUM).alias("moved_outstanding"))
    return out.select("snapshot_id", "officer_code", "active_loans", "outstanding", "par30_amount",
                      safe_divide(F.col("par30_amount"), F.col("outstanding")).alias("par30_ratio"), "moved_outstanding")


# ---------------------------------------------------------------- all facts in one table

def measures_across_facts(m: MartFrames) -> DataFrame:
    """Portfolio, production and collection measures per snapshot and client gender.

    Snapshot and gender do not reach the instalments, whose figures cover the whole fact on every
    row. Every gender of the client dimension has a row at every snapshot; so have loans without a
    client, gender NULL, when there are any.
    """
    genders = m.dim_client.select("client_id", "gender")
    snapshots = F.array(*[date_key(F.lit(d)) for d in sorted(set(m.cfg.snapshot_dates))])
    names = ("outstanding", "par30_amount", "disbursed_amount", "lost_production")

    def part(rows: DataFrame, **amounts) -> DataFrame:
        return rows.select("snapshot_id", "gender", *[amounts.get(n, F.lit(None)).cast(SUM).alias(n) for n in names])

    stock = lookup(m.loan_rows("client_id"), genders, "client_id", ["gender"], salt=["loan_id"])
    lent = lookup(m.fact_disbursement, genders, "client_id", ["gender"], salt=["loan_id"])
    late = F.col("days_past_due") > m.cfg.par_thresholds[0]
    stacked = (
        part(stock, outstanding=F.col("outstanding"), par30_amount=F.when(late, F.col("outstanding")))
        .unionByName(part(lent, disbursed_amount=F.col("disbursed_amount"),
                          lost_production=F.when(F.col("is_loss"), F.col("disbursed_amount"))))
        .unionByName(part(genders.select("gender").distinct().select(F.explode(snapshots).alias("snapshot_id"), "gender")))
    )
    sums = stacked.groupBy("snapshot_id", "gender").agg(*[F.sum(n).cast(SUM).alias(n) for n in names])
    # Loans without a client at one snapshot give the others a row too, without amounts of its own.
    at = F.explode(F.when(F.col("gender").isNull(), snapshots).otherwise(F.array("snapshot_id"))).alias("at")
    rows = sums.select("*", at).groupBy(F.col("at").alias("snapshot_id"), "gender").agg(
        *[F.sum(F.when(F.col("at") == F.col("snapshot_id"), F.col(n))).cast(SUM).alias(n) for n in names])
    flow = m.installment_rows().agg(F.struct(F.sum("principal_due").cast(SUM).alias("due"),
                                             F.sum("principal_collected").cast(SUM).alias("collected"))).scalar()
    return rows.select("*", flow.alias("flow")).select(
        "snapshot_id", "gender", *names, F.col("flow.due").alias("principal_due"), F.col("flow.collected").alias("principal_collected"),
        safe_divide(F.col("flow.collected"), F.col("flow.due")).alias("repayment_rate"))
