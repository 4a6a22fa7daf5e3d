"""Flow reports: production (disbursements) and collections (instalments).

Collections belong to the month of the due date, not of the payment, are not
capped, include written-off loans and count payments up to one global cutoff,
so older years have had longer to collect. Production compares January to
September windows, so loss rates compare only within one year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import month_ends
from loanbook.functions.numeric import safe_divide
from loanbook.plans.facts import loan_positions, loans_with_application
from loanbook.plans.mart import MartFrames
from loanbook.plans.reports import msum, with_officer


def _production(rows: DataFrame, by: list[str]) -> DataFrame:
    agg = rows.groupBy(*by).agg(
        msum("disbursed_amount").alias("disbursed_amount"), F.count(F.lit(1)).alias("loans_originated"),
        msum(F.when(F.col("is_loss"), F.col("disbursed_amount"))).alias("lost_production"))
    return agg.withColumn("production_loss_rate", safe_divide(F.col("lost_production"), F.col("disbursed_amount")))


def production(m: MartFrames) -> DataFrame:
    return _production(m.fact_disbursement, ["snapshot_id", "branch_code"]).select(
        "snapshot_id", "branch_code", "disbursed_amount", "loans_originated", "lost_production",
        "production_loss_rate")


def production_by_officer(m: MartFrames) -> DataFrame:
    rows = with_officer(m.fact_disbursement, m, cols=("officer_code",))
    return _production(rows, ["snapshot_id", "officer_code"]).select(
        "snapshot_id", "officer_code", "loans_originated", "disbursed_amount", "lost_production",
        "production_loss_rate")


def due_year(c: str = "due_date_id") -> Column:
    return (F.col(c) / 10000).cast("int").cast("smallint")


def due_month(c: str = "due_date_id") -> Column:
    return ((F.col(c) / 100).cast("int") % 100)


def due_year_month(c: str = "due_date_id") -> Column:
    s = F.col(c).cast("string")
    return F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2))


def _collections(rows: DataFrame, by: list[Column | str], suffix: str = "") -> DataFrame:
    agg = rows.groupBy(*by).agg(msum("principal_due").alias("principal_due" + suffix),
                                msum("principal_collected").alias("principal_collected" + suffix))
    return agg.withColumn("repayment_rate" + suffix, safe_divide(F.col("principal_collected" + suffix),
                                                                 F.col("principal_due" + suffix)))


def collections_by_month(m: MartFrames) -> DataFrame:
    return _collections(m.installment_rows(), [due_year_month().alias("year_month"), "branch_code"])


def collection_trend(m: MartFrames) -> DataFrame:
    return _collections(m.installment_rows(), [due_year_month().alias("year_month")])


def collections_ytd(m: MartFrames) -> DataFrame:
    rows = m.installment_rows().where(due_month() <= m.cfg.fiscal_last_month)
    return _collections(rows, [due_year().alias("year"), "branch_code"], suffix="_ytd")


def collections_by_officer(m: MartFrames) -> DataFrame:
    rows = with_officer(m.installment_rows(officer=True).where(due_month() <= m.cfg.fiscal_last_month), m, cols=("officer_code",))
    return _collections(rows, [due_year().alias("year"), "officer_code"], suffix="_ytd")


def vintage_by_officer(m: MartFrames) -> DataFrame:
    """Each officer's January-to-September production cohort followed through the later snapshots."""
    fd = with_officer(m.fact_disbursement, m, cols=("officer_code",)).withColumn(
        "cohort_year", (F.col("snapshot_id") / 10000).cast("int").cast("smallint"))
    key = ["cohort_year", "officer_code"]
    cohorts = fd.groupBy(*key).agg(
        msum("disbursed_amount").alias("disbursed_amount"), F.count(F.lit(1)).alias("loans"),
        msum(F.when(F.col("is_loss"), F.col("disbursed_amount"))).alias("lost_amount"))
    snaps = m.dim_snapshot.select(F.col("snapshot_id"), F.col("snapshot_year"))
    # The snapshot dimension is a configured list of dates: broadcast by construction.
    grid = cohorts.join(F.broadcast(snaps), F.col("snapshot_year") >= F.col("cohort_year"), "inner")
    classes = m.dim_arrears_class.select("class_id", "is_par30")
    live = (fd.select("loan_id", *key)
            .join(m.loan_rows().select("snapshot_id", "loan_id", "outstanding", "class_id"), "loan_id", "inner")
            .join(F.broadcast(classes), "class_id", "left")
            .where((F.col("snapshot_id") / 10000).cast("int") >= F.col("cohort_year"))
            .groupBy(*key, "snapshot_id")
            .agg(F.count(F.lit(1)).alias("live_loans"), msum("outstanding").alias("outstanding"),
                 msum(F.when(F.col("is_par30"), F.col("outstanding"))).alias("par30_outstanding")))
    cond = ((grid["cohort_year"] == live["cohort_year"]) & grid["officer_code"].eqNullSafe(live["officer_code"])
            & (grid["snapshot_id"] == live["snapshot_id"]))
    out = grid.join(live, cond, "left").select(
        grid["cohort_year"], grid["officer_code"], grid["snapshot_id"], "disbursed_amount", "loans",
        F.coalesce(F.col("live_loans"), F.lit(0)).cast("long").alias("live_loans"), "outstanding",
        "par30_outstanding", "lost_amount",
        safe_divide(F.col("par30_outstanding"), F.col("disbursed_amount")).alias("par30_to_disbursed"))
    return out


def officer_vintage_curves(m: MartFrames) -> DataFrame:
    """Vintage curves: each officer's quarterly production cohort by months on book.

    A cohort is the running, settled or written-off loans an officer (from the
    latest application; NULL is one officer) put in place in one calendar
    quarter. At every month end of the instalment period on or after the
    cohort's quarter, the cohort's live loans are valued with the snapshot
    rules; ``months_on_book`` counts months from the disbursement month.
    At the last ages only part of a cohort is that old: ``reached_amount`` is
    what was lent to its loans, live or not, that reach the age within the period,
    and ``par30_to_disbursed`` divides the outstanding more than 30 days late by
    it. ``lost_amount`` is what the cohort has written off.
    """
    cfg = m.cfg
    dates = month_ends(cfg.installment_start, cfg.installment_end)
    loans = loans_with_application(
        m.source("loan").where(F.col("status").isin(*cfg.flow_statuses) & F.col("effective_date").isNotNull()),
        m.source("application"), None, None)
    cohort = F.concat(F.year("effective_date").cast("string"), F.lit("-Q"), F.quarter("effective_date").cast("string"))
    loans = loans.withColumn("cohort", cohort)
    key = ["officer_code", "cohort"]
    totals = loans.groupBy(*key).agg(
        msum("loan_amount").alias("disbursed_amount"), F.count(F.lit(1)).alias("loans"),
        msum(F.when(F.col("status") == cfg.loss_status, F.col("loan_amount"))).alias("lost_amount"))
    pos = loan_positions(m.src, dates, cfg, keep=("effective_date", "officer_code", "cohort"), loan=loans)
    mob = (F.months_between(F.trunc("as_of", "month"), F.trunc("effective_date", "month"))).cast("int")
    live = (pos.groupBy(*key, mob.alias("months_on_book"))
            .agg(F.count(F.lit(1)).alias("live_loans"), msum("outstanding").alias("outstanding"),
                 msum(F.when(F.col("days_past_due") > 30, F.col("outstanding"))).alias("par30_outstanding")))
    started = F.trunc("effective_date", "month")
    age_at = lambda day: F.months_between(F.trunc(F.lit(day), "month"), "started").cast("int")
    ages = F.sequence(F.greatest(age_at(dates[0]), F.lit(0)), age_at(dates[-1]))
    reached = (loans.groupBy(*key, started.alias("started")).agg(msum("loan_amount").alias("amount"))
               .where(F.col("started") <= F.lit(dates[-1]))
               .select(*key, "amount", F.explode(ages).alias("months_on_book"))
               .groupBy(*key, "months_on_book").agg(msum("amount").alias("reached_amount")))
    same = ((F.col("v.cohort") == F.col("t.cohort")) & F.col("v.officer_code").eqNullSafe(F.col("t.officer_code")))
    same_age = ((F.col("v.cohort") == F.col("r.cohort")) & F.col("v.officer_code").eqNullSafe(F.col("r.officer_code"))
                & (F.col("v.months_on_book") == F.col("r.months_on_book")))
    return (live.alias("v").join(totals.alias("t"), same).join(reached.alias("r"), same_age)
            .select("v.officer_code", "v.cohort", "v.months_on_book", "loans", "disbursed_amount", "reached_amount",
                    "live_loans", "outstanding", "par30_outstanding", "lost_amount",
                    safe_divide(F.col("par30_outstanding"), F.col("reached_amount")).alias("par30_to_disbursed")))


def reconcile_collections(m: MartFrames) -> DataFrame:
    """Every payment of the ledger by branch and outcome: counted in the instalment fact, or the first reason why not.

    repeated_postings are rows beyond the first of their receipt; the ledger holds them as they came. Postings
    are summed per loan and due date before they meet loans and schedules.
    """
    cfg = m.cfg
    end = F.lit(cfg.installment_end)
    receipts = m.source("repayment").groupBy("receipt_id", "loan_id", "due_date", (F.col("paid_date") > end).alias("is_late")).agg(
        F.count(F.lit(1)).alias("postings"), F.sum("principal_paid").alias("principal"))
    repeated = F.col("postings") - 1
    sums = receipts.groupBy("loan_id", "due_date", "is_late").agg(
        F.sum("postings").alias("postings"), msum("principal").alias("principal"), F.sum(repeated).alias("repeated_postings"),
        F.sum(F.col("principal") / F.col("postings") * repeated).cast("decimal(29,4)").alias("repeated_principal"))
    loans = m.source("loan").select("loan_id", F.lit(True).alias("is_known"), F.col("status").isin(*cfg.flow_statuses).alias("in_scope"))
    lines = m.source("schedule").select("loan_id", "due_date", F.lit(True).alias("is_scheduled")).distinct()
    outcome = (F.when(F.col("is_known").isNull(), "unknown_loan").when(~F.coalesce("in_scope", F.lit(False)), "out_of_scope")
               .when(F.col("is_late"), "after_cutoff").when(F.col("due_date").isNull(), "no_due_date")
               .when(~F.col("due_date").between(F.lit(cfg.installment_start), end), "outside_period")
               .when(F.col("is_scheduled").isNull(), "unscheduled").otherwise("counted"))
    return sums.join(loans, "loan_id", "left").join(lines, ["loan_id", "due_date"], "left").groupBy(
        F.substring("loan_id", 1, 3).alias("branch_code"), outcome.alias("outcome")).agg(
        F.sum("postings").alias("postings"), msum("principal").alias("principal"), F.sum("repeated_postings").alias("repeated_postings"),
        msum("repeated_principal").alias("repeated_principal"))
