"""What arrears depend on: how payments were booked, and how long a loan has run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import date_key
from loanbook.operators.positions import arrears_class, ledger_events, live_grid, positions_of
from loanbook.operators.settlement import settle_oldest_first
from loanbook.plans.facts import loans_with_application
from loanbook.plans.mart import MartFrames
from loanbook.session import reliable_checkpoint

MONTH_DAYS = 30


def arrears_oldest_first(m: MartFrames) -> DataFrame:
    """Position of every live loan per snapshot if payments settled its oldest instalment first, beside the booked one.

    The difference is arrears that come only from the due dates payments were booked against.
    """
    cfg, dates = m.cfg, sorted(set(m.cfg.snapshot_dates))
    grid = live_grid(m.source("loan"), dates, cfg.live_statuses)
    events = reliable_checkpoint(ledger_events(m.source("schedule"), m.source("repayment"), dates))
    booked = positions_of(grid, m.source("schedule"), m.source("repayment"), dates, tolerance=cfg.unpaid_tolerance,
                          class_bounds=cfg.class_bounds, events=events)
    settled = settle_oldest_first(events, grid, dates, cfg.unpaid_tolerance)
    as_of = F.get(F.array(*[F.lit(d) for d in dates]), F.col("date_idx"))
    late = F.coalesce(F.datediff(as_of, F.col("oldest_unpaid")), F.lit(0)).cast("int")
    settled = settled.select(date_key(as_of).alias("snapshot_id"), "loan_id", "overdue", "oldest_unpaid", late.alias("days_past_due"),
                             arrears_class(late, cfg.class_bounds).alias("class_id"))
    return booked.select("snapshot_id", "loan_id", "outstanding", F.col("days_past_due").alias("booked_days_past_due"),
                         F.col("class_id").alias("booked_class_id")).join(settled, ["snapshot_id", "loan_id"]).select(
        "snapshot_id", "loan_id", "outstanding", "overdue", "oldest_unpaid", "days_past_due", "class_id", "booked_days_past_due", "booked_class_id")


def first_default(loans: DataFrame, schedule: DataFrame, repayment: DataFrame, days: int, until: date, tolerance) -> DataFrame:
    """The first day, from effective_date to ``until``, on which a loan of ``loans`` is more than ``days`` past due: loan_id, defaulted_on.

    A payment settles only the due date it is booked against. Loans that never get so late have no row.
    """
    keys = ["loan_id", "due_date"]
    lines = schedule.select(*keys, F.lit(None).cast("date").alias("day"), F.col("principal").alias("due"))
    paid = repayment.where(F.col("due_date").isNotNull() & (F.col("paid_date") <= F.lit(until))).select(
        *keys, F.col("paid_date").alias("day"), F.col("principal_paid").alias("paid"))
    ledger = lines.unionByName(paid, allowMissingColumns=True).where(F.date_add("due_date", days) < F.lit(until)).groupBy(*keys, "day").agg(
        F.sum("due").alias("due"), F.sum("paid").alias("paid"))
    # The schedule comes first and each payment day starts a new balance, which holds until the next.
    ordered = Window.partitionBy(*keys).orderBy(F.col("day").asc_nulls_first())
    balance = F.sum(F.coalesce("due", F.lit(0)) - F.coalesce("paid", F.lit(0))).over(ordered)
    late_from = F.greatest("day", F.date_add("due_date", days + 1))
    scheduled = F.max(F.col("day").isNull()).over(Window.partitionBy(*keys))
    held = ledger.select("loan_id", balance.alias("balance"), late_from.alias("late_from"), F.lead("day").over(ordered).alias("next"), scheduled.alias("scheduled"))
    late = held.where(F.col("scheduled") & (F.col("balance") > F.lit(tolerance)) & (F.col("next").isNull() | (F.col("late_from") < F.col("next"))))
    start = F.greatest("late_from", "effective_date")
    return (late.join(loans.select("loan_id", "effective_date"), "loan_id").where(F.col("next").isNull() | (start < F.col("next")))
            .groupBy("loan_id").agg(F.min(start).alias("defaulted_on")).where(F.col("defaulted_on") <= F.lit(until)))


def time_to_default(m: MartFrames) -> DataFrame:
    """How long loans of each product run before they are first more than 90 days late, by month since disbursement.

    Loans that settle first, or have not been that late by the end of the instalment period, count as at risk for as long
    as they were observed. survival is the share not yet in default after the month, by the product-limit estimate.
    """
    cfg = m.cfg
    until = F.least(F.coalesce("settled_date", F.lit(cfg.installment_end)), F.lit(cfg.installment_end))
    loans = m.source("loan").where(F.col("status").isin(*cfg.flow_statuses)).withColumn("until", until).where(F.col("effective_date") <= F.col("until"))
    defaults = first_default(loans, m.source("schedule"), m.source("repayment"), cfg.par_thresholds[1], cfg.installment_end, cfg.unpaid_tolerance)
    in_default = F.coalesce(F.col("defaulted_on") <= F.col("until"), F.lit(False))
    end = F.when(in_default, F.col("defaulted_on")).otherwise(F.col("until"))
    ended = (loans_with_application(loans, m.source("application"), None, None).join(defaults, "loan_id", "left")
             .groupBy("product_code", F.floor(F.datediff(end, "effective_date") / MONTH_DAYS).cast("int").alias("month"))
             .agg(F.count_if(in_default).alias("defaults"), F.count_if(~in_default).alias("censored")))
    # From here on there is one row per product and month.
    empty = ended.groupBy("product_code").agg(F.max("month").alias("last")).select(
        "product_code", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month"), F.lit(0).alias("defaults"), F.lit(0).alias("censored"))
    months = ended.unionByName(empty).groupBy("product_code", "month").agg(F.sum("defaults").alias("defaults"), F.sum("censored").alias("censored"))
    line = Window.partitionBy("product_code").orderBy("month")
    later = Window.partitionBy("product_code").orderBy(F.desc("month"))
    months = months.withColumn("at_risk", F.sum(F.col("defaults") + F.col("censored")).over(later))
    factors = F.collect_list(1 - F.col("defaults") / F.col("at_risk")).over(line)
    return months.select("product_code", "month", "at_risk", "defaults", "censored",
                         F.aggregate(factors, F.lit(1.0), lambda all_before, factor: all_before * factor).alias("survival"))
