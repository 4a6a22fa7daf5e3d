"""Whether borrowers come back after they settle a loan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import safe_divide
from loanbook.operators.joins import lookup
from loanbook.plans.facts import latest_application
from loanbook.plans.mart import MartFrames

SETTLED_FROM, SETTLED_UNTIL = date(2021, 1, 1), date(2023, 12, 31)
RENEWAL_DAYS = 365


def borrower_retention(m: MartFrames, start: date = SETTLED_FROM, end: date = SETTLED_UNTIL, days: int = RENEWAL_DAYS) -> DataFrame:
    """Loans settled from ``start`` to ``end`` per year and branch, by what the borrower did next.

    renewed: another loan of theirs started within ``days`` days, the day of settlement included; still_borrowing:
    none did, but another one was running that day; departed: neither. Loans without a known borrower are left out.

    A borrower's loans are counted by day before they are compared, so one with very many loans brings few rows.
    """
    cfg = m.cfg
    members = latest_application(m.source("application")).select("application_id", "member_code")
    loans = lookup(m.source("loan"), members, "application_id", ["member_code"], salt=["loan_id"]).where(
        F.col("member_code").isNotNull() & F.col("status").isin(*cfg.flow_statuses))
    inside = lambda first, day, last: (first <= day) & (day <= last)
    settled = (loans.where((F.col("status") == "SD") & F.col("settled_date").between(F.lit(start), F.lit(end)))
               .withColumn("own_start", F.coalesce(inside(F.col("settled_date"), F.col("effective_date"), F.date_add("settled_date", days)), F.lit(False)))
               .groupBy("member_code", F.col("settled_date").alias("day"), F.substring("loan_id", 1, 3).alias("branch_code"), "own_start")
               .agg(F.count(F.lit(1)).alias("loans")))

    # A loan runs from its start until the day before it is settled.
    runs = F.col("status").isin(*cfg.live_statuses) & (F.col("settled_date").isNull() | (F.col("settled_date") > F.col("effective_date")))
    one, none = F.lit(1), F.lit(0)
    steps = loans.where(F.col("effective_date").isNotNull()).select("member_code", F.inline(F.array(
        F.struct(F.col("effective_date").alias("day"), one.alias("started"), F.when(runs, one).otherwise(none).alias("running")),
        F.struct(F.col("settled_date").alias("day"), none.alias("started"), F.when(runs, -one).otherwise(none).alias("running")))))
    steps = steps.where(F.col("day").isNotNull()).unionByName(settled.select("member_code", "day", none.alias("started"), none.alias("running")))
    by_day = steps.groupBy("member_code", "day").agg(F.sum("started").alias("started"), F.sum("running").alias("running"))
    line = Window.partitionBy("member_code").orderBy(F.unix_date("day"))
    days_of = by_day.select("member_code", "day", F.sum("started").over(line.rangeBetween(0, days)).alias("started"),
                            F.sum("running").over(line.rangeBetween(Window.unboundedPreceding, 0)).alias("running"))

    renewed = F.col("started") > F.col("own_start").cast("int")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("loans"))), none).cast("long")
    out = settled.join(days_of, ["member_code", "day"]).groupBy(F.year("day").alias("settled_year"), "branch_code").agg(
        F.sum("loans").alias("settled_loans"), total(renewed).alias("renewed"), total(~renewed & (F.col("running") > 0)).alias("still_borrowing"),
        total(~renewed & (F.col("running") <= 0)).alias("departed"))
    return out.withColumn("renewal_rate", safe_divide(F.col("renewed"), F.col("settled_loans")))
