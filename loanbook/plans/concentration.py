"""How unevenly the book is spread over its loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import safe_divide
from loanbook.plans.mart import MartFrames

SHARES = (1, 5, 10, 20, 50, 100)


def concentration_curve(m: MartFrames, percents: Sequence[int] = SHARES) -> DataFrame:
    """Outstanding held by the largest loans of each snapshot, for several shares of their number.

    The largest ``percent`` % of loans, rounded up, hold ``outstanding``, which is ``outstanding_share`` of the whole;
    smallest_included is the smallest of them. Of loans with an equal outstanding only as many count as fit.

    Loans are first counted by amount. Amounts are dealt to ranges of one power of two each and ranked within;
    what lies above a range comes from the totals of the ranges, a few dozen rows.
    """
    amounts = m.loan_rows().groupBy("snapshot_id", "outstanding").agg(F.count(F.lit(1)).alias("loans"))
    value = F.coalesce(F.col("outstanding"), F.lit(0)).cast("decimal(29,4)")
    size = F.ceil(F.log2(F.greatest(F.abs(value), F.lit(1)).cast("double")))
    # Each power of two is cut into 64 ranges, so that no single one holds most of the amounts.
    part = F.floor(F.greatest(F.abs(value), F.lit(1)).cast("double") / F.pow(F.lit(2.0), size) * 64) + 64 * size
    amounts = amounts.select("snapshot_id", value.alias("value"), "loans", (F.signum(value.cast("double")) * part).cast("int").alias("range"))
    held = F.col("value") * F.col("loans")
    ranges = amounts.groupBy("snapshot_id", "range").agg(F.sum("loans").alias("range_loans"), F.sum(held).cast("decimal(29,4)").alias("range_value"))
    above = Window.partitionBy("snapshot_id").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("snapshot_id")
    before = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0))
    ranges = ranges.select("snapshot_id", "range", before("range_loans", above).alias("loans_above"), before("range_value", above).alias("value_above"),
                           F.sum("range_loans").over(whole).alias("all_loans"), F.sum("range_value").over(whole).alias("all_value"))

    inside = Window.partitionBy("snapshot_id", "range").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = amounts.join(ranges, ["snapshot_id", "range"]).withColumns({
        "loans_above": F.col("loans_above") + before("loans", inside), "value_above": F.col("value_above") + before(held, inside)})
    cuts = ranked.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    wanted = F.ceil(F.col("all_loans") * F.col("percent") / 100)
    last = cuts.withColumn("top_loans", wanted).where((F.col("loans_above") < F.col("top_loans")) & (F.col("top_loans") <= F.col("loans_above") + F.col("loans")))
    total = (F.col("value_above") + F.col("value") * (F.col("top_loans") - F.col("loans_above"))).cast("decimal(29,4)")
    return last.select("snapshot_id", "percent", F.col("top_loans").cast("long").alias("top_loans"), total.alias("outstanding"),
                       safe_divide(total, F.col("all_value")).alias("outstanding_share"), F.col("value").alias("smallest_included"))
