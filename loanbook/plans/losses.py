"""Losses and provisions: what the snapshot measures leave out.

The snapshot fact keeps running and settled loans only, judged by their
current status, so a loan written off today is absent from every snapshot,
which understates past risk. This report puts those loans back at each
snapshot date, with the balance they carried then, next to the live loans
more than 90 days late (downgraded), and applies provisioning rates per
arrears class. Written-off balances are provisioned in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import safe_divide
from loanbook.operators.positions import positions_at
from loanbook.plans.mart import MartFrames

SUM = "decimal(29,4)"

# Share of the outstanding set aside per arrears class 1 to 5 (a lender policy; these are defaults).
DEFAULT_PROVISION_RATES: tuple[float, ...] = (0.0, 0.0, 0.25, 0.5, 1.0)


def loss_provision_analysis(m: MartFrames, provision_rates: Sequence[float] = DEFAULT_PROVISION_RATES,
                            downgraded_from_class: int = 4) -> DataFrame:
    """Per snapshot and branch: written-off loans and balances, downgraded balances, provisions."""
    cfg = m.cfg
    src = m.src
    common = dict(tolerance=cfg.unpaid_tolerance, class_bounds=cfg.class_bounds, keep=("loan_amount",))
    live = positions_at(src["loan"], src["schedule"], src["repayment"], cfg.snapshot_dates,
                        live_statuses=cfg.live_statuses, **common)
    # Written-off loans, at every date at which they had started and were not settled.
    lost = positions_at(src["loan"], src["schedule"], src["repayment"], cfg.snapshot_dates,
                        live_statuses=(cfg.loss_status,), **common)
    rate = F.element_at(F.array(*[F.lit(float(r)) for r in provision_rates]), F.col("class_id").cast("int"))
    branch = F.substring("loan_id", 1, 3).alias("branch_code")
    live_agg = live.groupBy("snapshot_id", branch).agg(
        F.sum("outstanding").cast(SUM).alias("live_outstanding"),
        F.count(F.when(F.col("class_id") >= downgraded_from_class, F.lit(1))).alias("downgraded_loans"),
        F.sum(F.when(F.col("class_id") >= downgraded_from_class, F.col("outstanding"))).cast(SUM)
        .alias("downgraded_outstanding"),
        F.sum(F.col("outstanding") * rate).cast(SUM).alias("live_provision"))
    lost_agg = lost.groupBy("snapshot_id", branch).agg(
        F.count(F.lit(1)).alias("written_off_loans"),
        F.sum("loan_amount").cast(SUM).alias("written_off_amount"),
        F.sum("outstanding").cast(SUM).alias("written_off_outstanding"))
    out = live_agg.join(lost_agg, ["snapshot_id", "branch_code"], "full_outer")
    provision = (F.coalesce(F.col("live_provision"), F.lit(0))
                 + F.coalesce(F.col("written_off_outstanding"), F.lit(0))).cast(SUM)
    exposure = (F.coalesce(F.col("live_outstanding"), F.lit(0))
                + F.coalesce(F.col("written_off_outstanding"), F.lit(0))).cast(SUM)
    return out.select(
        "snapshot_id", "branch_code",
        F.coalesce(F.col("written_off_loans"), F.lit(0)).alias("written_off_loans"),
        "written_off_amount", "written_off_outstanding",
        F.coalesce(F.col("downgraded_loans"), F.lit(0)).alias("downgraded_loans"), "downgraded_outstanding",
        "live_outstanding", provision.alias("provision"),
        safe_divide(provision, exposure).alias("provision_rate"))
