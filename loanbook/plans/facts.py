"""Fact builders: the periodic loan snapshot, the instalment flow and the disbursement flow.

All three take the loan's officer, product and member from the latest version
of its application, and swap officer and member codes for the surrogate keys
of the stored (or freshly built) dimensions; an unmatched code keeps its fact
row with a NULL key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import MartConfig
from loanbook.functions.dates import date_key
from loanbook.operators.joins import lookup
from loanbook.operators.keys import dense_key
from loanbook.operators.latest import asc_nulls_last, desc_nulls_last, latest_per_key
from loanbook.operators.positions import installment_balances_at, live_grid, positions_at
from loanbook.plans.dimensions import conform_mart
from loanbook.schemas import MART_SCHEMAS


def latest_application(application: DataFrame) -> DataFrame:
    """Current version of each application: latest ``validated_at`` (NULLs last), ties by codes."""
    order = [*desc_nulls_last(F.col("validated_at")), *asc_nulls_last(F.col("officer_code")),
             *asc_nulls_last(F.col("product_code")), *asc_nulls_last(F.col("member_code"))]
    return latest_per_key(application.where(F.col("application_id").isNotNull()), "application_id", order,
                          ["officer_code", "product_code", "member_code", "validated_at"])


def resolve_keys(df: DataFrame, dim_officer: DataFrame | None, dim_client: DataFrame | None) -> DataFrame:
    """Swap ``officer_code`` and ``member_code`` for the dimension keys (NULL when unmatched)."""
    out = df
    if dim_officer is not None:
        out = lookup(out, dim_officer, "officer_code", ["officer_id"], salt=["loan_id"])
    if dim_client is not None:
        out = lookup(out, dim_client, "member_code", ["client_id"], salt=["loan_id"])
    return out


def loans_with_application(loan: DataFrame, application: DataFrame, dim_officer: DataFrame | None,
                           dim_client: DataFrame | None) -> DataFrame:
    """Loans with product code and officer and client keys from their latest application."""
    app = latest_application(application)
    enriched = lookup(loan, app, "application_id", ["officer_code", "product_code", "member_code"],
                      salt=["loan_id"])
    return resolve_keys(enriched, dim_officer, dim_client)


def live_loans(loan: DataFrame, dates: Sequence[date], live_statuses: Sequence[str]) -> DataFrame:
    """(snapshot, loan) pairs for every loan live at each date, by its current status."""
    ds = sorted(set(dates))
    grid = live_grid(loan, ds, live_statuses, keep=("effective_date", "loan_amount"))
    as_of = F.element_at(F.array(*[F.lit(d) for d in ds]), F.col("date_idx") + 1)
    return grid.select(date_key(as_of).alias("snapshot_id"), "loan_id", "effective_date", "loan_amount")


def loan_positions(src: dict[str, DataFrame], dates: Sequence[date], cfg: MartConfig,
                   keep: Sequence[str] = ("effective_date", "loan_amount"),
                   loan: DataFrame | None = None) -> DataFrame:
    return positions_at(loan if loan is not None else src["loan"], src["schedule"], src["repayment"], dates,
                        live_statuses=cfg.live_statuses, tolerance=cfg.unpaid_tolerance,
                        class_bounds=cfg.class_bounds, keep=keep)


def installment_balances(src: dict[str, DataFrame], cfg: MartConfig) -> DataFrame:
    out = installment_balances_at(src["loan"], src["schedule"], src["repayment"], cfg.snapshot_dates,
                                  live_statuses=cfg.live_statuses)
    return out.select("snapshot_id", "loan_id", "due_date", "scheduled", "paid", "balance")


def loan_position_as_of(src: dict[str, DataFrame], as_of: date, cfg: MartConfig) -> DataFrame:
    pos = loan_positions(src, [as_of], cfg, keep=())
    return pos.select("loan_id", "outstanding", "oldest_unpaid_due", "days_past_due", "class_id")


def _typed(table: str, df: DataFrame) -> DataFrame:
    """The columns of a mart table that ``df`` has, in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in MART_SCHEMAS[table].fields if f.name in df.columns])


def loan_rows(src: dict[str, DataFrame], cfg: MartConfig, product: bool = False, dim_officer: DataFrame | None = None,
              dim_client: DataFrame | None = None) -> DataFrame:
    """One row per snapshot date and live loan, with only the wanted product code, officer and client keys.

    Positions need nothing from the applications, which are looked up afterwards and only where wanted.
    """
    enriched = product or dim_officer is not None or dim_client is not None
    pos = loan_positions(src, cfg.snapshot_dates, cfg,
                         keep=("effective_date", "loan_amount", *(["application_id"] if enriched else [])))
    if enriched:
        pos = loans_with_application(pos, src["application"], dim_officer, dim_client)
    return _typed("fact_loan", pos.withColumn("effective_date_id", date_key(F.col("effective_date")))
                  .withColumn("branch_code", F.substring("loan_id", 1, 3)))


def fact_loan(src: dict[str, DataFrame], dim_officer: DataFrame, dim_client: DataFrame,
              cfg: MartConfig) -> DataFrame:
    """Periodic snapshot: one row per snapshot date and live loan."""
    return conform_mart("fact_loan", loan_rows(src, cfg, True, dim_officer, dim_client))


def installment_rows(src: dict[str, DataFrame], dim_officer: DataFrame | None, cfg: MartConfig) -> DataFrame:
    """Rows of the instalment flow before they are numbered; without officers, also without product codes."""
    start, end = cfg.installment_start, cfg.installment_end
    in_period = F.col("due_date").between(F.lit(start), F.lit(end))
    nothing = F.lit(None).cast("decimal(19,4)")
    due = src["schedule"].where(in_period).select(
        "loan_id", "due_date", F.col("principal").alias("due"), nothing.alias("paid"), F.lit(True).alias("is_due"))
    paid = src["repayment"].where(in_period & (F.col("paid_date") <= F.lit(end))).select(
        "loan_id", "due_date", nothing.alias("due"), F.col("principal_paid").alias("paid"), F.lit(False).alias("is_due"))
    # One grouping puts what is due beside what was paid for it; payments for other dates drop out.
    flow = (due.unionByName(paid).groupBy("loan_id", "due_date")
            .agg(F.sum("due").alias("principal_due"), F.sum("paid").alias("principal_collected"), F.max("is_due").alias("is_due"))
            .where("is_due"))
    loans = src["loan"].where(F.col("status").isin(*cfg.flow_statuses))
    codes = []
    if dim_officer is not None:
        loans = loans_with_application(loans, src["application"], dim_officer, None)
        codes = ["officer_id", "product_code"]
    rows = (
        flow.join(loans.select("loan_id", *codes), "loan_id", "inner")
        .select("loan_id", date_key(F.col("due_date")).alias("due_date_id"),
                F.substring("loan_id", 1, 3).alias("branch_code"), *codes,
                "principal_due", F.coalesce(F.col("principal_collected"), F.lit(0)).alias("principal_collected"))
    )
    return _typed("fact_installment", rows)


def fact_installment(src: dict[str, DataFrame], dim_officer: DataFrame, cfg: MartConfig,
                     number: Callable[..., DataFrame] = partial(dense_key, key_type="bigint")) -> DataFrame:
    """Instalment flow: principal due and collected per loan and due date in the period."""
    rows = installment_rows(src, dim_officer, cfg)
    return conform_mart("fact_installment", number(rows, ["loan_id", "due_date_id"], "installment_id"))


def fiscal_windows(dim_snapshot: DataFrame) -> DataFrame:
    """Comparable production windows: 1 January to each snapshot date."""
    return dim_snapshot.select("snapshot_id", F.trunc("snapshot_date", "year").alias("window_start"),
                               F.col("snapshot_date").alias("window_end"),
                               F.col("snapshot_year").cast("int").alias("_year"))


def fact_disbursement(src: dict[str, DataFrame], dim_officer: DataFrame, dim_client: DataFrame,
                      dim_snapshot: DataFrame, cfg: MartConfig) -> DataFrame:
    """Production flow: loans disbursed inside a January-to-snapshot window."""
    windows = fiscal_windows(dim_snapshot)
    loans = (src["loan"].where(F.col("status").isin(*cfg.flow_statuses) & F.col("effective_date").isNotNull())
             .withColumn("_year", F.year("effective_date")))
    # Windows are one per snapshot date: a list from the configuration, broadcast by construction.
    started = (loans.join(F.broadcast(windows), "_year", "inner")
               .where(F.col("effective_date").between(F.col("window_start"), F.col("window_end"))))
    rows = loans_with_application(started, src["application"], dim_officer, dim_client)
    out = rows.select(
        "loan_id", "snapshot_id", date_key(F.col("effective_date")).alias("effective_date_id"),
        F.substring("loan_id", 1, 3).alias("branch_code"), "officer_id", "product_code", "client_id",
        F.col("loan_amount").alias("disbursed_amount"), F.col("status").alias("final_status"),
        (F.col("status") == F.lit(cfg.loss_status)).alias("is_loss"))
    return conform_mart("fact_disbursement", out)
