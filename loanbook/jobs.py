"""Runnable jobs: each takes a session and the folder of the raw extract and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads the
source tables it needs from ``source_dir`` (one ``<table>.parquet`` per
source), declares its plan and returns the result lazily; jobs that write
the mart take their target from :func:`mart_target`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanbook.config import DEFAULT_CONFIG, MartConfig
from loanbook.plans import facts as FX
from loanbook.plans import (arrears, by_loan, concentration, flows, hindsight, loads, losses, measures, outlook, quality,
                            reports, retention, summaries, trends)
from loanbook.plans.mart import MartFrames
from loanbook.session import new_run_dir
from loanbook.sources.raw import read_sources as _read_sources
from loanbook.sources.raw import source_row_counts

POSITION_TEST_DATE = date(2023, 12, 31)
COMPLETENESS_DATES = (*DEFAULT_CONFIG.snapshot_dates, date(2024, 12, 31))
COMPLETENESS_LAGS = (0, 30, 60, 90, 180)


def mart(spark: SparkSession, source_dir: str, cfg: MartConfig = DEFAULT_CONFIG) -> MartFrames:
    return MartFrames(spark, source_dir, cfg)


# ---------------------------------------------------------------- dimensions and stages

def dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymised branch dimension."""
    return mart(spark, source_dir).dim_branch


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with the size segment read from the product name."""
    return mart(spark, source_dir).dim_product


def dim_officer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymised officer dimension with home branch, status and type."""
    return mart(spark, source_dir).dim_officer


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymised client dimension: nature, gender, joining date."""
    return mart(spark, source_dir).dim_client


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension, one row per day of the configured range."""
    return mart(spark, source_dir).dim_calendar


def dim_arrears_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five arrears classes with their PAR flags."""
    return mart(spark, source_dir).dim_arrears_class


def dim_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot dates of the periodic loan fact."""
    return mart(spark, source_dir).dim_snapshot


def latest_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of each loan application."""
    return FX.latest_application(mart(spark, source_dir).source("application"))


def live_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """(snapshot, loan) pairs of loans running at each snapshot date."""
    m = mart(spark, source_dir)
    return FX.live_loans(m.source("loan"), m.cfg.snapshot_dates, m.cfg.live_statuses)


def installment_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaid principal of every past due date of each live loan at each snapshot."""
    m = mart(spark, source_dir)
    return FX.installment_balances(m.src, m.cfg)


def loan_position_as_of(spark: SparkSession, source_dir: str, as_of: date = POSITION_TEST_DATE) -> DataFrame:
    """Outstanding, days past due and arrears class of every live loan at one date."""
    m = mart(spark, source_dir)
    return FX.loan_position_as_of(m.src, as_of, m.cfg)


def fact_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periodic snapshot fact of live loans."""
    return mart(spark, source_dir).fact_loan


def fact_installment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalment flow fact."""
    return mart(spark, source_dir).fact_installment


def fact_disbursement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Production flow fact."""
    return mart(spark, source_dir).fact_disbursement


# ---------------------------------------------------------------- reports

def _report(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(mart(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


par_by_branch_from_sources = _report(reports.par_by_branch_from_sources)
portfolio_size = _report(reports.portfolio_size)
portfolio_at_risk = _report(reports.portfolio_at_risk)
healthy_portfolio = _report(reports.healthy_portfolio)
officer_load = _report(reports.officer_load)
women_share = _report(reports.women_share)
women_share_by_gender = _report(reports.women_share_by_gender)
ten_largest_loans_share = _report(reports.ten_largest_loans_share)
approx_borrowers = _report(reports.approx_borrowers)
measures_with_totals = _report(reports.measures_with_totals)
risk_by_segment = _report(reports.risk_by_segment)
risk_by_product = _report(reports.risk_by_product)
risk_by_arrears_class = _report(reports.risk_by_arrears_class)
risk_by_origination_year = _report(reports.risk_by_origination_year)
risk_by_joining_year = _report(reports.risk_by_joining_year)
client_risk_profile = _report(reports.client_risk_profile)
top_officers = _report(reports.top_officers)
leading_officers_per_branch = _report(reports.leading_officers_per_branch)
officer_portfolio = _report(reports.officer_portfolio)
risk_by_officer_type = _report(reports.risk_by_officer_type)
portfolio_overview = _report(reports.portfolio_overview)

production = _report(flows.production)
production_by_officer = _report(flows.production_by_officer)
collections_by_month = _report(flows.collections_by_month)
collection_trend = _report(flows.collection_trend)
collections_ytd = _report(flows.collections_ytd)
collections_by_officer = _report(flows.collections_by_officer)
vintage_by_officer = _report(flows.vintage_by_officer)
officer_vintage_curves = _report(flows.officer_vintage_curves)

loss_provision_analysis = _report(losses.loss_provision_analysis)


def evaluate_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 37 named measures per snapshot and branch through the general measure evaluator."""
    return measures.all_measures_by_snapshot_and_branch(mart(spark, source_dir))


outstanding_year_on_year = _report(trends.outstanding_year_on_year)
par30_year_on_year = _report(trends.par30_year_on_year)
year_on_year_by_product = _report(trends.year_on_year_by_product)
year_on_year_by_arrears_class = _report(trends.year_on_year_by_arrears_class)
change_card = _report(trends.change_card)
activity_summary = _report(trends.activity_summary)
quality_summary = _report(trends.quality_summary)
clientele_summary = _report(trends.clientele_summary)
monthly_par_series = _report(trends.monthly_par_series)
monthly_par_by_product = _report(trends.monthly_par_by_product)
arrears_class_migration = _report(trends.arrears_class_migration)

par_with_status_history = _report(hindsight.par_with_status_history)
provision_backtest = _report(hindsight.provision_backtest)
write_off_reconciliation = _report(hindsight.write_off_reconciliation)
risk_by_granting_officer = _report(hindsight.risk_by_granting_officer)
measures_across_facts = _report(hindsight.measures_across_facts)


def snapshot_completeness(spark: SparkSession, source_dir: str, dates: Sequence[date] = COMPLETENESS_DATES,
                          lags: Sequence[int] = COMPLETENESS_LAGS) -> DataFrame:
    """How far outstanding and PAR 30 known some days after a date are from today's figures for it."""
    return hindsight.snapshot_completeness(mart(spark, source_dir), dates, lags)


arrears_oldest_first = _report(arrears.arrears_oldest_first)
time_to_default = _report(arrears.time_to_default)
borrower_retention = _report(retention.borrower_retention)
reconcile_collections = _report(flows.reconcile_collections)
concentration_curve = _report(concentration.concentration_curve)
officer_handovers = _report(hindsight.officer_handovers)
late_loan_outlook = _report(outlook.late_loan_outlook)


def borrowers_by_gender_from_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the summary of all snapshots, then report live loans, borrowers and PAR 30 by gender and nature from it alone."""
    cells = summaries.store_summary(mart(spark, source_dir), new_run_dir(spark, "summary"))
    return summaries.summarise(cells, ["snapshot_id", "gender", "nature"])


def collections_by_arrears_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both facts by loan, then report what loans of each arrears class paid in the year of each snapshot."""
    folder = new_run_dir(spark, "by-loan")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = by_loan.store_by_loan(mart(spark, source_dir), folder, folder.rsplit("/", 1)[-1].replace("-", "_"), buckets)
    return by_loan.collections_by_arrears_class(spark, tables)


# ---------------------------------------------------------------- audits

def audit_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary or business key values of the mart a full reload would write."""
    return quality.check_unique(mart(spark, source_dir).materialised_tables())


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the required columns of the mart a full reload would write."""
    return quality.check_not_null(mart(spark, source_dir).materialised_tables())


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart reference values pointing to no dimension row."""
    return quality.check_foreign_keys(mart(spark, source_dir).materialised_tables())


def audit_text_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart text values longer than their declared width."""
    return quality.check_lengths(mart(spark, source_dir).materialised_tables())


def mart_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All integrity checks of the mart a full reload would write, one row per violated column."""
    return quality.mart_audit(mart(spark, source_dir).materialised_tables())


def privacy_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal or location values of the sources that reach a mart table."""
    m = mart(spark, source_dir)
    src = {t: m.source(t) for t in ("officer", "adherent", "company", "member_group", "branch")}
    return quality.privacy_audit(m.materialised_tables(), src)


# ---------------------------------------------------------------- reads and loads

def read_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the eleven source tables, read under their declared schemas."""
    return source_row_counts(_read_sources(spark, source_dir))


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset the facts and rebuild the five loaded dimensions into a new mart folder."""
    return loads.load_dimensions(spark, source_dir, new_run_dir(spark, "mart"))


def full_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole mart into a new mart folder; returns the stored row counts."""
    return loads.full_reload(spark, source_dir, new_run_dir(spark, "mart"))
