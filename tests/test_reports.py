"""Reports over small extracts: they add up to the facts, agree with the evaluator, and have one row per key.

The odd data set carries NULLs, repeated rows, repeated keys, orphans and padded lower-case codes.
"""

import pytest
from pyspark.sql import functions as F

from frames import rows_of_spark
from loanbook.plans import flows, losses, reports, trends
from loanbook.plans.mart import MartFrames
from loanbook.plans.measures import evaluate


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def book(request, spark, data_root):
    fresh = MartFrames(spark, f"{data_root}/{request.param}")
    return MartFrames(spark, f"{data_root}/{request.param}", stored=fresh.materialised_tables())


def _by_snapshot(df, column):
    return {r[0]: r[1] for r in df.groupBy("snapshot_id").agg(F.sum(column)).collect()}


@pytest.mark.parametrize("report", [
    reports.portfolio_size, reports.portfolio_at_risk, reports.healthy_portfolio, reports.officer_load, reports.women_share,
    reports.ten_largest_loans_share, reports.risk_by_segment, reports.risk_by_product, reports.risk_by_arrears_class,
    reports.risk_by_origination_year, reports.risk_by_joining_year, reports.risk_by_officer_type, reports.client_risk_profile])
def test_stock_reports_add_up_to_the_facts(book, report):
    df = report(book)
    assert _by_snapshot(df, "outstanding") == _by_snapshot(book.fact_loan, "outstanding")


@pytest.mark.parametrize("report, keys", [
    (reports.par_by_branch_from_sources, ["snapshot_id", "branch_code"]), (reports.portfolio_overview, ["snapshot_id"]),
    (reports.top_officers, None), (reports.leading_officers_per_branch, None), (reports.officer_portfolio, None),
    (flows.production, None), (flows.production_by_officer, None), (flows.collections_by_month, None),
    (flows.collection_trend, None), (flows.collections_ytd, None), (flows.collections_by_officer, None),
    (flows.vintage_by_officer, None), (flows.officer_vintage_curves, None), (losses.loss_provision_analysis, None),
    (trends.outstanding_year_on_year, None), (trends.par30_year_on_year, None), (trends.year_on_year_by_product, None),
    (trends.year_on_year_by_arrears_class, None), (trends.change_card, None), (trends.activity_summary, None),
    (trends.quality_summary, None), (trends.clientele_summary, None), (trends.monthly_par_series, None),
    (trends.monthly_par_by_product, None), (trends.arrears_class_migration, None)])
def test_reports_repeat_no_row(book, report, keys):
    rows = rows_of_spark(report(book).select(keys) if keys else report(book))
    assert rows and len(set(rows)) == len(rows)


@pytest.mark.parametrize("report, measures", [
    (reports.portfolio_at_risk, ["outstanding", "par30_amount", "par90_amount", "par120_amount", "par30_ratio"]),
    (trends.outstanding_year_on_year, ["outstanding", "outstanding_prior_year", "outstanding_change"]),
    (reports.women_share, ["outstanding", "women_share"])])
def test_evaluator_agrees_with_reports(book, report, measures):
    columns = ["snapshot_id", "branch_code", *measures]
    assert rows_of_spark(evaluate(book, measures, by=columns[:2]).select(columns)) == rows_of_spark(report(book).select(columns))


def test_borrower_estimates_are_close(book):
    exact = {(r.snapshot_id, r.branch_code): r.borrowers for r in reports.portfolio_size(book).collect()}
    for r in reports.approx_borrowers(book).collect():
        assert r.borrowers_estimate == pytest.approx(exact[(r.snapshot_id, r.branch_code)], rel=0.02)
