"""Physical plans: no cartesian product, no Python evaluation, pruned and filtered scans."""

import pytest

from loanbook import jobs


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_loan", "fact_installment", "par_by_branch_from_sources",
                                  "monthly_par_series", "portfolio_at_risk", "top_officers"])
def test_no_cartesian_product_or_python(spark, source, name):
    plan = _plan(getattr(jobs, name)(spark, source))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, source):
    df = jobs.par_by_branch_from_sources(spark, source)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "interest_paid" not in text and "entered_at" not in text and "receipt_id" not in text


def test_instalment_period_filter_reaches_the_scan(spark, source):
    from loanbook.plans.facts import installment_rows
    m = jobs.mart(spark, source)
    text = _plan(installment_rows(m.src, m.dim_officer, m.cfg))
    assert "GreaterThanOrEqual(due_date,2021-01-01), LessThanOrEqual(due_date,2024-09-30)" in text
    assert "PushedFilters: [IsNotNull(due_date), IsNotNull(paid_date)" in text


def test_reports_build_no_keys_that_they_do_not_read(spark, source):
    from loanbook.plans import flows, reports
    m = jobs.mart(spark, source)
    for report in (reports.portfolio_at_risk, reports.ten_largest_loans_share, flows.collections_by_month):
        assert "application.parquet" not in _plan(report(m))
    assert not {"dim_officer", "dim_client", "fact_loan", "fact_installment"} & set(m.__dict__)


def test_instalment_flow_puts_due_and_paid_together_in_one_grouping(spark):
    from datetime import date
    from decimal import Decimal

    from loanbook.config import DEFAULT_CONFIG
    from loanbook.plans.facts import installment_rows
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    src = {"loan": spark.createDataFrame([("ABC1", "DC")], "loan_id string, status string"),
           "schedule": spark.createDataFrame([("ABC1", may, Decimal(5)), ("ABC1", may, Decimal(2)), ("ABC1", june, Decimal(4))],
                                             "loan_id string, due_date date, principal decimal(19,4)"),
           "repayment": spark.createDataFrame([("ABC1", may, may, Decimal(3)), ("ABC1", date(2024, 7, 1), may, Decimal(9)), ("ABC1", None, may, Decimal(1))],
                                              "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)")}
    rows = installment_rows(src, None, DEFAULT_CONFIG)
    assert sorted((r.due_date_id, r.principal_due, r.principal_collected) for r in rows.collect()) == [(20240501, 7, 3), (20240601, 4, 0)]
    # Only the loans are joined.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
