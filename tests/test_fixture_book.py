"""Positions, facts and measures of the hand-made loan book against values worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixture_book import EXPECTED_2023, EXPECTED_2024, source_tables
from loanbook.config import DEFAULT_CONFIG
from loanbook.plans import facts as FX
from loanbook.plans.mart import MartFrames
from loanbook.plans.measures import evaluate


@pytest.fixture(scope="module")
def book(spark):
    return MartFrames(spark, source_tables(spark), DEFAULT_CONFIG.with_changes(recovery_codes=("O2",)))


def test_positions_at_the_2024_snapshot(book):
    rows = FX.loan_position_as_of(book.src, date(2024, 9, 30), book.cfg).collect()
    got = {r.loan_id: (r.outstanding, r.days_past_due, r.class_id) for r in rows}
    assert got == {k: (Decimal(v[0]), v[1], v[2]) for k, v in EXPECTED_2024.items()}


def test_fact_loan_rows_per_snapshot(book):
    fl = book.fact_loan.collect()
    at = {}
    for r in fl:
        at.setdefault(r.snapshot_id, {})[r.loan_id] = (r.outstanding, r.days_past_due, r.class_id)
    assert 20220930 not in at
    assert at[20230930] == {k: (Decimal(v[0]), v[1], v[2]) for k, v in EXPECTED_2023.items()}
    assert set(at[20240930]) == set(EXPECTED_2024)


def test_latest_application_wins(book):
    row = [r for r in book.fact_loan.collect() if r.loan_id == "A01-01"][0]
    officer = book.dim_officer.where(F.col("officer_id") == row.officer_id).collect()[0]
    assert officer.officer_code == "O1" and row.product_code == "P01"


def test_dimensions(book):
    clients = {r.member_code: (r.nature, r.gender) for r in book.dim_client.collect()}
    assert clients == {"C001": ("Individu", "Femme"), "C002": ("Individu", "Homme"),
                       "C003": ("Individu", "Indetermine"), "C004": ("Entreprise", "Entreprise"),
                       "C005": ("Groupe", "Groupe")}
    officers = {r.officer_code: (r.officer_label, r.branch_code, r.officer_status, r.officer_type)
                for r in book.dim_officer.collect()}
    assert officers == {"O1": ("GEST-001", "A01", "Actif", "Commercial"),
                        "O2": ("GEST-002", None, "Parti", "Recouvrement")}
    segments = {r.product_code: r.segment for r in book.dim_product.collect()}
    assert segments == {"P01": "MICRO", "P02": "MESO", "P03": "MACRO", "P04": "MICRO", "P05": "AUTRE"}


def _by_snapshot(book, names, **kw):
    rows = evaluate(book, names, by=["snapshot_id"], **kw).collect()
    return {r.snapshot_id: r for r in rows}


def test_stock_measures(book):
    names = ["active_loans", "outstanding", "initial_principal", "par30_amount", "par90_amount", "par120_amount",
             "par30_ratio", "borrowers", "officers", "women_share", "top10_loan_share", "healthy_ratio"]
    got = _by_snapshot(book, names)
    y23, y24 = got[20230930], got[20240930]
    assert (y23.active_loans, y24.active_loans) == (2, 13)
    assert (y23.outstanding, y24.outstanding) == (Decimal("1000"), Decimal("1242.01"))
    assert (y23.initial_principal, y24.initial_principal) == (Decimal("1000"), Decimal("1900"))
    assert (y23.par30_amount, y23.par90_amount, y23.par120_amount) == (Decimal(400), Decimal(400), None)
    assert (y24.par30_amount, y24.par90_amount, y24.par120_amount) == (
        Decimal("701.01"), Decimal("501.01"), Decimal("201.01"))
    assert round(y24.par30_ratio, 6) == 0.564416
    assert (y23.borrowers, y23.officers, y24.borrowers, y24.officers) == (1, 1, 5, 3)
    assert y23.women_share is None and round(y24.women_share, 6) == 0.322059
    assert y23.top10_loan_share == 1.0 and round(y24.top10_loan_share, 6) == 1.008051
    assert round(y24.healthy_ratio + y24.par30_ratio, 9) == 1.0


def test_flows(book):
    got = _by_snapshot(book, ["loans_originated", "disbursed_amount", "lost_production"])
    assert (got[20230930].loans_originated, got[20230930].disbursed_amount, got[20230930].lost_production) == (
        1, Decimal(400), None)
    assert (got[20240930].loans_originated, got[20240930].disbursed_amount, got[20240930].lost_production) == (
        14, Decimal(2400), Decimal(500))
    by_year = {r.year: r for r in evaluate(book, ["principal_due", "principal_collected", "principal_due_ytd",
                                                  "principal_collected_ytd"], by=["year"]).collect()}
    assert (by_year[2023].principal_due, by_year[2023].principal_collected) == (Decimal(1000), Decimal(1000))
    assert (by_year[2024].principal_due, by_year[2024].principal_collected) == (Decimal(1700), Decimal("497.99"))
    assert (by_year[2023].principal_due_ytd, by_year[2023].principal_collected_ytd) == (Decimal(400), Decimal(400))


def test_guard_without_a_snapshot(book):
    rows = {r.branch_code: r.outstanding for r in evaluate(book, ["outstanding"], by=["branch_code"]).collect()}
    assert rows and all(v is None for v in rows.values())


def test_prior_year_by_branch(book):
    rows = evaluate(book, ["outstanding_change", "outstanding_change_ratio"], by=["branch_code"],
                    filters={"snapshot_id": [20240930]}).collect()
    got = {r.branch_code: (r.outstanding_change, r.outstanding_change_ratio) for r in rows}
    assert got["A01"] == (Decimal(400), 1.0)
    assert got["A03"][0] == Decimal("442.01") and got["A03"][1] is None
    cards = {r.snapshot_id: (r.change_label, r.change_color)
             for r in evaluate(book, ["change_label", "change_color"], by=["snapshot_id"]).collect()}
    assert cards[20230930] == ("", "#2F7D5B")
    assert cards[20240930] == ("▲ 24.2% vs N-1", "#2F7D5B")


def test_women_share_replaces_the_gender_filter(book):
    rows = evaluate(book, ["women_share"], by=["gender"], filters={"snapshot_id": [20240930]}).collect()
    got = {r.gender: r.women_share for r in rows}
    assert got["Homme"] == 1.0 and round(got["Entreprise"], 6) == 1.9801


def test_vanished_branch_shows_minus_one(book):
    from loanbook.plans.trends import outstanding_year_on_year
    rows = {(r.snapshot_id, r.branch_code): r for r in outstanding_year_on_year(book).collect()}
    a02 = rows[(20240930, "A02")]
    assert a02.outstanding is None and a02.outstanding_prior_year == Decimal(600)
    assert a02.outstanding_change == Decimal(-600) and a02.outstanding_change_ratio == -1.0


def test_totals_are_recomputed(book):
    from loanbook.plans.measures import with_totals
    rows = with_totals(book, ["outstanding", "borrowers", "par30_ratio"], ["snapshot_id", "branch_code"],
                       total_over=["branch_code"]).collect()
    total = [r for r in rows if r.is_total and r.snapshot_id == 20240930][0]
    detail = [r for r in rows if not r.is_total and r.snapshot_id == 20240930]
    assert total.branch_code is None and total.outstanding == sum(r.outstanding for r in detail)
    assert total.borrowers == 5 and round(total.par30_ratio, 6) == 0.564416


def test_risk_breakdown_and_year_on_year(book):
    from loanbook.plans.measures import risk_breakdown, year_on_year
    by_class = {(r.snapshot_id, r.class_id): r.outstanding for r in risk_breakdown(book, "class_id").collect()}
    assert by_class[(20240930, 5)] == Decimal("201.01")
    yoy = {(r.snapshot_id, r.branch_code): r.outstanding_change_ratio for r in year_on_year(book, "branch_code").collect()}
    assert yoy[(20240930, "A01")] == 1.0 and yoy[(20240930, "A02")] == -1.0


def test_measures_repeat_on_axes_that_do_not_reach_their_fact(book):
    due = {r.snapshot_id: r.principal_due for r in evaluate(book, ["principal_due"], by=["snapshot_id"]).collect()}
    assert due == {s: Decimal(2700) for s in (20220930, 20230930, 20240930)}
    rates = {r.gender: r.repayment_rate for r in evaluate(book, ["repayment_rate"], by=["gender"]).collect()}
    assert set(rates) >= {"Femme", "Homme"} and len(set(rates.values())) == 1
    both = evaluate(book, ["outstanding", "principal_due"], by=["snapshot_id", "branch_code"]).collect()
    assert len({(r.snapshot_id, r.branch_code) for r in both}) == len(both) == 9
    assert len({r.principal_due for r in both if r.branch_code == "A01"}) == 1


def test_par_replaces_a_filter_on_its_own_flag(book):
    at = {"snapshot_id": [20240930]}
    hidden = evaluate(book, ["par30_amount"], filters={**at, "is_par30": [False]}).collect()
    assert [r.par30_amount for r in hidden] == [Decimal("701.01")]
    split = {r.is_par30: r.par30_amount for r in evaluate(book, ["outstanding", "par30_amount"], by=["is_par30"], filters=at).collect()}
    assert split == {False: Decimal("701.01"), True: Decimal("701.01")}


def test_par_follows_the_configured_classes(spark):
    book = MartFrames(spark, source_tables(spark), DEFAULT_CONFIG.with_changes(class_bounds=(0, 15, 30, 90, 120)))
    row = evaluate(book, ["par30_amount"], filters={"snapshot_id": [20240930]}).collect()[0]
    assert row.par30_amount == Decimal("701.01")


def test_top_loans_of_a_group_without_a_name(book):
    rows = evaluate(book, ["top10_loan_share"], by=["officer_code"], filters={"snapshot_id": [20240930]}).collect()
    assert {r.officer_code: r.top10_loan_share for r in rows}[None] == 1.0


def test_year_to_date_repeats_on_every_month(book):
    rows = evaluate(book, ["principal_due_ytd"], by=["month"], filters={"year": [2023]}).collect()
    assert {r.month: r.principal_due_ytd for r in rows} == {m: Decimal(400) for m in range(1, 13)}


def test_vintage_rates_divide_by_the_loans_that_reach_the_age(book):
    from loanbook.plans.flows import officer_vintage_curves
    rows = officer_vintage_curves(book).where("officer_code = 'O2' and cohort = '2024-Q1' and months_on_book >= 7").collect()
    got = {r.months_on_book: (r.reached_amount, r.par30_outstanding, round(r.par30_to_disbursed, 6)) for r in rows}
    assert got == {7: (Decimal(1500), Decimal("201.01"), 0.134007), 8: (Decimal(1000), Decimal("201.01"), 0.20101)}
