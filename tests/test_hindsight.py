"""Reports by past status, granting officer and known postings, against values worked out by hand.

All loans, officers, status changes and write-offs are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from fixture_book import d, source_tables
from loanbook.config import DEFAULT_CONFIG
from loanbook.plans import hindsight
from loanbook.plans.mart import MartFrames
from loanbook.schemas import SOURCE_SCHEMAS
from loanbook.sources.raw import conform

HISTORY = [
    (1, "A03-16", "DC", "2024-02-01"), (2, "A03-16", "PE", "2024-11-01"),
    # Two changes on one day: the one recorded last counts.
    (3, "A01-01", "DC", "2024-09-30"), (4, "A01-01", "sd ", "2024-09-30"),
    (5, "A01-02", "SD", "2024-10-01"), (6, "A01-02", "DC", "2024-01-15"),
    (7, "X99-99", "DC", "2024-01-15"),
]
WRITE_OFFS = [
    (1, "A03-16", "2024-11-01", 400), (2, "A03-16", "2025-09-30", -50), (3, "A03-16", "2025-10-01", 1000),
    (4, "A03-16", "2024-11-02", None), (5, "X99-99", "2024-11-01", 10), (6, "A01-02", "2024-11-01", 10), (7, "A01-03", "2024-11-01", 0),
]


def money(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="module")
def tables(spark):
    def table(name, rows):
        return conform(name, spark.createDataFrame(rows, SOURCE_SCHEMAS[name]))
    late_version = table("application", [("DA01-02", "O2", "P01", "C001", datetime(2024, 5, 1, 9))])
    src = source_tables(spark)
    return {**src, "application": src["application"].unionByName(late_version),
            "loan_status_history": table("loan_status_history", [(i, loan, status, d(on), None) for i, loan, status, on in HISTORY]),
            "write_off": table("write_off", [(i, loan, d(on), money(x)) for i, loan, on, x in WRITE_OFFS]),
            "provision_rate": table("provision_rate", [(1, money(0)), (5, money("0.5"))])}


@pytest.fixture(scope="module")
def book(spark, tables):
    return MartFrames(spark, tables, DEFAULT_CONFIG)


def test_par_by_the_status_of_the_time(book):
    rows = {(r.snapshot_id, r.branch_code): tuple(r)[2:] for r in hindsight.par_with_status_history(book).collect()}
    assert rows[20240930, "A03"] == (6, money("942.01"), money("701.01"), pytest.approx(701.01 / 942.01),
                                     5, money("442.01"), money("201.01"), pytest.approx(201.01 / 442.01))
    assert rows[20240930, "A01"][:3] == (7, 700, 500) and rows[20240930, "A01"][4:7] == (8, 800, 500)
    assert set(rows) == {(20240930, "A01"), (20240930, "A03"), (20230930, "A01"), (20230930, "A02")}


def test_provisions_against_later_write_offs(book):
    rows = {(r.snapshot_id, r.class_id): tuple(r)[2:] for r in hindsight.provision_backtest(book).collect()}
    assert rows[20240930, 5] == (3, money("701.01"), money("350.505"), 350, pytest.approx(350.505 / 350))
    assert rows[20240930, 4][2:] == (None, 0, None)
    assert rows[20240930, 1][2:] == (0, 10, 0.0)


def test_write_off_findings(spark, tables, book):
    rows = {r.loan_id: tuple(r)[1:] for r in hindsight.write_off_reconciliation(book).collect()}
    assert rows == {"A03-16": ("amount_differs", 1350, 500, 850), "X99-99": ("unknown_loan", 10, 0, 10),
                    "A01-02": ("not_written_off", 10, 100, -90)}
    without = MartFrames(spark, {**tables, "write_off": tables["write_off"].where("false")}, DEFAULT_CONFIG)
    assert [tuple(r) for r in hindsight.write_off_reconciliation(without).collect()] == [("A03-16", "no_entry", None, 500, None)]


def test_snapshot_as_known_later(book):
    # All payments of the book were keyed in on 2 October 2024.
    out = hindsight.snapshot_completeness(book, [date(2024, 9, 30), date(2014, 1, 1)], [0, 2]).collect()
    rows = {(r.snapshot_date, r.lag_days): tuple(r)[2:] for r in out}
    final = (money("1242.01"), money("701.01"), pytest.approx(701.01 / 1242.01))
    assert rows[date(2024, 9, 30), 0] == (1800, 1500, pytest.approx(1500 / 1800), *final)
    assert rows[date(2024, 9, 30), 2] == (*final, *final)
    assert rows[date(2014, 1, 1), 0] == (None,) * 6 and len(rows) == 4


def test_views_of_the_ledger_are_not_summed_for_each_instalment(book):
    out = hindsight.snapshot_completeness(book, [date(2024, 9, 30), date(2014, 1, 1)], [0, 2, 30, 60])
    lines = out._jdf.queryExecution().executedPlan().toString().split("\n")
    sums = [line.count("sum(") for line in lines if "Aggregate(keys=[loan_id" in line and "due_date" in line.split("functions=")[0]]
    assert sums and max(sums) <= 2


def test_risk_stays_with_the_granting_officer(book):
    rows = {r.officer_code: tuple(r)[2:] for r in hindsight.risk_by_granting_officer(book).collect() if r.snapshot_id == 20240930}
    assert rows["O1"] == (8, 800, 500, 0.625, 100)
    assert rows["O2"][:2] == (4, money("452.01")) and rows["O2"][4] is None
    assert rows[None] == (1, -10, None, None, None)


def test_facts_that_the_columns_do_not_reach_repeat(book):
    rows = {(r.snapshot_id, r.gender): tuple(r)[2:] for r in hindsight.measures_across_facts(book).collect()}
    assert len(rows) == 3 * 6
    assert {r[4:] for r in rows.values()} == {(money(2700), money("1497.99"), 1497.99 / 2700)}
    assert rows[20240930, "Femme"][:4] == (400, 100, 400, None)
    assert rows[20240930, "Groupe"][:4] == (None, None, 500, 500)
    assert rows[20220930, None][:4] == (None,) * 4
