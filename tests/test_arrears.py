"""Oldest-first settlement, time to default and stored summaries, against plain loops over small ledgers."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from loanbook.config import DEFAULT_CONFIG
from loanbook.plans import arrears, reports, summaries
from loanbook.plans.mart import MartFrames

SNAPSHOTS = DEFAULT_CONFIG.snapshot_dates
END = DEFAULT_CONFIG.installment_end


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def book(request, spark, data_root):
    return MartFrames(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def ledger(book):
    """Per loan: principal by due date, and (due date, paid date, amount) of each payment."""
    due, paid = defaultdict(Counter), defaultdict(list)
    for r in book.source("schedule").select("loan_id", "due_date", "principal").collect():
        due[r[0]][r[1]] += r[2]
    for r in book.source("repayment").select("loan_id", "due_date", "paid_date", "principal_paid").collect():
        paid[r[0]].append(tuple(r)[1:])
    return due, paid


def _class(days):
    return 1 + sum(days > bound for bound in DEFAULT_CONFIG.class_bounds)


def test_oldest_first_equals_a_loop_over_the_instalments(book, ledger):
    due, paid = ledger
    rows = arrears.arrears_oldest_first(book).collect()
    booked = {(r.snapshot_id, r.loan_id): (r.outstanding, r.days_past_due, r.class_id) for r in book.loan_rows().collect()}
    assert {(r.snapshot_id, r.loan_id): (r.outstanding, r.booked_days_past_due, r.booked_class_id) for r in rows} == booked
    assert len(rows) == len(booked) and any(r.days_past_due != r.booked_days_past_due for r in rows)
    for r in rows:
        at = next(d for d in SNAPSHOTS if int(d.strftime("%Y%m%d")) == r.snapshot_id)
        settled = sum((amount for _, day, amount in paid[r.loan_id] if day <= at), Decimal(0))
        owed, oldest = Decimal(0), None
        for day in sorted(d for d in due[r.loan_id] if d <= at):
            owed += due[r.loan_id][day]
            if oldest is None and owed - settled > 1:
                oldest = day
        days = (at - oldest).days if oldest else 0
        assert (r.overdue, r.oldest_unpaid, r.days_past_due, r.class_id) == (max(owed - settled, 0), oldest, days, _class(days)), r


def test_time_to_default_equals_a_walk_through_every_change(book, ledger):
    due, paid = ledger
    application = {r.application_id: r.product_code for r in _latest(book)}
    endings = defaultdict(Counter)
    for loan in book.source("loan").collect():
        end = min(loan.settled_date or END, END)
        if loan.status not in ("DC", "SD", "PE") or loan.effective_date is None or loan.effective_date > end:
            continue
        first = None
        for day, amount in due[loan.loan_id].items():
            changes = sorted((p[1], p[2]) for p in paid[loan.loan_id] if p[0] == day)
            # A balance can only become more than 90 days late on the 91st day, when a payment is taken back, or at the start.
            for at in {max(x, day + timedelta(91), loan.effective_date) for x in (day, *(c[0] for c in changes))}:
                if amount - sum(c[1] for c in changes if c[0] <= at) > 1 and (first is None or at < first):
                    first = at
        defaulted = first is not None and first <= end
        endings[application.get(loan.application_id)][((first if defaulted else end) - loan.effective_date).days // 30, defaulted] += 1
    want = {}
    for product, counts in endings.items():
        survival = 1.0
        for month in range(max(m for m, _ in counts) + 1):
            at_risk = sum(n for (m, _), n in counts.items() if m >= month)
            survival *= 1 - counts[month, True] / at_risk
            want[product, month] = (at_risk, counts[month, True], counts[month, False], pytest.approx(survival))
    rows = arrears.time_to_default(book).collect()
    assert {(r.product_code, r.month): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def _latest(book):
    from loanbook.plans.facts import latest_application
    return latest_application(book.source("application")).collect()


def test_survival_with_ties_and_censored_loans(spark):
    """Invented loans of one product: of four, one defaults and one is settled in month 4, one defaults in month 6."""
    from fixture_book import source_tables
    src = source_tables(spark)
    start = date(2023, 1, 1)
    rows = [("L1", "SD", start + timedelta(130)), ("L2", "DC", None), ("L3", "DC", None), ("L4", "DC", None)]
    lines = [("L2", start + timedelta(35)), ("L3", start + timedelta(95))]
    src["loan"] = spark.createDataFrame([(i, None, s, start, e, Decimal(9)) for i, s, e in rows], src["loan"].schema)
    src["schedule"] = spark.createDataFrame([(i, 1, d, Decimal(9), None) for i, d in lines], src["schedule"].schema)
    src["repayment"] = spark.createDataFrame([], src["repayment"].schema)
    found = {r.month: tuple(r)[2:] for r in arrears.time_to_default(MartFrames(spark, src)).collect()}
    last = (END - start).days // 30
    assert sorted(found) == list(range(last + 1))
    assert found[3] == (4, 0, 0, 1.0) and found[4] == (4, 1, 1, 0.75) and found[5] == (2, 0, 0, 0.75)
    assert found[6] == (2, 1, 0, 0.375) and found[last] == (1, 0, 1, 0.375)


def test_summaries_count_borrowers_of_every_grouping(spark, data_root, work_dir):
    fresh = MartFrames(spark, f"{data_root}/sf0.01")
    book = MartFrames(spark, f"{data_root}/sf0.01", stored=fresh.materialised_tables())
    cells = summaries.store_summary(book, f"{work_dir}/summary")
    exact = {(r.snapshot_id, r.branch_code): r for r in reports.portfolio_size(book).collect()}
    found = summaries.summarise(cells, ["snapshot_id", "branch_code"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "work_dir" not in plan and "loan.parquet" not in plan and "ExistingRDD" not in plan
    rows = {(r.snapshot_id, r.branch_code): r for r in found.collect()}
    assert rows.keys() == exact.keys()
    for key, r in rows.items():
        assert (r.active_loans, r.outstanding) == (exact[key].active_loans, exact[key].outstanding)
        assert r.borrowers_estimate == pytest.approx(exact[key].borrowers, rel=0.05)
    one = summaries.summarise(cells, ["gender"], {"snapshot_id": [20240930]}).collect()
    from loanbook.plans.measures import evaluate
    borrowers = {r.gender: r.borrowers for r in evaluate(book, ["borrowers"], by=["gender"], filters={"snapshot_id": [20240930]}).collect()}
    assert {r.gender: r.borrowers_estimate for r in one} == {g: pytest.approx(n, rel=0.05) for g, n in borrowers.items()}
    with pytest.raises(ValueError, match="no dimension loan_id"):
        summaries.summarise(cells, ["loan_id"])
