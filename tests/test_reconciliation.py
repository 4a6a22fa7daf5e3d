"""Collections accounted for and borrower retention, against plain loops over small extracts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from loanbook.config import DEFAULT_CONFIG
from loanbook.plans import flows, retention
from loanbook.plans.facts import latest_application
from loanbook.plans.mart import MartFrames

START, END = DEFAULT_CONFIG.installment_start, DEFAULT_CONFIG.installment_end


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def book(request, spark, data_root):
    return MartFrames(spark, f"{data_root}/{request.param}")


def test_every_payment_has_one_outcome(book):
    status = {r.loan_id: r.status for r in book.source("loan").collect()}
    lines = {tuple(r) for r in book.source("schedule").select("loan_id", "due_date").distinct().collect()}
    want, seen = defaultdict(lambda: [0, 0, 0, 0]), set()
    for r in book.source("repayment").collect():
        outcome = ("unknown_loan" if r.loan_id not in status else "out_of_scope" if status[r.loan_id] not in ("DC", "SD", "PE")
                   else "after_cutoff" if r.paid_date > END else "no_due_date" if r.due_date is None
                   else "outside_period" if not START <= r.due_date <= END
                   else "unscheduled" if (r.loan_id, r.due_date) not in lines else "counted")
        row = want[r.loan_id[:3], outcome]
        again = r.receipt_id in seen
        seen.add(r.receipt_id)
        for i, x in enumerate((1, r.principal_paid, int(again), r.principal_paid * again)):
            row[i] += x
    rows = flows.reconcile_collections(book).collect()
    assert {tuple(r)[:2]: list(r)[2:] for r in rows} == dict(want)
    collected = Counter()
    for r in book.installment_rows().collect():
        collected[r.branch_code] += r.principal_collected
    counted = {r.branch_code: r.principal for r in rows if r.outcome == "counted"}
    assert {b: x for b, x in collected.items() if x} == {b: x for b, x in counted.items() if x}


def test_settled_loans_by_what_the_borrower_did_next(book):
    member = {r.application_id: r.member_code for r in latest_application(book.source("application")).collect()}
    loans = defaultdict(list)
    for r in book.source("loan").collect():
        if member.get(r.application_id) and r.status in ("DC", "SD", "PE"):
            loans[member[r.application_id]].append(r)
    want = defaultdict(Counter)
    for mine in loans.values():
        for r in mine:
            day = r.settled_date
            if r.status != "SD" or day is None or not retention.SETTLED_FROM <= day <= retention.SETTLED_UNTIL:
                continue
            others = [o for o in mine if o is not r and o.effective_date]
            renewed = any(day <= o.effective_date <= day + timedelta(365) for o in others)
            live = any(o.status != "PE" and o.effective_date <= day and (o.settled_date is None or o.settled_date > day) for o in others)
            want[day.year, r.loan_id[:3]]["renewed" if renewed else "still_borrowing" if live else "departed"] += 1
    rows = retention.borrower_retention(book).collect()
    assert {tuple(r)[:2]: Counter(renewed=r.renewed, still_borrowing=r.still_borrowing, departed=r.departed) for r in rows} == dict(want)
    assert all(r.settled_loans == r.renewed + r.still_borrowing + r.departed and r.renewal_rate == r.renewed / r.settled_loans for r in rows)
