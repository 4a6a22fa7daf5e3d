"""The concentration curve and officer handovers, against plain loops over small extracts."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from loanbook.config import DEFAULT_CONFIG
from loanbook.plans import concentration, hindsight
from loanbook.plans.mart import MartFrames

END = DEFAULT_CONFIG.installment_end


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def book(request, spark, data_root):
    return MartFrames(spark, f"{data_root}/{request.param}")


def test_curve_equals_a_sorted_list(book):
    held = defaultdict(list)
    for r in book.loan_rows().collect():
        held[r.snapshot_id].append(r.outstanding)
    want = set()
    for snapshot, amounts in held.items():
        amounts.sort(reverse=True)
        for percent in concentration.SHARES:
            top = amounts[:-(-len(amounts) * percent // 100)]
            want.add((snapshot, percent, len(top), sum(top), round(float(sum(top) / sum(amounts)), 9), top[-1]))
    got = concentration.concentration_curve(book).collect()
    assert {(*r[:4], round(r.outstanding_share, 9), r.smallest_included) for r in got} == want and len(got) == len(want)


def test_equal_amounts_count_only_as_far_as_they_fit(spark):
    rows = [(1, "x", Decimal(x)) for x in (5, 5, 5, 5, -1, 0, 100, 5, 5, 5)]
    loans = spark.createDataFrame(rows, "snapshot_id int, loan_id string, outstanding decimal(19,4)")
    got = {r.percent: (r.top_loans, r.outstanding, r.smallest_included)
           for r in concentration.concentration_curve(MartFrames(spark, {}, stored={"fact_loan": loans}), (1, 30, 90, 100)).collect()}
    assert got == {1: (1, 100, 100), 30: (3, 110, 5), 90: (9, 135, 0), 100: (10, 134, -1)}


def test_handovers_equal_a_walk_through_the_versions(book):
    due, paid, versions, start = defaultdict(Counter), defaultdict(list), defaultdict(dict), defaultdict(list)
    for r in book.source("schedule").collect():
        due[r.loan_id][r.due_date] += r.principal
    for r in book.source("repayment").collect():
        paid[r.loan_id].append(r)
    for r in book.source("application").collect():
        if r.application_id and r.validated_at and r.validated_at.date() <= END and r.officer_code:
            named = versions[r.application_id]
            named[r.validated_at] = min(named.get(r.validated_at, r.officer_code), r.officer_code)
    want = defaultdict(lambda: [0, Decimal(0), 0])
    for loan in book.source("loan").collect():
        if loan.status not in ("DC", "SD", "PE") or loan.effective_date is None or loan.effective_date > END:
            continue
        line = sorted(versions[loan.application_id].items())
        for (_, before), (at, officer) in zip(line, line[1:]):
            day = at.date()
            if before == officer or day <= loan.effective_date:
                continue
            payments = [p for p in paid[loan.loan_id] if p.paid_date <= day]
            left = {d: x - sum(p.principal_paid for p in payments if p.due_date == d) for d, x in due[loan.loan_id].items() if d <= day}
            late = [(day - d).days for d, x in left.items() if x > 1]
            row = want[officer]
            row[0] += 1
            row[1] += sum(due[loan.loan_id].values()) - sum(p.principal_paid for p in payments)
            row[2] += max(late, default=0) > 30
    rows = hindsight.officer_handovers(book).collect()
    known = {r.officer_code for r in rows}
    assert {r.officer_code: [r.handovers, r.handover_outstanding, r.late_handovers] for r in rows if r.handovers} == {
        o: x for o, x in want.items() if o in known}
    assert sum(r.granted_loans for r in rows) > 0 and any(r.handovers for r in rows) and len(known) == len(rows)
