"""The outlook of late loans: judged by what happened after the snapshot, which it does not see."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from fixture_book import source_tables
from loanbook.operators.positions import due_date_timeline, oldest_unpaid
from loanbook.plans.mart import MartFrames
from loanbook.plans.outlook import late_loan_outlook

SNAPSHOT = date(2024, 9, 30)


def test_loans_that_get_worse_rank_higher(spark, data_root):
    book = MartFrames(spark, f"{data_root}/sf0.1")
    found = {r.loan_id: r for r in late_loan_outlook(book).collect()}
    rows = book.loan_rows().where("snapshot_id = 20240930 and class_id = 2").collect()
    assert {r.loan_id: r.days_past_due for r in rows} == {k: r.days_past_due for k, r in found.items()} and len(found) >= 300
    later = SNAPSHOT + timedelta(90)
    unpaid = oldest_unpaid(due_date_timeline(book.source("schedule"), book.source("repayment"), [later]), book.cfg.unpaid_tolerance)
    worse = {r.loan_id for r in unpaid.where(F.datediff(F.lit(later), "oldest_unpaid_due") > 90).collect()}
    bad, good = ([r.probability for k, r in found.items() if (k in worse) == kind] for kind in (True, False))
    ranked = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert ranked >= 0.75
    assert abs(sum(bad + good) / len(found) - len(bad) / len(found)) <= 0.08

    # What happens after the snapshot changes nothing.
    past = {**{t: book.source(t) for t in ("loan", "schedule")}, "repayment": book.source("repayment").where(F.col("paid_date") <= F.lit(SNAPSHOT))}
    assert {r.loan_id: r.probability for r in late_loan_outlook(MartFrames(spark, past)).collect()} == {k: r.probability for k, r in found.items()}


def test_without_earlier_cases_all_loans_have_one_chance(spark):
    rows = late_loan_outlook(MartFrames(spark, source_tables(spark))).collect()
    assert {r.loan_id for r in rows} == {"A01-03"} and 0 < rows[0].probability < 1
