"""Facts stored by loan: joined without a shuffle, and equal to the facts they come from."""

from collections import defaultdict
from decimal import Decimal

from loanbook.plans import by_loan
from loanbook.plans.mart import MartFrames


def test_stock_and_flow_join_without_a_shuffle(spark, data_root, work_dir):
    book = MartFrames(spark, f"{data_root}/sf0.001")
    tables = by_loan.store_by_loan(book, f"{work_dir}/by-loan", "test_by_loan", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # a large fact is not broadcast either
    try:
        joined = by_loan.loans_with_collections(spark, tables)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        rows = joined.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    flow = defaultdict(list)
    for r in book.installment_rows().collect():
        flow[r.loan_id].append(r)
    want = {}
    for r in book.loan_rows().collect():
        due = [f for f in flow[r.loan_id] if r.snapshot_id // 10000 * 10000 < f.due_date_id <= r.snapshot_id]
        want[r.snapshot_id, r.loan_id] = (r.outstanding, sum((f.principal_due for f in due), Decimal(0)), sum((f.principal_collected for f in due), Decimal(0)))
    assert {(r.snapshot_id, r.loan_id): (r.outstanding, r.principal_due, r.principal_collected) for r in rows} == want and len(rows) == len(want)
    assert sum(r.active_loans for r in by_loan.collections_by_arrears_class(spark, tables).collect()) == len(want)
