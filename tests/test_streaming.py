"""The collections stream keeps the batch instalment figures, across a stop and a restart."""

import uuid
from datetime import date, datetime
from decimal import Decimal

from loanbook.schemas import SOURCE_SCHEMAS
from loanbook.sources.raw import conform
from loanbook.streaming.collections import CollectionsState, current_collections, start_collections_stream


def test_restart_neither_loses_nor_repeats(spark, work_dir):
    run = f"{work_dir}/stream-{uuid.uuid4().hex}"
    loan = conform("loan", spark.createDataFrame([
        ("L1", None, "DC", date(2022, 1, 1), None, Decimal(300)),
        ("L2", None, "PE", date(2022, 1, 1), None, Decimal(100)),
        ("L3", None, "ND", date(2022, 1, 1), None, Decimal(100)),
    ], SOURCE_SCHEMAS["loan"]))
    schedule = conform("schedule", spark.createDataFrame([
        ("L1", 1, date(2022, 2, 1), Decimal(100), None), ("L1", 2, date(2022, 3, 1), Decimal(100), None),
        ("L1", 3, date(2022, 3, 1), Decimal(100), None), ("L2", 1, date(2022, 2, 1), Decimal(100), None),
        ("L3", 1, date(2022, 2, 1), Decimal(100), None),
    ], SOURCE_SCHEMAS["schedule"]))

    def posting(rid, lid, due, paid, amount, entered):
        return (rid, lid, due, paid, Decimal(amount), None, entered)

    first = [posting(1, "L1", date(2022, 2, 1), date(2022, 2, 1), 100, datetime(2022, 2, 1, 9)),
             posting(2, "L1", date(2022, 3, 1), date(2022, 3, 1), 150, datetime(2022, 3, 1, 9)),
             posting(2, "L1", date(2022, 3, 1), date(2022, 3, 1), 150, datetime(2022, 3, 1, 9))]
    # A back-dated posting, a reversal, an unallocated one and one after the cutoff arrive later.
    later = [posting(3, "L2", date(2022, 2, 1), date(2022, 2, 3), 60, datetime(2022, 9, 1, 9)),
             posting(4, "L1", date(2022, 3, 1), date(2022, 3, 1), -150, datetime(2022, 9, 2, 9)),
             posting(5, "L1", None, date(2022, 3, 1), 40, datetime(2022, 9, 2, 9)),
             posting(6, "L1", date(2022, 2, 1), date(2025, 1, 1), 10, datetime(2025, 1, 2, 9))]
    schema = SOURCE_SCHEMAS["repayment"]
    state = CollectionsState(spark, f"{run}/state")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{run}/postings/part=1")
    q = start_collections_stream(f"{run}/postings", state, f"{run}/ckpt")
    q.awaitTermination()
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{run}/postings/part=2")
    q = start_collections_stream(f"{run}/postings", state, f"{run}/ckpt")
    q.awaitTermination()
    # Restarting with nothing new must not count anything twice.
    q = start_collections_stream(f"{run}/postings", state, f"{run}/ckpt")
    q.awaitTermination()
    got = {(r.loan_id, r.due_date): (r.principal_due, r.principal_collected)
           for r in current_collections(state, loan, schedule).collect()}
    assert got == {("L1", date(2022, 2, 1)): (Decimal(100), Decimal(100)),
                   ("L1", date(2022, 3, 1)): (Decimal(200), Decimal(150)),
                   ("L2", date(2022, 2, 1)): (Decimal(100), Decimal(60))}


def test_merging_batches_keeps_the_sums_and_survives_stops(spark, work_dir):
    folder = f"{work_dir}/state-{uuid.uuid4().hex}"
    state = CollectionsState(spark, folder)

    def batch(*rows):
        return spark.createDataFrame([(loan, date(2022, 2, 1), Decimal(amount)) for loan, amount in rows], state.SCHEMA)

    def sums(of):
        totals = {}
        for r in of.read().collect():
            totals[r.loan_id] = totals.get(r.loan_id, 0) + r.collected
        return totals

    assert sums(state) == {}
    state.add(batch(("L1", 100), ("L2", 50)), 0)
    state.add(batch(("L1", -100)), 1)
    state.add(batch(("L2", 7)), 2)
    # A merge that was stopped left part of its rows, without the mark of a complete table.
    batch(("L1", 999)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/merged_through=1")
    expected = {"L1": Decimal(0), "L2": Decimal(57)}
    assert sums(state) == expected
    state.merge()
    assert state.tables() == ["merged_through=2"] and sums(state) == expected
    # The last batch is replayed after a restart, then a new one arrives.
    again = CollectionsState(spark, folder)
    again.add(batch(("L2", 7)), 2)
    assert sums(again) == expected
    again.add(batch(("L3", 5)), 3)
    again.merge()
    assert again.tables() == ["merged_through=3"] and sums(again) == {**expected, "L3": Decimal(5)}
