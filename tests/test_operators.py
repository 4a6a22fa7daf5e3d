"""Operators against brute-force versions on small made-up rows, odd cases included."""

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from loanbook.operators.keys import dense_key
from loanbook.operators.latest import asc_nulls_last, desc_nulls_last, latest_per_key
from loanbook.operators.positions import positions_at
from loanbook.operators.ranking import top_n_with_ties
from loanbook.session import reliable_checkpoint


def test_dense_key_numbers_by_business_key(spark):
    codes = [f"{i:06d}" for i in random.Random(1).sample(range(100000), 500)]
    df = spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, v int").repartition(7)
    got = {r.code: r.k for r in dense_key(df, ["code"], "k", partitions=5).collect()}
    assert got == {c: i + 1 for i, c in enumerate(sorted(codes))}


def test_latest_per_key_matches_sorting(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        ts = None if rnd.random() < 0.2 else date(2020, 1, 1) + timedelta(days=rnd.randrange(5))
        rows.append((f"K{rnd.randrange(40)}", None if rnd.random() < 0.2 else f"O{rnd.randrange(3)}",
                     f"P{rnd.randrange(2)}", ts))
    df = spark.createDataFrame(rows, "k string, o string, p string, t date").withColumn("t", F.col("t").cast("timestamp"))
    got = {r.k: (r.o, r.p, r.t.date() if r.t else None) for r in latest_per_key(
        df, "k", [*desc_nulls_last(F.col("t")), *asc_nulls_last(F.col("o")), *asc_nulls_last(F.col("p"))],
        ["o", "p", "t"]).collect()}
    expect = {}
    for k, o, p, t in rows:
        key = (t is None, -(t.toordinal() if t else 0), o is None, o or "", p is None, p or "")
        if k not in expect or key < expect[k][0]:
            expect[k] = (key, (o, p, t))
    assert got == {k: v[1] for k, v in expect.items()}


def test_top_n_keeps_boundary_ties(spark):
    rows = [("g1", i, v) for i, v in enumerate([9, 8, 8, 8, 5, 5, 1])] + [("g2", 0, 3)] + [("g3", i, 0) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = sorted((r.g, r.id, r["rank"]) for r in top_n_with_ties(df, ["g"], "v", 2).collect())
    assert got == [("g1", 0, 1), ("g1", 1, 2), ("g1", 2, 2), ("g1", 3, 2), ("g2", 0, 1),
                   ("g3", 0, 1), ("g3", 1, 1), ("g3", 2, 1), ("g3", 3, 1)]


def _brute_positions(loans, sched, pays, dates, tol=Decimal(1)):
    out = {}
    for lid, status, eff, settled in loans:
        for a in dates:
            if status not in ("DC", "SD") or eff is None or eff > a or (settled is not None and settled <= a):
                continue
            total = sum((p for l, d, p in sched if l == lid), Decimal(0))
            paid = sum((x for l, d, pd, x in pays if l == lid and pd <= a), Decimal(0))
            oldest = None
            for d in sorted({d for l, d, p in sched if l == lid and d <= a}):
                s = sum((p for l, dd, p in sched if l == lid and dd == d), Decimal(0))
                pd = sum((x for l, dd, pdd, x in pays if l == lid and dd == d and pdd <= a), Decimal(0))
                if s - pd > tol:
                    oldest = d
                    break
            dpd = (a - oldest).days if oldest else 0
            out[(a, lid)] = (total - paid, dpd)
    return out


def _random_book(seed):
    rnd = random.Random(seed)
    base = date(2021, 1, 1)
    loans, sched, pays = [], [], []
    for i in range(60):
        lid = f"L{i:03d}"
        eff = base + timedelta(days=rnd.randrange(900))
        status = rnd.choice(["DC", "SD", "PE", "DC"])
        settled = eff + timedelta(days=rnd.randrange(1, 900)) if status == "SD" and rnd.random() < 0.8 else None
        loans.append((lid, status, eff, settled))
        for k in range(rnd.randrange(0, 6)):
            due = eff + timedelta(days=30 * (k + 1))
            amount = Decimal(rnd.choice([100, 50, 75]))
            sched.append((lid, due, amount))
            if rnd.random() < 0.3:
                sched.append((lid, due, amount))  # a repeated line
            for _ in range(rnd.randrange(0, 3)):
                paid = due + timedelta(days=rnd.randrange(-40, 400))
                x = Decimal(rnd.choice([100, 50, 99, "98.99", -50]))
                pays.append((lid, rnd.choice([due, due, due + timedelta(days=1)]), paid, x))
    return loans, sched, pays


def test_positions_match_brute_force(spark):
    dates = [date(2022, 3, 31), date(2022, 9, 30), date(2023, 6, 30), date(2023, 12, 31)]
    loans, sched, pays = _random_book(3)
    ldf = spark.createDataFrame(loans, "loan_id string, status string, effective_date date, settled_date date")
    sdf = spark.createDataFrame(sched, "loan_id string, due_date date, principal decimal(19,4)")
    pdf = spark.createDataFrame(pays, "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)")
    got = {(r.as_of, r.loan_id): (r.outstanding, r.days_past_due) for r in positions_at(
        ldf, sdf, pdf, dates, live_statuses=("DC", "SD"), tolerance=Decimal(1), class_bounds=(0, 30, 90, 120)
    ).collect()}
    assert got == _brute_positions(loans, sched, pays, dates)


def test_split_payment_and_later_payment_change_nothing(spark):
    dates = [date(2023, 6, 30)]
    loans = [("L1", "DC", date(2023, 1, 1), None)]
    sched = [("L1", date(2023, 3, 31), Decimal(100)), ("L1", date(2023, 12, 31), Decimal(100))]
    one = [("L1", date(2023, 3, 31), date(2023, 4, 5), Decimal(100))]
    split = [("L1", date(2023, 3, 31), date(2023, 4, 5), Decimal(60)),
             ("L1", date(2023, 3, 31), date(2023, 4, 6), Decimal(40)),
             ("L1", date(2023, 12, 31), date(2023, 7, 1), Decimal(100))]
    schema_l = "loan_id string, status string, effective_date date, settled_date date"
    schema_s = "loan_id string, due_date date, principal decimal(19,4)"
    schema_p = "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)"
    res = []
    for pays in (one, split):
        res.append([tuple(r) for r in positions_at(
            spark.createDataFrame(loans, schema_l), spark.createDataFrame(sched, schema_s),
            spark.createDataFrame(pays, schema_p), dates, live_statuses=("DC",), tolerance=Decimal(1),
            class_bounds=(0, 30, 90, 120)).collect()])
    assert res[0] == res[1]


def test_results_do_not_depend_on_partitioning(spark):
    dates = [date(2022, 9, 30), date(2023, 9, 30)]
    loans, sched, pays = _random_book(4)
    ldf = spark.createDataFrame(loans, "loan_id string, status string, effective_date date, settled_date date")
    sdf = spark.createDataFrame(sched, "loan_id string, due_date date, principal decimal(19,4)")
    pdf = spark.createDataFrame(pays, "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)")
    kw = dict(live_statuses=("DC", "SD"), tolerance=Decimal(1), class_bounds=(0, 30, 90, 120))
    a = sorted(tuple(r) for r in positions_at(ldf, sdf, pdf, dates, **kw).collect())
    b = sorted(tuple(r) for r in positions_at(ldf.repartition(5), sdf.repartition(3), pdf.repartition(11), dates,
                                              **kw).collect())
    assert a == b


def test_lookup_spreads_null_keys_across_partitions(spark):
    from loanbook.operators.joins import lookup
    rows = [(f"L{i}", None if i % 10 else f"C{i % 50}") for i in range(4000)]
    df = spark.createDataFrame(rows, "loan_id string, member_code string")
    dim = spark.createDataFrame([(f"C{i}", i) for i in range(50)], "member_code string, client_id int")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = lookup(df, dim, "member_code", ["client_id"], salt=["loan_id"])
        sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        got = {r.loan_id: r.client_id for r in out.collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert max(sizes) < 0.5 * len(rows)
    assert got == {lid: (int(code[1:]) if code else None) for lid, code in rows}


def test_positions_with_one_hot_loan(spark):
    # One made-up loan carries about a third of all schedule lines and payments.
    dates = [date(2022, 9, 30), date(2023, 9, 30)]
    loans, sched, pays = _random_book(5)
    base = date(2021, 6, 1)
    loans.append(("HOT", "DC", base, None))
    for k in range(300):
        due = base + timedelta(days=3 * k)
        sched.append(("HOT", due, Decimal(10)))
        if k % 7:
            pays.append(("HOT", due, due + timedelta(days=k % 40), Decimal(10)))
    ldf = spark.createDataFrame(loans, "loan_id string, status string, effective_date date, settled_date date")
    sdf = spark.createDataFrame(sched, "loan_id string, due_date date, principal decimal(19,4)")
    pdf = spark.createDataFrame(pays, "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)")
    got = {(r.as_of, r.loan_id): (r.outstanding, r.days_past_due) for r in positions_at(
        ldf, sdf, pdf, dates, live_statuses=("DC", "SD"), tolerance=Decimal(1), class_bounds=(0, 30, 90, 120)
    ).collect()}
    assert got == _brute_positions(loans, sched, pays, dates)


def test_top_n_keeps_a_group_without_a_key(spark):
    df = spark.createDataFrame([(None, 3), (None, 2), (None, 1), ("a", 1)], "k string, v int")
    assert {(r.k, r.v) for r in top_n_with_ties(df, ["k"], "v", 2).collect()} == {(None, 3), (None, 2), ("a", 1)}


def test_latest_version_ignores_the_change_of_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT 'a' AS k, v, cast(t AS timestamp_ntz) AS t FROM VALUES (1, '2024-03-10 02:45:00'), (2, '2024-03-10 03:15:00') AS x(v, t)")
        assert latest_per_key(df, "k", desc_nulls_last(F.col("t")), ["v"]).first().v == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_in_texts_are_rounded_once(spark):
    from loanbook.functions.text import format_fixed, format_percent
    row = spark.range(1).select(*[format_fixed(F.lit(x)) for x in (24.24999999, 24.25, -24.25, None)],
                                format_percent(F.lit(0.1234999999)), format_percent(F.lit(0.1235))).first()
    assert tuple(row) == ("24.2", "24.3", "-24.3", "", "12.3%", "12.4%")


def test_positions_at_a_few_dates_take_two_groupings_and_equal_those_among_many(spark):
    rnd = random.Random(7)
    day = lambda: date(2023, 1, 1) + timedelta(days=rnd.randrange(500))
    loans = [(f"L{i}", rnd.choice(["DC", "SD", "PE"]), day(), rnd.choice([None, day()])) for i in range(40)]
    due = [(f"L{rnd.randrange(40)}", day(), Decimal(rnd.randrange(1, 90))) for _ in range(300)]
    paid = [(loan, rnd.choice([d, d, None, day()]), day(), Decimal(rnd.randrange(-5, 90))) for loan, d, _ in due]
    tables = (spark.createDataFrame(loans, "loan_id string, status string, effective_date date, settled_date date"),
              spark.createDataFrame(due, "loan_id string, due_date date, principal decimal(19,4)"),
              spark.createDataFrame(paid, "loan_id string, due_date date, paid_date date, principal_paid decimal(19,4)"))
    many = [date(2023, 2, 1) + timedelta(days=50 * i) for i in range(9)]
    few = many[2::3]
    at = lambda dates: positions_at(*tables, dates, live_statuses=("DC", "SD"), tolerance=Decimal(1), class_bounds=(0, 30, 90, 120), materialise=False)
    got = at(few)
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in at(many).collect() if r.as_of in few)
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_a_checkpoint_is_read_by_column(spark):
    held = reliable_checkpoint(spark.range(5).selectExpr("id", "cast(id AS string) AS name"))
    assert "ReadSchema: struct<id:bigint>" in held.select("id")._jdf.queryExecution().toString()
    assert sorted(r.name for r in held.collect()) == list("01234")
