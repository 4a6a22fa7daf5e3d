"""A hand-made loan book: every arrears-class boundary and the main traps of the ledger.

All codes, names and amounts are made up for the tests. Dates without a year
are in 2024; the main snapshot is 2024-09-30.
"""

from datetime import date, datetime
from decimal import Decimal

from loanbook.schemas import SOURCE_SCHEMAS
from loanbook.sources.raw import conform


def d(s):
    return date.fromisoformat(s)


def money(x):
    return Decimal(str(x))


E = "2024-01-15"
# loan_id, status, effective, settled, amount, schedule [(due, principal)], payments [(due, paid, amount)]
LOANS = [
    ("A01-01", "DC", E, None, 100, [("2024-10-01", 100)], []),
    ("A01-02", "DC", E, None, 100, [("2024-09-30", 100)], []),
    ("A01-03", "DC", E, None, 100, [("2024-08-31", 100)], []),
    ("A01-04", "DC", E, None, 100, [("2024-08-30", 100)], []),
    ("A01-05", "DC", E, None, 100, [("2024-07-02", 100)], []),
    ("A01-06", "DC", E, None, 100, [("2024-07-01", 100)], []),
    ("A01-07", "DC", E, None, 100, [("2024-06-02", 100)], []),
    ("A01-08", "DC", E, None, 100, [("2024-06-01", 100)], []),
    ("A03-09", "DC", E, None, 200, [("2024-03-31", 100), ("2024-12-31", 100)], [("2024-03-31", "2024-03-31", 99)]),
    ("A03-10", "DC", E, None, 200, [("2024-03-31", 100), ("2024-12-31", 100)],
     [("2024-03-31", "2024-03-31", "98.99")]),
    ("A03-11", "DC", E, None, 300, [("2024-03-31", 100), ("2024-06-30", 100), ("2024-12-31", 100)],
     [("2024-03-31", "2024-03-31", 200)]),
    ("A03-12", "DC", E, None, 300, [("2024-06-30", 60), ("2024-06-30", 40), ("2024-12-31", 200)],
     [("2024-06-30", "2024-06-30", 100), ("2024-12-31", "2024-09-30", 50), ("2024-12-31", "2024-10-01", 150)]),
    ("A03-13", "DC", "2024-09-30", None, 100, [], [("2024-09-30", "2024-09-30", 10)]),
    ("A01-14", "SD", "2023-01-10", "2023-10-05", 400, [("2023-06-30", 400)], [("2023-06-30", "2023-10-05", 400)]),
    ("A02-15", "SD", "2022-10-01", "2024-09-30", 600, [("2023-12-31", 600)], [("2023-12-31", "2024-09-30", 600)]),
    ("A03-16", "PE", "2024-02-01", None, 500, [("2024-05-31", 500)], []),
    ("A03-17", "ND", "2024-02-01", None, 900, [("2024-05-31", 900)], []),
]

# Expected position at 2024-09-30: outstanding, days past due, class.
EXPECTED_2024 = {
    "A01-01": (100, 0, 1), "A01-02": (100, 0, 1), "A01-03": (100, 30, 2), "A01-04": (100, 31, 3),
    "A01-05": (100, 90, 3), "A01-06": (100, 91, 4), "A01-07": (100, 120, 4), "A01-08": (100, 121, 5),
    "A03-09": (101, 0, 1), "A03-10": (money("101.01"), 183, 5), "A03-11": (100, 92, 4), "A03-12": (150, 0, 1),
    "A03-13": (-10, 0, 1),
}
EXPECTED_2023 = {"A01-14": (400, 92, 4), "A02-15": (600, 0, 1)}

# member, individual sexes, in company, in group
MEMBERS = [
    ("C001", ["M", "F"], 0, 0),
    ("C002", ["M"], 1, 0),
    ("C003", [None], 0, 0),
    ("C004", [], 2, 1),
    ("C005", [], 0, 1),
    ("C006", [], 0, 0),
]
LOAN_MEMBER = {**{f"A01-0{i}": "C001" for i in range(1, 5)}, **{f"A01-0{i}": "C002" for i in range(5, 9)},
               "A03-11": "C003", "A03-09": "C004", "A03-10": "C004", "A03-12": "C006",
               "A01-14": "C005", "A02-15": "C005", "A03-16": "C005", "A03-17": "C005"}


def source_tables(spark):
    """The eleven source tables of the fixture, conformed like a real read."""
    loans, sched, pays, apps = [], [], [], []
    receipt = 1
    for lid, status, eff, settled, amount, lines, payments in LOANS:
        app_id = None if lid == "A03-13" else f"D{lid}"
        loans.append((lid, app_id, status, d(eff), d(settled) if settled else None, money(amount)))
        for i, (due, p) in enumerate(lines):
            sched.append((lid, i + 1, d(due), money(p), None))
        for due, paid, p in payments:
            pays.append((receipt, lid, d(due), d(paid), money(p), None, datetime(2024, 10, 2)))
            receipt += 1
        if app_id:
            officer, product = ("O1", "P01") if lid <= "A01-08" else ("O2", "P02")
            apps.append((app_id, officer, product, LOAN_MEMBER.get(lid), datetime(2023, 12, 1, 9)))
            if lid == "A01-01":
                apps.append((app_id, "O2", "P02", "C001", datetime(2023, 6, 1, 9)))
                apps.append((app_id, "O2", "P02", "C001", None))
    individual, company, group = [], [], []
    for code, sexes, n_company, n_group in MEMBERS:
        individual += [(code, s, None) for s in sexes]
        company += [(code, "made-up company")] * n_company
        group += [(code, "made-up group")] * n_group
    rows = {
        "branch": [("A01", "Made-up branch one", "Town"), ("A02", "Made-up branch two", None),
                   ("A03", "Made-up branch three", "Village")],
        "product": [("P01", "CREDIT MICRO"), ("P02", "Credit Meso"), ("P03", "CREDIT MACRO"),
                    ("P04", "MESO MICRO MIXTE"), ("P05", "DECOUVERT")],
        "officer": [("O1", "Made-up officer", "A01", None), ("O2", "Other made-up officer", "ZZZ", d("2023-06-30"))],
        "adherent": [(code, f"Made-up member {code}", datetime(2016, 3, 1, 10)) for code, *_ in MEMBERS],
        "individual": individual,
        "company": company,
        "member_group": group,
        "loan": loans,
        "schedule": sched,
        "repayment": pays,
        "application": apps,
    }
    return {t: conform(t, spark.createDataFrame(r, SOURCE_SCHEMAS[t])) for t, r in rows.items()}
