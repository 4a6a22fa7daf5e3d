"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

SOURCE_NAMES = ("branch", "product", "officer", "adherent", "individual", "company", "member_group", "loan",
                "schedule", "repayment", "application")


def duck(source_dir: str):
    con = duckdb.connect()
    for t in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 4)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v) if not isinstance(v, str) else v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"rows": (len(a), len(b)), "only_spark": sorted(sa - sb, key=_key)[:limit],
            "only_sql": sorted(sb - sa, key=_key)[:limit]}


def assert_same(df, con, sql):
    cols = df.columns
    a = rows_of_spark(df)
    b = rows_of_sql(con, sql, cols)
    assert a == b, diff(a, b)
