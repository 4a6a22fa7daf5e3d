"""Refreshing a stored mart: it equals a full reload but for key numbers, and numbers in use stay with their rows."""

import uuid
from datetime import datetime

import pytest

from loanbook.operators import kept_key
from loanbook.plans import refresh
from loanbook.sources.raw import read_sources

UNTIL = datetime(2024, 10, 1)


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_numbers_are_kept_and_never_given_twice(spark):
    stored = spark.createDataFrame([("b", 1), ("d", 4)], "code string, id int")
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "code string")
    assert _rows(kept_key(rows, ["code"], "id", stored)) == [("a", 5), ("b", 1), ("c", 6), ("d", 4)]
    assert _rows(kept_key(rows, ["code"], "id", stored, above=9)) == [("a", 10), ("b", 1), ("c", 11), ("d", 4)]
    assert _rows(kept_key(rows.where("code < 'c'"), ["code"], "id", stored.limit(0))) == [("a", 1), ("b", 2)]


def test_rows_are_compared_with_nulls_as_equal(spark):
    old = spark.createDataFrame([(1, None, "x"), (2, 5, "x"), (3, 5, None), (4, 1, "y")], "k int, n int, t string")
    new = spark.createDataFrame([(1, None, "x"), (2, 6, "x"), (3, 5, "z"), (5, 1, "y")], "k int, n int, t string")
    assert _rows(refresh.compare_rows(old, new, ["k"])) == [(1, "same"), (2, "changed"), (3, "changed"), (4, "removed"), (5, "added")]
