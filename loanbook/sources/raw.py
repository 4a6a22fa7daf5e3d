"""Read the raw core-banking extract under declared schemas.

Every load starts here: each table is checked against its declared schema
(a missing column or an incompatible type fails with the table and column
named), cast to the declared types, and its codes are normalised (surrounding
blanks trimmed, codes upper-cased, loan ids trimmed). Nothing is dropped,
deduplicated or repaired; repeated rows, orphans and NULLs pass through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, TRIMMED_IDS, UPPER_CODES


class SchemaMismatch(ValueError):
    """A source or mart table does not match its declared schema."""


_INTEGER_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _lossless(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of type ``actual`` can be cast to ``declared`` without changing it."""
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(actual, (T.TimestampNTZType, T.TimestampType))
    digits = _INTEGER_DIGITS.get(type(actual))
    if isinstance(declared, T.DecimalType):
        scale = 0
        if isinstance(actual, T.DecimalType):
            digits, scale = actual.precision - actual.scale, actual.scale
        return digits is not None and digits <= declared.precision - declared.scale and scale <= declared.scale
    if type(declared) in _INTEGER_DIGITS:
        return digits is not None and digits <= _INTEGER_DIGITS[type(declared)]
    return type(actual) is type(declared)


def check_schema(table: str, actual: T.StructType, declared: T.StructType, exact: bool = False) -> None:
    """Fail on a missing column, or one whose values could change when cast (with ``exact``: one of another type)."""
    fields = {f.name.lower(): f for f in actual.fields}
    for f in declared.fields:
        got = fields.get(f.name.lower())
        if got is None:
            raise SchemaMismatch(f"table {table}: missing column {f.name}")
        if not (got.dataType == f.dataType if exact else _lossless(got.dataType, f.dataType)):
            raise SchemaMismatch(
                f"table {table}: column {f.name} has type {got.dataType.simpleString()}, "
                f"expected {f.dataType.simpleString()}")


def normalize_code(c: Column) -> Column:
    """Trim surrounding blanks and upper-case a code."""
    return F.upper(F.trim(c))


def conform(table: str, df: DataFrame) -> DataFrame:
    """Check ``df`` against the declared schema of ``table``, cast and normalise it."""
    declared = SOURCE_SCHEMAS[table]
    check_schema(table, df.schema, declared)
    upper = set(UPPER_CODES.get(table, ()))
    trimmed = set(TRIMMED_IDS.get(table, ()))
    cols = []
    for f in declared.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in upper:
            c = normalize_code(c)
        elif f.name in trimmed:
            c = F.trim(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one source table stored as ``{location}/{table}.parquet``."""
    if table not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source table {table}")
    raw = spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")
    return conform(table, raw)


def read_sources(spark: SparkSession, location: str,
                 tables: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Read the named source tables (all eleven by default) as normalised typed frames."""
    names = tuple(tables) if tables is not None else SOURCE_TABLES
    return {t: read_source(spark, location, t) for t in names}


def source_row_counts(src: dict[str, DataFrame]) -> DataFrame:
    """One row per source table with its row count, computed in one distributed job."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in src.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
