"""A stored mart brought up to date with a newer extract, without renumbering.

A full reload numbers officers, clients and instalments anew, so that a number kept in a saved report may
then mean somebody else. Here every stored number stays with its row, and only new rows get new ones. Since
keys never change their meaning, a reader who meets new dimensions beside old facts still sees right names.

All tables are built from the whole extract and compared with the stored ones, and only what differs is
written: of the loan and instalment facts, the partitions that have a difference.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.config import DEFAULT_CONFIG, MartConfig
from loanbook.operators.keys import kept_key
from loanbook.plans import dimensions as D
from loanbook.plans import facts as FX
from loanbook.plans.loads import DEFAULT_BLOCKING, audit, check_snapshots, materialise
from loanbook.plans.mart import MartFrames
from loanbook.schemas import FACTS, LOADED_DIMENSIONS, MART_TABLES, SEEDED_DIMENSIONS, UNIQUE_KEYS
from loanbook.session import path_exists
from loanbook.sources import journal
from loanbook.sources.mart import partition_value, read_table

#: What identifies a row of each table from one extract to the next: codes and dates, never a surrogate number.
BUSINESS_KEYS = {name: keys[-1] for name, keys in UNIQUE_KEYS.items()} | {"fact_installment": ("loan_id", "due_date_id")}
NUMBERS = {"dim_officer": "officer_id", "dim_client": "client_id", "fact_installment": "installment_id"}
# Tables whose business key tells the partition, so that a row never moves to another one.
_BY_PARTITION = ("fact_loan", "fact_installment")
_CHANGES = "table_name string, added bigint, changed bigint, rows bigint, last_number bigint"


def compare_rows(old: DataFrame, new: DataFrame, key: Iterable[str]) -> DataFrame:
    """The ``key`` of every row of two versions of a table, and whether it is added, removed, changed or same."""
    key = list(key)
    values = F.struct(*[c for c in new.columns if c not in key])
    both = old.select(*key, values.alias("old")).join(new.select(*key, values.alias("new")), key, "full")
    state = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
             .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
    return both.select(*key, state.alias("state"))


def _store_changes(name: str, old: DataFrame, new: DataFrame, folder: str) -> tuple[int, int, int]:
    """Keep what must be written of a table under ``folder``; returns its numbers of added, changed and of all rows."""
    part = partition_value(name) if name in _BY_PARTITION else F.lit(None).cast("int")
    count = lambda state: F.count_if(F.col("state") == state).alias(state)
    found = compare_rows(old, new, BUSINESS_KEYS[name]).groupBy(part.alias("part")).agg(
        *[count(state) for state in ("added", "changed", "removed", "same")]).collect()
    differ = [r for r in found if r.added or r.changed or r.removed]
    # A partition that loses all its rows goes only when the whole table is replaced.
    emptied = any(r.removed and not (r.added or r.changed or r.same) for r in differ)
    if differ and name in _BY_PARTITION and not emptied:
        new.where(part.isin([r.part for r in differ])).write.parquet(f"{folder}/{name}")
    elif differ:
        new.write.parquet(f"{folder}/whole/{name}")
    return sum(r.added for r in found), sum(r.changed for r in found), sum(r.added + r.changed + r.same for r in found)


def _changes(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """What the updates among ``folders`` that took a whole extract have changed, a row for each table and update."""
    paths = [f"{folder}/changes" for folder in folders if path_exists(spark, f"{folder}/changes/_SUCCESS")]
    return spark.read.schema(_CHANGES).parquet(*paths) if paths else spark.createDataFrame([], _CHANGES)


def update_mart(spark: SparkSession, source_dir: str | dict[str, DataFrame], target: str, cfg: MartConfig = DEFAULT_CONFIG,
                blocking: Iterable[str] = DEFAULT_BLOCKING) -> DataFrame:
    """Make the stored mart what a full reload of the extract would write, but keep all numbers in use.

    Officers, clients and instalments keep officer_id, client_id and installment_id; new ones get numbers above
    all that this mart has given out, also to rows that are gone since. A new officer's label follows the number.
    The audit stops the update before it writes, as in a full reload.

    Returns for each of the ten tables the rows added, the rows changed in any column, and its rows now. Running it
    again changes nothing. An update that a stop left half written is completed first; what it changed is counted too.
    """
    completed = journal.complete_all(spark, target)
    old = {name: read_table(spark, target, name) for name in MART_TABLES}
    check_snapshots(old["dim_snapshot"], cfg)
    given = {r.table_name: r.last for r in _changes(spark, journal.updates(spark, target))
             .groupBy("table_name").agg(F.max("last_number").alias("last")).collect()}
    number = lambda name: partial(kept_key, numbered=old[name], above=given.get(name) or 0)

    m = MartFrames(spark, source_dir, cfg)
    seeded = {name: old[name] for name in SEEDED_DIMENSIONS}
    dims = {name: m.table(name) for name in LOADED_DIMENSIONS if name not in NUMBERS}
    dims["dim_officer"] = D.dim_officer(m.source("officer"), m.source("branch"), cfg.recovery_codes, number("dim_officer"))
    dims["dim_client"] = D.dim_client(*[m.source(name) for name in ("adherent", "individual", "company", "member_group")],
                                      number=number("dim_client"))
    m = MartFrames(spark, m.src, cfg, stored={**dims, **seeded})
    facts = {name: m.table(name) for name in FACTS if name not in NUMBERS}
    facts["fact_installment"] = FX.fact_installment(m.src, m.dim_officer, cfg, number("fact_installment"))
    new = {**dims, **seeded, **materialise(facts)}
    audit(new, blocking, new_dimensions=dims)

    folder = journal.new_update(spark, target)
    rows = []
    for name in MART_TABLES:
        last = new[name].agg(F.max(NUMBERS[name])).first()[0] if name in NUMBERS else None
        rows.append((name, *_store_changes(name, old[name], new[name], folder), max(last or 0, given.get(name) or 0)))
    spark.createDataFrame(rows, _CHANGES).coalesce(1).write.parquet(f"{folder}/changes")
    journal.ready(m.source("repayment").agg(
        F.lit(None).cast("timestamp_ntz").alias("applied_from"), F.max("entered_at").alias("applied_until"),
        F.count(F.lit(1)).alias("postings")), folder)
    journal.complete(spark, folder, target)
    newest = spark.read.schema(_CHANGES).parquet(f"{folder}/changes").select("table_name", "rows")
    counted = [F.sum(c).alias(c) for c in ("added", "changed")]
    return _changes(spark, [*completed, folder]).groupBy("table_name").agg(*counted).join(newest, "table_name")
