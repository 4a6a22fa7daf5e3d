"""Collections kept current from a stream of payment postings.

Postings arrive in the order they are keyed in, so a back-dated payment
arrives long after other payments on the same due date. Each micro-batch is
reduced to collected principal per (loan, due date) and written under its own
batch id; a replayed batch (after a stop, the checkpoint replays the last
uncommitted batch with the same data) overwrites its own folder, so no
posting is lost or counted twice. The current instalment table is the
schedule side joined to the sum over all batch folders, so a late posting
updates its due date whenever it arrives.

The stream itself keeps no state: the batch folders are the state, held by
:class:`CollectionsState` and summed when read. So that they do not grow
without end, its ``merge`` sums old batches into one table between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanbook.config import DEFAULT_CONFIG, MartConfig
from loanbook.schemas import SOURCE_SCHEMAS
from loanbook.session import matching_paths, path_exists, remove_own_folder
from loanbook.sources.raw import conform

SUM = "decimal(29,4)"


class CollectionsState:
    """Collected principal per (loan, due date) in a folder: one table for each batch, and merged ones.

    ``merged_through=<id>`` holds the sums of all batches up to that id and replaces them as soon as
    it is complete. Batches are complete or replayed under the same id, so a stop at any point
    neither loses nor repeats a posting: an incomplete merge is ignored, and a batch that is
    replayed after it was merged is ignored too.
    """

    SCHEMA = "loan_id string, due_date date, collected decimal(29,4)"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._made: set[str] = set()

    def _complete(self, kind: str) -> list[int]:
        done = matching_paths(self.spark, f"{self.folder}/{kind}=*/_SUCCESS")
        return sorted(int(path.split("/")[-2].split("=")[1]) for path in done)

    def _write(self, rows: DataFrame, name: str) -> None:
        if not path_exists(self.spark, f"{self.folder}/{name}"):
            self._made.add(name)
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")

    def tables(self) -> list[str]:
        """The folders that count: the last merged table and the batches after it."""
        merged = self._complete("merged_through")[-1:]
        batches = [i for i in self._complete("batch_id") if not merged or i > merged[0]]
        return [f"merged_through={i}" for i in merged] + [f"batch_id={i}" for i in batches]

    def read(self) -> DataFrame:
        """loan_id, due_date and collected, with several rows for a due date that several batches touch."""
        paths = [f"{self.folder}/{name}" for name in self.tables()]
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        self._write(increments, f"batch_id={batch_id}")

    def merge(self) -> None:
        """Sum all complete batches into one table, between two runs of the stream.

        Folders that it replaces are removed if this object wrote them. Those of earlier processes
        are no longer read and are left to the owner of the folder.
        """
        old = self.tables()
        if len(old) < 2:
            return
        last = old[-1].split("=")[1]
        sums = self.read().groupBy("loan_id", "due_date").agg(F.sum("collected").cast(SUM).alias("collected"))
        self._write(sums, f"merged_through={last}")
        for name in self._made.intersection(old):
            remove_own_folder(self.spark, f"{self.folder}/{name}")
            self._made.discard(name)


def postings_stream(spark: SparkSession, postings_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Payment postings (repayment layout) read as a file stream, conformed like the batch source."""
    raw = (spark.readStream.schema(SOURCE_SCHEMAS["repayment"]).option("maxFilesPerTrigger", files_per_batch)
           .parquet(postings_dir))
    return conform("repayment", raw)


def collected_increments(postings: DataFrame, cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Principal collected per (loan, due date) in one batch of postings, within the instalment period."""
    keep = (F.col("due_date").between(F.lit(cfg.installment_start), F.lit(cfg.installment_end))
            & (F.col("paid_date") <= F.lit(cfg.installment_end)))
    return (postings.where(keep).groupBy("loan_id", "due_date")
            .agg(F.sum("principal_paid").cast(SUM).alias("collected")))


def start_collections_stream(postings_dir: str, state: CollectionsState, checkpoint_dir: str,
                             cfg: MartConfig = DEFAULT_CONFIG, available_now: bool = True,
                             files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; each batch's increments are added to ``state`` under the batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state.add(collected_increments(batch, cfg), batch_id)

    writer = (postings_stream(state.spark, postings_dir, files_per_batch).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_collections(state: CollectionsState, loan: DataFrame, schedule: DataFrame,
                        cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Principal due and collected per in-scope loan and due date, from all batches so far."""
    start, end = cfg.installment_start, cfg.installment_end
    due = (schedule.where(F.col("due_date").between(F.lit(start), F.lit(end)))
           .groupBy("loan_id", "due_date").agg(F.sum("principal").cast(SUM).alias("principal_due")))
    scope = loan.where(F.col("status").isin(*cfg.flow_statuses)).select("loan_id")
    collected = state.read().groupBy("loan_id", "due_date").agg(F.sum("collected").cast(SUM).alias("_c"))
    return (due.join(scope, "loan_id", "left_semi").join(collected, ["loan_id", "due_date"], "left")
            .select("loan_id", "due_date", "principal_due",
                    F.coalesce(F.col("_c"), F.lit(0)).cast(SUM).alias("principal_collected")))
