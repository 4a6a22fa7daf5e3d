"""The stock and the flow of loans stored side by side, so that joining them moves no row.

Both facts are written as tables of equally many buckets by loan. A loan's snapshots and instalments then lie in
buckets of the same number, and Spark joins and sums them bucket by bucket without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.numeric import safe_divide
from loanbook.plans.mart import MartFrames
from loanbook.plans.reports import msum

TABLES = ("fact_loan", "fact_installment")


def store_by_loan(m: MartFrames, path: str, prefix: str, buckets: int = 200) -> dict[str, str]:
    """Write both facts under ``path`` as catalog tables ``<prefix>_<fact>``, and return their names.

    Choose ``buckets`` so that one of the larger fact fits a task; both tables must have the same number.
    """
    names = {}
    for fact, rows in zip(TABLES, (m.loan_rows("product_code"), m.installment_rows())):
        names[fact] = f"{prefix}_{fact}"
        # Dealt as the buckets are, each task writes one file.
        (rows.repartition(buckets, "loan_id").write.mode("overwrite").bucketBy(buckets, "loan_id").sortBy("loan_id")
         .option("path", f"{path}/{fact}").saveAsTable(names[fact]))
    return names


def loans_with_collections(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Every loan at every snapshot with the principal due and collected from January of that year to the snapshot.

    Loans without an instalment in that time have 0 for both. The plan has no shuffle.
    """
    stock, flow = (spark.table(tables[fact]) for fact in TABLES)
    # The loan is the only equality, since the rows would be dealt by every further one.
    in_year = F.col("due_date_id").between(F.floor(F.col("snapshot_id") / 10000) * 10000, F.col("snapshot_id"))
    same = (stock["loan_id"] == flow["loan_id"]) & in_year
    sums = [F.coalesce(msum(c), F.lit(0)).cast("decimal(29,4)").alias(c) for c in ("principal_due", "principal_collected")]
    return (stock.join(flow.select("loan_id", "due_date_id", "principal_due", "principal_collected"), same, "left")
            .groupBy(stock["loan_id"], "snapshot_id", "class_id", "product_code", "outstanding").agg(*sums))


def collections_by_arrears_class(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """How loans of each arrears class have paid since January: a class that still pays most of what is due can recover."""
    sums = [msum(c).alias(c) for c in ("outstanding", "principal_due", "principal_collected")]
    return (loans_with_collections(spark, tables).groupBy("snapshot_id", "class_id").agg(F.count(F.lit(1)).alias("active_loans"), *sums)
            .withColumn("repayment_rate", safe_divide(F.col("principal_collected"), F.col("principal_due"))))
