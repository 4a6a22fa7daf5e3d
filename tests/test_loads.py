"""Repeatable loads: same mart on rerun, nothing written on a failed audit, schema checks on read."""

import uuid

import pytest
from pyspark.sql import functions as F
from loanbook.sources.raw import SchemaMismatch, read_sources


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def test_source_schema_errors_name_table_and_column(spark, work_dir):
    path = f"{work_dir}/src-{uuid.uuid4().hex}"
    spark.createDataFrame([("X",)], "branch_code string").write.parquet(f"{path}/branch.parquet")
    with pytest.raises(SchemaMismatch, match="branch.*branch_name"):
        read_sources(spark, path, ["branch"])


def test_only_types_that_keep_every_value_pass(spark, work_dir):
    from loanbook.schemas import MART_SCHEMAS
    from loanbook.sources.raw import check_schema, conform
    rows = lambda kind: spark.sql(f"SELECT 'L' loan_id, 'A' application_id, 'DC' status, date'2024-01-01' effective_date, "
                                  f"date'2024-01-01' settled_date, CAST(1 AS {kind}) loan_amount")
    for kind in ("decimal(19,4)", "decimal(15,2)", "int"):
        assert conform("loan", rows(kind)).count() == 1
    for kind in ("decimal(19,6)", "decimal(19,2)", "bigint", "double", "string"):
        with pytest.raises(SchemaMismatch, match="loan.*loan_amount"):
            conform("loan", rows(kind))
    stored = spark.createDataFrame([], MART_SCHEMAS["fact_loan"]).withColumn("outstanding", F.lit(None).cast("decimal(18,4)")).schema
    with pytest.raises(SchemaMismatch, match="outstanding"):
        check_schema("fact_loan", stored, MART_SCHEMAS["fact_loan"], exact=True)
