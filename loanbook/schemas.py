"""Declared schemas of the raw sources and of the mart, with the mart's constraints.

Parquet enforces no key, NULL, reference or width constraint, so the mart's
constraints are kept here as data and checked by :mod:`loanbook.plans.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

# ---------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "branch": T.StructType([
        T.StructField("branch_code", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "product": T.StructType([
        T.StructField("product_code", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]),
    "officer": T.StructType([
        T.StructField("officer_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("departure_date", T.DateType()),
    ]),
    "adherent": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("joined_at", T.TimestampNTZType()),
    ]),
    "individual": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]),
    "company": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
    ]),
    "member_group": T.StructType([
        T.StructField("member_code", T.StringType()),
        T.StructField("group_name", T.StringType()),
    ]),
    "loan": T.StructType([
        T.StructField("loan_id", T.StringType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("settled_date", T.DateType()),
        T.StructField("loan_amount", MONEY),
    ]),
    "schedule": T.StructType([
        T.StructField("loan_id", T.StringType()),
        T.StructField("installment_no", T.IntegerType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("principal", MONEY),
        T.StructField("interest", MONEY),
    ]),
    "repayment": T.StructType([
        T.StructField("receipt_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("paid_date", T.DateType()),
        T.StructField("principal_paid", MONEY),
        T.StructField("interest_paid", MONEY),
        T.StructField("entered_at", T.TimestampNTZType()),
    ]),
    "application": T.StructType([
        T.StructField("application_id", T.StringType()),
        T.StructField("officer_code", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("member_code", T.StringType()),
        T.StructField("validated_at", T.TimestampNTZType()),
    ]),
    "loan_status_history": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_on", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]),
    "write_off": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("loan_id", T.StringType()),
        T.StructField("write_off_date", T.DateType()),
        T.StructField("written_off_amount", MONEY),
    ]),
    "provision_rate": T.StructType([
        T.StructField("class_id", T.LongType()),
        T.StructField("rate", MONEY),
    ]),
}

# Registers that only the reports on losses read; the mart is built from the other sources.
LOSS_REGISTERS: tuple[str, ...] = ("loan_status_history", "write_off", "provision_rate")
SOURCE_TABLES: tuple[str, ...] = tuple(t for t in SOURCE_SCHEMAS if t not in LOSS_REGISTERS)

# Code columns that are trimmed and upper-cased on read.
UPPER_CODES: dict[str, tuple[str, ...]] = {
    "branch": ("branch_code",),
    "product": ("product_code",),
    "officer": ("officer_code", "branch_code"),
    "adherent": ("member_code",),
    "individual": ("member_code", "sex"),
    "company": ("member_code",),
    "member_group": ("member_code",),
    "loan": ("application_id", "status"),
    "application": ("application_id", "officer_code", "product_code", "member_code"),
    "loan_status_history": ("status",),
}
# Identifier columns that are trimmed only (loan ids keep their case).
TRIMMED_IDS: dict[str, tuple[str, ...]] = {
    "loan": ("loan_id",),
    "schedule": ("loan_id",),
    "repayment": ("loan_id",),
    "loan_status_history": ("loan_id",),
    "write_off": ("loan_id",),
}

# ---------------------------------------------------------------- mart

MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_calendar": T.StructType([
        T.StructField("date_id", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("year", T.ShortType(), False),
        T.StructField("quarter", T.ByteType(), False),
        T.StructField("month", T.ByteType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("year_month", T.StringType(), False),
        T.StructField("day", T.ByteType(), False),
    ]),
    "dim_branch": T.StructType([
        T.StructField("branch_code", T.StringType(), False),
        T.StructField("branch_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]),
    "dim_officer": T.StructType([
        T.StructField("officer_id", T.IntegerType(), False),
        T.StructField("officer_code", T.StringType(), False),
        T.StructField("officer_label", T.StringType(), False),
        T.StructField("branch_code", T.StringType()),
        T.StructField("officer_status", T.StringType()),
        T.StructField("officer_type", T.StringType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_code", T.StringType(), False),
        T.StructField("product_name", T.StringType()),
        T.StructField("segment", T.StringType()),
    ]),
    "dim_arrears_class": T.StructType([
        T.StructField("class_id", T.ByteType(), False),
        T.StructField("class_label", T.StringType(), False),
        T.StructField("class_order", T.ByteType(), False),
        T.StructField("is_par30", T.BooleanType(), False),
        T.StructField("is_par90", T.BooleanType(), False),
        T.StructField("is_par120", T.BooleanType(), False),
    ]),
    "dim_client": T.StructType([
        T.StructField("client_id", T.IntegerType(), False),
        T.StructField("member_code", T.StringType(), False),
        T.StructField("nature", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("joined_date", T.DateType()),
        T.StructField("joined_year", T.ShortType()),
    ]),
    "dim_snapshot": T.StructType([
        T.StructField("snapshot_id", T.IntegerType(), False),
        T.StructField("snapshot_date", T.DateType(), False),
        T.StructField("snapshot_label", T.StringType(), False),
        T.StructField("snapshot_year", T.ShortType(), False),
    ]),
    "fact_loan": T.StructType([
        T.StructField("snapshot_id", T.IntegerType(), False),
        T.StructField("loan_id", T.StringType(), False),
        T.StructField("effective_date_id", T.IntegerType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("officer_id", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("class_id", T.ByteType()),
        T.StructField("client_id", T.IntegerType()),
        T.StructField("loan_amount", MONEY),
        T.StructField("outstanding", MONEY),
        T.StructField("days_past_due", T.IntegerType()),
    ]),
    "fact_installment": T.StructType([
        T.StructField("installment_id", T.LongType(), False),
        T.StructField("loan_id", T.StringType(), False),
        T.StructField("due_date_id", T.IntegerType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("officer_id", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("principal_due", MONEY),
        T.StructField("principal_collected", MONEY),
    ]),
    "fact_disbursement": T.StructType([
        T.StructField("loan_id", T.StringType(), False),
        T.StructField("snapshot_id", T.IntegerType(), False),
        T.StructField("effective_date_id", T.IntegerType()),
        T.StructField("branch_code", T.StringType()),
        T.StructField("officer_id", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("client_id", T.IntegerType()),
        T.StructField("disbursed_amount", MONEY),
        T.StructField("final_status", T.StringType()),
        T.StructField("is_loss", T.BooleanType()),
    ]),
}

MART_TABLES: tuple[str, ...] = tuple(MART_SCHEMAS)
DIMENSIONS: tuple[str, ...] = tuple(t for t in MART_TABLES if t.startswith("dim_"))
FACTS: tuple[str, ...] = tuple(t for t in MART_TABLES if t.startswith("fact_"))
# Dimensions rebuilt from the sources on a reload; the two others are seeded once.
LOADED_DIMENSIONS: tuple[str, ...] = ("dim_calendar", "dim_branch", "dim_product", "dim_officer", "dim_client")
SEEDED_DIMENSIONS: tuple[str, ...] = ("dim_arrears_class", "dim_snapshot")

# Primary keys and unique business keys.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "dim_calendar": (("date_id",),),
    "dim_branch": (("branch_code",),),
    "dim_officer": (("officer_id",), ("officer_code",)),
    "dim_product": (("product_code",),),
    "dim_arrears_class": (("class_id",),),
    "dim_client": (("client_id",), ("member_code",)),
    "dim_snapshot": (("snapshot_id",),),
    "fact_loan": (("snapshot_id", "loan_id"),),
    "fact_installment": (("installment_id",),),
    "fact_disbursement": (("loan_id",),),
}

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    t: tuple(f.name for f in s.fields if not f.nullable) for t, s in MART_SCHEMAS.items()
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_officer", "branch_code", "dim_branch", "branch_code"),
    ("fact_loan", "snapshot_id", "dim_snapshot", "snapshot_id"),
    ("fact_loan", "effective_date_id", "dim_calendar", "date_id"),
    ("fact_loan", "branch_code", "dim_branch", "branch_code"),
    ("fact_loan", "officer_id", "dim_officer", "officer_id"),
    ("fact_loan", "product_code", "dim_product", "product_code"),
    ("fact_loan", "class_id", "dim_arrears_class", "class_id"),
    ("fact_loan", "client_id", "dim_client", "client_id"),
    ("fact_installment", "due_date_id", "dim_calendar", "date_id"),
    ("fact_installment", "branch_code", "dim_branch", "branch_code"),
    ("fact_installment", "officer_id", "dim_officer", "officer_id"),
    ("fact_installment", "product_code", "dim_product", "product_code"),
    ("fact_disbursement", "snapshot_id", "dim_snapshot", "snapshot_id"),
    ("fact_disbursement", "effective_date_id", "dim_calendar", "date_id"),
    ("fact_disbursement", "branch_code", "dim_branch", "branch_code"),
    ("fact_disbursement", "officer_id", "dim_officer", "officer_id"),
    ("fact_disbursement", "product_code", "dim_product", "product_code"),
    ("fact_disbursement", "client_id", "dim_client", "client_id"),
)

# Declared text widths, in characters, by column name (the same everywhere it occurs).
TEXT_WIDTHS: dict[str, int] = {
    "branch_code": 3,
    "product_code": 3,
    "officer_code": 6,
    "member_code": 10,
    "loan_id": 15,
    "final_status": 2,
    "month_name": 15,
    "year_month": 7,
    "branch_name": 100,
    "city": 40,
    "officer_label": 20,
    "officer_status": 10,
    "officer_type": 15,
    "product_name": 60,
    "segment": 10,
    "class_label": 20,
    "nature": 15,
    "gender": 15,
    "snapshot_label": 20,
}


def text_columns(table: str) -> tuple[str, ...]:
    return tuple(f.name for f in MART_SCHEMAS[table].fields if isinstance(f.dataType, T.StringType))
