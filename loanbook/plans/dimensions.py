"""Dimension builders: calendar, branch, product, officer, client, arrears class, snapshot.

The branch, officer and client dimensions are pseudonymised: names and
locations never reach the mart, and people are identified only by business
codes and neutral labels.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.dates import date_key, month_name_fr, year_month
from loanbook.operators.keys import dense_key
from loanbook.schemas import MART_SCHEMAS


def conform_mart(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the columns of a mart table in their declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[table].fields])


def pseudonymize(df: DataFrame, drop: Sequence[str] = (), blank: Sequence[str] = (),
                 relabel: Mapping[str, Column] | None = None) -> DataFrame:
    """Privacy step: omit personal columns, blank locations, substitute neutral labels."""
    out = df.drop(*drop)
    for c in blank:
        out = out.withColumn(c, F.lit(None).cast("string"))
    for c, expr in (relabel or {}).items():
        out = out.withColumn(c, expr)
    return out


def dim_calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    d = F.col("date")
    return conform_mart("dim_calendar", days.select(
        date_key(d).alias("date_id"), d.alias("date"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), month_name_fr(d).alias("month_name"), year_month(d).alias("year_month"),
        F.dayofmonth(d).alias("day")))


def dim_branch(branch: DataFrame, labels: Mapping[str, str] | Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row per branch code; the name is a configured neutral label, else the code itself."""
    pairs = dict(labels)
    codes = branch.where(F.col("branch_code").isNotNull()).select("branch_code").distinct()
    if pairs:
        label_map = F.create_map(*[x for k, v in sorted(pairs.items()) for x in (F.lit(k), F.lit(v))])
        label = F.coalesce(F.try_element_at(label_map, F.col("branch_code")), F.col("branch_code"))
    else:
        label = F.col("branch_code")
    out = pseudonymize(codes, blank=("city",), relabel={"branch_name": label})
    return conform_mart("dim_branch", out)


def product_segment(name: Column) -> Column:
    """MICRO, MESO or MACRO, the first found in the name ignoring case, else AUTRE."""
    return (F.when(name.ilike("%MICRO%"), "MICRO").when(name.ilike("%MESO%"), "MESO")
            .when(name.ilike("%MACRO%"), "MACRO").otherwise("AUTRE"))


def dim_product(product: DataFrame) -> DataFrame:
    named = (product.where(F.col("product_code").isNotNull())
             .groupBy("product_code").agg(F.min(F.trim("product_name")).alias("product_name")))
    return conform_mart("dim_product", named.withColumn("segment", product_segment(F.col("product_name"))))


def dim_officer(officer: DataFrame, branch: DataFrame, recovery_codes: Sequence[str],
                number: Callable[..., DataFrame] = dense_key) -> DataFrame:
    """Officers labelled ``GEST-nnn`` by their number, with a valid home branch, status and type.

    ``number`` gives rows their numbers; by default they follow the codes' order.
    """
    known = branch.select(F.col("branch_code").alias("_known")).distinct()
    base = (
        officer.where(F.col("officer_code").isNotNull())
        .groupBy("officer_code")
        .agg(F.min("branch_code").alias("branch_code"), F.min("departure_date").alias("departure_date"))
    )
    keyed = number(base, ["officer_code"], "officer_id")
    out = (
        keyed.join(known, F.col("branch_code") == F.col("_known"), "left")
        .withColumn("branch_code", F.col("_known"))
        .withColumn("officer_label", F.concat(F.lit("GEST-"), F.format_string("%03d", F.col("officer_id"))))
        .withColumn("officer_status",
                    F.when(F.col("departure_date").isNull(), F.lit("Actif")).otherwise(F.lit("Parti")))
        .withColumn("officer_type",
                    F.when(F.col("officer_code").isin(*recovery_codes), F.lit("Recouvrement"))
                    .otherwise(F.lit("Commercial")))
    )
    return conform_mart("dim_officer", out)


def dim_client(adherent: DataFrame, individual: DataFrame, company: DataFrame,
               member_group: DataFrame, number: Callable[..., DataFrame] = dense_key) -> DataFrame:
    """One row per typed member: nature by priority Individu, Entreprise, Groupe, and gender.

    The four tables are stacked and grouped once by member code (one shuffle,
    pre-aggregated map-side), instead of three joins that each shuffle. ``number`` is as in
    :func:`dim_officer`.
    """
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_s = F.lit(None).cast("string")

    def tagged(df: DataFrame, kind: str, sex=none_s, joined=none_ts) -> DataFrame:
        return df.select("member_code", sex.alias("_sex"), joined.alias("joined_at"),
                         *[F.lit(int(kind == k)).alias(f"_{k}") for k in ("adh", "ind", "com", "grp")])

    stacked = (tagged(adherent, "adh", joined=F.col("joined_at"))
               .unionByName(tagged(individual, "ind", sex=F.col("sex")))
               .unionByName(tagged(company, "com")).unionByName(tagged(member_group, "grp")))
    typed = (stacked.where(F.col("member_code").isNotNull()).groupBy("member_code")
             .agg(*[F.max(f"_{k}").alias(f"_{k}") for k in ("adh", "ind", "com", "grp")],
                  F.min("_sex").alias("_sex"), F.min("joined_at").alias("joined_at"))
             .where((F.col("_adh") == 1) & ((F.col("_ind") + F.col("_com") + F.col("_grp")) > 0)))
    nature = (F.when(F.col("_ind") == 1, "Individu").when(F.col("_com") == 1, "Entreprise")
              .otherwise("Groupe"))
    gender = (F.when(F.col("nature") != "Individu", F.col("nature"))
              .when(F.col("_sex") == "F", "Femme").when(F.col("_sex") == "M", "Homme")
              .otherwise("Indetermine"))
    out = (
        typed.withColumn("nature", nature).withColumn("gender", gender)
        .withColumn("joined_date", F.to_date("joined_at"))
        .withColumn("joined_year", F.year("joined_date"))
    )
    keyed = number(out, ["member_code"], "client_id")
    return conform_mart("dim_client", keyed)


def arrears_class_rows(bounds: Sequence[int], par_thresholds: Sequence[int] = (30, 90, 120)) -> list[tuple]:
    """Rows of the arrears-class dimension generated from the class bounds."""
    rows = []
    lows = [None, *[b + 1 for b in bounds]]
    for i, low in enumerate(lows):
        cid = i + 1
        if i == 0:
            label = "A jour"
        elif i < len(bounds):
            label = f"{low}-{bounds[i]} j"
        else:
            label = f">{bounds[-1]} j"
        min_dpd = bounds[0] if low is None else low
        flags = tuple((low is not None) and min_dpd > t for t in par_thresholds)
        rows.append((cid, label, cid, *flags))
    return rows


def dim_arrears_class(spark: SparkSession, bounds: Sequence[int],
                      par_thresholds: Sequence[int] = (30, 90, 120)) -> DataFrame:
    return spark.createDataFrame(arrears_class_rows(bounds, par_thresholds), MART_SCHEMAS["dim_arrears_class"])


def dim_snapshot(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    rows = [(int(d.strftime("%Y%m%d")), d, f"Au {d.strftime('%d/%m/%Y')}", d.year) for d in sorted(set(dates))]
    return spark.createDataFrame(rows, MART_SCHEMAS["dim_snapshot"])
