"""Stock reports over the periodic loan snapshot: size, risk, concentration, officers, clients.

Every report groups the snapshot fact (one row per snapshot and live loan)
by the dimension columns it needs; ratios are recomputed from sums at each
level and never averaged. Joins to dimensions are many-to-one lookups, and
the small literal dimensions (arrears classes, snapshots) are broadcast.
"""

from __future__ import annotations

from itertools import product as cartesian

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import count_distinct_with_null, safe_divide
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import nth_largest, top_n_with_ties
from loanbook.plans.facts import loan_positions
from loanbook.plans.mart import MartFrames

SUM = "decimal(29,4)"


def msum(c: Column | str) -> Column:
    return F.sum(c).cast(SUM)


def flagged(m: MartFrames, *keys: str) -> DataFrame:
    """Snapshot fact rows, with the named keys, and the PAR flags of their arrears class."""
    classes = m.dim_arrears_class.select("class_id", "is_par30", "is_par90", "is_par120")
    # Five rows generated from the class bounds: broadcast by construction.
    return m.loan_rows(*keys).join(F.broadcast(classes), "class_id", "left")


def par_sum(flag: str) -> Column:
    return msum(F.when(F.col(flag), F.col("outstanding")))


def par_ratio(flag: str) -> Column:
    return safe_divide(par_sum(flag), msum("outstanding"))


def _row_id(df: DataFrame) -> list[str]:
    return [c for c in ("snapshot_id", "loan_id", "due_date_id") if c in df.columns]


def with_client(df: DataFrame, m: MartFrames, cols=("nature", "gender", "joined_year")) -> DataFrame:
    return lookup(df, m.dim_client, "client_id", list(cols), salt=_row_id(df))


def with_officer(df: DataFrame, m: MartFrames, how: str = "left",
                 cols=("officer_code", "officer_label", "officer_type", "officer_status")) -> DataFrame:
    if how == "inner":
        # Rows without an officer are left out, so NULL keys are dropped before the join.
        return df.where(F.col("officer_id").isNotNull()).join(
            m.dim_officer.select("officer_id", *cols), "officer_id", "inner")
    return lookup(df, m.dim_officer, "officer_id", list(cols), salt=_row_id(df))


def share_of_snapshot(value: str = "outstanding") -> Column:
    return safe_divide(F.col(value), F.sum(value).over(Window.partitionBy("snapshot_id")))


# ---------------------------------------------------------------- straight from the sources

def par_by_branch_from_sources(m: MartFrames) -> DataFrame:
    """Outstanding and PAR 30/90/120 per branch and snapshot, from loans, schedules and payments only."""
    pos = loan_positions(m.src, m.cfg.snapshot_dates, m.cfg, keep=())
    dpd = F.col("days_past_due")
    amounts = {f"par{t}_amount": msum(F.when(dpd > t, F.col("outstanding"))) for t in m.cfg.par_thresholds}
    agg = (pos.groupBy("snapshot_id", F.substring("loan_id", 1, 3).alias("branch_code"))
           .agg(F.count(F.lit(1)).alias("live_loans"), msum("outstanding").alias("outstanding"),
                *[v.alias(k) for k, v in amounts.items()]))
    return agg.select("snapshot_id", "branch_code", "live_loans", "outstanding", *amounts,
                      *[safe_divide(F.col(f"par{t}_amount"), F.col("outstanding")).alias(f"par{t}_ratio")
                        for t in m.cfg.par_thresholds])


# ---------------------------------------------------------------- size and risk

def portfolio_size(m: MartFrames) -> DataFrame:
    agg = m.loan_rows("client_id").groupBy("snapshot_id", "branch_code").agg(
        msum("outstanding").alias("outstanding"), msum("loan_amount").alias("initial_principal"),
        F.count(F.lit(1)).alias("active_loans"), count_distinct_with_null(F.col("client_id")).alias("borrowers"))
    return agg.withColumn("avg_outstanding_per_loan", safe_divide(F.col("outstanding"), F.col("active_loans")))


def portfolio_at_risk(m: MartFrames) -> DataFrame:
    return flagged(m).groupBy("snapshot_id", "branch_code").agg(
        msum("outstanding").alias("outstanding"), par_sum("is_par30").alias("par30_amount"),
        par_sum("is_par90").alias("par90_amount"), par_sum("is_par120").alias("par120_amount"),
        par_ratio("is_par30").alias("par30_ratio"), par_ratio("is_par90").alias("par90_ratio"),
        par_ratio("is_par120").alias("par120_ratio"))


def healthy_portfolio(m: MartFrames) -> DataFrame:
    from loanbook.functions.text import format_percent
    agg = flagged(m).groupBy("snapshot_id", "branch_code").agg(
        msum("outstanding").alias("outstanding"), par_sum("is_par30").alias("_par30"))
    healthy = (F.col("outstanding") - F.coalesce(F.col("_par30"), F.lit(0))).cast(SUM)
    return (agg.withColumn("healthy_outstanding", healthy)
            .withColumn("healthy_ratio", safe_divide(F.col("healthy_outstanding"), F.col("outstanding")))
            .withColumn("healthy_label", F.concat(format_percent(F.col("healthy_ratio")), F.lit(" sain")))
            .drop("_par30"))


def officer_load(m: MartFrames) -> DataFrame:
    agg = m.loan_rows("officer_id").groupBy("snapshot_id", "branch_code").agg(
        count_distinct_with_null(F.col("officer_id")).alias("officers"), msum("outstanding").alias("outstanding"))
    return agg.withColumn("avg_outstanding_per_officer", safe_divide(F.col("outstanding"), F.col("officers")))


def women_share(m: MartFrames) -> DataFrame:
    rows = with_client(m.loan_rows("client_id"), m, cols=("gender",))
    agg = rows.groupBy("snapshot_id", "branch_code").agg(
        msum(F.when(F.col("gender") == "Femme", F.col("outstanding"))).alias("women_outstanding"),
        msum("outstanding").alias("outstanding"))
    return agg.withColumn("women_share", safe_divide(F.col("women_outstanding"), F.col("outstanding")))


def women_share_by_gender(m: MartFrames) -> DataFrame:
    """Women's share sliced by gender: the gender filter is replaced, so every row divides the
    snapshot's whole women's balance by the row's own balance."""
    rows = with_client(m.loan_rows("client_id"), m, cols=("gender",))
    by_gender = rows.groupBy("snapshot_id", "gender").agg(msum("outstanding").alias("outstanding"))
    women = (rows.where(F.col("gender") == "Femme").groupBy("snapshot_id")
             .agg(msum("outstanding").alias("women_outstanding")))
    return (by_gender.join(women, "snapshot_id", "left")
            .withColumn("women_share", safe_divide(F.col("women_outstanding"), F.col("outstanding"))))


def ten_largest_loans_share(m: MartFrames, n: int = 10) -> DataFrame:
    """Share of each branch's outstanding held by its n largest loans, boundary ties kept."""
    fl = m.loan_rows()
    by = ["snapshot_id", "branch_code"]
    threshold = nth_largest(fl, by, "outstanding", n)
    marked = fl.join(threshold, by, "left").withColumn("_top", F.col("outstanding") >= F.col("_threshold"))
    agg = marked.groupBy(*by).agg(
        F.count(F.when(F.col("_top"), F.lit(1))).alias("top_loans"),
        msum(F.when(F.col("_top"), F.col("outstanding"))).alias("ten_largest_outstanding"),
        msum("outstanding").alias("outstanding"))
    return agg.withColumn("ten_largest_share", safe_divide(F.col("ten_largest_outstanding"), F.col("outstanding")))


def approx_borrowers(m: MartFrames) -> DataFrame:
    """Distinct borrowers per snapshot and branch from a theta sketch, in one pass.

    The sketch counts up to several thousand borrowers exactly and larger groups within about 1%.
    Loans without a client count as one borrower.
    """
    return m.loan_rows("client_id").groupBy("snapshot_id", "branch_code").agg(
        (F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("client_id", 14)), F.lit(0))
         + F.max(F.col("client_id").isNull().cast("int"))).cast("double").alias("borrowers_estimate"),
        F.count(F.lit(1)).alias("active_loans"))


def measures_with_totals(m: MartFrames) -> DataFrame:
    """Stock measures per snapshot and branch, plus one total row per snapshot, recomputed from rows."""
    rows = flagged(m, "client_id")
    agg = (rows.groupingSets([["snapshot_id", "branch_code"], ["snapshot_id"]], "snapshot_id", "branch_code")
           .agg(F.grouping("branch_code").alias("_g"), msum("outstanding").alias("outstanding"),
                F.count(F.lit(1)).alias("active_loans"),
                count_distinct_with_null(F.col("client_id")).alias("borrowers"),
                par_ratio("is_par30").alias("par30_ratio")))
    return agg.select("snapshot_id", "branch_code", (F.col("_g") == 1).alias("is_total"), "outstanding",
                      "active_loans", "borrowers", "par30_ratio")


def _risk_by(m: MartFrames, rows: DataFrame, key: str, ratios=("is_par30", "is_par90"),
             extra: tuple[Column, ...] = ()) -> DataFrame:
    return rows.groupBy("snapshot_id", key).agg(
        F.count(F.lit(1)).alias("active_loans"), *extra, msum("outstanding").alias("outstanding"),
        *[par_ratio(f).alias(f.replace("is_", "") + "_ratio") for f in ratios])


def risk_by_segment(m: MartFrames) -> DataFrame:
    rows = flagged(m, "product_code").join(m.dim_product.select("product_code", "segment"), "product_code", "left")
    return _risk_by(m, rows, "segment").withColumn("share_of_outstanding", share_of_snapshot())


def risk_by_product(m: MartFrames) -> DataFrame:
    return _risk_by(m, flagged(m, "product_code"), "product_code", ratios=("is_par30", "is_par90", "is_par120"))


def risk_by_arrears_class(m: MartFrames) -> DataFrame:
    """Loans and outstanding per arrears class and snapshot, every class shown, in presentation order."""
    spark = m.spark
    classes = m.dim_arrears_class.select("class_id", "class_label", "class_order")
    snapshots = [int(d.strftime("%Y%m%d")) for d in sorted(m.cfg.snapshot_dates)]
    class_ids = [r[0] for r in _class_rows(m)]
    grid = spark.createDataFrame(list(cartesian(snapshots, class_ids)), "snapshot_id int, class_id tinyint")
    agg = m.loan_rows().groupBy("snapshot_id", "class_id").agg(F.count(F.lit(1)).alias("_loans"),
                                                             msum("outstanding").alias("outstanding"))
    out = (grid.join(agg, ["snapshot_id", "class_id"], "left").join(F.broadcast(classes), "class_id", "left")
           .withColumn("loans", F.coalesce(F.col("_loans"), F.lit(0)).cast("long"))
           .withColumn("share_of_outstanding", share_of_snapshot()))
    return out.select("snapshot_id", "class_id", "class_label", "class_order", "loans", "outstanding",
                      "share_of_outstanding").orderBy("snapshot_id", "class_order")


def _class_rows(m: MartFrames):
    from loanbook.plans.dimensions import arrears_class_rows
    return arrears_class_rows(m.cfg.class_bounds, m.cfg.par_thresholds)


def risk_by_origination_year(m: MartFrames) -> DataFrame:
    rows = flagged(m).withColumn("origination_year", (F.col("effective_date_id") / 10000).cast("int").cast("smallint"))
    return _risk_by(m, rows, "origination_year")


def risk_by_joining_year(m: MartFrames) -> DataFrame:
    rows = with_client(flagged(m, "client_id"), m, cols=("joined_year",))
    return _risk_by(m, rows, "joined_year", ratios=("is_par30",),
                    extra=(count_distinct_with_null(F.col("client_id")).alias("borrowers"),))


def client_risk_profile(m: MartFrames) -> DataFrame:
    rows = with_client(flagged(m, "client_id"), m, cols=("nature", "gender"))
    agg = rows.groupBy("snapshot_id", "nature", "gender").agg(
        F.count(F.lit(1)).alias("active_loans"), count_distinct_with_null(F.col("client_id")).alias("borrowers"),
        msum("outstanding").alias("outstanding"), par_ratio("is_par30").alias("par30_ratio"))
    return agg.select("snapshot_id", "nature", "gender", "active_loans", "borrowers", "outstanding",
                      share_of_snapshot().alias("share_of_outstanding"), "par30_ratio")


# ---------------------------------------------------------------- officers

def _per_officer(rows: DataFrame, by: list[str]) -> DataFrame:
    return rows.groupBy(*by).agg(msum("outstanding").alias("outstanding"), F.count(F.lit(1)).alias("active_loans"),
                                 par_ratio("is_par30").alias("par30_ratio"))


def top_officers(m: MartFrames, n: int = 10) -> DataFrame:
    """Officers ranked by outstanding per snapshot, recovery desk ranked apart; ties at the boundary kept."""
    rows = with_officer(flagged(m, "officer_id"), m, how="inner", cols=("officer_code", "officer_label", "officer_type"))
    per = _per_officer(rows, ["snapshot_id", "officer_type", "officer_code", "officer_label"])
    ranked = top_n_with_ties(per, ["snapshot_id", "officer_type"], "outstanding", n)
    return ranked.select("snapshot_id", "officer_type", "officer_code", "officer_label",
                         F.col("rank").cast("int"), "outstanding", "active_loans", "par30_ratio")


def leading_officers_per_branch(m: MartFrames, n: int = 5) -> DataFrame:
    rows = with_officer(m.loan_rows("officer_id"), m, how="inner", cols=("officer_code", "officer_type"))
    per = (rows.where(F.col("officer_type") == "Commercial")
           .groupBy("snapshot_id", "branch_code", "officer_code")
           .agg(msum("outstanding").alias("outstanding"), F.count(F.lit(1)).alias("active_loans")))
    ranked = top_n_with_ties(per, ["snapshot_id", "branch_code"], "outstanding", n)
    return ranked.select("snapshot_id", "branch_code", "officer_code", F.col("rank").cast("int"), "outstanding",
                         "active_loans")


def officer_portfolio(m: MartFrames) -> DataFrame:
    rows = with_officer(flagged(m, "officer_id", "client_id"), m, how="left")
    agg = rows.groupBy("snapshot_id", "officer_code", "officer_label", "officer_type", "officer_status").agg(
        F.count(F.lit(1)).alias("active_loans"), count_distinct_with_null(F.col("client_id")).alias("borrowers"),
        msum("outstanding").alias("outstanding"), par_ratio("is_par30").alias("par30_ratio"))
    return agg


def risk_by_officer_type(m: MartFrames) -> DataFrame:
    rows = with_officer(flagged(m, "officer_id"), m, how="left", cols=("officer_type",))
    return rows.groupBy("snapshot_id", "officer_type").agg(
        count_distinct_with_null(F.col("officer_id")).alias("officers"), F.count(F.lit(1)).alias("active_loans"),
        msum("outstanding").alias("outstanding"), par_ratio("is_par30").alias("par30_ratio"))


# ---------------------------------------------------------------- yearly headline

def portfolio_overview(m: MartFrames) -> DataFrame:
    """Size, PAR and year-to-month repayment rate per snapshot year."""
    stock = flagged(m, "client_id").groupBy("snapshot_id").agg(
        msum("outstanding").alias("outstanding"), F.count(F.lit(1)).alias("active_loans"),
        count_distinct_with_null(F.col("client_id")).alias("borrowers"),
        par_ratio("is_par30").alias("par30_ratio"), par_ratio("is_par90").alias("par90_ratio"),
        par_ratio("is_par120").alias("par120_ratio"))
    fi = m.installment_rows()
    month = (F.col("due_date_id") / 100).cast("int") % 100
    flows = (fi.where(month <= m.cfg.fiscal_last_month)
             .groupBy((F.col("due_date_id") / 10000).cast("int").alias("_year"))
             .agg(msum("principal_due").alias("_due"), msum("principal_collected").alias("_col")))
    snaps = m.dim_snapshot.select("snapshot_id", F.col("snapshot_year").cast("int").alias("_year"))
    return (snaps.join(stock, "snapshot_id", "left").join(flows, "_year", "left")
            .select("snapshot_id", "outstanding", "active_loans", "borrowers", "par30_ratio", "par90_ratio",
                    "par120_ratio", safe_divide(F.col("_col"), F.col("_due")).alias("repayment_rate_ytd")))
