"""Change over time: year-on-year comparisons, cards, summary sentences, monthly series, migrations.

The prior-year value of a measure is the same measure at the snapshot of the
previous calendar year with every other grouping kept; a group that appears
has no prior, and a group that vanishes shows a change of -100%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import month_ends
from loanbook.functions.numeric import blank_subtract, count_distinct_with_null, safe_divide
from loanbook.functions.text import format_fixed, format_percent, trend_arrow
from loanbook.operators.compare import with_prior_year
from loanbook.plans.facts import loan_positions, loans_with_application
from loanbook.plans.mart import MartFrames
from loanbook.plans.reports import SUM, flagged, msum, par_ratio, with_client

GREEN = "#2F7D5B"
RED = "#B23A28"


def _outstanding_yoy(m: MartFrames, by: list[str]) -> DataFrame:
    agg = m.loan_rows(*by).groupBy("snapshot_id", *by).agg(msum("outstanding").alias("outstanding"))
    cmp = with_prior_year(agg, m.dim_snapshot, by, ["outstanding"])
    change = blank_subtract(F.col("outstanding"), F.col("outstanding_prior_year")).cast(SUM)
    return (cmp.withColumn("outstanding_change", change)
            .withColumn("outstanding_change_ratio",
                        safe_divide(F.col("outstanding_change"), F.col("outstanding_prior_year"))))


def outstanding_year_on_year(m: MartFrames) -> DataFrame:
    return _outstanding_yoy(m, ["branch_code"])


def year_on_year_by_product(m: MartFrames) -> DataFrame:
    return _outstanding_yoy(m, ["product_code"])


def year_on_year_by_arrears_class(m: MartFrames) -> DataFrame:
    return _outstanding_yoy(m, ["class_id"])


def quality_trend(p: Column, q: Column) -> Column:
    """``se degrade`` when the share (NULL as 0) is at least the prior one, equal counting as worse."""
    return (F.when(q.isNull(), F.lit(None).cast("string"))
            .when(F.coalesce(p, F.lit(0.0)) >= q, F.lit("se degrade")).otherwise(F.lit("s'ameliore")))


def par30_year_on_year(m: MartFrames) -> DataFrame:
    agg = flagged(m).groupBy("snapshot_id", "branch_code").agg(par_ratio("is_par30").alias("par30_ratio"))
    cmp = with_prior_year(agg, m.dim_snapshot, ["branch_code"], ["par30_ratio"])
    return cmp.withColumn("quality_trend", quality_trend(F.col("par30_ratio"), F.col("par30_ratio_prior_year")))


# ---------------------------------------------------------------- whole-portfolio cards and sentences

def _portfolio_by_snapshot(m: MartFrames, clientele: bool = False) -> DataFrame:
    """Outstanding and PAR 30 of the whole portfolio at every snapshot of the snapshot dimension, with the prior year's.

    ``clientele`` adds the number of officers and the share held by women, which need the keys behind them.
    """
    measures = {"outstanding": msum("outstanding"), "par30_ratio": par_ratio("is_par30")}
    rows = flagged(m)
    if clientele:
        rows = with_client(flagged(m, "officer_id", "client_id"), m, cols=("gender",))
        held = F.when(F.col("gender") == "Femme", F.col("outstanding"))
        measures |= {"officers": count_distinct_with_null(F.col("officer_id")), "women_share": safe_divide(msum(held), msum("outstanding"))}
    agg = rows.groupBy("snapshot_id").agg(*[c.alias(name) for name, c in measures.items()])
    return m.dim_snapshot.select("snapshot_id").join(with_prior_year(agg, m.dim_snapshot, [], list(measures)), "snapshot_id", "left")


def _change_ratio() -> Column:
    o = F.col("outstanding_prior_year")
    return safe_divide(blank_subtract(F.col("outstanding"), o), o)


def change_card(m: MartFrames) -> DataFrame:
    base = _portfolio_by_snapshot(m).withColumn("_v", _change_ratio())
    v = F.col("_v")
    label = F.when(F.col("outstanding_prior_year").isNull(), F.lit("")).otherwise(
        F.concat(trend_arrow(v), F.lit(" "), F.when(v.isNull(), F.lit("")).otherwise(format_fixed(F.abs(v) * 100, 1)),
                 F.lit("% vs N-1")))
    color = F.when(F.coalesce(v, F.lit(0.0)) >= 0, F.lit(GREEN)).otherwise(F.lit(RED))
    return base.select("snapshot_id", label.alias("change_label"), color.alias("change_color"))


def activity_summary(m: MartFrames) -> DataFrame:
    base = _portfolio_by_snapshot(m).withColumn("_v", _change_ratio())
    v = F.col("_v")
    billions = F.col("outstanding").cast("decimal(38,4)") / F.lit(1000000000).cast("decimal(10,0)")
    tail = F.when(F.col("outstanding_prior_year").isNull(), F.lit("")).otherwise(F.concat(
        F.when(F.coalesce(v, F.lit(0.0)) >= 0, F.lit(", en hausse de ")).otherwise(F.lit(", en baisse de ")),
        F.when(v.isNull(), F.lit("")).otherwise(format_fixed(F.abs(v) * 100, 1)),
        F.lit("% vs l'annee precedente")))
    text = F.concat(F.lit("Portefeuille de "), format_fixed(billions, 1), F.lit(" Md FCFA"), tail, F.lit("."))
    return base.select("snapshot_id", text.alias("activity_summary"))


def quality_summary(m: MartFrames) -> DataFrame:
    base = _portfolio_by_snapshot(m)
    p, q = F.col("par30_ratio"), F.col("par30_ratio_prior_year")
    tail = F.when(q.isNull(), F.lit("")).otherwise(F.concat(
        F.lit(" ; la qualite du portefeuille "), quality_trend(p, q), F.lit(" par rapport a l'annee precedente")))
    text = F.concat(F.lit("PAR 30 a "), format_percent(p), tail, F.lit("."))
    return base.select("snapshot_id", text.alias("quality_summary"))


def clientele_summary(m: MartFrames) -> DataFrame:
    base = _portfolio_by_snapshot(m, clientele=True)
    n = F.coalesce(F.col("officers").cast("string"), F.lit(""))
    text = F.concat(F.lit("Encours porte par "), n, F.lit(" gestionnaires ; "), format_percent(F.col("women_share")),
                    F.lit(" de l'encours est detenu par des femmes."))
    return base.select("snapshot_id", text.alias("clientele_summary"))


# ---------------------------------------------------------------- series rebuilt from the sources

def monthly_par_series(m: MartFrames) -> DataFrame:
    """Outstanding and PAR 30 per branch at every month end of the instalment period."""
    dates = month_ends(m.cfg.installment_start, m.cfg.installment_end)
    pos = loan_positions(m.src, dates, m.cfg, keep=())
    agg = (pos.groupBy(F.col("as_of").alias("month_end"), F.substring("loan_id", 1, 3).alias("branch_code"))
           .agg(F.count(F.lit(1)).alias("live_loans"), msum("outstanding").alias("outstanding"),
                msum(F.when(F.col("days_past_due") > 30, F.col("outstanding"))).alias("par30_amount")))
    return agg.withColumn("par30_ratio", safe_divide(F.col("par30_amount"), F.col("outstanding")))


def monthly_par_by_product(m: MartFrames) -> DataFrame:
    """Outstanding and PAR 30 per branch and product at every month end of the instalment period.

    The product is the one of the loan's latest application (NULL without one), so risk can be
    followed by product between the yearly snapshots.
    """
    dates = month_ends(m.cfg.installment_start, m.cfg.installment_end)
    loans = loans_with_application(m.source("loan"), m.source("application"), None, None)
    pos = loan_positions(m.src, dates, m.cfg, keep=("product_code",), loan=loans)
    agg = (pos.groupBy(F.col("as_of").alias("month_end"), F.substring("loan_id", 1, 3).alias("branch_code"),
                       "product_code")
           .agg(F.count(F.lit(1)).alias("live_loans"), msum("outstanding").alias("outstanding"),
                msum(F.when(F.col("days_past_due") > 30, F.col("outstanding"))).alias("par30_amount")))
    return agg.withColumn("par30_ratio", safe_divide(F.col("par30_amount"), F.col("outstanding")))


def arrears_class_migration(m: MartFrames) -> DataFrame:
    """Loans moving between arrears classes from each snapshot to the next, leavers and joiners included."""
    dates = sorted(m.cfg.snapshot_dates)
    pos = loan_positions(m.src, dates, m.cfg, keep=()).select("snapshot_id", "loan_id", "class_id", "outstanding")
    ids = [int(d.strftime("%Y%m%d")) for d in dates]
    # Every position is the start of one pair of snapshots and the end of another, at most.
    sent = [(i, *pair, i == pair[0]) for pair in zip(ids[:-1], ids[1:]) for i in pair]
    pairs = m.spark.createDataFrame(sent, "snapshot_id int, from_snapshot_id int, to_snapshot_id int, is_start boolean")
    side = lambda start, c: F.max(F.when(F.col("is_start") == start, F.col(c)))
    both = pos.join(F.broadcast(pairs), "snapshot_id").groupBy("from_snapshot_id", "to_snapshot_id", "loan_id").agg(
        *[side(start, c).alias(f"{name}_{c}") for start, name in ((True, "from"), (False, "to")) for c in ("class_id", "outstanding")])
    return both.groupBy("from_snapshot_id", "to_snapshot_id", "from_class_id", "to_class_id").agg(
        F.count(F.lit(1)).alias("loans"), msum("from_outstanding").alias("from_outstanding"),
        msum("to_outstanding").alias("to_outstanding"))
