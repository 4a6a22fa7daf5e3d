"""The 37 named measures, evaluated by any dimension columns under any filters.

``evaluate(mart, measures, by, filters)`` computes the requested measures
per group of the ``by`` columns:

* each fact is joined only to the dimensions the request needs, and only to
  dimensions that reach it; a filter on a dimension that does not reach a
  fact does not filter it, and a ``by`` column that does not reach it
  repeats the fact's value across that column's groups;
* base measures are one grouped aggregation per fact (map-side partial
  aggregation, then a shuffle of the small partial results);
* stock measures (balances, counts) are guarded: they are NULL unless the
  group and filters select exactly one snapshot, since stocks do not add up
  across dates;
* a measure that replaces the filter on one column (the women's share
  ignores any gender filter; the year-to-September flows ignore any month
  filter) is a conditional sum in the base aggregation when that column is
  neither grouped nor filtered, and is otherwise aggregated without that
  column and joined back;
* prior-year measures drop the snapshot filter and look up the previous
  calendar year's snapshot, keeping every other grouping;
* derived measures (ratios, differences, labels, sentences) are column
  expressions over the joined aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.config import MartConfig
from loanbook.functions.numeric import blank_subtract, count_distinct_with_null, safe_divide
from loanbook.functions.text import format_fixed, format_percent, trend_arrow
from loanbook.operators.joins import lookup
from loanbook.operators.ranking import nth_largest
from loanbook.plans.mart import MartFrames
from loanbook.session import reliable_checkpoint

SUM = "decimal(29,4)"

# Dimension attributes that may appear in ``by`` or ``filters``, by dimension.
DIMENSION_COLUMNS: dict[str, tuple[str, ...]] = {
    "snapshot": ("snapshot_id", "snapshot_date", "snapshot_label", "snapshot_year"),
    "calendar": ("date_id", "date", "year", "quarter", "month", "month_name", "year_month", "day"),
    "branch": ("branch_code", "branch_name"),
    "officer": ("officer_code", "officer_label", "officer_type", "officer_status", "officer_branch_code"),
    "product": ("product_code", "product_name", "segment"),
    "client": ("member_code", "nature", "gender", "joined_date", "joined_year"),
    "arrears_class": ("class_id", "class_label", "class_order", "is_par30", "is_par90", "is_par120"),
}
COLUMN_DIMENSION = {c: d for d, cols in DIMENSION_COLUMNS.items() for c in cols}

# Which dimensions reach which fact (the calendar through the effective or the due date).
REACH: dict[str, tuple[str, ...]] = {
    "loan": ("snapshot", "calendar", "branch", "officer", "product", "client", "arrears_class"),
    "installment": ("calendar", "branch", "officer", "product"),
    "disbursement": ("snapshot", "calendar", "branch", "officer", "product", "client"),
}
CALENDAR_KEY = {"loan": "effective_date_id", "installment": "due_date_id", "disbursement": "effective_date_id"}

# Base measures: fact, aggregate, guarded by the single-snapshot rule.
BASE: dict[str, tuple[str, object, bool]] = {
    "outstanding": ("loan", lambda: F.sum("outstanding").cast(SUM), True),
    "initial_principal": ("loan", lambda: F.sum("loan_amount").cast(SUM), True),
    "active_loans": ("loan", lambda: F.count(F.lit(1)), True),
    "borrowers": ("loan", lambda: count_distinct_with_null(F.col("client_id")), True),
    "officers": ("loan", lambda: count_distinct_with_null(F.col("officer_id")), True),
    "disbursed_amount": ("disbursement", lambda: F.sum("disbursed_amount").cast(SUM), True),
    "loans_originated": ("disbursement", lambda: F.count(F.lit(1)), True),
    "lost_production": ("disbursement",
                        lambda: F.sum(F.when(F.col("is_loss"), F.col("disbursed_amount"))).cast(SUM), True),
    "principal_due": ("installment", lambda: F.sum("principal_due").cast(SUM), False),
    "principal_collected": ("installment", lambda: F.sum("principal_collected").cast(SUM), False),
}

# Measures that replace the filter on one column: (fact, replaced column, row predicate, summed column, guarded).
REPLACING: dict[str, tuple[str, str, Callable[[MartConfig], Column], str, bool]] = {
    "par30_amount": ("loan", "is_par30", lambda cfg: F.col("is_par30"), "outstanding", True),
    "par90_amount": ("loan", "is_par90", lambda cfg: F.col("is_par90"), "outstanding", True),
    "par120_amount": ("loan", "is_par120", lambda cfg: F.col("is_par120"), "outstanding", True),
    "_women_outstanding": ("loan", "gender", lambda cfg: F.col("gender") == "Femme", "outstanding", True),
    "principal_due_ytd": ("installment", "month", lambda cfg: F.col("month") <= cfg.fiscal_last_month,
                          "principal_due", False),
    "principal_collected_ytd": ("installment", "month", lambda cfg: F.col("month") <= cfg.fiscal_last_month,
                                "principal_collected", False),
}

# Derived measures and the measures they are computed from.
DERIVED: dict[str, tuple[str, ...]] = {
    "avg_outstanding_per_loan": ("outstanding", "active_loans"),
    "par30_ratio": ("par30_amount", "outstanding"),
    "par90_ratio": ("par90_amount", "outstanding"),
    "par120_ratio": ("par120_amount", "outstanding"),
    "healthy_outstanding": ("outstanding", "par30_amount"),
    "healthy_ratio": ("healthy_outstanding", "outstanding"),
    "healthy_label": ("healthy_ratio",),
    "production_loss_rate": ("lost_production", "disbursed_amount"),
    "avg_outstanding_per_officer": ("outstanding", "officers"),
    "women_share": ("_women_outstanding", "outstanding"),
    "top10_loan_share": ("_top10_outstanding", "outstanding"),
    "repayment_rate": ("principal_collected", "principal_due"),
    "outstanding_change": ("outstanding", "outstanding_prior_year"),
    "outstanding_change_ratio": ("outstanding_change", "outstanding_prior_year"),
    "repayment_rate_ytd": ("principal_collected_ytd", "principal_due_ytd"),
    "change_label": ("outstanding_change_ratio", "outstanding_prior_year"),
    "change_color": ("outstanding_change_ratio",),
    "activity_summary": ("outstanding", "outstanding_change_ratio", "outstanding_prior_year"),
    "clientele_summary": ("officers", "women_share"),
    "quality_summary": ("par30_ratio", "par30_ratio_prior_year"),
}
PRIOR_YEAR = {"outstanding_prior_year": "outstanding", "par30_ratio_prior_year": "par30_ratio"}

MEASURE_NAMES: tuple[str, ...] = (
    "outstanding", "initial_principal", "active_loans", "borrowers", "avg_outstanding_per_loan", "par30_amount",
    "par90_amount", "par120_amount", "par30_ratio", "par90_ratio", "par120_ratio", "healthy_outstanding",
    "healthy_ratio", "healthy_label", "disbursed_amount", "loans_originated", "lost_production",
    "production_loss_rate", "officers", "avg_outstanding_per_officer", "women_share", "top10_loan_share",
    "principal_due", "principal_collected", "repayment_rate", "outstanding_prior_year", "par30_ratio_prior_year",
    "outstanding_change", "outstanding_change_ratio", "principal_due_ytd", "principal_collected_ytd",
    "repayment_rate_ytd", "change_label", "change_color", "activity_summary", "clientele_summary",
    "quality_summary",
)


def _star(m: MartFrames, fact: str, columns: set[str]) -> DataFrame:
    """The fact joined to the dimensions that provide ``columns`` and reach it."""
    df = {"loan": m.fact_loan, "installment": m.installment_rows(officer=True), "disbursement": m.fact_disbursement}[fact]
    dims = {COLUMN_DIMENSION[c] for c in columns if c in COLUMN_DIMENSION} & set(REACH[fact])
    if "snapshot" in dims:
        df = df.join(F.broadcast(m.dim_snapshot), "snapshot_id", "left")
    if "calendar" in dims:
        df = df.join(m.dim_calendar.withColumnRenamed("date_id", "_cal_id"),
                     F.col(CALENDAR_KEY[fact]) == F.col("_cal_id"), "left").withColumn("date_id", F.col("_cal_id"))
    if "branch" in dims:
        df = df.join(m.dim_branch.select("branch_code", "branch_name"), "branch_code", "left")
    row_id = [c for c in ("snapshot_id", "loan_id", "due_date_id") if c in df.columns]
    if "officer" in dims:
        officers = m.dim_officer.withColumnRenamed("branch_code", "officer_branch_code")
        df = lookup(df, officers, "officer_id", ["officer_code", "officer_label", "officer_type", "officer_status",
                                                 "officer_branch_code"], salt=row_id)
    if "product" in dims:
        df = df.join(m.dim_product.select("product_code", "product_name", "segment"), "product_code", "left")
    if "client" in dims:
        df = lookup(df, m.dim_client, "client_id", ["member_code", "nature", "gender", "joined_date", "joined_year"],
                    salt=row_id)
    if "arrears_class" in dims:
        df = df.join(F.broadcast(m.dim_arrears_class), "class_id", "left")
    return df


def _materialised_stars(m: MartFrames, need: list[str], cols: set[str]) -> dict[str, DataFrame]:
    """One joined, checkpointed star per fact the request needs, with every column it may read.

    All aggregations of a request read the same star, so the fact (and, for the
    snapshot fact, the position computation behind it) runs once per request.
    """
    facts = {BASE[n][0] for n in need if n in BASE} | {REPLACING[n][0] for n in need if n in REPLACING}
    if "_top10_outstanding" in need or any(n in PRIOR_YEAR for n in need):
        facts.add("loan")
    extra = {REPLACING[n][1] for n in need if n in REPLACING}
    if any(n in PRIOR_YEAR for n in need):
        extra |= {"snapshot_year", "is_par30"}
    out = {}
    for fact in facts:
        star = _star(m, fact, cols | extra)
        keep = [c for c in star.columns if not c.startswith("_")]
        out[fact] = reliable_checkpoint(star.select(*keep))
    return out


def _reaches(fact: str, col: str) -> bool:
    return COLUMN_DIMENSION.get(col) in REACH[fact]


def _apply_filters(df: DataFrame, fact: str, filters: Mapping[str, Sequence], skip: str | None = None) -> DataFrame:
    for col, values in filters.items():
        if col != skip and _reaches(fact, col):
            df = df.where(F.col(col).isin(*values))
    return df


def _closure(names: Sequence[str]) -> list[str]:
    need: list[str] = []

    def visit(n):
        if n in need:
            return
        for dep in DERIVED.get(n, ()):
            visit(dep)
        if n in PRIOR_YEAR:
            visit(PRIOR_YEAR[n])
        if n == "_top10_outstanding":
            visit("outstanding")
        need.append(n)

    for n in names:
        visit(n)
    return need


def _same_groups(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in keys])


def _merge(a: DataFrame, b: DataFrame, by: list[str]) -> DataFrame:
    """All groups of two aggregates that both have every column of ``by``."""
    joined = a.alias("a").join(b.alias("b"), _same_groups("a", "b", by), "full_outer")
    return joined.select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in by],
                         *[f"a.{c}" for c in a.columns if c not in by], *[f"b.{c}" for c in b.columns if c not in by])


def _repeated_groups(m: MartFrames, part: DataFrame, keys: list[str], by: list[str],
                     filters: Mapping[str, Sequence]) -> DataFrame:
    """The groups of ``part`` repeated on every value of the ``by`` columns that it lacks."""
    rows = part.select(*keys).distinct() if keys else part.select()
    for dimension in dict.fromkeys(COLUMN_DIMENSION[c] for c in by if c not in keys):
        columns = [c for c in by if COLUMN_DIMENSION[c] == dimension]
        values = m.table(f"dim_{dimension}")
        if dimension == "officer":
            values = values.withColumnRenamed("branch_code", "officer_branch_code")
        for c, allowed in filters.items():
            if COLUMN_DIMENSION[c] == dimension:
                values = values.where(F.col(c).isin(*allowed))
        values = values.select(*columns).distinct()
        shared = [c for c in columns if c in keys]
        if shared:
            rows = (rows.alias("a").join(values.alias("b"), _same_groups("a", "b", shared))
                    .select("a.*", *[f"b.{c}" for c in columns if c not in keys]))
        else:
            rows = rows.crossJoin(values)
    return rows.select(*by)


def _join_all(m: MartFrames, parts: list[tuple[DataFrame, list[str], bool]], by: list[str],
              filters: Mapping[str, Sequence]) -> DataFrame:
    """Join aggregates, each with the ``by`` columns that it has and whether its groups make result rows.

    An aggregate that lacks some columns repeats on every value of them.
    """
    if not by:
        return reduce(lambda a, b: a.crossJoin(b), [p for p, _, _ in parts])
    whole = [p for p, keys, _ in parts if keys == by]
    narrow = [(p, keys) for p, keys, _ in parts if keys != by]
    whole += [_repeated_groups(m, p, keys, by, filters) for p, keys, makes_rows in parts if keys != by and makes_rows]
    out = reduce(lambda a, b: _merge(a, b, by), whole)
    for part, keys in narrow:
        values = [c for c in part.columns if c not in keys]
        if keys:
            out = (out.alias("a").join(part.alias("b"), _same_groups("a", "b", keys), "left")
                   .select("a.*", *[f"b.{c}" for c in values]))
        else:
            out = out.crossJoin(part)
    return out


def _guard_counts(m: MartFrames, by: list[str], filters: Mapping[str, Sequence]) -> tuple[list[str], DataFrame]:
    snaps = m.dim_snapshot
    for col, values in filters.items():
        if COLUMN_DIMENSION.get(col) == "snapshot":
            snaps = snaps.where(F.col(col).isin(*values))
    keys = [c for c in by if COLUMN_DIMENSION.get(c) == "snapshot"]
    return keys, snaps.groupBy(*keys).agg(F.count(F.lit(1)).alias("_snapshots"))


def evaluate(m: MartFrames, measures: Sequence[str], by: Sequence[str] = (),
             filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Named measures per group of ``by`` under ``filters`` (column -> allowed values)."""
    filters = dict(filters or {})
    by = list(by)
    unknown = [c for c in [*by, *filters] if c not in COLUMN_DIMENSION]
    if unknown:
        raise ValueError(f"unknown dimension column(s): {unknown}")
    bad = [n for n in measures if n not in MEASURE_NAMES]
    if bad:
        raise ValueError(f"unknown measure(s): {bad}")
    need = _closure(measures)
    cols = set(by) | set(filters)
    parts: list[tuple[DataFrame, list[str], bool]] = []
    guarded: set[str] = set()
    stars = _materialised_stars(m, need, cols)

    for fact in ("loan", "disbursement", "installment"):
        base = [n for n in need if n in BASE and BASE[n][0] == fact]
        replacing = [n for n in need if n in REPLACING and REPLACING[n][0] == fact]
        # A replaced filter that is neither grouped nor filtered changes nothing: the measure is a
        # conditional sum in the same aggregation as the base measures.
        folded = [n for n in replacing if REPLACING[n][1] not in by and REPLACING[n][1] not in filters]
        aggs = [BASE[n][1]().alias(n) for n in base]
        for n in folded:
            _, _, holds, value, _ = REPLACING[n]
            aggs.append(F.sum(F.when(holds(m.cfg), F.col(value))).cast(SUM).alias(n))
        if aggs:
            rows = _apply_filters(stars[fact], fact, filters)
            keys = [c for c in by if _reaches(fact, c)]
            parts.append((rows.groupBy(*keys).agg(*aggs), keys, True))
            guarded |= {n for n in base if BASE[n][2]} | {n for n in folded if REPLACING[n][4]}
        for n in [x for x in replacing if x not in folded]:
            _, col, holds, value, guard = REPLACING[n]
            rows = _apply_filters(stars[fact], fact, filters, skip=col)
            keys = [c for c in by if _reaches(fact, c) and c != col]
            total = rows.where(holds(m.cfg)).groupBy(*keys).agg(F.sum(value).cast(SUM).alias(n))
            # The values of a replaced column that have data come from the fact's other measures, if any.
            parts.append((total, keys, not aggs))
            if guard:
                guarded.add(n)
    if "_top10_outstanding" in need:
        rows = _apply_filters(stars["loan"], "loan", filters)
        keys = [c for c in by if _reaches("loan", c)]
        grouped = keys or ["_all"]
        rows = rows.withColumn("_all", F.lit(1))
        thr = nth_largest(rows, grouped, "outstanding", 10)
        top = (rows.alias("a").join(thr.alias("b"), _same_groups("a", "b", grouped))
               .where(F.col("outstanding") >= F.col("_threshold")).select("a.*")
               .groupBy(*keys).agg(F.sum("outstanding").cast(SUM).alias("_top10_outstanding")))
        parts.append((top, keys, False))
        guarded.add("_top10_outstanding")

    out = _join_all(m, parts, by, filters) if parts else m.spark.range(1).select()

    if guarded:
        keys, counts = _guard_counts(m, by, filters)
        out = out.join(F.broadcast(counts), keys, "left") if keys else out.join(F.broadcast(counts), how="inner")
        for n in guarded:
            out = out.withColumn(n, F.when(F.col("_snapshots") == 1, F.col(n)))
        out = out.drop("_snapshots")

    if any(n in PRIOR_YEAR for n in need):
        out = _with_prior(m, out, by, filters, need, stars["loan"])

    out = _derive(out, need)
    return out.select(*by, *[F.col(n) for n in measures])


def _with_prior(m: MartFrames, out: DataFrame, by: list[str], filters: Mapping[str, Sequence],
                need: list[str], star: DataFrame) -> DataFrame:
    """Previous year's outstanding and PAR 30 share: snapshot filters dropped, other filters kept."""
    snap_cols = [c for c in by if COLUMN_DIMENSION.get(c) == "snapshot"]
    other = [c for c in by if c not in snap_cols]
    rows = _apply_filters(star, "loan",
                          {k: v for k, v in filters.items() if COLUMN_DIMENSION.get(k) != "snapshot"})
    keys = [c for c in other if _reaches("loan", c)]
    per_year = rows.groupBy("snapshot_year", *keys).agg(
        F.sum("outstanding").cast(SUM).alias("outstanding_prior_year"),
        safe_divide(F.sum(F.when(F.col("is_par30"), F.col("outstanding"))), F.sum("outstanding"))
        .alias("par30_ratio_prior_year"),
        F.countDistinct("snapshot_id").alias("_n"))
    # Two snapshots in one year are not one prior value.
    per_year = (per_year.withColumn("outstanding_prior_year", F.when(F.col("_n") == 1, F.col("outstanding_prior_year")))
                .withColumn("par30_ratio_prior_year", F.when(F.col("_n") == 1, F.col("par30_ratio_prior_year")))
                .withColumn("_year", (F.col("snapshot_year") + 1).cast("int")).drop("snapshot_year", "_n"))
    # The current group's year: from the snapshot columns of the group, else the single selected snapshot.
    snaps = m.dim_snapshot
    for col, values in filters.items():
        if COLUMN_DIMENSION.get(col) == "snapshot":
            snaps = snaps.where(F.col(col).isin(*values))
    prior_names = [n for n in PRIOR_YEAR if n in need]
    right = per_year.select(F.col("_year").alias("_p_year"), *[F.col(c).alias(f"_p_{c}") for c in keys], *prior_names)
    if snap_cols:
        year_of = snaps.groupBy(*snap_cols).agg(
            F.when(F.countDistinct("snapshot_year") == 1, F.min("snapshot_year")).cast("int").alias("_year"))
        out = out.join(F.broadcast(year_of), snap_cols, "left")
        # Groups present only in the previous year still get a row at the current snapshot.
        targets = year_of.where(F.col("_year").isNotNull()).select(
            F.col("_year").alias("_p_year"), *[F.col(c).alias(f"_p_{c}") for c in snap_cols])
        right = right.join(F.broadcast(targets), "_p_year", "inner")
        match = [(c, f"_p_{c}") for c in snap_cols]
    else:
        one = snaps.agg(F.when(F.count(F.lit(1)) == 1, F.min("snapshot_year")).cast("int").alias("_year"))
        out = out.join(F.broadcast(one), how="inner")
        selected = one.where(F.col("_year").isNotNull()).select(F.col("_year").alias("_p_year"))
        right = right.join(F.broadcast(selected), "_p_year", "inner")
        match = [("_year", "_p_year")]
    cond = None
    for a, b in [*match, *[(c, f"_p_{c}") for c in keys]]:
        e = F.col(a).eqNullSafe(F.col(b))
        cond = e if cond is None else cond & e
    joined = out.join(right, cond, "full_outer")
    paired = {a: b for a, b in [*[(c, f"_p_{c}") for c in snap_cols], *[(c, f"_p_{c}") for c in keys]]}
    cols = [F.coalesce(F.col(c), F.col(paired[c])).alias(c) if c in paired else F.col(c)
            for c in out.columns if c != "_year"]
    return joined.select(*cols, *prior_names)


def _derive(df: DataFrame, need: list[str]) -> DataFrame:
    c = F.col
    exprs = {
        "avg_outstanding_per_loan": lambda: safe_divide(c("outstanding"), c("active_loans")),
        "par30_ratio": lambda: safe_divide(c("par30_amount"), c("outstanding")),
        "par90_ratio": lambda: safe_divide(c("par90_amount"), c("outstanding")),
        "par120_ratio": lambda: safe_divide(c("par120_amount"), c("outstanding")),
        "healthy_outstanding": lambda: blank_subtract(c("outstanding"), c("par30_amount")).cast(SUM),
        "healthy_ratio": lambda: safe_divide(c("healthy_outstanding"), c("outstanding")),
        "healthy_label": lambda: F.concat(format_percent(c("healthy_ratio")), F.lit(" sain")),
        "production_loss_rate": lambda: safe_divide(c("lost_production"), c("disbursed_amount")),
        "avg_outstanding_per_officer": lambda: safe_divide(c("outstanding"), c("officers")),
        "women_share": lambda: safe_divide(c("_women_outstanding"), c("outstanding")),
        "top10_loan_share": lambda: safe_divide(c("_top10_outstanding"), c("outstanding")),
        "repayment_rate": lambda: safe_divide(c("principal_collected"), c("principal_due")),
        "outstanding_change": lambda: blank_subtract(c("outstanding"), c("outstanding_prior_year")).cast(SUM),
        "outstanding_change_ratio": lambda: safe_divide(c("outstanding_change"), c("outstanding_prior_year")),
        "repayment_rate_ytd": lambda: safe_divide(c("principal_collected_ytd"), c("principal_due_ytd")),
        "change_label": lambda: F.when(c("outstanding_prior_year").isNull(), F.lit("")).otherwise(F.concat(
            trend_arrow(c("outstanding_change_ratio")), F.lit(" "),
            F.coalesce(format_fixed(F.abs(c("outstanding_change_ratio")) * 100, 1), F.lit("")), F.lit("% vs N-1"))),
        "change_color": lambda: F.when(F.coalesce(c("outstanding_change_ratio"), F.lit(0.0)) >= 0, F.lit("#2F7D5B"))
        .otherwise(F.lit("#B23A28")),
        "activity_summary": lambda: F.concat(
            F.lit("Portefeuille de "),
            format_fixed(c("outstanding").cast("decimal(38,4)") / F.lit(1000000000).cast("decimal(10,0)"), 1),
            F.lit(" Md FCFA"),
            F.when(c("outstanding_prior_year").isNull(), F.lit("")).otherwise(F.concat(
                F.when(F.coalesce(c("outstanding_change_ratio"), F.lit(0.0)) >= 0, F.lit(", en hausse de "))
                .otherwise(F.lit(", en baisse de ")),
                format_fixed(F.abs(c("outstanding_change_ratio")) * 100, 1), F.lit("% vs l'annee precedente"))),
            F.lit(".")),
        "clientele_summary": lambda: F.concat(
            F.lit("Encours porte par "), F.coalesce(c("officers").cast("string"), F.lit("")),
            F.lit(" gestionnaires ; "), format_percent(c("women_share")),
            F.lit(" de l'encours est detenu par des femmes.")),
        "quality_summary": lambda: F.concat(
            F.lit("PAR 30 a "), format_percent(c("par30_ratio")),
            F.when(c("par30_ratio_prior_year").isNull(), F.lit("")).otherwise(F.concat(
                F.lit(" ; la qualite du portefeuille "),
                F.when(F.coalesce(c("par30_ratio"), F.lit(0.0)) >= c("par30_ratio_prior_year"), F.lit("se degrade"))
                .otherwise(F.lit("s'ameliore")),
                F.lit(" par rapport a l'annee precedente"))),
            F.lit(".")),
    }
    for n in need:
        if n in DERIVED:
            df = df.withColumn(n, exprs[n]())
    for n in need:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None))
    return df


def all_measures_by_snapshot_and_branch(m: MartFrames) -> DataFrame:
    """Every named measure per snapshot and branch."""
    return evaluate(m, MEASURE_NAMES, by=["snapshot_id", "branch_code"])


def with_totals(m: MartFrames, measures: Sequence[str], by: Sequence[str], total_over: Sequence[str],
                filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Measures per group of ``by`` plus total rows over the ``total_over`` columns.

    Totals are evaluated from the rows again, never averaged from the detail:
    ratios and distinct counts are recomputed at each level. Total rows carry
    NULL in the ``total_over`` columns and ``is_total`` true.
    """
    by = list(by)
    kept = [c for c in by if c not in total_over]
    detail = evaluate(m, measures, by, filters).withColumn("is_total", F.lit(False))
    total = evaluate(m, measures, kept, filters).withColumn("is_total", F.lit(True))
    for c in total_over:
        total = total.withColumn(c, F.lit(None).cast(detail.schema[c].dataType))
    return detail.unionByName(total.select(*detail.columns))


def risk_breakdown(m: MartFrames, by: str, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Outstanding and PAR 30/90/120 per snapshot and one dimension column (branch, product, segment,
    arrears class, origination year through the calendar, joining year ...)."""
    return evaluate(m, ["outstanding", "active_loans", "par30_amount", "par90_amount", "par120_amount",
                        "par30_ratio", "par90_ratio", "par120_ratio"], ["snapshot_id", by], filters)


def year_on_year(m: MartFrames, by: str, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Outstanding against the previous year's snapshot per snapshot and one dimension column."""
    return evaluate(m, ["outstanding", "outstanding_prior_year", "outstanding_change", "outstanding_change_ratio"],
                    ["snapshot_id", by], filters)
