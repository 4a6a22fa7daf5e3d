"""Which loans that have just fallen late are likely to stay late: learned from how earlier ones went on."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.dates import date_literal_array
from loanbook.operators.positions import due_date_timeline, live_grid, oldest_unpaid
from loanbook.plans.mart import MartFrames
from loanbook.session import reliable_checkpoint

STEP_DAYS = 30


def logistic_weights(features: np.ndarray, outcome: np.ndarray, times: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first is the constant. ``times`` says how often a row occurs."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (outcome - chance)) - ridge * weights
        weights += np.linalg.solve((x * (times * chance * (1 - chance))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def _features(days: Column, before: list[Column]) -> list[Column]:
    """How late a loan is, and how late it was one, two and three steps earlier."""
    was = [(b > 0).cast("double") for b in before]
    return [days / STEP_DAYS, *was, was[0] * was[1], F.least(before[0], F.lit(STEP_DAYS)) / STEP_DAYS]


def late_loan_outlook(m: MartFrames, steps_ahead: int = 3, history: int = 21) -> DataFrame:
    """The chance that each loan 1 to 30 days late at the last snapshot is more than 90 days late 90 days on.

    It is learned from loans that were as late every 30 days before, whose next 90 days have passed; nothing that
    happened after the snapshot is used. A loan's past lateness says most: one that is often a little late usually pays.
    Without earlier cases of both kinds, all loans have the same chance.

    Only the counts of the distinct feature values come to one place. There are a few thousand of them, however large the book is.
    """
    cfg = m.cfg
    as_of = max(cfg.snapshot_dates)
    dates = [as_of - timedelta(days=STEP_DAYS * i) for i in range(history, -1, -1)]
    day = lambda i: F.element_at(date_literal_array(dates), i + 1)
    late = oldest_unpaid(due_date_timeline(m.source("schedule"), m.source("repayment"), dates), cfg.unpaid_tolerance)
    late = late.groupBy("loan_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "date_idx", F.datediff(day(F.col("date_idx")), "oldest_unpaid_due")))).alias("days"))
    at = lambda i: F.coalesce(F.try_element_at("days", i), F.lit(0))
    now = F.col("date_idx")
    cases = late.select("loan_id", "days", F.explode(F.map_keys("days")).alias("date_idx")).where(at(now).between(1, cfg.class_bounds[1]))
    cases = cases.select("loan_id", "date_idx", at(now).alias("days_past_due"), (at(now + steps_ahead) > cfg.par_thresholds[1]).alias("worse"),
                         *[f.alias(f"f{i}") for i, f in enumerate(_features(at(now), [at(now - k) for k in (1, 2, 3)]))])
    names = [c for c in cases.columns if c.startswith("f")]
    cases = reliable_checkpoint(cases)

    # Whatever became of a loan later, it counts from its start until it is settled.
    running = m.source("loan").where(F.col("status").isin(*cfg.flow_statuses)).select("loan_id", "effective_date", "settled_date")
    known = cases.where((now >= 3) & (now <= history - steps_ahead)).join(running, "loan_id").where(
        (F.col("effective_date") <= day(now)) & (F.col("settled_date").isNull() | (F.col("settled_date") > day(now))))
    cells = known.groupBy(*names, "worse").agg(F.count(F.lit(1)).alias("loans")).orderBy(*names, "worse").collect()
    table = np.array([[float(x) for x in row] for row in cells]).reshape(-1, len(names) + 2)
    outcome, times = table[:, -2], table[:, -1]
    if len(set(outcome)) == 2:
        constant, *weights = logistic_weights(table[:, :-2], outcome, times)
        total = F.lit(float(constant))
        for name, weight in zip(names, weights):
            total = total + F.col(name) * float(weight)
        chance = 1 / (1 + F.exp(-total))
    else:
        chance = F.lit(float((outcome @ times + 1) / (times.sum() + 2)))
    live = live_grid(m.source("loan"), [as_of], cfg.live_statuses).select("loan_id")
    return cases.where(now == history).join(live, "loan_id").select("loan_id", F.col("days_past_due").cast("int").alias("days_past_due"),
                                                                    chance.alias("probability"))
