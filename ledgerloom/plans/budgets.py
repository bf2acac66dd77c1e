"""Budget jobs: daily budget against actual, static budget status, cycle history, goals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, parse_date
from ledgerloom.operators.budgets import (
    annualize_goals,
    budget_curve,
    budget_vs_actual,
    classify_goals,
    cycle_bounds,
    cycle_spend,
    cycle_spine,
    drop_zero_series,
    fixed_status,
    goal_shares,
    pay_plan,
)
from ledgerloom.operators.joins import join_small
from ledgerloom.plans.card import build_card_ledger, ledger_frame
from ledgerloom.sources.config import budgets, closing_days, typed_trips
from ledgerloom.sources.exports import load_card_exports
from ledgerloom.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2024, 6, 25)
BVA_COLUMNS = ["ledger_id", "date", "general", "budget", "actual"]


def build_budget_vs_actual(
    ledger: DataFrame, closing: DataFrame, budget_rows: DataFrame, as_of: dt.date, exclude: tuple[str, ...] = ("Bills",)
) -> DataFrame:
    """Budget and cumulative actual per household, cycle day and bucket (with the budget ``type``)."""
    spine = cycle_spine(closing, as_of)
    curve = budget_curve(spine, budget_rows)
    spend = cycle_spend(ledger, spine, exclude)
    return budget_vs_actual(curve, spend, as_of)


def cycle_ledger(spark: SparkSession, root: str, closing: DataFrame, as_of: dt.date) -> DataFrame:
    """The card ledger rows dated within each household's current cycle, built from those days' lines only.

    The load compares a line only with lines of the same household and date
    (the date is part of its key), and the merchant match, trips and budget
    bucket of a row depend only on its own description and date. So loading
    just the raw lines dated in the cycle gives exactly the full ledger's
    rows of those days, while the load, the match and everything after run
    on one cycle of lines instead of the whole history. The cycles' first and
    last days (one row per household) filter the lines in a semi join.
    """
    cycles = cycle_bounds(closing, as_of)
    raw = read_table(spark, root, "card_rows").withColumn("_day", parse_date("transaction_date"))
    in_cycle = (raw["ledger_id"] == cycles["ledger_id"]) & raw["_day"].between(cycles["first_day"], cycles["last_day"])
    lines = join_small(raw, cycles, in_cycle, "left_semi").drop("_day")
    load = load_card_exports(lines)
    return build_card_ledger(
        load.kept,
        read_table(spark, root, "merchant_rules"),
        typed_trips(read_table(spark, root, "trips")),
        closing,
        load.valid,
    )


def _bva(spark: SparkSession, root: str, as_of: dt.date, exclude: tuple[str, ...]) -> DataFrame:
    closing = closing_days(read_table(spark, root, "key_days"))
    return build_budget_vs_actual(
        cycle_ledger(spark, root, closing, as_of),
        closing,
        budgets(read_table(spark, root, "budget_lines")),
        as_of,
        exclude,
    )


def budget_vs_actual_query(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Daily budget and cumulative actual per bucket over each household's current cycle."""
    return _bva(spark, root, as_of, ("Bills",)).select(*BVA_COLUMNS)


def fixed_budget_status_query(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Peak cumulative spend of each static budget this cycle, and whether it is over."""
    return fixed_status(_bva(spark, root, as_of, ())).select("ledger_id", "general", "budget", "peak", "over")


def zero_series_drop_query(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Budget against actual without buckets that have no spending all cycle."""
    bva = _bva(spark, root, as_of, ("Bills",)).select(*BVA_COLUMNS)
    return drop_zero_series(bva, ["ledger_id", "general"], "actual")


def cycle_budget_history(ledger: DataFrame, budget_rows: DataFrame) -> DataFrame:
    """Spending against budget per household, statement cycle and bucket, over all cycles."""
    spent = ledger.groupBy("ledger_id", "cycle", "general").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("spent")
    )
    # Budget lines compress well, so Spark would broadcast far more of them than it expects
    b = budget_rows.select("ledger_id", F.col("category").alias("general"), "budget").hint("merge")
    out = join_small(spent, b, ["ledger_id", "general"], "left")
    return out.withColumn("over", F.coalesce(F.col("spent") > F.col("budget"), F.lit(False)))


def cycle_budget_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Per household, cycle and bucket: spending, budget and whether it went over."""
    out = cycle_budget_history(ledger_frame(spark, root), budgets(read_table(spark, root, "budget_lines")))
    return out.select("ledger_id", "cycle", "general", "spent", "budget", "over")


def budget_overview_query(spark: SparkSession, root: str) -> DataFrame:
    """Each household's yearly plan per group and its share of gross pay."""
    goals = classify_goals(annualize_goals(read_table(spark, root, "goal_lines")))
    return goal_shares(goals)


def pay_plan_query(spark: SparkSession, root: str) -> DataFrame:
    """Each household's ordered monthly plan: gross, net pay, then goal items."""
    return pay_plan(read_table(spark, root, "goal_lines"))
