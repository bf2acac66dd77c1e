"""Typed readers for the per-household settings tables.

Settings arrive as text like the exports: days with stray spaces, money as
``$450.00``, dates as ``M/D/YY`` or ``Fri, 3/1/24``. Each reader types one
table and applies its documented tie rules, so operators get clean inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import SHARE, parse_money, parse_short_date, parse_weekday_date, strip_ws

BUDGET_TYPES = ("Static", "Varies")


def day_number(col: str) -> F.Column:
    """A day-of-month cell as an integer; blank or junk is NULL."""
    return strip_ws(F.col(col)).try_cast("int")


def closing_days(key_days: DataFrame, card_category: str = "Credit Card") -> DataFrame:
    """One row per ledger with a card closing day: ``ledger_id, close_day``.

    Several rows for one ledger give their smallest day; rows without a
    readable day are ignored, so a ledger without one has no row.
    """
    return (
        key_days.filter(F.col("category") == card_category)
        .select("ledger_id", day_number("day_of_month").alias("close_day"))
        .filter(F.col("close_day").isNotNull())
        .groupBy("ledger_id")
        .agg(F.min("close_day").alias("close_day"))
    )


def bill_days(key_days: DataFrame, utilities: tuple[str, ...] = ("Electric", "Water")) -> DataFrame:
    """Bill days of the listed utilities: ``ledger_id, utility, bill_day`` (day may be NULL)."""
    return key_days.filter(F.col("category").isin(*utilities)).select(
        "ledger_id", F.col("category").alias("utility"), day_number("day_of_month").alias("bill_day")
    )


def budgets(budget_lines: DataFrame, types: tuple[str, ...] = BUDGET_TYPES) -> DataFrame:
    """Cycle budgets: ``ledger_id, category, type, budget``.

    Only the listed types count (exact text). A category listed twice keeps
    its largest budget (and that row's type).
    """
    typed = budget_lines.filter(F.col("type").isin(*types)).select(
        "ledger_id", "category", "type", parse_money("budget").alias("budget")
    )
    best = typed.groupBy("ledger_id", "category").agg(
        F.max_by(F.struct("budget", "type"), F.struct(F.col("budget"), F.col("type"))).alias("b")
    )
    return best.select("ledger_id", "category", F.col("b.type").alias("type"), F.col("b.budget").alias("budget"))


def typed_trips(trips: DataFrame) -> DataFrame:
    """Trips with parsed dates: ``ledger_id, start_date, end_date, label``."""
    return trips.select(
        "ledger_id",
        parse_weekday_date("start_date").alias("start_date"),
        parse_weekday_date("end_date").alias("end_date"),
        "label",
    )


def typed_splits(savings_splits: DataFrame) -> DataFrame:
    """Savings split rows: ``ledger_id, level1, bucket, share, date_started``."""
    return savings_splits.select(
        "ledger_id",
        "level1",
        "bucket",
        parse_money("share", SHARE).alias("share"),
        parse_short_date("date_started").alias("date_started"),
    )


def alias_keys(description_aliases: DataFrame) -> DataFrame:
    """One mapping per ledger and exact description; repeated rows give the smallest."""
    return description_aliases.groupBy("ledger_id", "description").agg(F.min("mapping").alias("mapping"))
