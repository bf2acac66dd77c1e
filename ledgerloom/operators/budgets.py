"""Budgets against actual spending, and the yearly goal plan.

A household's current statement cycle is at most 31 days, and it has a
handful of budget buckets, so the budget grid (day x bucket) is small per
household. Card spending is reduced to the cycle days by a semi join with
the grid's days before it is summed, and the cumulative windows run per
household and bucket over at most 31 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, parse_money
from ledgerloom.operators.joins import join_small

# Goal categories grouped for the yearly overview.
GOAL_GROUPS = {
    "Retirement": "Investing",
    "Extra Investing": "Investing",
    "Crypto": "Investing",
    "Cash Savings": "Savings",
    "Needs": "Needs",
    "Wants": "Wants",
}
GROSS_PAY = "Gross Pay"


def _clamped(month_first: Column, day: Column) -> Column:
    """Day ``day`` of the month starting ``month_first``; past the month's end means its last day."""
    last = F.dayofmonth(F.last_day(month_first))
    return F.make_date(F.year(month_first), F.month(month_first), F.least(day, last))


def cycle_bounds(closing: DataFrame, as_of: dt.date) -> DataFrame:
    """First and last day of each household's current cycle: ``ledger_id, first_day, last_day``.

    With closing day c: if today's day is after c, the cycle runs from day c
    of this month to day c-1 of the next; otherwise from day c of the last
    month to day c of this month. Days past a month's end are its last day;
    day 0 of a month is the last day of the month before.
    """
    today = F.lit(as_of)
    c = F.col("close_day")
    m = F.trunc(today, "month")
    after = F.dayofmonth(today) > c
    nxt = F.add_months(m, 1)
    end_after = F.when(c > 1, _clamped(nxt, c - 1)).otherwise(F.last_day(m))
    return closing.filter(c.between(1, 31)).select(
        "ledger_id",
        F.when(after, _clamped(m, c)).otherwise(_clamped(F.add_months(m, -1), c)).alias("first_day"),
        F.when(after, end_after).otherwise(_clamped(m, c)).alias("last_day"),
    )


def cycle_spine(closing: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per day of each household's current cycle: ``ledger_id, date, day_k, n_days``."""
    days = cycle_bounds(closing, as_of).select(
        "ledger_id",
        F.posexplode(F.sequence("first_day", "last_day")).alias("_pos", "date"),
        (F.datediff("last_day", "first_day") + 1).alias("n_days"),
    )
    # Spark sizes the cycles before they become days, and would broadcast far more than it expects
    return days.select("ledger_id", "date", (F.col("_pos") + 1).alias("day_k"), "n_days").hint("merge")


def budget_curve(spine: DataFrame, budgets: DataFrame) -> DataFrame:
    """Budget per household, cycle day and bucket: ``Static`` in full, ``Varies`` pro rata.

    ``Varies`` on day k of n is amount x k / n, rounded half up to cents.
    """
    grid = spine.join(budgets.withColumnRenamed("category", "general"), ["ledger_id"], "inner")
    varies = F.round(F.col("budget") * F.col("day_k") / F.col("n_days"), 2)
    b = F.when(F.col("type") == "Varies", varies).otherwise(F.col("budget")).cast(MONEY)
    return grid.withColumn("budget", b)


def cycle_spend(ledger: DataFrame, spine: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Card spent per household, cycle day and bucket (only days of the current cycle)."""
    rows = ledger.filter(~F.col("general").isin(*exclude)) if exclude else ledger
    days = spine.select("ledger_id", "date")
    in_cycle = join_small(rows.select("ledger_id", "date", "general", "spent"), days, ["ledger_id", "date"], "left_semi")
    return in_cycle.groupBy("ledger_id", "date", "general").agg(F.sum("spent").alias("_day_spent"))


def budget_vs_actual(curve: DataFrame, spend: DataFrame, as_of: dt.date) -> DataFrame:
    """Adds ``actual``: spend on the cycle's days before each day (0 on day 1), NULL after today."""
    joined = curve.join(spend, ["ledger_id", "date", "general"], "left")
    w = Window.partitionBy("ledger_id", "general").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    cum = F.coalesce(F.sum(F.coalesce(F.col("_day_spent"), F.lit(0))).over(w), F.lit(0)).cast(MONEY)
    actual = F.when(F.col("date") <= F.lit(as_of), cum)
    return joined.withColumn("actual", actual).select("ledger_id", "date", "general", "budget", "actual", "type")


def fixed_status(bva: DataFrame) -> DataFrame:
    """For each static budget: the highest cumulative actual and whether it is strictly over budget."""
    static = bva.filter(F.col("type") == "Static")
    agg = static.groupBy("ledger_id", "general").agg(
        F.max("budget").alias("budget"), F.coalesce(F.max("actual"), F.lit(0)).cast(MONEY).alias("peak")
    )
    return agg.withColumn("over", F.col("peak") > F.col("budget"))


def drop_zero_series(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Removes series (rows sharing ``keys``) whose ``value`` is 0 or NULL on every row."""
    live = df.groupBy(*keys).agg(F.bool_or(F.coalesce(F.col(value) != 0, F.lit(False))).alias("_live")).filter("_live")
    return df.join(live.drop("_live"), keys, "left_semi")


def annualize_goals(goals: DataFrame) -> DataFrame:
    """Goal lines with a money amount, ``Yearly`` dropped, ``Monthly`` renamed ``Paycheck``, ``yearly`` added."""
    typed = goals.select("ledger_id", "category", "bucket", parse_money("monthly").alias("monthly"))
    rows = typed.filter(F.col("monthly").isNotNull() & ~F.coalesce(F.col("category") == "Yearly", F.lit(False)))
    return rows.withColumns(
        {
            "category": F.when(F.col("category") == "Monthly", F.lit("Paycheck")).otherwise(F.col("category")),
            "yearly": (F.col("monthly") * 12).cast(MONEY),
        }
    )


def classify_goals(goals: DataFrame, groups: dict[str, str] = GOAL_GROUPS) -> DataFrame:
    """Adds ``group``: the goal group, ``Gross Pay`` for the paycheck total, else NULL."""
    expr = F.when((F.col("category") == "Paycheck") & (F.col("bucket") == "Total"), F.lit(GROSS_PAY))
    for cat, grp in groups.items():
        expr = expr.when(F.col("category") == cat, F.lit(grp))
    return goals.withColumn("group", expr)


def goal_shares(goals: DataFrame) -> DataFrame:
    """Yearly amount per household and group, and its percentage of gross pay; the gross row is left out."""
    per = goals.groupBy("ledger_id", "group").agg(F.sum("yearly").cast(MONEY).alias("yearly"))
    gross = per.filter(F.col("group") == GROSS_PAY).select("ledger_id", F.col("yearly").alias("_gross"))
    out = per.filter(~F.col("group").eqNullSafe(GROSS_PAY)).join(gross, ["ledger_id"], "left")
    pct = F.when(F.col("_gross") != 0, F.col("yearly").cast("double") * 100 / F.col("_gross").cast("double"))
    return out.select("ledger_id", F.col("group").alias("category"), "yearly", pct.alias("percentage"))


def pay_plan(goals: DataFrame, net_label: str = "Net Pay") -> DataFrame:
    """An ordered monthly plan per household: gross pay, net pay, then the goal items.

    Gross is the ``Monthly``/``Total`` line; net pay is gross less the
    ``Taxes`` lines. Items whose name holds ``$``, ``Gross`` or ``Taxes`` are
    left out, as are ``Yearly`` lines. Columns: ``ledger_id, position, category,
    item, monthly``.
    """
    typed = goals.select("ledger_id", "category", "bucket", parse_money("monthly").alias("monthly"))
    gross = typed.filter((F.col("category") == "Monthly") & (F.col("bucket") == "Total")).groupBy("ledger_id").agg(
        F.sum("monthly").cast(MONEY).alias("_gross")
    )
    taxes = typed.filter(F.col("category") == "Taxes").groupBy("ledger_id").agg(F.sum("monthly").alias("_taxes"))
    head = gross.join(taxes, ["ledger_id"], "left")
    gross_row = head.select("ledger_id", F.lit(1).alias("position"), F.lit("Monthly").alias("category"), F.lit("Gross").alias("item"), F.col("_gross").alias("monthly"))
    net_row = head.select(
        "ledger_id",
        F.lit(2).alias("position"),
        F.lit("Monthly").alias("category"),
        F.lit(net_label).alias("item"),
        (F.col("_gross") - F.coalesce(F.col("_taxes"), F.lit(0))).cast(MONEY).alias("monthly"),
    )
    items = typed.filter(
        ~F.col("category").isin("Monthly", "Yearly", "Taxes")
        & ~F.col("bucket").rlike(r"\$|Gross|Taxes")
        & F.col("monthly").isNotNull()
    )
    w = Window.partitionBy("ledger_id").orderBy("category", "bucket", "monthly")
    item_rows = items.select(
        "ledger_id",
        (F.row_number().over(w) + 2).alias("position"),
        "category",
        F.col("bucket").alias("item"),
        F.col("monthly").cast(MONEY).alias("monthly"),
    )
    return gross_row.unionByName(net_row).unionByName(item_rows)
