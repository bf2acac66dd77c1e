"""Brokerage operators: activity names, holders, running totals and targets.

Running totals are per household, holder, account and action. A year-to-date
sum is split into a running sum *within each month* (a window over one
month of one series) plus the total of the earlier months of the year (a
window over at most twelve monthly rows). So no task ever holds a whole
year of a busy series, and the month-to-date sums needed for the monthly
peaks come from the same window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, first_words, month_start, title_case
from ledgerloom.functions.text import let, recode

# Stage 1 recodes of the first four words of an action.
FOUR_WORD_ACTIONS = {
    "Electronic Funds Transfer Paid": "Transfer Out",
    "Electronic Funds Transfer Received": "Transfer In",
}
# Stage 2 recodes of the first two words.
TWO_WORD_ACTIONS = {
    "You Bought": "Buy",
    "You Sold": "Sell",
    "Cash Contribution": "Added Money",
}
# First word of a reinvestment leg.
REINVESTMENT_WORD = "Reinvestment"

# Two-letter holder prefixes of account names.
HOLDER_PREFIXES = ("PA", "PB")
DEFAULT_HOLDER = "Both"

SERIES_KEYS = ("ledger_id", "holder", "account", "action")
ROW_ORDER = ("date", "file_time", "export_id", "row_no")


def activity_name(action: Column | str) -> Column:
    """Short name of an action text: its first words recoded, first four, then two."""
    stage1 = recode(title_case(first_words(action, 4)), FOUR_WORD_ACTIONS)
    named = F.create_map(*[F.lit(x) for kv in TWO_WORD_ACTIONS.items() for x in kv])
    return let(
        title_case(first_words(stage1, 2)),
        lambda two: F.when(F.element_at(F.split(two, " "), 1) == REINVESTMENT_WORD, F.lit("Dividend Reinvested")).otherwise(F.coalesce(F.element_at(named, two), two)),
    )


def activity_names(actions: DataFrame, col: str = "action") -> DataFrame:
    """Short activity name of each distinct action text: ``action, activity``."""
    distinct = actions.select(col).distinct()
    return distinct.select(F.col(col).alias("action"), activity_name(col).alias("activity"))


def name_activities(df: DataFrame) -> DataFrame:
    """Adds ``activity``, the short name of each row's action text."""
    return df.withColumn("activity", activity_name("action"))


def split_holder(df: DataFrame, col: str = "account", prefixes: Sequence[str] = HOLDER_PREFIXES, default: str = DEFAULT_HOLDER) -> DataFrame:
    """Adds ``holder`` from an account prefix and ``account_name`` with that prefix removed.

    The holder is a prefix followed by a space at the start of the text
    (case-sensitive); every occurrence of that prefix and space is removed.
    """
    c = F.col(col)
    holder = None
    name = None
    for p in prefixes:
        hit = c.startswith(f"{p} ")
        holder = F.when(hit, F.lit(p)) if holder is None else holder.when(hit, F.lit(p))
        removed = F.replace(c, F.lit(f"{p} "), F.lit(""))
        name = F.when(hit, removed) if name is None else name.when(hit, removed)
    return df.withColumns({"holder": holder.otherwise(F.lit(default)), "account_name": name.otherwise(c)})


def simplify_activity(df: DataFrame) -> DataFrame:
    """Drops reinvestment legs, renames Dividend Received to Dividend Reinvested, makes buys positive.

    ``df`` has ``activity``; the result has it as ``action``.
    """
    rows = df.filter(~F.col("activity").eqNullSafe("Dividend Reinvested"))
    return rows.withColumns(
        {
            "action": F.when(F.col("activity") == "Dividend Received", F.lit("Dividend Reinvested")).otherwise(F.col("activity")),
            "amount": F.when(F.col("activity") == "Buy", -F.col("amount")).otherwise(F.col("amount")),
        }
    ).drop("activity")


def running_totals(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Adds ``mtd`` and ``ytd``: running sums of ``amount`` in the month and year, row included."""
    keys = list(keys)
    # One shuffle by series and month feeds both the month window and the
    # monthly totals, so the input is computed once.
    df = df.withColumns({"_month": month_start("date"), "_year": F.year("date")}).repartition(*keys, "_month")
    w_month = Window.partitionBy(*keys, "_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("mtd", F.sum("amount").over(w_month).cast(MONEY))
    monthly = df.groupBy(*keys, "_year", "_month").agg(F.sum("amount").alias("_mt"))
    w_prior = Window.partitionBy(*keys, "_year").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.withColumn("_prior", F.coalesce(F.sum("_mt").over(w_prior), F.lit(0)))
    out = df.join(monthly.select(*keys, "_month", "_prior"), [*keys, "_month"], "left")
    return out.withColumn("ytd", (F.col("_prior") + F.col("mtd")).cast(MONEY)).drop("_prior", "_month", "_year")


def monthly_peaks(activity: DataFrame, keys: Sequence[str] = SERIES_KEYS, mode: str = "peak") -> DataFrame:
    """One row per series and month: ``monthly_total`` and its year-to-date ``ytd``.

    With ``mode="peak"`` the monthly total is the *largest month-to-date
    running sum*, not the month's sum: withdrawals of -100 then -50 give
    -100, and 100, -30, 10 give 100. ``mode="sum"`` gives the plain sum.
    ``activity`` must carry ``mtd`` (see :func:`running_totals`).
    """
    keys = list(keys)
    agg = F.max("mtd") if mode == "peak" else F.sum("amount")
    monthly = activity.groupBy(*keys, month_start("date").alias("month")).agg(agg.cast(MONEY).alias("monthly_total"))
    return monthly_ytd(monthly, keys)


def monthly_ytd(monthly: DataFrame, keys: Sequence[str], value: str = "monthly_total") -> DataFrame:
    """Adds ``ytd``: the running sum of ``value`` per series and year, ordered by month."""
    w = Window.partitionBy(*keys, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd", F.sum(value).over(w).cast(MONEY))


def linear_target(monthly: DataFrame, annual: str, partition_by: Sequence[str] = ("ledger_id",)) -> DataFrame:
    """Adds ``target`` = row number x annual / 12, rows ordered by month then holder.

    A month without a row does not advance the target. The window runs
    over a household's monthly rows, which are few.
    """
    w = Window.partitionBy(*partition_by).orderBy("month", "holder")
    a = F.lit(annual).cast("decimal(18,2)")
    return monthly.withColumn("target", F.round(F.row_number().over(w) * a / 12, 2).cast(MONEY))


def extend_target(series: DataFrame, annual: str, partition_by: Sequence[str] = ("ledger_id",)) -> DataFrame:
    """Adds one row for the month after each household's last month, unless that is December.

    The added row has only a target: the largest target so far plus annual / 12;
    holder, monthly total and year-to-date are NULL.
    """
    a = F.lit(annual).cast("decimal(18,2)")
    last = series.groupBy(*partition_by).agg(
        F.max("month").alias("_last"),
        F.max("target").alias("_top"),
        F.first("account").alias("account"),
        F.first("action").alias("action"),
    )
    extra = last.filter(F.month("_last") != 12).select(
        *partition_by,
        F.add_months("_last", 1).alias("month"),
        F.lit(None).cast("string").alias("holder"),
        "account",
        "action",
        F.lit(None).cast(MONEY).alias("monthly_total"),
        F.lit(None).cast(MONEY).alias("ytd"),
        F.round(F.col("_top") + a / 12, 2).cast(MONEY).alias("target"),
    )
    return series.unionByName(extra.select(*series.columns))


def lag_target(monthly: DataFrame, step: str, partition_by: Sequence[str] = ("ledger_id",)) -> DataFrame:
    """Adds ``target`` = the previous row's ``ytd`` plus ``step`` (the first row gets ``step``)."""
    w = Window.partitionBy(*partition_by).orderBy("month", "holder")
    s = F.lit(step).cast("decimal(18,2)")
    prev = F.lag("ytd", 1).over(w)
    return monthly.withColumn("target", (F.coalesce(prev, F.lit(0)) + s).cast(MONEY))
