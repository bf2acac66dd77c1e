"""Card row operators: sign, refunds, budget buckets, statement cycles, rolling flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import month_start, strip_tokens, title_case
from ledgerloom.operators.joins import join_small


def normalize_card(loaded: DataFrame) -> DataFrame:
    """Purchase-positive amounts, type ``Sale`` recoded to ``Buy``, title-cased description."""
    return loaded.withColumns(
        {
            "amount": -F.col("amount"),
            "type": F.when(F.col("type") == "Sale", F.lit("Buy")).otherwise(F.col("type")),
            "description": title_case("description"),
        }
    )


def card_text(loaded: DataFrame, out: str = "text") -> DataFrame:
    """Adds the matching text: the title-cased description less processor tokens."""
    return loaded.withColumn(out, strip_tokens(title_case("description")))


def split_refunds(df: DataFrame, amount: str = "amount") -> DataFrame:
    """``spent`` is a zero or positive amount, ``refunded`` the absolute negative one."""
    a = F.col(amount)
    return df.withColumns({"spent": F.when(a >= 0, a), "refunded": F.when(a < 0, -a)})


def assign_budget_bucket(df: DataFrame) -> DataFrame:
    """``general``: Food for eating in, Gas, Bills, else Open Spending (exact matches)."""
    cat, sub = F.col("category"), F.col("sub_category")
    general = (
        F.when((cat == "Food") & (sub == "In"), F.lit("Food"))
        .when(cat == "Gas", F.lit("Gas"))
        .when(cat == "Bills", F.lit("Bills"))
        .otherwise(F.lit("Open Spending"))
    )
    return df.withColumn("general", general)


def assign_cycle(df: DataFrame, closing: DataFrame) -> DataFrame:
    """``cycle`` (``yyyy-MM``): this month up to the closing day, the next month after it.

    ``closing`` has ``ledger_id, close_day``; a ledger without one uses 0,
    so all its rows roll forward.
    """
    c = F.coalesce(F.col("close_day"), F.lit(0))
    month = month_start("date")
    cyc = F.when(F.dayofmonth("date") > c, F.add_months(month, 1)).otherwise(month)
    out = join_small(df, closing, ["ledger_id"], "left")
    return out.withColumn("cycle", F.date_format(cyc, "yyyy-MM")).drop("close_day")


def latest_months(df: DataFrame) -> DataFrame:
    """The latest calendar month per ledger: ``ledger_id, _latest``."""
    return df.groupBy("ledger_id").agg(F.max(month_start("date")).alias("_latest"))


def flag_rolling(df: DataFrame, months: int = 12, latest: DataFrame | None = None) -> DataFrame:
    """``rolling12``: the row's month is at most ``months`` before the ledger's latest month.

    The latest month comes from a per-ledger aggregate (partial aggregation
    before the shuffle) joined back, not a window over a whole household.
    ``latest`` may give it from a cheaper source with the same dates.
    """
    if latest is None:
        latest = latest_months(df)
    out = df.join(latest, ["ledger_id"], "left")
    flag = month_start("date") >= F.add_months(F.col("_latest"), -months)
    return out.withColumn("rolling12", F.coalesce(flag, F.lit(False))).drop("_latest")
