"""Trips: date ranges that move eligible spending to Travel.

A range join is written as an expansion of each trip into its days and an
equi-join on (ledger_id, date), so it plans as a hash join rather than a
nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import strip_ws
from ledgerloom.operators.joins import join_small

# Categories that become Travel on a trip day.
TRAVEL_CATEGORIES = ("Drinks", "Event", "Food", "Gas", "Self Care", "Splurging", "Travel", "Hotel")
# Sub-categories never moved to Travel.
TRAVEL_SKIP_SUBCATEGORIES = ("Home Improvement", "Pet", "Science Center", "Games", "Car Insurance")


def expand_ranges(trips: DataFrame) -> DataFrame:
    """One row per day of each typed trip, both ends inclusive: ``ledger_id, date, label, start_date``.

    Trips with a missing end or start, or an end before the start, give no rows.
    """
    ok = trips.filter(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("end_date") >= F.col("start_date")))
    return ok.select(
        "ledger_id",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
        "label",
        "start_date",
    )


def trip_days(trips: DataFrame) -> DataFrame:
    """Distinct ``ledger_id, date, label`` of every trip day."""
    return expand_ranges(trips).select("ledger_id", "date", "label").distinct()


def trip_of_day(trips: DataFrame) -> DataFrame:
    """The trip of each trip day: earliest start, ties by smallest label."""
    return (
        expand_ranges(trips)
        .groupBy("ledger_id", "date")
        .agg(F.min(F.struct("start_date", "label")).alias("t"))
        .select("ledger_id", "date", F.col("t.label").alias("trip"))
    )


def tag_trips(txns: DataFrame, trips: DataFrame) -> DataFrame:
    """Adds ``trip``: the label of the trip covering the row's date, or NULL."""
    # Spark sizes trips before they become days, and would broadcast far more than it expects
    return join_small(txns, trip_of_day(trips).hint("merge"), ["ledger_id", "date"], "left")


def reclassify_travel(
    txns: DataFrame,
    categories: tuple[str, ...] = TRAVEL_CATEGORIES,
    skip_subcategories: tuple[str, ...] = TRAVEL_SKIP_SUBCATEGORIES,
    skip_stores: tuple[str, ...] = (),
) -> DataFrame:
    """Moves eligible trip-day rows to Travel; sets ``travel`` and drops ``trip``.

    Eligible: on a trip, category in ``categories``, sub-category and store
    not in the skip lists (exact). The sub-category becomes
    ``Category - Sub``, or the old category when the sub-category is blank.
    Other rows keep their categories and have no ``travel``.
    """
    on_trip = F.col("trip").isNotNull()
    cat_ok = F.coalesce(F.col("category").isin(*categories), F.lit(False))
    sub_skip = F.coalesce(F.col("sub_category").isin(*skip_subcategories), F.lit(False)) if skip_subcategories else F.lit(False)
    store_skip = F.coalesce(F.col("store").isin(*skip_stores), F.lit(False)) if skip_stores else F.lit(False)
    eligible = on_trip & cat_ok & ~sub_skip & ~store_skip
    blank_sub = F.col("sub_category").isNull() | (strip_ws("sub_category") == "")
    new_sub = F.when(blank_sub, F.col("category")).otherwise(F.concat(F.col("category"), F.lit(" - "), F.col("sub_category")))
    return txns.withColumns(
        {
            "category": F.when(eligible, F.lit("Travel")).otherwise(F.col("category")),
            "sub_category": F.when(eligible, new_sub).otherwise(F.col("sub_category")),
            "travel": F.when(eligible, F.col("trip")),
        }
    ).drop("trip")
