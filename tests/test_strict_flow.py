"""The older card flow on built rows and tables: who posts, what is held, and the run after."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerloom.plans.card import build_strict_ledger, card_export_load_query

RULES = [
    (1, "Fuel Mart", "Food", "In", "n1"),
    (1, "Fuel Mart", "Gas", None, "n2"),
    (1, "Cafe", "Food", "Out", None),
    (1, "Odd Name", "Bills", None, "XQ*77 RAW TEXT"),
    (1, " ", "Health", None, "BLANK STORE"),
    (2, "Cafe", "Food", "Out", None),
]


def built(spark):
    texts = [("FUEL MART 12", "-50.00"), ("fuel mart", "-12.00"), ("FUEL MART", "-65.00"), ("FUEL MART", "10.00"), ("TST* CAFE ROMA", "-8.00"), ("XQ*77 RAW TEXT", "-3.00"), ("BLANK STORE", "-4.00")]
    rows = [(1, 10, i, text, amount) for i, (text, amount) in enumerate(texts)]
    rows += [(2, 20, 1, "CAFE", "-1.00"), (2, 20, 2, "SQ *NEW PLACE", "-2.00"), (2, 20, 3, "", "-3.00"), (2, 20, 4, "caf", "-3.00")]
    rows = [(*r[:3], dt.date(2024, 3, 1), r[3], "Sale", D(r[4]), dt.datetime(2024, 4, 1)) for r in rows]
    loaded = spark.createDataFrame(rows, "ledger_id long, export_id long, row_no int, date date, description string, type string, amount decimal(18,2), file_time timestamp")
    rules = spark.createDataFrame(RULES, "ledger_id long, store string, category string, sub_category string, note string")
    trips = spark.createDataFrame([(2, dt.date(2024, 3, 1), dt.date(2024, 3, 2), "Lake")], "ledger_id long, start_date date, end_date date, label string")
    return loaded, rules, trips


def cells(df):
    return {(r["export_id"], r["row_no"]): (r["store"], r["category"], r["sub_category"], r["notes"], r["travel"]) for r in df.collect()}


FIRST = {
    (10, 0): ("Fuel Mart", "Gas", None, "n2", None),
    (10, 1): ("Fuel Mart", "Food", "In", "n1", None),
    (10, 2): ("Fuel Mart", "Gas", None, "n2", None),
    (10, 3): ("Fuel Mart", "Food", "In", "n1", None),
    (10, 4): ("Cafe", "Food", "Out", None, None),
    (10, 5): ("Odd Name", "Bills", None, "XQ*77 RAW TEXT", None),
    (10, 6): (" ", "Health", None, "BLANK STORE", None),
}


def test_a_household_without_unknown_merchants_posts_and_another_is_held(spark):
    loaded, rules, trips = built(spark)
    posted, unknown = build_strict_ledger(loaded, rules, trips)
    assert cells(posted) == FIRST
    assert sorted((r["ledger_id"], r["description"], r["n_rows"]) for r in unknown.collect()) == [(2, "", 1), (2, "Caf", 1), (2, "New Place", 1)]
