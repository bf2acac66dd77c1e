"""Rewrites, amount bands, path expansion, line numbers and display copies on small built rows."""

from decimal import Decimal

import pytest

from ledgerloom.functions import strip_tokens, title_case
from ledgerloom.functions.text import CARD_REWRITES, rewrite_text
from ledgerloom.operators.banking import expand_paths, resolve_paths
from ledgerloom.operators.merchants import recategorize_by_amount
from ledgerloom.sources.sinks import export_report, read_report


def test_rewrites_apply_in_order(spark):
    texts = ["INTEREST CHARGE ON PURCHASES", "Payment Thank You-Mobile", "SQ *SHOP.COM 12", "xcom", " ANNUAL MEMBERSHIP FEE ", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(strip_tokens(rewrite_text(title_case("t"), CARD_REWRITES))).collect()]
    assert got == ["Fees", "Credit Card Paid", "Shop 12", "Xcom", "Fees", ""]


def test_only_amounts_in_the_band_become_fuel(spark):
    rules = spark.createDataFrame([(1, "Mart", "Food"), (1, "Mart", "Gas"), (1, "Mart", "Gas"), (1, "Shop", "Food")], "ledger_id long, store string, category string")
    spent = ["44.99", "45.00", "65.00", "65.01", None]
    rows = [(1, "Mart", "Food", "In", True, s and Decimal(s)) for s in spent] + [(1, "Shop", "Food", "In", True, Decimal(50)), (2, "Mart", "Food", "In", True, Decimal(50)), (1, "Mart", None, None, False, Decimal(50))]
    txns = spark.createDataFrame(rows, "ledger_id long, store string, category string, sub_category string, matched boolean, spent decimal(18,2)")
    moved = recategorize_by_amount(txns, rules).filter("category = 'Gas'").collect()
    assert sorted((str(r["spent"]), r["sub_category"]) for r in moved) == [("45.00", None), ("65.00", None)]
    assert recategorize_by_amount(txns, rules).count() == len(rows)


def test_paths_at_the_deepest_level_are_listed(spark):
    paths = [("Home", "Utilities", "Power"), ("Home", "Utilities", "Water"), ("Home", "Utilities", "Water"), ("Car", "Fuel", None), ("Savings", "Car", None)]
    keys = spark.createDataFrame([("Utilities",), ("Power",), ("Car",), ("None",)], "key string")
    got = expand_paths(keys, spark.createDataFrame(paths, "level1 string, level2 string, level3 string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [("Utilities", *paths[0], 2), ("Utilities", *paths[1], 2), ("Power", *paths[0], 1), ("Car", *paths[4], 1), ("None", None, None, None, 0)])
    )


def test_display_copies_keep_spaces_and_line_breaks(spark, tmp_path):
    rows = [(" edge ", 'a "b", c'), ("two\nlines", ""), ("back\\slash", ",")]
    copy = spark.createDataFrame(rows, "a string, b string")
    export_report(copy, str(tmp_path / "report"))
    assert sorted(tuple(r) for r in read_report(spark, str(tmp_path / "report"), copy.schema).collect()) == sorted(rows)


def test_a_key_under_several_categories_takes_the_first(spark):
    paths = [("Transport", "Car", "Fuel"), ("Transport", "Car", "Loan"), ("Savings", "Car", None), ("Home", "Rent", None), ("Health", "Care", "Dental"), ("Home", None, "Rent")]
    tree = spark.createDataFrame(paths, "level1 string, level2 string, level3 string")
    keys = spark.createDataFrame([(k,) for k in ("Car", "Care", "Rent", "Home", "?")], "key string")
    got = {r["key"]: (r["depth"], r["level1"], r["level2"], r["level3"]) for r in resolve_paths(keys, tree).collect()}
    assert got == {"Car": (2, "Savings", "Car", None), "Care": (2, "Health", "Care", "Dental"), "Rent": (3, "Home", None, "Rent"), "Home": (1, "Home", None, None), "?": (None, None, None, None)}
