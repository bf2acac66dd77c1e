"""Statements, settings checks and text rules against worked cases and direct loops."""

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.rules import apply_rules
from ledgerloom.plans.sql import sql_text
from ledgerloom.plans.statements import card_statements, card_statements_query, settings_check_query, year_statement, year_statement_query
from ledgerloom.sources.exports import load_card_exports
from ledgerloom.sources.tables import read_table
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_a_statement_starts_with_what_the_last_one_left(spark):
    lines = [(1, "2024-01", "Sale", -100), (1, "2024-01", None, -50), (1, "2024-01", "Return", 20), (1, "2024-03", "Payment", 130), (2, "2024-02", "Payment", 5)]
    frame = spark.createDataFrame([(*r[:3], D(r[3])) for r in lines], "ledger_id long, cycle string, type string, amount decimal(18,2)")
    got = sorted(tuple(r) for r in card_statements(frame).collect())
    assert got == [(1, "2024-01", 0, 150, 20, 0, 130, 3), (1, "2024-02", 130, 0, 0, 0, 130, 0), (1, "2024-03", 130, 0, 0, 130, 0, 1), (2, "2024-02", 0, 0, 0, 5, -5, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("card_statements", card_statements_query), ("faulty_settings", settings_check_query)])
def test_jobs_match_their_sql(spark, data_dir, scale, name, job):
    root = f"{data_dir}/{scale}"
    got = job(spark, root)
    found = rows_of_spark(got)
    assert found
    assert_same_rows(found, rows_of_duck(duck(root), sql_text(name), got.columns), got.columns)


def test_the_yearly_statement_counts_nothing_twice(spark):
    day = dt.date(2023, 5, 1)
    card = [(1, "Sale", "Food", D(30), None), (1, None, "Food", None, D(5)), (1, "Payment", "Bills", None, D(40)), (1, "Sale", None, D(1), None)]
    card = spark.createDataFrame([(*r[:1], day, *r[1:]) for r in card], "ledger_id long, date date, type string, category string, spent decimal(18,2), refunded decimal(18,2)")
    texts = {"pay": [("Income", "Salary")], "sav": [("Savings", "House"), ("Savings", "Car")], "card": [("Spending", "Card Payment")], "atm": [("Spending", "Cash")], "car": [("Savings", "Car"), ("Transport", "Car")], "food": [("Food", None)], "?": [(None, None)]}
    paths = spark.createDataFrame([(1, t, *p) for t, ps in texts.items() for p in ps], "ledger_id long, description string, level1 string, level2 string")
    bank = [("pay", 900), ("sav", -100), ("sav", 10), ("card", -40), ("atm", -20), ("car", -7), ("food", -2), ("?", -3)]
    bank = spark.createDataFrame([(1, day, t, D(a)) for t, a in bank], "ledger_id long, date date, description string, amount decimal(18,2)")
    got = {(r["section"], r["category"]): (r["amount"], r["n_lines"]) for r in year_statement(card, bank, paths).collect()}
    assert got == {("income", "Income"): (900, 1), ("saved", "Savings"): (90, 2), ("spending", "Spending"): (20, 1), ("unassigned", None): (-10, 2), ("spending", "Food"): (27, 3), ("spending", None): (1, 1)}


def test_the_yearly_statement_keeps_the_card_totals(spark, data_dir):
    root = f"{data_dir}/odd"
    statement = year_statement_query(spark, root)
    assert statement.groupBy("ledger_id", "year", "section", "category").count().filter("count > 1").count() == 0
    kept = load_card_exports(read_table(spark, root, "card_rows")).kept.filter("type is null or type != 'Payment'")
    only_card = statement.filter("section = 'spending' and category in ('Travel', 'Gas', 'Groceries')").agg(F.sum("n_lines")).first()[0]
    assert 0 < only_card < kept.count()


RULES = [(1, 1, ["a.b", "x|y"], "One"), (1, 2, [".COM"], None), (1, 3, ["one"], "Two (2)"), (1, 4, ["(2)"], None), (1, 5, [" "], "never"), (2, 1, ["é\\E"], "$1")]


def direct_rules(text, rules):
    hits = []
    for number, texts, becomes in rules:
        pattern = "|".join(re.escape(t) for t in texts if t.strip())
        if pattern and text is not None and re.search(pattern, text, re.I):
            hits.append(number)
            text = re.sub(pattern, "", text, flags=re.I) if becomes is None else becomes
    return text, hits


def test_rules_are_literal_ordered_and_each_households_own(spark):
    texts = ["A.B", "aXb", "q X|Y q", "shop.com", "shopXcom", "one.com", "É\\e", "", None, " ", "$1 (2)"]
    rows = spark.createDataFrame([(ledger, t) for ledger in (1, 2, 3) for t in texts if t is not None], "ledger_id long, description string")
    rules = spark.createDataFrame(RULES, "ledger_id long, rule_no int, texts array<string>, becomes string")
    got = {(r["ledger_id"], r["description"]): (r["text"], r["rule_nos"]) for r in apply_rules(rows, rules).collect()}
    own = lambda ledger: [r[1:] for r in RULES if r[0] == ledger]
    assert got == {(ledger, t): direct_rules(t, own(ledger)) for ledger in (1, 2, 3) for t in texts if t is not None}
