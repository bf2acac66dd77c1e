"""Statements and checks: card statements per cycle, yearly household statements, faulty settings, rule-based labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions import MONEY, parse_money, strip_ws
from ledgerloom.operators.banking import latest_split
from ledgerloom.operators.card import assign_cycle
from ledgerloom.operators.rules import apply_rules
from ledgerloom.operators.trips import reclassify_travel, tag_trips
from ledgerloom.plans.bank import category_expand_query
from ledgerloom.plans.card import enrich_card
from ledgerloom.sources.config import BUDGET_TYPES, closing_days, day_number, typed_splits, typed_trips
from ledgerloom.sources.exports import load_bank_exports, load_card_exports
from ledgerloom.sources.tables import read_table


def card_statements(lines: DataFrame) -> DataFrame:
    """Each household's statements from its first to its last cycle, those without lines included.

    ``lines`` has ``cycle`` and the amount as exported, purchases negative. ``closing`` is
    what the household owes.
    """
    amount, pays = F.col("amount"), F.coalesce(F.col("type") == "Payment", F.lit(False))
    total = lambda test, value: F.coalesce(F.sum(F.when(test, value)), F.lit(0)).cast(MONEY)
    sums = lines.groupBy("ledger_id", F.to_date(F.concat("cycle", F.lit("-01"))).alias("month")).agg(
        total(~pays & (amount < 0), -amount).alias("charges"),
        total(~pays & (amount > 0), amount).alias("credits"),
        total(pays, amount).alias("payments"),
        F.count("*").alias("n_txns"),
    )
    span = sums.groupBy("ledger_id").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    every = span.join(sums, ["ledger_id", "month"], "left").fillna(0)
    upto = Window.partitionBy("ledger_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("charges") - F.col("credits") - F.col("payments")
    closed = every.withColumn("closing", F.sum(change).over(upto).cast(MONEY))
    opening = (F.col("closing") - change).cast(MONEY).alias("opening")
    return closed.select("ledger_id", F.date_format("month", "yyyy-MM").alias("cycle"), opening, "charges", "credits", "payments", "closing", "n_txns")


def card_statements_query(spark: SparkSession, root: str) -> DataFrame:
    """Every household's card statements, from opening to closing balance."""
    kept = load_card_exports(read_table(spark, root, "card_rows")).kept
    return card_statements(assign_cycle(kept, closing_days(read_table(spark, root, "key_days"))))


#: Sections of the yearly statement by the first category level of a checking line; all others are spending.
SECTIONS = {"Income": "income", "Savings": "saved", "Investing": "invested"}


def year_statement(card: DataFrame, checking: DataFrame, paths: DataFrame) -> DataFrame:
    """Yearly totals per household, section and category over card and checking lines.

    ``card`` has ``category, spent, refunded``; payments of the card bill count on neither
    side. ``paths`` lists every category path of each checking description. Money going
    out is positive, but income and unassigned lines keep their sign.
    """
    def all_are(**levels: str) -> Column:
        test = F.lit(True)
        for level, value in levels.items():
            test = test & F.coalesce(F.col(level) == value, F.lit(False))
        return F.bool_and(test)

    agreed = F.when((F.min("level1") == F.max("level1")) & (F.count("level1") == F.count("*")), F.min("level1"))
    texts = paths.groupBy("ledger_id", "description").agg(agreed.alias("category"), all_are(level1="Spending", level2="Card Payment").alias("_pays"))
    bank = checking.join(texts, ["ledger_id", "description"], "left").filter(~F.coalesce("_pays", F.lit(False)))
    section = F.when(F.col("category").isNull(), "unassigned")
    for level1, name in SECTIONS.items():
        section = section.when(F.col("category") == level1, name)
    bank = bank.withColumn("section", section.otherwise("spending"))
    signed = F.when(F.col("section").isin("income", "unassigned"), F.col("amount")).otherwise(-F.col("amount"))
    zero = F.lit(0).cast(MONEY)
    bought = card.filter(~F.coalesce(F.col("type") == "Payment", F.lit(False)))
    net = F.coalesce("spent", zero) - F.coalesce("refunded", zero)
    keys = ["ledger_id", F.year("date").alias("year")]
    lines = bought.select(*keys, F.lit("spending").alias("section"), "category", net.alias("amount")).union(bank.select(*keys, "section", "category", signed))
    return lines.groupBy("ledger_id", "year", "section", "category").agg(F.sum("amount").cast(MONEY).alias("amount"), F.count("*").alias("n_lines"))


def year_statement_query(spark: SparkSession, root: str) -> DataFrame:
    """What each household earned, spent, saved and invested per year."""
    load = load_card_exports(read_table(spark, root, "card_rows"))
    card = reclassify_travel(tag_trips(enrich_card(load.kept, read_table(spark, root, "merchant_rules"), load.valid), typed_trips(read_table(spark, root, "trips"))))
    checking = load_bank_exports(read_table(spark, root, "bank_rows")).kept.filter("account_kind = 'checking'")
    return year_statement(card, checking, category_expand_query(spark, root))


def settings_check_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each household's settings that the jobs would ignore or misread, counted per table and problem."""
    table = lambda name: read_table(spark, root, name)
    no_amount = lambda column: parse_money(column).isNull()
    aliases, paths = table("description_aliases"), table("category_paths")
    known = paths.select(F.explode(F.array("level1", "level2", "level3")).alias("mapping")).distinct()
    several = aliases.groupBy("ledger_id", "description").agg(F.count_distinct("mapping").alias("n")).filter("n > 1")
    covers = F.coalesce(F.col("end_date") >= F.col("start_date"), F.lit(False))
    day = day_number("day_of_month")
    found = [
        ("merchant_rules", "blank store", table("merchant_rules").filter(F.coalesce(strip_ws("store") == "", F.lit(True)))),
        ("trips", "no days", typed_trips(table("trips")).filter(~covers)),
        ("budget_lines", "unknown type", table("budget_lines").filter(~F.coalesce(F.col("type").isin(*BUDGET_TYPES), F.lit(False)))),
        ("budget_lines", "no amount", table("budget_lines").filter(no_amount("budget"))),
        ("key_days", "no day", table("key_days").filter(~F.coalesce(day.between(1, 31), F.lit(False)))),
        ("savings_splits", "total not 1", latest_split(typed_splits(table("savings_splits"))).filter("not valid")),
        ("goal_lines", "no amount", table("goal_lines").filter(no_amount("monthly"))),
        ("description_aliases", "unknown category", aliases.join(known, "mapping", "left_anti")),
        ("description_aliases", "several mappings", aliases.join(several, ["ledger_id", "description"], "left_semi")),
    ]
    counts = [rows.groupBy("ledger_id", F.lit(name).alias("table_name"), F.lit(problem).alias("problem")).agg(F.count("*").alias("n_rows")) for name, problem, rows in found]
    out = counts[0]
    for part in counts[1:]:
        out = out.union(part)
    return out


def ruled_lines(spark: SparkSession, root: str, rules: str) -> DataFrame:
    """All card and bank lines with their text after the household's own rules, read from the saved table ``rules``."""
    card = load_card_exports(read_table(spark, root, "card_rows")).kept
    bank = load_bank_exports(read_table(spark, root, "bank_rows")).kept
    lines = lambda rows, source: rows.select(F.lit(source).alias("source"), "ledger_id", "export_id", "row_no", "description")
    ruled = apply_rules(lines(card, "card").union(lines(bank, "bank")), spark.read.parquet(rules))
    return ruled.select("source", "ledger_id", "export_id", "row_no", "text", "rule_nos")
