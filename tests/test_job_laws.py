"""Laws the jobs must keep on the test tables, where no SQL states the whole result.

Each law is checked on the medium tables and on the small tables with
nulls, repeated rows and repeated keys.
"""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import bank, card
from ledgerloom.plans import budgets as plans_budgets
from ledgerloom.sources.config import budgets, closing_days, typed_trips
from ledgerloom.sources.exports import load_card_exports
from ledgerloom.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_strict_flow_posts_exactly_the_households_without_unknown_merchants(spark, root):
    loaded = card.card_export_load_query(spark, root)
    posted = card.card_ledger_strict_query(spark, root)
    held = card.strict_hold_query(spark, root)
    all_ids = {r[0] for r in loaded.select("ledger_id").distinct().collect()}
    held_ids = {r[0] for r in held.select("ledger_id").collect()}
    posted_ids = {r[0] for r in posted.select("ledger_id").distinct().collect()}
    assert not posted_ids & held_ids
    assert posted_ids | held_ids == all_ids
    per_ledger = loaded.filter(F.col("ledger_id").isin(list(posted_ids) or [-1])).count()
    assert posted.count() == per_ledger


def test_spent_minus_refunded_is_the_purchase_positive_amount(spark, root):
    split = card.refund_split_query(spark, root)
    signed = card.card_normalize_query(spark, root).select("export_id", "row_no", "amount")
    j = split.join(signed, ["export_id", "row_no"])
    diff = F.coalesce(F.col("spent"), F.lit(0)) - F.coalesce(F.col("refunded"), F.lit(0)) - F.col("amount")
    assert j.count() == split.count()
    assert j.filter(diff != 0).count() == 0
    assert split.filter(F.col("spent").isNotNull() & F.col("refunded").isNotNull()).count() == 0


def test_savings_allocation_keeps_each_transfer_total(spark, root):
    alloc = bank.savings_allocation_query(spark, root)
    per_row = alloc.groupBy("export_id", "row_no").agg(F.sum("amount").alias("parts"), F.min("source_amount").alias("source"))
    assert per_row.filter(F.col("parts") != F.col("source")).count() == 0


def test_card_ledger_rows_do_not_depend_on_other_households(spark, data_dir):
    root = f"{data_dir}/odd"
    ledger = card.ledger_frame(spark, root)
    some = ledger.select("ledger_id").distinct().orderBy("ledger_id").limit(1).collect()[0][0]
    cols = [c for c in ledger.columns if c != "ledger_id"]
    alone = card.build_card_ledger(
        load_card_exports(read_table(spark, root, "card_rows").filter(F.col("ledger_id") == some)).kept,
        read_table(spark, root, "merchant_rules").filter(F.col("ledger_id") == some),
        typed_trips(read_table(spark, root, "trips")),
        closing_days(read_table(spark, root, "key_days")),
    )
    mine = ledger.filter(F.col("ledger_id") == some).select(*cols)
    assert mine.exceptAll(alone.select(*cols)).count() == 0 and alone.select(*cols).exceptAll(mine).count() == 0


def test_checking_category_months_count_every_ledger_amount_once(spark, root):
    ledger = bank.checking_ledger_query(spark, root)
    months = bank.category_months_query(spark, root)
    total = ledger.agg(F.sum("amount")).first()[0]
    net = months.agg(F.sum(F.col("money_in") - F.col("money_out"))).first()[0]
    assert total == net
    assert months.agg(F.sum("n_rows")).first()[0] == ledger.count()


def test_bucket_balances_end_at_each_bucket_total(spark, root):
    bal = bank.bucket_balances_query(spark, root)
    keys = ["ledger_id", "bucket"]
    totals = bal.groupBy(*keys).agg(F.sum("moved").alias("total"), F.max(F.struct("date", "export_id", "row_no")).alias("last"))
    last = bal.join(totals, keys).filter(F.struct("date", "export_id", "row_no") == F.col("last"))
    assert last.filter(F.col("balance") != F.col("total")).count() == 0
    assert last.count() == totals.count()


def test_cycle_only_ledger_gives_the_same_budget_against_actual(spark, root):
    closing = closing_days(read_table(spark, root, "key_days"))
    budget_rows = budgets(read_table(spark, root, "budget_lines"))
    as_of = plans_budgets.DEFAULT_AS_OF
    full = plans_budgets.build_budget_vs_actual(card.ledger_frame(spark, root), closing, budget_rows, as_of, ())
    fast = plans_budgets.build_budget_vs_actual(plans_budgets.cycle_ledger(spark, root, closing, as_of), closing, budget_rows, as_of, ())
    assert full.count() > 0
    assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0
