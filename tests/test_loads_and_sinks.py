"""Properties of the export loads, the versioned sinks, sheet grids, reviews and the streaming load.

All inputs are small rows built here; they include resent files, twins,
junk amounts and dates, blank cells and short sheet rows.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.merchants import category_choices
from ledgerloom.plans.card import apply_reviews
from ledgerloom.sources.exports import first_file_wins, load_card_exports
from ledgerloom.sources.sinks import read_latest, write_table, write_version
from ledgerloom.streaming.ingest import CARD_FEED, ingest_exports, read_ledger

RAW = "export_id bigint, row_no int, ledger_id bigint, file_time timestamp, transaction_date string, description string, type string, amount string"


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 2, day)


def raw_rows():
    """Made-up card lines: two overlapping monthly files, a resent file, twins, junk and a second household."""
    return [
        # household 1, January file (arrived Feb 1)
        (10, 1, 1, t(1), "01/30/2024", "CAFE", "Sale", "-5.00"),
        (10, 2, 1, t(1), "01/30/2024", "CAFE", "Sale", "-5.00"),  # a real twin purchase
        (10, 3, 1, t(1), "01/31/2024", "MART", "Sale", "-20.00"),
        (10, 4, 1, t(1), "01/31/2024", "BAD", "Sale", "N/A"),
        # household 1, next file repeats Jan 30-31 and adds February
        (11, 1, 1, t(20), "01/30/2024", "CAFE", "Sale", "-5.00"),
        (11, 2, 1, t(20), "01/31/2024", " MART ", "Sale", "-20.00"),
        (11, 3, 1, t(20), "02/02/2024", "SHOP", "Sale", "-1,234.50"),
        (11, 4, 1, t(20), "--", "SHOP", "Sale", "-3.00"),
        # file 10 resent whole, later
        (12, 1, 1, t(25), "01/30/2024", "CAFE", "Sale", "-5.00"),
        (12, 2, 1, t(25), "01/30/2024", "CAFE", "Sale", "-5.00"),
        (12, 3, 1, t(25), "01/31/2024", "MART", "Sale", "-20.00"),
        # household 2 shares texts and dates but nothing is saved for it yet
        (20, 1, 2, t(25), "01/30/2024", "CAFE", "Sale", "-5.00"),
        (20, 1, 2, t(25), "01/30/2024", "CAFE", "Sale", "-5.00"),  # a copied line
    ]


def keys(df):
    return sorted((r["ledger_id"], r["export_id"], r["row_no"]) for r in df.collect())


def test_load_counts_overlapping_and_resent_files_once(spark):
    load = load_card_exports(spark.createDataFrame(raw_rows(), RAW))
    assert keys(load.kept) == [(1, 10, 1), (1, 10, 2), (1, 10, 3), (1, 11, 3), (2, 20, 1)]
    assert sorted((r["export_id"], r["row_no"]) for r in load.quarantine.collect()) == [(10, 4), (11, 4)]
    amounts = {(r["export_id"], r["row_no"]): r["amount"] for r in load.kept.collect()}
    assert amounts[(11, 3)] == D("-1234.50")


def test_loading_twice_equals_loading_once_and_households_stand_alone(spark):
    once = load_card_exports(spark.createDataFrame(raw_rows(), RAW)).kept
    twice = load_card_exports(spark.createDataFrame(raw_rows() + raw_rows(), RAW)).kept
    alone = load_card_exports(spark.createDataFrame([r for r in raw_rows() if r[2] == 1], RAW)).kept
    assert keys(once) == keys(twice)
    assert keys(once.filter("ledger_id = 1")) == keys(alone)


def test_load_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(raw_rows(), RAW)
    assert keys(load_card_exports(df.repartition(7)).kept) == keys(load_card_exports(df.coalesce(1)).kept)


def test_versioned_write_replaces_whole_and_ignores_uncommitted(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    table = f"{base}/ledger"
    assert read_latest(spark, table) is None
    write_version(spark.range(5).withColumn("ledger_id", F.col("id") % 2), table, ["ledger_id"])
    write_version(spark.range(3).withColumn("ledger_id", F.col("id") % 2), table, ["ledger_id"])
    assert sorted(r["id"] for r in read_latest(spark, table).collect()) == [0, 1, 2]
    # A version whose files landed but which was never committed is not read.
    write_table(spark.range(9).withColumn("ledger_id", F.lit(0)), f"{table}/versions/999999999999999-unfinished", ["ledger_id"])
    assert read_latest(spark, table).count() == 3


GRID = "ledger_id bigint, sheet string, row_no int, cells array<string>"


def upload_sheet(spark):
    rows = [
        (1, "s1", 1, ["Card", "", "", "", "Bank", "", "Broker"]),
        (1, "s1", 2, ["Date", "Amount", "", "Memo", "Date", "Amount", "Action"]),
        (1, "s1", 3, ["01/01/2024", "-5.00", "", "", "01/02/2024", "10.00", "BUY"]),
        (1, "s1", 4, ["01/03/2024", "-6.00", "", "  "]),  # short row: bank and broker blank
        (1, "s1", 5, ["", "", "", "", "01/04/2024", "11.00"]),  # card blank here
        # another household lays the bank section out in another order
        (2, "s1", 1, ["Bank", "", "Card", "", ""]),
        (2, "s1", 2, ["Amount", "Date", "Date", "Amount", "Memo"]),
        (2, "s1", 3, ["7.00", "02/01/2024", "02/02/2024", "-1.00"]),
    ]
    return spark.createDataFrame(rows, GRID)


def test_apply_reviews_keeps_valid_latest_choices(spark):
    ledger = spark.createDataFrame(
        [(1, 10, 1, "Shopping", None, "n"), (1, 10, 2, "Shopping", "Old", "n"), (1, 10, 3, "Shopping", None, None)],
        "ledger_id bigint, export_id bigint, row_no int, category string, sub_category string, notes string",
    )
    rules = spark.createDataFrame(
        [(1, "A", "Food"), (1, "B", "Home"), (1, "C", "Shopping"), (1, "D", "Home")], "ledger_id bigint, store string, category string"
    )
    choices = category_choices(rules)
    assert sorted((r["choice_no"], r["category"]) for r in choices.collect()) == [(1, "Food"), (2, "Home")]
    decisions = spark.createDataFrame(
        [
            (1, 10, 1, 2, "", dt.datetime(2025, 1, 1)),
            (1, 10, 2, 1, "first", dt.datetime(2025, 1, 1)),
            (1, 10, 2, 2, "second", dt.datetime(2025, 1, 2)),
            (1, 10, 3, 9, "out of range", dt.datetime(2025, 1, 3)),
        ],
        "ledger_id bigint, export_id bigint, row_no int, choice_no int, note string, decided_at timestamp",
    )
    got = {r["row_no"]: (r["category"], r["sub_category"], r["notes"], r["reviewed"]) for r in apply_reviews(ledger, decisions, choices).collect()}
    assert got == {
        1: ("Shopping", "Home", "", True),
        2: ("Shopping", "Home", "second", True),
        3: ("Shopping", None, None, False),
    }


def test_streaming_load_equals_batch_load_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    inbox, table, quarantine, checkpoint = (os.path.join(base, p) for p in ("inbox", "ledger", "quarantine", "checkpoint"))
    rows = raw_rows()
    df = spark.createDataFrame(rows, RAW)
    by_file = {e: df.filter(F.col("export_id") == e) for e in (10, 11, 12, 20)}
    by_file[10].coalesce(1).write.parquet(f"{inbox}/f1")
    ingest_exports(spark, f"{inbox}/*", df.schema, CARD_FEED, table, quarantine, checkpoint, max_files_per_trigger=1)
    # Restart with later files, a resent file and the same file landed again under a new name.
    by_file[11].coalesce(1).write.parquet(f"{inbox}/f2")
    by_file[12].coalesce(1).write.parquet(f"{inbox}/f3")
    by_file[10].coalesce(1).write.parquet(f"{inbox}/f4")
    by_file[20].coalesce(1).write.parquet(f"{inbox}/f5")
    ingest_exports(spark, f"{inbox}/*", df.schema, CARD_FEED, table, quarantine, checkpoint, max_files_per_trigger=2)
    # A run with nothing new changes nothing.
    ingest_exports(spark, f"{inbox}/*", df.schema, CARD_FEED, table, quarantine, checkpoint)
    typed = CARD_FEED.type_rows(df).select(*CARD_FEED.columns).schema
    streamed = read_ledger(spark, table, CARD_FEED, typed)
    assert keys(streamed) == keys(load_card_exports(df).kept)


def test_clustered_table_has_few_files_however_many_households(spark, tmp_path):
    rows = spark.range(2000).withColumn("ledger_id", F.col("id") % 500).repartition(8)
    write_table(rows, str(tmp_path / "t"), cluster_by=["ledger_id"])
    assert len(list((tmp_path / "t").rglob("*.parquet"))) <= 8
    read = spark.read.parquet(str(tmp_path / "t"))
    assert sorted(map(tuple, read.collect())) == [(i, i % 500) for i in range(2000)]
    files = read.select("ledger_id", F.input_file_name().alias("file")).distinct()
    assert files.count() == 500


def test_saved_keys_are_dropped_in_the_shuffle_of_the_load(spark, capsys):
    rows = spark.createDataFrame([(1, 1, 5, "a"), (1, 2, 5, "b"), (2, 1, 6, "b"), (2, 2, 6, None), (2, 3, 6, "c"), (2, 4, 6, "c")], "export_id long, row_no int, file_time int, key string")
    saved = spark.createDataFrame([("a",), (None,), ("a",), ("z",)], "key string")
    kept = first_file_wins(rows, ["key"], saved=saved)
    kept.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert kept.columns == rows.columns
    assert sorted((r["export_id"], r["row_no"]) for r in kept.collect()) == [(1, 2), (2, 3), (2, 4)]
