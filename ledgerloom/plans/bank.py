"""Checking and savings jobs.

The bank load keeps, per household and account kind, only rows whose
(date, amount) was not kept from an earlier file. Checking rows then get a
category path from the household's aliases and the shared tree, and
transfers to savings are split by the current savings split. Savings rows
are labelled and summarised by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, month_start
from ledgerloom.operators.banking import (
    OverrideRule,
    allocate_buckets,
    apply_overrides,
    category_keys,
    collapse_twins,
    expand_paths,
    label_savings,
    latest_split,
    resolve_paths,
    running_balance,
)
from ledgerloom.operators.transfers import pair_transfers
from ledgerloom.session import run_dir
from ledgerloom.sources.config import alias_keys, typed_splits
from ledgerloom.sources.exports import LoadResult, load_bank_exports, type_bank_rows
from ledgerloom.sources.sinks import write_table
from ledgerloom.sources.tables import read_table

BANK_COLUMNS = ["ledger_id", "account_kind", "export_id", "row_no", "date", "description", "type", "amount"]
CHECKING_COLUMNS = [
    "ledger_id",
    "export_id",
    "row_no",
    "date",
    "description",
    "amount",
    "level1",
    "level2",
    "level3",
    "source_amount",
    "matched",
]

# Boundary between saved history and incoming files for the content comparison.
DEFAULT_CUT = dt.datetime(2024, 1, 1)

# Override rules for checking rows, in order: broker transfers are investing;
# a fixed broker amount is an IRA contribution; broker rows with a 401K or IRA
# leaf are retirement; card and betting payments are spending.
DEFAULT_OVERRIDES = (
    OverrideRule(sets={"level1": "Investing"}, pattern="broker"),
    OverrideRule(sets={"level3": "Roth IRA"}, pattern="broker", amount="-500.00"),
    OverrideRule(sets={"level2": "Retirement"}, pattern="broker", level3_pattern="401K|IRA"),
    OverrideRule(sets={"level1": "Spending"}, pattern="credit card|card payment|gaming|betting"),
)


# ---------------------------------------------------------------------------
# DataFrame-level pipeline


def checking_rows(kept: DataFrame, aliases: DataFrame, paths: DataFrame) -> DataFrame:
    """Checking rows before splitting, with ``key`` and the category levels."""
    rows = kept.filter(F.col("account_kind") == "checking")
    keyed = category_keys(rows, alias_keys(aliases))
    return resolve_paths(keyed, paths)


def build_checking_ledger(kept: DataFrame, aliases: DataFrame, paths: DataFrame, splits: DataFrame) -> DataFrame:
    """The checking ledger: category levels and savings transfers split into buckets."""
    rows = checking_rows(kept, aliases, paths)
    split = allocate_buckets(rows, latest_split(splits))
    return split.withColumn("matched", F.col("level1").isNotNull()).select(*CHECKING_COLUMNS)


def split_problems(splits: DataFrame) -> DataFrame:
    """Households whose current savings split does not total 1."""
    latest = latest_split(splits)
    return latest.filter(~F.col("valid")).select("ledger_id", "date_started", "total").distinct()


def build_savings_ledger(kept: DataFrame) -> DataFrame:
    """Labelled savings rows."""
    rows = kept.filter(F.col("account_kind") == "savings")
    return label_savings(rows).select("ledger_id", "export_id", "row_no", "date", "amount", "type", "description", "matched")


def savings_monthly(ledger: DataFrame) -> DataFrame:
    """Signed savings amounts and row counts per household, month and type."""
    return ledger.groupBy("ledger_id", month_start("date").alias("month"), "type").agg(
        F.sum("amount").cast("decimal(18,2)").alias("amount"), F.count(F.lit(1)).alias("n_rows")
    )


def new_rows_by_content(incoming: DataFrame, history: DataFrame, cols: list[str]) -> DataFrame:
    """Incoming rows equal to no history row in every listed column, NULL equal to NULL.

    Copies inside ``incoming`` all survive; one history row suppresses all
    its copies. An anti join, not a multiset difference.
    """
    h = history.select(*cols).distinct()
    cond = None
    for c in cols:
        t = incoming[c].eqNullSafe(h[c])
        cond = t if cond is None else cond & t
    return incoming.join(h, cond, "left_anti")


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _load(spark: SparkSession, root: str) -> LoadResult:
    return load_bank_exports(read_table(spark, root, "bank_rows"))


def bank_export_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking and savings rows not saved from earlier files; written and read back."""
    load = _load(spark, root)
    base = run_dir(spark, "bank_transactions")
    write_table(load.kept.select(*BANK_COLUMNS, "file_time"), f"{base}/kept", cluster_by=["ledger_id"])
    write_table(load.quarantine, f"{base}/quarantine")
    return spark.read.schema(load.kept.select(*BANK_COLUMNS, "file_time").schema).parquet(f"{base}/kept").select(*BANK_COLUMNS)


def bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """The checking and savings lines that both ledgers are built from."""
    return _load(spark, root).kept


def _checking(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    return checking_rows(
        bank_lines(spark, root) if lines is None else lines,
        read_table(spark, root, "description_aliases"),
        read_table(spark, root, "category_paths"),
    )


def checking_ledger_query(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """The checking ledger, written with a report of households whose split does not total 1.

    ``lines`` may give the folder's :func:`bank_lines`, so that several jobs load them once.
    """
    splits = typed_splits(read_table(spark, root, "savings_splits"))
    rows = _checking(spark, root, lines)
    ledger = allocate_buckets(rows, latest_split(splits)).withColumn("matched", F.col("level1").isNotNull()).select(*CHECKING_COLUMNS)
    base = run_dir(spark, "checking_ledger")
    write_table(split_problems(splits), f"{base}/split_problems")
    write_table(ledger, f"{base}/ledger", cluster_by=["ledger_id"])
    return spark.read.schema(ledger.schema).parquet(f"{base}/ledger").select(*CHECKING_COLUMNS)


def category_months(ledger: DataFrame) -> DataFrame:
    """Checking money in and out per household, calendar month and category path.

    Savings transfers count per bucket (level 2) after the split. Rows
    without a category path are grouped under NULL levels, so every amount
    is counted once. A grouped aggregate with partial aggregation before
    the shuffle; a busy household spreads over its months and paths.
    """
    amount = F.col("amount")
    return ledger.groupBy("ledger_id", month_start("date").alias("month"), "level1", "level2", "level3").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY).alias("money_in"),
        F.coalesce(-F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(MONEY).alias("money_out"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def category_months_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking money in and out per household, month and three-level category path."""
    splits = typed_splits(read_table(spark, root, "savings_splits"))
    return category_months(allocate_buckets(_checking(spark, root), latest_split(splits)))


def bucket_balances(ledger: DataFrame, level1: str = "Savings") -> DataFrame:
    """Running total moved into each savings bucket, per household, from the split checking transfers.

    A transfer out of checking (negative there) adds to its bucket, and one
    back into checking takes from it. Rows in date order, ties by file and
    line. Columns: ``ledger_id, bucket, date, export_id, row_no, moved, balance``.
    """
    moves = ledger.filter(F.coalesce(F.col("level1") == level1, F.lit(False)) & F.col("level2").isNotNull()).select(
        "ledger_id", F.col("level2").alias("bucket"), "date", "export_id", "row_no", (-F.col("amount")).cast(MONEY).alias("moved")
    )
    out = running_balance(moves, ["ledger_id", "bucket"], ["date", "export_id", "row_no"], value="moved")
    return out.select("ledger_id", "bucket", "date", "export_id", "row_no", "moved", "balance")


def bucket_balances_query(spark: SparkSession, root: str) -> DataFrame:
    """Running total moved into each household's savings buckets by checking transfers."""
    splits = typed_splits(read_table(spark, root, "savings_splits"))
    return bucket_balances(allocate_buckets(_checking(spark, root), latest_split(splits)))


def savings_allocation_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking transfers to savings, split into one row per bucket."""
    splits = typed_splits(read_table(spark, root, "savings_splits"))
    rows = _checking(spark, root).filter(F.col("level1") == "Savings")
    return allocate_buckets(rows, latest_split(splits)).select("export_id", "row_no", "level2", "amount", "source_amount")


def latest_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Each household's current savings split with its total and validity."""
    latest = latest_split(typed_splits(read_table(spark, root, "savings_splits")))
    return latest.select("ledger_id", "bucket", "share", "date_started", "total", "valid")


def category_path_query(spark: SparkSession, root: str) -> DataFrame:
    """Category path of every distinct bank description per household."""
    desc = read_table(spark, root, "bank_rows").select("ledger_id", "description").distinct()
    keyed = category_keys(desc, alias_keys(read_table(spark, root, "description_aliases")))
    out = resolve_paths(keyed, read_table(spark, root, "category_paths"))
    return out.select("ledger_id", "description", "key", "level1", "level2", "level3", F.col("depth").cast("int").alias("depth"))


def category_expand_query(spark: SparkSession, root: str) -> DataFrame:
    """Every category path that each household's bank descriptions can stand for."""
    desc = read_table(spark, root, "bank_rows").select("ledger_id", "description").distinct()
    keyed = category_keys(desc, alias_keys(read_table(spark, root, "description_aliases")))
    out = expand_paths(keyed, read_table(spark, root, "category_paths"))
    return out.select("ledger_id", "description", "key", "level1", "level2", "level3", "n_paths")


def savings_ledger_query(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """The labelled savings ledger, written and read back; ``lines`` may give the folder's :func:`bank_lines`."""
    ledger = build_savings_ledger(bank_lines(spark, root) if lines is None else lines)
    path = run_dir(spark, "savings_ledger")
    write_table(ledger, path, cluster_by=["ledger_id"])
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger.columns)


def savings_monthly_query(spark: SparkSession, root: str) -> DataFrame:
    """Savings amounts per household, month and type."""
    return savings_monthly(build_savings_ledger(_load(spark, root).kept))


def new_rows_by_content_query(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Bank rows of files from ``cut`` on that repeat no earlier row in every data column."""
    typed = type_bank_rows(read_table(spark, root, "bank_rows"))
    typed = typed.filter(F.col("date").isNotNull() & F.col("amount").isNotNull())
    cut_lit = F.lit(cut).cast("timestamp_ntz")
    history = typed.filter(F.col("file_time") < cut_lit)
    incoming = typed.filter(F.col("file_time") >= cut_lit)
    cols = ["ledger_id", "account_kind", "date", "description", "amount", "type"]
    return new_rows_by_content(incoming, history, cols).select(
        "export_id", "row_no", "ledger_id", "account_kind", "date", "description", "amount", "type"
    )


def checking_overrides_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking rows before splitting with the ordered override rules applied."""
    rows = _checking(spark, root)
    out = apply_overrides(rows, DEFAULT_OVERRIDES)
    return out.select("ledger_id", "export_id", "row_no", "date", "description", "amount", "level1", "level2", "level3")


def savings_twins_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking rows with repeated savings transfers collapsed to the first."""
    return collapse_twins(_checking(spark, root)).select("export_id", "row_no", "ledger_id", "date", "amount", "level1")


def monthly_checking_flows(kept: DataFrame) -> DataFrame:
    """Checking money in and out per household and calendar month."""
    rows = kept.filter(F.col("account_kind") == "checking")
    return rows.groupBy("ledger_id", month_start("date").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("checking_in"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("checking_out"),
    )


def description_level(expanded: DataFrame, level1: str) -> DataFrame:
    """Descriptions whose category paths all lie under ``level1``: ``ledger_id, description``."""
    every = F.bool_and(F.coalesce(F.col("level1") == level1, F.lit(False)))
    return expanded.groupBy("ledger_id", "description").agg(every.alias("_all")).filter("_all").drop("_all")


def transfer_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Checking transfers to savings paired with their arrival in the savings account."""
    kept = _load(spark, root).kept
    saving = description_level(category_expand_query(spark, root), "Savings")
    outgoing = kept.filter("account_kind = 'checking' and amount < 0").join(saving, ["ledger_id", "description"], "left_semi")
    incoming = kept.filter("account_kind = 'savings' and type = 'Transfer' and amount > 0")
    return pair_transfers(outgoing.withColumn("amount", (-F.col("amount")).cast(MONEY)), incoming)
