"""Typed loads of export files, counting overlapping and resent files once.

Exports land as files (``export_id``) of lines (``row_no``). Monthly files
overlap, some files arrive twice whole, and some arrive months late. A load
keeps a row unless an earlier file of the same household (and account)
already kept a row with the same key; then every row of that key in the
later file is dropped, while real twins inside one file are all kept.

That rule reduces to: *rows of a key are kept only from the first file, in
(file_time, export_id) order, that holds the key.* So a load is one shuffle
on the key, a duplicate drop of resent lines inside each key partition, and
a window minimum of the file order over the key. No state from earlier runs
is needed, and the result does not depend on how files were batched.

Rows whose date or amount cannot be parsed go to a quarantine table instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, QUANTITY, parse_date, parse_money, strip_ws


@dataclass(frozen=True)
class LoadResult:
    """Rows kept by a load, and rows set aside because a date or amount is bad.

    ``valid`` holds every typed row with a date and amount, before files are
    reduced. Each row it has and ``kept`` lacks repeats the key of a kept
    row of its household, so per-household facts of dates or texts (the
    latest month, the set of texts) are the same in both, and can be read
    from ``valid`` without the load's shuffle.
    """

    kept: DataFrame
    quarantine: DataFrame
    valid: DataFrame


def _file_order() -> Column:
    return F.struct(F.col("file_time"), F.col("export_id"))


def first_file_wins(
    rows: DataFrame, key_cols: list[str], key_exprs: dict[str, Column] | None = None, saved: DataFrame | None = None
) -> DataFrame:
    """Keeps rows of each key only from the first file that holds the key.

    ``rows`` must carry ``export_id``, ``row_no`` and ``file_time``. Keys are
    compared NULL-equal-NULL (NULLs group together in partitioning). Resent
    copies of a line (same ``export_id`` and ``row_no``) are reduced to one.
    Helper key columns given in ``key_exprs`` are added, used and dropped.
    ``saved`` has the keys that are already saved; their rows are all dropped.
    """
    key_exprs = key_exprs or {}
    df = rows.withColumns(key_exprs) if key_exprs else rows
    order = _file_order()
    if saved is not None:
        # saved keys take part as the earliest file, so that they need no shuffles of their own for a join
        keys = saved.select(*key_cols, F.lit(False).alias("_new"))
        df = df.withColumn("_new", F.lit(True)).unionByName(keys, allowMissingColumns=True)
        order = F.struct("_new", "file_time", "export_id")
    # One shuffle on the key; the copy drop and the window below reuse it.
    # Resent lines are exact copies, so a hash distinct over all columns drops them.
    df = df.repartition(*key_cols).distinct()
    first = F.min(order).over(Window.partitionBy(*key_cols))
    kept = df.withColumn("_first", first).filter(order == F.col("_first"))
    if saved is not None:
        kept = kept.filter("_new").drop("_new")
    return kept.drop("_first", *key_exprs.keys())


def _split_quarantine(typed: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return typed.filter(ok), typed.filter(~ok)


def type_card_rows(card_rows: DataFrame) -> DataFrame:
    """Card lines with a parsed date and amount; text columns as given."""
    return card_rows.select(
        "ledger_id",
        "export_id",
        "row_no",
        parse_date("transaction_date").alias("date"),
        "description",
        "type",
        parse_money("amount").alias("amount"),
        "file_time",
    )


def load_card_exports(card_rows: DataFrame) -> LoadResult:
    """Card transactions per household, overlapping and resent files counted once.

    Key: (date, description trimmed, amount) per ledger; case and inner
    spaces count. Columns: ledger_id, export_id, row_no, date, description,
    type, amount (signed as exported), file_time.
    """
    typed = type_card_rows(card_rows)
    good, bad = _split_quarantine(typed, ["date", "amount"])
    kept = first_file_wins(
        good,
        ["ledger_id", "date", "_desc_key", "amount"],
        {"_desc_key": strip_ws("description")},
    )
    return LoadResult(kept, bad.dropDuplicates(["export_id", "row_no"]), good)


def type_bank_rows(bank_rows: DataFrame) -> DataFrame:
    """Bank lines with a parsed date and amount (``-$`` is negative)."""
    return bank_rows.select(
        "ledger_id",
        "account_kind",
        "export_id",
        "row_no",
        parse_date("date").alias("date"),
        "description",
        "type",
        parse_money("amount").alias("amount"),
        "file_time",
    )


def load_bank_exports(bank_rows: DataFrame) -> LoadResult:
    """Checking and savings transactions, keeping only rows not saved from earlier files.

    Files are ordered per ledger and account kind; the key is (date, amount),
    so the description is not part of it.
    """
    typed = type_bank_rows(bank_rows)
    good, bad = _split_quarantine(typed, ["date", "amount"])
    kept = first_file_wins(good, ["ledger_id", "account_kind", "date", "amount"])
    return LoadResult(kept, bad.dropDuplicates(["export_id", "row_no"]), good)


def type_broker_rows(broker_rows: DataFrame) -> DataFrame:
    """Brokerage lines typed: date, quantity and price (6 places), amount (money).

    Commission, fees, accrued interest, security type and description and
    settlement date are dropped.
    """
    return broker_rows.select(
        "ledger_id",
        "export_id",
        "row_no",
        parse_date("run_date").alias("date"),
        "account",
        "action",
        "symbol",
        parse_money("quantity", QUANTITY).alias("quantity"),
        parse_money("price", QUANTITY).alias("price"),
        parse_money("amount", MONEY).alias("amount"),
        "file_time",
    )


def load_broker_exports(broker_rows: DataFrame) -> LoadResult:
    """Brokerage activity, overlapping and resent files counted once.

    Key per ledger: (date, account, action, symbol, quantity, amount), NULL
    equal to NULL.
    """
    typed = type_broker_rows(broker_rows)
    good, bad = _split_quarantine(typed, ["date", "amount"])
    kept = first_file_wins(good, ["ledger_id", "date", "account", "action", "symbol", "quantity", "amount"])
    return LoadResult(kept, bad.dropDuplicates(["export_id", "row_no"]), good)
