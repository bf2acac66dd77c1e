"""Merchant lookup: giving card transactions a store and categories.

Each household keeps its own merchant rules (store, category, sub-category,
note), written the way it likes: shorter or longer than the card text, in
any case. A rule hits when, ignoring case, its store is inside the
transaction text or the text is inside the store. Among hits the first by
(category, store, sub_category, note) in binary order wins; NULLs sort
first and the longest match does not win.

The match is a theta join, so its cost is texts x rules of one household.
It runs on *distinct* texts per household, not on transactions, and the
result is joined back on (ledger_id, text). The texts are salted, so a
household with many texts is spread over many tasks.

Rules grow with the households but compress well, so Spark would broadcast
far more of them than it expects. All joins with them are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import strip_ws

RULE_ORDER = ("category", "store", "sub_category", "note")

# Label of card payments; such rows are never reported as unknown merchants.
CARD_PAYMENT_LABEL = "Credit Card Paid"


def _rules_frame(rules: DataFrame) -> DataFrame:
    return (
        rules.select("ledger_id", "store", "category", "sub_category", "note")
        .filter(strip_ws("store") != "")
        .withColumn("_store_lc", F.lower("store"))
    )


def _winner_struct() -> Column:
    return F.struct(*[F.col(c) for c in RULE_ORDER])


def match_rows(
    rows: DataFrame,
    rules: DataFrame,
    key_cols: list[str],
    text_col: str = "text",
    direction: str = "both",
    salts: int = 16,
) -> DataFrame:
    """Adds ``store, category, sub_category, notes, matched`` to rows distinct on ``key_cols``.

    Unmatched rows keep their text as the store and have NULL categories and
    notes. Repeated rule rows change nothing. The rows, such as the distinct
    descriptions of a household, take one left theta join against the rules and one aggregate per key, so the rows are
    computed once and need no join back. Texts are salted, so that a household
    with many of them is spread over ``salts`` tasks. ``key_cols`` must include
    ``ledger_id``.
    """
    blank = F.coalesce(strip_ws(text_col) == "", F.lit(True))
    t = rows.withColumn("_text_lc", F.when(~blank, F.lower(text_col)))
    r = _rules_frame(rules).withColumnRenamed("ledger_id", "_rule_ledger")
    if direction not in ("both", "store_in_text"):
        raise ValueError(f"unknown direction {direction!r}")

    def hit(rr: DataFrame) -> Column:
        h = F.contains(t["_text_lc"], rr["_store_lc"])
        if direction == "both":
            h = h | F.contains(rr["_store_lc"], t["_text_lc"])
        return (t["ledger_id"] == rr["_rule_ledger"]) & h

    salted_left = t.withColumn("_salt", F.pmod(F.xxhash64(text_col), F.lit(salts)))
    # Spark sizes the rules before they are repeated for every salt, and would broadcast far more than it expects
    salted_right = r.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    joined = salted_left.join(salted_right, hit(salted_right) & (salted_left["_salt"] == salted_right["_salt"]), "left")
    others = [c for c in rows.columns if c not in key_cols]
    win = joined.groupBy(*[t[c] for c in key_cols]).agg(
        *[F.any_value(t[c]).alias(c) for c in others],
        F.min(F.when(F.col("_store_lc").isNotNull(), _winner_struct())).alias("w"),
    )
    return win.select(
        *rows.columns,
        F.coalesce(F.col("w.store"), F.col(text_col)).alias("store"),
        F.col("w.category").alias("category"),
        F.col("w.sub_category").alias("sub_category"),
        F.col("w.note").alias("notes"),
        F.col("w").isNotNull().alias("matched"),
    )


def match_by_note(txns: DataFrame, rules: DataFrame, raw_col: str = "description") -> DataFrame:
    """Second pass for unmatched rows: the rule whose note equals the raw text exactly.

    Fills ``store, category, sub_category, notes`` of rows with ``matched``
    false where such a rule exists, and sets ``matched`` for them.
    """
    by_note = (
        rules.filter(F.col("note").isNotNull())
        .groupBy("ledger_id", F.col("note").alias("_raw"))
        .agg(F.min(_winner_struct()).alias("n"))
    )
    todo = txns.withColumn("_raw", F.when(~F.col("matched"), F.col(raw_col)))
    out = todo.join(by_note.hint("merge"), ["ledger_id", "_raw"], "left")
    take = F.col("n").isNotNull()
    return out.withColumns(
        {
            "store": F.when(take, F.col("n.store")).otherwise(F.col("store")),
            "category": F.when(take, F.col("n.category")).otherwise(F.col("category")),
            "sub_category": F.when(take, F.col("n.sub_category")).otherwise(F.col("sub_category")),
            "notes": F.when(take, F.col("n.note")).otherwise(F.col("notes")),
            "matched": F.col("matched") | take,
        }
    ).drop("n", "_raw")


def resolve_ambiguous(
    txns: DataFrame,
    rules: DataFrame,
    band_category: str = "Gas",
    other_category: str = "Food",
    low: str = "40",
    high: str = "65",
) -> DataFrame:
    """Picks between two categories of one store by the amount spent.

    When the household has rules with both ``band_category`` and
    ``other_category`` for a row's store, the row takes ``band_category``
    if ``spent`` is within [low, high] (inclusive) and ``other_category``
    otherwise, with that rule's sub-category and note.
    """
    per_store = (
        rules.filter(F.col("category").isin(band_category, other_category))
        .groupBy("ledger_id", "store")
        .agg(
            F.min(F.when(F.col("category") == band_category, _winner_struct())).alias("_band"),
            F.min(F.when(F.col("category") == other_category, _winner_struct())).alias("_other"),
        )
        .filter(F.col("_band").isNotNull() & F.col("_other").isNotNull())
    )
    out = txns.join(per_store.hint("merge"), ["ledger_id", "store"], "left")
    in_band = F.coalesce(F.col("spent").between(F.lit(low).cast("decimal(18,2)"), F.lit(high).cast("decimal(18,2)")), F.lit(False))
    pick = F.when(F.col("_band").isNull(), F.lit(None)).when(in_band, F.col("_band")).otherwise(F.col("_other"))
    return (
        out.withColumn("_pick", pick)
        .withColumns(
            {
                "category": F.coalesce(F.col("_pick.category"), F.col("category")),
                "sub_category": F.when(F.col("_pick").isNotNull(), F.col("_pick.sub_category")).otherwise(F.col("sub_category")),
                "notes": F.when(F.col("_pick").isNotNull(), F.col("_pick.note")).otherwise(F.col("notes")),
            }
        )
        .drop("_band", "_other", "_pick")
    )


def recategorize_by_amount(
    txns: DataFrame, rules: DataFrame, band_category: str = "Gas", other_category: str = "Food", low: str = "45", high: str = "65"
) -> DataFrame:
    """Moves matched purchases to ``band_category`` when ``spent`` lies in [low, high] at a store listed under both categories.

    Their sub-category becomes NULL. All other rows stay as they are.
    """
    listed = rules.filter(F.col("category").isin(band_category, other_category)).groupBy("ledger_id", "store")
    banded = listed.agg(F.count_distinct("category").alias("_n")).filter("_n = 2").select("ledger_id", "store", F.lit(True).alias("_banded"))
    money = lambda value: F.lit(value).cast("decimal(18,2)")
    moves = F.coalesce(F.col("_banded") & F.col("matched") & F.col("spent").between(money(low), money(high)), F.lit(False))
    out = txns.join(banded.hint("merge"), ["ledger_id", "store"], "left").withColumn("_moves", moves)
    return out.withColumns(
        {"category": F.when(F.col("_moves"), F.lit(band_category)).otherwise(F.col("category")), "sub_category": F.when(~F.col("_moves"), F.col("sub_category"))}
    ).drop("_banded", "_moves")


def category_choices(rules: DataFrame, exclude: tuple[str, ...] = ("Shopping",)) -> DataFrame:
    """Numbered distinct categories per household, offered when reviewing a purchase.

    Categories are compared exactly; blank ones and the excluded ones are
    left out. The list is short (one household's categories), so the
    numbering window is small.
    """
    cats = (
        rules.filter(F.col("category").isNotNull() & (strip_ws("category") != "") & ~F.col("category").isin(*exclude))
        .select("ledger_id", "category")
        .distinct()
    )
    w = Window.partitionBy("ledger_id").orderBy("category")
    return cats.select("ledger_id", F.row_number().over(w).alias("choice_no"), "category")


def ambiguous_stores(rules: DataFrame) -> DataFrame:
    """Stores listed more than once in a household's rules, after dropping repeated rows."""
    return (
        rules.select("ledger_id", "store", "category", "sub_category", "note")
        .distinct()
        .groupBy("ledger_id", "store")
        .agg(F.count(F.lit(1)).alias("n_rules"), F.array_sort(F.collect_set("category")).alias("categories"))
        .filter(F.col("n_rules") > 1)
    )


def unknown_merchants(matched: DataFrame, text_col: str = "text", skip_types: tuple[str, ...] = ("Payment",)) -> DataFrame:
    """One stub per household and unmatched description, with its count.

    Card payments (``skip_types``) are not merchants and are left out.
    """
    rows = matched.filter(~F.col("matched") & ~F.coalesce(F.col("type").isin(*skip_types), F.lit(False)))
    return rows.groupBy("ledger_id", F.col(text_col).alias("description")).agg(F.count(F.lit(1)).alias("n_rows"))


def stub_rules(unknown: DataFrame) -> DataFrame:
    """Lookup rows for unknown descriptions: blank store and categories, the text as note."""
    return unknown.select(
        "ledger_id",
        F.lit(None).cast("string").alias("store"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("sub_category"),
        F.col("description").alias("note"),
    )


def is_stub() -> Column:
    """Whether a lookup row is a stub left by :func:`stub_rules`, still without store and category."""
    return F.col("store").isNull() & F.col("category").isNull()


def match_by_stub(txns: DataFrame, stubs: DataFrame, text_col: str = "text") -> DataFrame:
    """Last pass for unmatched rows: the stub whose note equals the cleaned text exactly.

    Such rows count as matched and have no store or category yet; the text is their note.
    """
    known = stubs.select("ledger_id", F.col("note").alias(text_col), F.lit(True).alias("_stub")).distinct()
    take = ~F.col("matched") & F.coalesce(F.col("_stub"), F.lit(False))
    out = txns.join(known.hint("merge"), ["ledger_id", text_col], "left").withColumn("_take", take)
    blank = {c: F.when(~F.col("_take"), F.col(c)) for c in ("store", "category", "sub_category")}
    notes = F.when(F.col("_take"), F.col(text_col)).otherwise(F.col("notes"))
    return out.withColumns({**blank, "notes": notes, "matched": F.col("matched") | F.col("_take")}).drop("_stub", "_take")


def backfill_store(txns: DataFrame, raw_col: str = "description") -> DataFrame:
    """Rows without a store get the description as the file gives it."""
    blank = F.coalesce(strip_ws("store") == "", F.lit(True))
    return txns.withColumn("store", F.when(blank, F.col(raw_col)).otherwise(F.col("store")))
