"""Card ledger jobs.

The card ledger is built in two stages so reports can reuse either:

1. ``enrich_card``: the typed load, the matching text, the merchant match,
   purchase-positive amounts with spent and refunded.
2. ``finish_card``: trips and travel, budget bucket, statement cycle and the
   rolling thirteen-month flag.

Each ``*_query`` function takes ``(spark, root)``, where ``root`` is a data
folder holding the raw tables, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions import MONEY, month_start, strip_tokens, title_case
from ledgerloom.functions.text import CARD_REWRITES, rewrite_text
from ledgerloom.operators.card import (
    assign_budget_bucket,
    assign_cycle,
    card_text,
    flag_rolling,
    latest_months,
    normalize_card,
    split_refunds,
)
from ledgerloom.operators.merchants import (
    ambiguous_stores,
    category_choices,
    match_by_note,
    match_rows,
    recategorize_by_amount,
    resolve_ambiguous,
    stub_rules,
    unknown_merchants,
)
from ledgerloom.operators.trips import reclassify_travel, tag_trips, trip_days
from ledgerloom.session import run_dir
from ledgerloom.sources.config import closing_days, typed_trips
from ledgerloom.sources.exports import LoadResult, load_card_exports
from ledgerloom.sources.sinks import append_table, export_report, read_latest, read_report, write_table, write_version
from ledgerloom.sources.tables import read_table

CARD_LEDGER_COLUMNS = [
    "ledger_id",
    "export_id",
    "row_no",
    "date",
    "store",
    "spent",
    "refunded",
    "general",
    "category",
    "sub_category",
    "notes",
    "travel",
    "cycle",
    "rolling12",
    "matched",
]

STRICT_LEDGER_COLUMNS = [
    "ledger_id",
    "export_id",
    "row_no",
    "date",
    "store",
    "spent",
    "refunded",
    "category",
    "sub_category",
    "notes",
    "travel",
    "rolling12",
]


# ---------------------------------------------------------------------------
# DataFrame-level pipeline


def match_descriptions(rows: DataFrame, rules: DataFrame, direction: str = "both") -> DataFrame:
    """Merchant match of each distinct household description: ``ledger_id, description, text, store, ...``.

    The matching text (title case less processor tokens) is computed once per
    distinct description, after the shuffle of the distinct, rather than on
    every transaction. The result grows with the transactions, so joins with it
    are shuffled, however small Spark estimates it to be.
    """
    descs = rows.select("ledger_id", "description").distinct()
    return match_rows(card_text(descs), rules, ["ledger_id", "description"], text_col="text", direction=direction).hint("merge")


def enrich_card(loaded: DataFrame, rules: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Loaded card rows with text, store, categories, notes, matched, amount (purchase-positive), spent, refunded.

    ``source`` (the load's valid rows, which hold the same descriptions)
    gives the household descriptions without recomputing the load.
    """
    matched = match_descriptions(source if source is not None else loaded, rules)
    rows = loaded.join(matched, ["ledger_id", "description"], "left")
    return split_refunds(rows.withColumn("amount", -F.col("amount")))


def finish_card(enriched: DataFrame, trips: DataFrame, closing: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Adds travel, general, cycle and rolling12 to enriched rows."""
    df = reclassify_travel(tag_trips(enriched, trips))
    df = assign_budget_bucket(df)
    df = assign_cycle(df, closing)
    return flag_rolling(df, latest=latest_months(source) if source is not None else None)


def build_card_ledger(
    loaded: DataFrame, rules: DataFrame, trips: DataFrame, closing: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """The categorised card ledger, one row per loaded card row."""
    return finish_card(enrich_card(loaded, rules, source), trips, closing, source).select(*CARD_LEDGER_COLUMNS)


def strict_match(loaded: DataFrame, rules: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Matching of the older flow: store inside text only, then a note equal to the raw text, then amount bands.

    ``source`` (the load's valid rows) gives the household descriptions
    without recomputing the load.
    """
    descs = match_descriptions(source if source is not None else loaded, rules, "store_in_text")
    matched = loaded.join(descs, ["ledger_id", "description"], "left")
    matched = match_by_note(matched, rules, raw_col="description")
    spent = split_refunds(matched.withColumn("amount", -F.col("amount")))
    return resolve_ambiguous(spent, rules)


def post_strict(matched: DataFrame, trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posting of the older flow from strictly matched rows: ``(posted ledger, unknown merchants)``.

    A household with any row still unmatched posts nothing; its unknown
    descriptions are listed instead. Other households post every row. The
    held households come from a per-household aggregate joined back.
    """
    held = matched.groupBy("ledger_id").agg(F.bool_or(~F.col("matched")).alias("_held")).filter("_held").drop("_held")
    posted = matched.join(held, ["ledger_id"], "left_anti")
    posted = flag_rolling(reclassify_travel(tag_trips(posted, trips))).select(*STRICT_LEDGER_COLUMNS)
    unknown = unknown_merchants(matched.join(held, ["ledger_id"], "left_semi"))
    return posted, unknown


def build_strict_ledger(
    loaded: DataFrame, rules: DataFrame, trips: DataFrame, source: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The older card flow: ``(posted ledger, unknown merchants of held households)``."""
    return post_strict(strict_match(loaded, rules, source), trips)


def hold_report(loaded: DataFrame, rules: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Households held back by the older flow: distinct unknown texts and unmatched rows."""
    m = strict_match(loaded, rules, source).filter(~F.col("matched"))
    return m.groupBy("ledger_id").agg(F.count_distinct("text").alias("n_unknown"), F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# Jobs over a data folder


def _load(spark: SparkSession, root: str) -> LoadResult:
    return load_card_exports(read_table(spark, root, "card_rows"))


def ledger_frame(spark: SparkSession, root: str) -> DataFrame:
    """The card ledger of a data folder, computed (not stored)."""
    load = _load(spark, root)
    return build_card_ledger(
        load.kept,
        read_table(spark, root, "merchant_rules"),
        typed_trips(read_table(spark, root, "trips")),
        closing_days(read_table(spark, root, "key_days")),
        load.valid,
    )


def card_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """The card ledger as stored: written as a new version partitioned by household, read back.

    Reading the stored version back cuts the lineage, so reports built on it
    do not recompute the match and the load.
    """
    table = run_dir(spark, "card_ledger")
    ledger = ledger_frame(spark, root)
    write_version(ledger, table, ["ledger_id"])
    return read_latest(spark, table, ledger.schema).select(*CARD_LEDGER_COLUMNS)


def card_export_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions per household; bad rows quarantined; the table written and read back."""
    load = _load(spark, root)
    base = run_dir(spark, "card_transactions")
    write_table(load.kept, f"{base}/kept", cluster_by=["ledger_id"])
    write_table(load.quarantine, f"{base}/quarantine")
    return spark.read.schema(load.kept.schema).parquet(f"{base}/kept").select(
        "ledger_id", "export_id", "row_no", "date", "description", "type", "amount", "file_time"
    )


def card_normalize_query(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-positive card rows with recoded type and title-cased text."""
    return normalize_card(_load(spark, root).kept).select(
        "export_id", "row_no", "ledger_id", "date", "description", "type", "amount"
    )


def title_case_query(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased description of every raw card line."""
    rows = read_table(spark, root, "card_rows")
    return rows.select("export_id", "row_no", title_case("description").alias("title"))


def strip_tokens_query(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased card descriptions without processor tokens."""
    rows = read_table(spark, root, "card_rows")
    return rows.select("export_id", "row_no", strip_tokens(title_case("description")).alias("cleaned"))


def description_rewrite_query(spark: SparkSession, root: str) -> DataFrame:
    """Card descriptions after the ordered rewrite rules, without processor tokens."""
    rows = normalize_card(_load(spark, root).kept)
    return rows.select("export_id", "row_no", strip_tokens(rewrite_text("description", CARD_REWRITES)).alias("cleaned"))


def amount_band_query(spark: SparkSession, root: str) -> DataFrame:
    """Categories after purchases within a store's fuel band are moved to Gas."""
    load, rules = _load(spark, root), read_table(spark, root, "merchant_rules")
    banded = recategorize_by_amount(enrich_card(load.kept, rules, load.valid), rules)
    return banded.select("export_id", "row_no", "store", "category", "sub_category")


def merchant_match_query(spark: SparkSession, root: str) -> DataFrame:
    """Store, category, sub-category and note of each card transaction."""
    load = _load(spark, root)
    m = load.kept.join(match_descriptions(load.valid, read_table(spark, root, "merchant_rules")), ["ledger_id", "description"], "left")
    return m.select("export_id", "row_no", "ledger_id", "store", "category", "sub_category", "notes", "matched")


def refund_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Spent and refunded columns of each purchase-positive card row."""
    df = split_refunds(normalize_card(_load(spark, root).kept))
    return df.select("export_id", "row_no", "spent", "refunded")


def statement_cycle_query(spark: SparkSession, root: str) -> DataFrame:
    """Statement cycle month of each card transaction."""
    df = assign_cycle(_load(spark, root).kept, closing_days(read_table(spark, root, "key_days")))
    return df.select("export_id", "row_no", "cycle")


def trip_days_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per household trip day and label."""
    return trip_days(typed_trips(read_table(spark, root, "trips")))


def _tripped(spark: SparkSession, root: str) -> DataFrame:
    load = _load(spark, root)
    enriched = enrich_card(load.kept, read_table(spark, root, "merchant_rules"), load.valid)
    return reclassify_travel(tag_trips(enriched, typed_trips(read_table(spark, root, "trips"))))


def trip_reclassify_query(spark: SparkSession, root: str) -> DataFrame:
    """Card rows moved to Travel on trip days, with the trip label."""
    return _tripped(spark, root).select("export_id", "row_no", "category", "sub_category", "travel")


def budget_bucket_query(spark: SparkSession, root: str) -> DataFrame:
    """Budget bucket of each card row after trip reclassification."""
    return assign_budget_bucket(_tripped(spark, root)).select("export_id", "row_no", "general")


def rolling_flag_query(spark: SparkSession, root: str) -> DataFrame:
    """Whether each card row lies in its household's latest 13 calendar months."""
    return flag_rolling(_load(spark, root).kept).select("export_id", "row_no", "rolling12")


def card_ledger_query(spark: SparkSession, root: str) -> DataFrame:
    """The categorised card ledger, written as a new version and read back."""
    return card_ledger_table(spark, root)


def daily_spend(ledger: DataFrame, exclude: tuple[str, ...] = ("Bills",)) -> DataFrame:
    """Spent per household, day and budget bucket; refunds are left out, not netted."""
    rows = ledger.filter(~F.col("general").isin(*exclude)) if exclude else ledger
    return rows.groupBy("ledger_id", "date", "general").agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(18,2)").alias("spent")
    )


def daily_spend_query(spark: SparkSession, root: str) -> DataFrame:
    """Card spending per household, day and budget bucket, bills left out."""
    return daily_spend(ledger_frame(spark, root))


def cycle_totals(ledger: DataFrame) -> DataFrame:
    """Spending per cycle, bucket and category over the rolling thirteen months."""
    return (
        ledger.filter(F.col("rolling12"))
        .groupBy("ledger_id", "cycle", "general", "category")
        .agg(
            F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(18,2)").alias("spent"),
            F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(18,2)").alias("refunded"),
            F.count(F.lit(1)).alias("n_txns"),
        )
    )


def cycle_totals_query(spark: SparkSession, root: str) -> DataFrame:
    """Card spending per household, cycle, bucket and category over the rolling 13 months."""
    return cycle_totals(ledger_frame(spark, root))


def card_ledger_strict_query(spark: SparkSession, root: str) -> DataFrame:
    """The older card flow; held households' unknown merchants are written beside it.

    The strictly matched rows feed both outputs, so they are stored once in
    the run's folder and both outputs are built from the stored copy.
    """
    load = _load(spark, root)
    matched = strict_match(load.kept, read_table(spark, root, "merchant_rules"), load.valid)
    base = run_dir(spark, "card_ledger_strict")
    write_table(matched, f"{base}/matched")
    posted, unknown = post_strict(spark.read.schema(matched.schema).parquet(f"{base}/matched"), typed_trips(read_table(spark, root, "trips")))
    write_table(unknown, f"{base}/unknown_merchants")
    write_table(posted, f"{base}/ledger", cluster_by=["ledger_id"])
    return spark.read.schema(posted.schema).parquet(f"{base}/ledger").select(*STRICT_LEDGER_COLUMNS)


def strict_hold_query(spark: SparkSession, root: str) -> DataFrame:
    """Households held back by the older flow, with their unknown merchant counts."""
    load = _load(spark, root)
    return hold_report(load.kept, read_table(spark, root, "merchant_rules"), load.valid)


def review_queue(enriched: DataFrame, review_categories: tuple[str, ...] = ("Shopping",), decisions: DataFrame | None = None) -> DataFrame:
    """Purchases at general-merchandise stores that still need a person's decision.

    ``enriched`` is the matched stage, before trips move categories. Rows
    with a decision (by ``export_id, row_no``) are left out.
    """
    q = enriched.filter(F.col("category").isin(*review_categories) & F.col("spent").isNotNull())
    if decisions is not None:
        q = q.join(decisions.select("export_id", "row_no"), ["export_id", "row_no"], "left_anti")
    return q.select("ledger_id", "export_id", "row_no", "date", "store", "spent")


def review_queue_query(spark: SparkSession, root: str) -> DataFrame:
    """Card purchases at Shopping stores waiting for a category decision."""
    load = _load(spark, root)
    return review_queue(enrich_card(load.kept, read_table(spark, root, "merchant_rules"), load.valid))


def apply_reviews(ledger: DataFrame, decisions: DataFrame, choices: DataFrame) -> DataFrame:
    """Applies review decisions to ledger rows.

    ``decisions`` has ``ledger_id, export_id, row_no, choice_no, note`` and
    optionally ``decided_at``. A decision counts only when its number is one
    of the household's offered choices; then the chosen category goes into
    ``sub_category`` and the note replaces ``notes`` (even when blank). The
    category itself stays. When a transaction has several valid decisions
    the latest (by ``decided_at``, then highest choice number) wins, so the
    ledger keeps one row per transaction. Adds ``reviewed``.

    The choices (one short list per household) meet the decisions in a
    shuffled join on ``(ledger_id, choice_no)``, as all lists together are long; the reduced decisions meet the
    ledger in a join on its key, so no household is gathered in one task.
    """
    order = F.col("decided_at") if "decided_at" in decisions.columns else F.lit(None).cast("timestamp")
    valid = (
        decisions.select("ledger_id", "export_id", "row_no", "choice_no", "note", order.alias("_at"))
        .join(choices.select("ledger_id", "choice_no", "category").hint("merge"), ["ledger_id", "choice_no"], "inner")
        .groupBy("ledger_id", "export_id", "row_no")
        .agg(F.max(F.struct("_at", "choice_no", "category", "note")).alias("_d"))
        .select("ledger_id", "export_id", "row_no", F.col("_d.category").alias("_choice"), F.col("_d.note").alias("_note"))
    )
    out = ledger.join(valid, ["ledger_id", "export_id", "row_no"], "left")
    hit = F.col("_choice").isNotNull()
    return out.withColumns(
        {
            "sub_category": F.when(hit, F.col("_choice")).otherwise(F.col("sub_category")),
            "notes": F.when(hit, F.col("_note")).otherwise(F.col("notes")),
            "reviewed": hit,
        }
    ).drop("_choice", "_note")


def reviewed_ledger(spark: SparkSession, root: str, decisions: DataFrame) -> DataFrame:
    """The card ledger of a data folder with a person's review decisions applied.

    ``decisions`` (``ledger_id, export_id, row_no, choice_no, note`` and
    optionally ``decided_at``) name choices by their number in the
    household's category list; numbers outside the list are ignored.
    """
    choices = category_choices(read_table(spark, root, "merchant_rules"))
    return apply_reviews(ledger_frame(spark, root), decisions, choices).select(*CARD_LEDGER_COLUMNS, "reviewed")


def category_choices_query(spark: SparkSession, root: str) -> DataFrame:
    """Numbered merchant categories per household for reviews."""
    return category_choices(read_table(spark, root, "merchant_rules"))


def ambiguous_stores_query(spark: SparkSession, root: str) -> DataFrame:
    """Stores listed more than once in a household's rules, with their categories."""
    return ambiguous_stores(read_table(spark, root, "merchant_rules"))


def unknown_merchants_query(spark: SparkSession, root: str) -> DataFrame:
    """Stub rules for unmatched card descriptions, appended to a stored lookup copy."""
    rules = read_table(spark, root, "merchant_rules")
    load = _load(spark, root)
    m = load.kept.join(match_descriptions(load.valid, rules), ["ledger_id", "description"], "left")
    unknown = unknown_merchants(m)
    lookup = run_dir(spark, "merchant_lookup")
    write_table(rules, lookup)
    unknown_path = f"{lookup}-unknown"
    write_table(unknown, unknown_path)
    stored = spark.read.parquet(unknown_path)
    append_table(stub_rules(stored).select(*rules.columns), lookup)
    return stored.select("ledger_id", "description", "n_rows")


def merchant_coverage(ledger: DataFrame) -> DataFrame:
    """Per household: rows, unmatched rows, spend and the unmatched share of spend."""
    spent = F.coalesce(F.col("spent"), F.lit(0))
    agg = ledger.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count(F.when(~F.col("matched"), 1)).alias("n_unmatched"),
        F.sum(spent).cast("decimal(18,2)").alias("spent"),
        F.coalesce(F.sum(F.when(~F.col("matched"), spent)), F.lit(0)).cast("decimal(18,2)").alias("unmatched_spent"),
    )
    return agg.withColumn(
        "unmatched_share",
        F.when(F.col("spent") != 0, F.col("unmatched_spent").cast("double") / F.col("spent").cast("double")),
    )


def merchant_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    """How much card spending each household's merchant rules recognise."""
    return merchant_coverage(ledger_frame(spark, root))


def report_copy(ledger: DataFrame) -> DataFrame:
    """Display form of the card ledger: all text, blank NULLs and zeros, Yes/No flags, *unmatched* stores."""

    def money(c: str) -> F.Column:
        v = F.col(c)
        return F.when(v.isNull() | (v == 0), F.lit("")).otherwise(v.cast("string"))

    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    store = F.when(~F.col("matched"), F.concat(F.lit("*"), F.coalesce(F.col("store"), F.lit("")), F.lit("*"))).otherwise(text("store"))
    return ledger.select(
        text("ledger_id").alias("ledger_id"),
        text("export_id").alias("export_id"),
        text("row_no").alias("row_no"),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")).alias("date"),
        store.alias("store"),
        money("spent").alias("spent"),
        money("refunded").alias("refunded"),
        text("general").alias("general"),
        text("category").alias("category"),
        text("sub_category").alias("sub_category"),
        text("notes").alias("notes"),
        text("travel").alias("travel"),
        text("cycle").alias("cycle"),
        F.when(F.col("rolling12"), F.lit("Yes")).otherwise(F.lit("No")).alias("rolling12"),
    )


def report_export_query(spark: SparkSession, root: str) -> DataFrame:
    """Writes the display copy of the card ledger as CSV files and reads it back."""
    path = run_dir(spark, "card_report")
    copy = report_copy(ledger_frame(spark, root))
    export_report(copy, path)
    return read_report(spark, path, copy.schema)


def monthly_card_totals(ledger: DataFrame) -> DataFrame:
    """Card spent and refunded per household and calendar month."""
    return ledger.groupBy("ledger_id", month_start("date").alias("month")).agg(
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(18,2)").alias("card_spent"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("decimal(18,2)").alias("card_refunded"),
    )


def recurring_charges(ledger: DataFrame, latest: DataFrame, least_months: int = 3) -> DataFrame:
    """Runs of consecutive months in which a store charged a household exactly once.

    Refunds neither count nor end a run; rows without a store take no part.
    ``latest`` has each ledger's latest month, in which an ``active`` run ends.
    """
    charges = ledger.filter("spent > 0 and store is not null").groupBy("ledger_id", "store", month_start("date").alias("month"))
    single = charges.agg(F.count(F.lit(1)).alias("n"), F.max("spent").alias("spent")).filter("n = 1")
    # months less their position stay the same within a run
    position = F.row_number().over(Window.partitionBy("ledger_id", "store").orderBy("month"))
    run = F.year("month") * 12 + F.month("month") - position
    runs = single.withColumn("run", run).groupBy("ledger_id", "store", "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.min_by("spent", "month").alias("first_amount"),
        F.max_by("spent", "month").alias("last_amount"),
        F.sum("spent").cast(MONEY).alias("total"),
    )
    active = (F.col("last_month") == F.col("_latest")).alias("active")
    return runs.filter(F.col("n_months") >= least_months).join(latest, "ledger_id").drop("run").select(*[c for c in runs.columns if c != "run"], active)


def recurring_charges_query(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions and other monthly card charges, with their price at the start and now."""
    return recurring_charges(ledger_frame(spark, root), latest_months(_load(spark, root).valid))


def trip_costs(ledger: DataFrame, days: DataFrame) -> DataFrame:
    """Card spending per household and trip label, in total and per trip day; trips without spending are kept."""
    zero = F.lit(0).cast(MONEY)
    costs = ledger.filter("travel is not null").groupBy("ledger_id", F.col("travel").alias("label")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.sum("spent").cast(MONEY).alias("spent"), F.sum("refunded").cast(MONEY).alias("refunded")
    )
    trips = days.groupBy("ledger_id", "label").agg(F.count_distinct("date").alias("n_days")).join(costs, ["ledger_id", "label"], "left")
    spent, refunded = F.coalesce("spent", zero), F.coalesce("refunded", zero)
    per_day = F.round((spent - refunded) / F.col("n_days").cast("int"), 2).cast(MONEY)
    return trips.select(
        "ledger_id",
        "label",
        "n_days",
        F.coalesce("n_txns", F.lit(0).cast("long")).alias("n_txns"),
        spent.alias("spent"),
        refunded.alias("refunded"),
        per_day.alias("per_day"),
    )


def trip_costs_query(spark: SparkSession, root: str) -> DataFrame:
    """What each trip cost a household on its card."""
    return trip_costs(ledger_frame(spark, root), trip_days_query(spark, root))
