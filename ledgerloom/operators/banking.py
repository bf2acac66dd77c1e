"""Checking and savings operators.

* Labels: ordered first-match rules over the description.
* Category paths: a bank description (or its alias) is looked up in the
  shared three-level category tree, deepest level first.
* Savings allocation: a transfer to savings is split into one row per bucket
  of the household's current split, with the rounding remainder given to the
  largest share so the parts add up to the transfer.
* Overrides: ordered multi-column rules that reset categories.

The category tree and the savings splits are small; they are joined by
broadcast after a size check. The split is applied with array functions on
each row, so allocation needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, SHARE
from ledgerloom.operators.joins import join_small

# Savings descriptions kept as they are (and counted as labelled).
SAVINGS_KEEP_TEXTS = ("ATM Fee Reimbursement", "Interest Paid")


@dataclass(frozen=True)
class LabelRule:
    """One labelling rule: ``equals`` or ``contains`` (any of ``texts``), case-sensitive.

    ``label`` None keeps the text as it is.
    """

    texts: tuple[str, ...]
    label: str | None = None
    mode: str = "contains"


def label_first_match(df: DataFrame, col: str, rules: Sequence[LabelRule], out: str | None = None) -> DataFrame:
    """Applies ordered rules; the first hit wins. Adds ``matched``; unmatched text is kept."""
    out = out or col
    c = F.col(col)
    expr = None
    hit_expr = F.lit(False)
    for rule in rules:
        if rule.mode == "equals":
            test = c.isin(*rule.texts)
        elif rule.mode == "contains":
            test = F.lit(False)
            for t in rule.texts:
                test = test | c.contains(t)
        else:
            raise ValueError(f"unknown rule mode {rule.mode!r}")
        test = F.coalesce(test, F.lit(False))
        value = F.lit(rule.label) if rule.label is not None else c
        expr = F.when(test, value) if expr is None else expr.when(test, value)
        hit_expr = hit_expr | test
    labelled = expr.otherwise(c) if expr is not None else c
    return df.withColumns({out: labelled, "matched": hit_expr})


def label_savings(df: DataFrame, keep_texts: Sequence[str] = SAVINGS_KEEP_TEXTS) -> DataFrame:
    """Savings rows keep their descriptions; those containing a kept text count as matched."""
    return label_first_match(df, "description", [LabelRule(tuple(keep_texts))])


# ---------------------------------------------------------------------------
# Category tree


def path_index(paths: DataFrame) -> DataFrame:
    """Lookup table of the category tree: ``key, depth, level1, level2, level3``.

    A key is looked up at level 3, else level 2, else level 1 (exact), and
    the deepest level that holds it wins. Levels below it are filled only where all
    paths holding it there agree. Levels above it come from the first of those
    paths by name, as the same word can stand under several of them.
    """
    levels = ["level1", "level2", "level3"]
    found = paths.select(levels).distinct().select(F.explode(F.array(*[F.struct(F.col(c).alias("key"), F.lit(i).alias("depth")) for i, c in enumerate(levels, 1)])).alias("k"), *levels)
    at = found.filter("k.key is not null").groupBy("k.key", "k.depth")

    def agreed(c: str) -> Column:
        return F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count("*")), F.min(c))

    first = F.min(F.struct(levels))
    per_depth = at.agg(first.alias("first"), F.struct(*[agreed(c).alias(c) for c in levels]).alias("agreed"))
    filled = [F.when(F.col("depth") >= i, F.col(f"first.{c}")).otherwise(F.col(f"agreed.{c}")).alias(c) for i, c in enumerate(levels, 1)]
    named = per_depth.select("key", "depth", F.struct(*filled).alias("path"))
    return named.groupBy("key").agg(F.max("depth").alias("depth"), F.max_by("path", "depth").alias("path")).select("key", "depth", "path.*")


def expand_paths(df: DataFrame, paths: DataFrame, key_col: str = "key") -> DataFrame:
    """One row per category path that a key can stand for, with their number ``n_paths``.

    Only paths at the deepest level holding the key count. A key in no path
    keeps one row with NULL levels and 0.
    """
    levels = ["level1", "level2", "level3"]
    tree = paths.select(levels).distinct()
    keyed = F.explode(F.array(*[F.struct(F.col(c).alias(key_col), F.lit(i).alias("depth")) for i, c in enumerate(levels, 1)]))
    found = tree.select(keyed.alias("k"), F.struct(levels).alias("path")).filter(F.col(f"k.{key_col}").isNotNull())
    at_depth = found.groupBy(F.col(f"k.{key_col}").alias(key_col), F.col("k.depth").alias("depth")).agg(F.collect_set("path").alias("paths"))
    deepest = at_depth.groupBy(key_col).agg(F.max_by("paths", "depth").alias("paths"))
    out = df.join(deepest, key_col, "left").withColumn("n_paths", F.coalesce(F.size("paths"), F.lit(0)).cast("long"))
    out = out.withColumn("n_paths", F.greatest("n_paths", F.lit(0).cast("long")))
    return out.select(*df.columns, "n_paths", F.explode_outer("paths").alias("path")).select(*df.columns, "path.*", "n_paths")


def resolve_paths(df: DataFrame, paths: DataFrame, key_col: str = "key") -> DataFrame:
    """Adds ``level1, level2, level3, depth`` for each row's key; no match leaves them NULL."""
    idx = path_index(paths).withColumnRenamed("key", key_col)
    return join_small(df, idx, [key_col], "left")


def category_keys(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds ``key``: the household's alias mapping of the exact description, else the description."""
    # aliases grow with the households and compress well, so Spark would broadcast far more than it expects
    out = join_small(df, aliases.hint("merge"), ["ledger_id", "description"], "left")
    return out.withColumn("key", F.coalesce(F.col("mapping"), F.col("description"))).drop("mapping")


# ---------------------------------------------------------------------------
# Savings splits


def latest_split(splits: DataFrame) -> DataFrame:
    """Every split row carrying its household's latest start date, with the total and validity.

    Columns: ``ledger_id, level1, bucket, share, date_started, total, valid``.
    Repeated identical rows stay repeated. ``valid`` is whether the total is
    exactly 1.
    """
    latest = splits.groupBy("ledger_id").agg(F.max("date_started").alias("_d"))
    rows = splits.join(latest, (splits["ledger_id"] == latest["ledger_id"]) & (splits["date_started"] == latest["_d"]), "inner").drop(
        latest["ledger_id"], latest["_d"]
    )
    totals = rows.groupBy("ledger_id").agg(
        F.sum("share").cast(SHARE).alias("total"),
        (F.count("share") == F.count(F.lit(1))).alias("_all_shares"),
    )
    out = rows.join(totals, ["ledger_id"], "left")
    return out.withColumn("valid", F.coalesce(F.col("total") == F.lit(1), F.lit(False))).withColumn(
        "_all_shares", F.col("_all_shares")
    )


def split_arrays(latest: DataFrame) -> DataFrame:
    """The valid current split of each household as one array: ``ledger_id, _split``.

    Elements are ``(bucket, share)`` ordered largest share first, ties by
    smallest bucket name; the first element takes the rounding remainder.
    """
    ok = latest.filter(F.col("valid") & F.col("_all_shares"))
    arr = ok.groupBy("ledger_id").agg(F.collect_list(F.struct("bucket", "share")).alias("_split"))

    def order(a: Column, b: Column) -> Column:
        return (
            F.when(a["share"] > b["share"], F.lit(-1))
            .when(a["share"] < b["share"], F.lit(1))
            .when(a["bucket"] < b["bucket"], F.lit(-1))
            .when(a["bucket"] > b["bucket"], F.lit(1))
            .otherwise(F.lit(0))
        )

    return arr.withColumn("_split", F.array_sort("_split", order))


def allocate_buckets(df: DataFrame, latest: DataFrame, level1: str = "Savings") -> DataFrame:
    """Splits each ``level1`` row into one row per bucket of its household's valid current split.

    ``level2`` becomes the bucket and ``amount`` the source amount times the
    share, rounded half away from zero to cents; the largest share takes the
    remainder so the parts add up to the source. ``source_amount`` keeps the
    amount before the split. Rows of other level 1 values, and savings rows
    without a valid split, pass through unsplit.
    """
    arrays = split_arrays(latest)
    src = df.withColumn("source_amount", F.col("amount"))
    is_savings = F.coalesce(F.col("level1") == level1, F.lit(False))
    joined = join_small(src, arrays, ["ledger_id"], "left")
    joined = joined.withColumn("_split", F.when(is_savings, F.col("_split")))
    parts = F.transform(
        "_split",
        lambda s: F.struct(
            s["bucket"].alias("bucket"),
            F.round(F.col("source_amount") * s["share"], 2).cast(MONEY).alias("part"),
        ),
    )
    with_parts = joined.withColumn("_parts", parts).withColumn(
        "_rem",
        F.col("source_amount") - F.aggregate("_parts", F.lit(0).cast(MONEY), lambda acc, p: (acc + p["part"]).cast(MONEY)),
    )
    split = with_parts.filter(F.col("_parts").isNotNull() & (F.size("_parts") > 0))
    unsplit = with_parts.filter(F.col("_parts").isNull() | (F.size("_parts") == 0))
    exploded = split.select("*", F.posexplode("_parts").alias("_pos", "_p")).withColumns(
        {
            "level2": F.col("_p.bucket"),
            "amount": F.when(F.col("_pos") == 0, F.col("_p.part") + F.col("_rem")).otherwise(F.col("_p.part")).cast(MONEY),
        }
    )
    drop = ["_split", "_parts", "_rem", "_pos", "_p"]
    return exploded.drop(*drop).unionByName(unsplit.drop("_split", "_parts", "_rem"))


def collapse_twins(df: DataFrame, level1: str = "Savings") -> DataFrame:
    """Drops ``level1`` rows that repeat an earlier one on ledger, date, amount and level 1.

    Earlier means smaller (file_time, export_id, row_no). Rows of other
    level 1 values, NULL included, all stay.
    """
    w = Window.partitionBy("ledger_id", "date", "amount", "level1").orderBy("file_time", "export_id", "row_no")
    is_savings = F.coalesce(F.col("level1") == level1, F.lit(False))
    ranked = df.withColumn("_n", F.when(is_savings, F.row_number().over(w)))
    return ranked.filter(F.col("_n").isNull() | (F.col("_n") == 1)).drop("_n")


# ---------------------------------------------------------------------------
# Overrides


@dataclass(frozen=True)
class OverrideRule:
    """Sets columns on rows meeting every given test; later rules see earlier results.

    ``pattern`` is a case-insensitive regular expression on ``column``;
    ``amount`` an exact amount; ``level3_pattern`` a case-insensitive
    expression on level 3.
    """

    sets: dict[str, str] = field(default_factory=dict)
    pattern: str | None = None
    column: str = "description"
    amount: str | None = None
    level3_pattern: str | None = None


def apply_overrides(df: DataFrame, rules: Sequence[OverrideRule]) -> DataFrame:
    """Applies ordered multi-column update rules, one projection per rule."""
    for rule in rules:
        test = F.lit(True)
        if rule.pattern is not None:
            test = test & F.col(rule.column).rlike(f"(?i){rule.pattern}")
        if rule.amount is not None:
            test = test & (F.col("amount") == F.lit(rule.amount).cast(MONEY))
        if rule.level3_pattern is not None:
            test = test & F.col("level3").rlike(f"(?i){rule.level3_pattern}")
        test = F.coalesce(test, F.lit(False))
        df = df.withColumns({c: F.when(test, F.lit(v)).otherwise(F.col(c)) for c, v in rule.sets.items()})
    return df


# ---------------------------------------------------------------------------
# Running balances


def running_balance(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "amount", out: str = "balance") -> DataFrame:
    """Adds ``out``: the running sum of ``value`` per ``keys`` over all time, in ``order`` (row included).

    The sum is split into a running sum within each calendar month of
    ``date`` (a window over one month of one series) and the total of all
    earlier months (a window over the series' monthly totals), so no task
    holds a whole long series.
    """
    keys = list(keys)
    df = df.withColumn("_month", F.trunc("date", "month")).repartition(*keys, "_month")
    w_month = Window.partitionBy(*keys, "_month").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_in_month", F.sum(value).over(w_month))
    monthly = df.groupBy(*keys, "_month").agg(F.sum(value).alias("_mt"))
    w_prior = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = monthly.select(*keys, "_month", F.coalesce(F.sum("_mt").over(w_prior), F.lit(0)).alias("_prior"))
    joined = df.join(monthly, [*keys, "_month"], "left")
    return joined.withColumn(out, (F.col("_prior") + F.col("_in_month")).cast(MONEY)).drop("_month", "_in_month", "_prior")
