"""Ordered text rules kept as data: one table row per rule and household.

A rule has ``ledger_id``, ``rule_no``, ``texts`` and ``becomes``. A text that contains one
of ``texts``, ignoring case, becomes ``becomes``; where that is NULL it only loses those
characters. Each rule works on the text left by the one before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal_pattern(texts: Column) -> Column:
    """A pattern for any of the texts as they stand, ignoring case."""
    quoted = F.transform(texts, lambda t: F.regexp_replace(t, r"([\\^$.|?*+()\[\]{}])", r"\\$1"))
    return F.concat(F.lit("(?iu)"), F.array_join(quoted, "|"))


def apply_rules(rows: DataFrame, rules: DataFrame, text_col: str = "description") -> DataFrame:
    """Adds ``text``, the text after all rules of its household, and ``rule_nos``, the rules that hit.

    The rules run once per different text of a household. A household's rules are a
    short hand-kept list; texts of households without rules stay as they are.
    """
    kept = rules.filter(F.exists("texts", lambda t: F.trim(t) != "")).withColumn("texts", F.filter("texts", lambda t: F.trim(t) != ""))
    listed = kept.groupBy("ledger_id").agg(F.sort_array(F.collect_set(F.struct("rule_no", literal_pattern(F.col("texts")).alias("pattern"), "becomes"))).alias("_rules"))
    start = F.struct(F.col(text_col).alias("text"), F.array().cast("array<int>").alias("rule_nos"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.coalesce(F.rlike(state["text"], rule["pattern"]), F.lit(False))
        after = F.coalesce(rule["becomes"], F.regexp_replace(state["text"], rule["pattern"], F.lit("")))
        nos = F.array_append(state["rule_nos"], rule["rule_no"].cast("int"))
        return F.when(hit, F.struct(after.alias("text"), nos.alias("rule_nos"))).otherwise(state)

    texts = rows.select("ledger_id", text_col).distinct().join(listed, "ledger_id", "left")
    done = texts.select("ledger_id", text_col, F.when(F.col("_rules").isNull(), start).otherwise(F.aggregate("_rules", start, step)).alias("_done"))
    return rows.join(done, ["ledger_id", text_col]).select("*", "_done.*").drop("_done")
