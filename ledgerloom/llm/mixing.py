"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents, repeated as often as a
document may be used. A copy's finish time is the number of tokens its queue has
served up to its end, divided by the source's target. Served in the order of
their finish times, all queues reach their targets together, so the mix is that
order cut where the total budget runs out.

Neither a queue nor the whole order is sorted in one task. Queue places are sums
within slots of a queue plus the totals of the slots before; the cut is found from
the totals of slots of time, and only the slot that holds it is put in order. The
number of slots grows with the square root of the number of documents.

Defined cases: a null size counts as 0, and documents of size 0 are never taken; a
null source is a source of its own; repeated rows are separate documents; an empty
table gives an empty mix. The order depends only on ids, sizes and ``seed``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.components import stored
from ledgerloom.session import run_dir

#: Slots of time beyond this many rounds of all targets are one slot.
_LAST_TIME = 8.0


def word_count(text_col: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """The sources with ``weight``: the given weights in turn, in the order of the names, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last(source_col))) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, budget: float, most_uses: int) -> DataFrame:
    """Adds ``target``: the budget shared by ``weight``, no source above ``most_uses`` times its ``source_size``.

    ``sources`` has one row per source. Sources reach their limit in the order of
    limit to weight, so one pass in that order shares out every excess.
    """
    limit = F.col("source_size") * most_uses
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    levelled = sources.withColumn("__level", level).withColumn("__full", limit <= F.col("__level") * F.col("weight"))
    # levels fall after the first source below its limit, whose level is the one to share
    shared = F.max(F.when(~F.col("__full"), F.col("__level"))).over(Window.partitionBy())
    target = F.when(F.col("__full"), limit.cast("double")).otherwise(shared * F.col("weight"))
    return levelled.withColumn("target", target).drop("__level", "__full")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    id_col: str = "doc_id",
    source_col: str = "source",
    share: float = 1.0,
    most_uses: int = 3,
    seed: int = 11,
) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target``, ``uses`` and ``finish``.

    ``uses`` is how often the mix takes the document, ``finish`` the time of its
    first copy; :func:`in_mix_order` spreads the copies in their order. The budget
    is ``share`` of all sizes. Columns of ``docs`` with these names are replaced.
    """
    folder = run_dir(spark, "mix")
    added = ["size", "source_size", "target", "uses", "finish"]
    kept = [F.col(c) for c in docs.columns if c not in added]
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), key.alias("key"), F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"))
    rows = stored(spark, rows, f"{folder}/sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = stored(spark, cyclic_weights(sources, weights).withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))), f"{folder}/sources")
    total, count = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    budget, slots = int(total * share), math.isqrt(count) + 1
    targets = source_targets(sources, budget, most_uses).select(F.col("source").alias("named"), "source_no", "source_size", "target")

    # places in the queues: the sum within a slot, after the totals of the slots before
    slotted = rows.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named", "source").withColumn("slot", F.pmod("key", F.lit(slots)))
    within = Window.partitionBy("source_no", "slot").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("source_no").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    totals = slotted.groupBy("source_no", "slot").agg(F.sum("size").alias("total"))
    totals = totals.select("source_no", "slot", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    queued = slotted.withColumn("within", F.sum("size").over(within)).join(totals, ["source_no", "slot"])
    queued = stored(spark, queued.withColumn("served", F.col("before") + F.col("within")).drop("slot", "within", "before"), f"{folder}/queues")

    takes_part = (F.col("size") > 0) & (F.col("target") > 0)
    finish = lambda copy: (copy * F.col("source_size") + F.col("served")) / F.col("target")
    times = F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_uses - 1)), finish))
    cut = first_beyond(queued.filter(takes_part).select("size", "source_no", "served", times.alias("finish")), budget, slots)
    if cut is None:
        uses = F.when(takes_part, most_uses).otherwise(0)
    else:
        place = F.struct(F.lit(cut["finish"]), F.lit(cut["source_no"]), F.lit(cut["served"]).cast("long"))
        taken = [takes_part & (F.struct(finish(F.lit(copy)), "source_no", "served") < place) for copy in range(most_uses)]
        uses = sum((t.cast("int") for t in taken), F.lit(0))
    return queued.select("doc.*", "size", "source_size", "target", uses.alias("uses"), F.when(takes_part, finish(F.lit(0))).alias("finish"))


def first_beyond(copies: DataFrame, budget: int, slots: int) -> Row | None:
    """The first copy, by finish time, with which the sizes served exceed the budget; None if all fit."""
    copies = copies.withColumn("slot", F.floor(F.least("finish", F.lit(_LAST_TIME)) * slots))
    upto = F.sum("total").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0))
    served = copies.groupBy("slot").agg(F.sum("size").alias("total")).withColumn("upto", upto)
    full = served.filter(F.col("upto") > budget).orderBy("slot").first()
    if full is None:
        return None
    order = ["finish", "source_no", "served"]
    running = F.sum("size").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)) + full["upto"] - full["total"]
    return copies.filter(F.col("slot") == full["slot"]).withColumn("upto", running).filter(F.col("upto") > budget).orderBy(order).first()


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The copies that a mix takes, one row each, sorted by their finish times over all partitions."""
    copy = F.explode(F.sequence(F.lit(0), F.col("uses") - 1))
    copies = mixed.filter("uses > 0").withColumn("__copy", copy)
    return copies.withColumn("finish", F.col("finish") + F.col("__copy") * F.col("source_size") / F.col("target")).drop("__copy", "uses").orderBy("finish")
