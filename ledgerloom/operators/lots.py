"""Share positions with the oldest shares sold first.

A position is one symbol in one account of a household. Its purchases are laid end
to end on an axis of shares: the first 10 bought lie from 0 to 10, the next 5 from 10
to 15. Sales use the axis up from the start, so a sale covers one stretch of it, and
its cost is the difference of two values: what the first ``n`` shares cost. A sale of
more shares than are held ends where the purchases end, and later purchases don't make
up for it.

Running sums are taken within each month of a position and added to the totals of its
earlier months, and a stretch's end is looked up among one month's purchases, so no
task holds the whole history of a busy position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY, QUANTITY, month_start

POSITION = ("ledger_id", "account", "symbol")
PURCHASES = ("Buy", "Dividend Reinvested")
SALES = ("Sell",)

#: Purchases come before the sales of their day.
TRADE_ORDER = ("date", "sale", "file_time", "export_id", "row_no")


def cents(value: Column) -> Column:
    """Rounded to cents, half away from zero; first to ten places, where division left halves a little short."""
    return F.round(F.round(value, 10), 2).cast(MONEY)


def trades(activity: DataFrame) -> DataFrame:
    """Purchases and sales of named activity: position, order, ``sale``, ``shares`` and ``money``, what was paid or received."""
    buys = F.col("activity").isin(*PURCHASES) & (F.col("quantity") > 0)
    sells = F.col("activity").isin(*SALES) & (F.col("quantity") < 0)
    rows = activity.filter(F.col("symbol").isNotNull() & (buys | sells)).withColumn("sale", F.col("quantity") < 0)
    return rows.select(*POSITION, *TRADE_ORDER, F.abs("quantity").alias("shares"), F.when(F.col("sale"), F.col("amount")).otherwise(F.abs("amount")).alias("money"))


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column], total: Callable = F.sum, last: int = 0) -> DataFrame:
    """Adds running sums (or minima, with ``total=F.min``) per ``keys`` over all time.

    ``last`` is 0 to count the row itself, -1 to stop at the row before. ``date`` gives the months.
    """
    month = [*keys, "_month"]
    rows = rows.withColumns({"_month": month_start("date"), **{f"_{name}": value for name, value in values.items()}})
    within = Window.partitionBy(month).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(month).agg(*[total(f"_{name}").alias(f"_{name}") for name in values])
    months = months.select(*month, *[total(f"_{name}").over(earlier).alias(f"_before_{name}") for name in values])
    zero = F.lit(0)
    join = (lambda a, b: F.least(a, b)) if total is F.min else (lambda a, b: F.coalesce(a, zero) + F.coalesce(b, zero))
    sums = rows.withColumns({f"_{name}": total(f"_{name}").over(within) for name in values}).join(months, month)
    out = sums.withColumns({name: join(F.col(f"_before_{name}"), F.col(f"_{name}")) for name in values})
    return out.drop("_month", *[f"_{name}" for name in values], *[f"_before_{name}" for name in values])


def positions(traded: DataFrame) -> DataFrame:
    """Trades with the axis of their position after them: shares ``bought``, their cost ``paid``, and shares ``used``.

    ``covered`` is how many of a sale's shares were held.
    """
    none = F.lit(0).cast(QUANTITY)
    sums = {
        "bought": F.when(F.col("sale"), none).otherwise(F.col("shares")),
        "paid": F.when(F.col("sale"), F.lit(0).cast(MONEY)).otherwise(F.col("money")),
        "sold": F.when(F.col("sale"), F.col("shares")).otherwise(none),
    }
    summed = running(traded, POSITION, TRADE_ORDER, sums)
    # sales beyond the shares held leave the lowest balance below zero by what was never covered
    lowest = running(summed, POSITION, TRADE_ORDER, {"lowest": F.col("bought") - F.col("sold")}, F.min, -1)
    selling = F.when(F.col("sale"), F.col("shares")).otherwise(none)
    used_before = F.col("sold") - selling + F.least(none, "lowest")
    out = lowest.withColumn("used_before", used_before.cast("decimal(28,6)"))
    out = out.withColumn("covered", F.least(selling, F.col("bought") - F.col("used_before")).cast(QUANTITY))
    return out.withColumn("used", (F.col("used_before") + F.col("covered")).cast("decimal(28,6)")).drop("sold", "lowest")


def cost_of_first(points: DataFrame, placed: DataFrame) -> DataFrame:
    """Adds ``cost``: what the first ``share`` shares of a point's position cost, in proportion within a purchase.

    ``placed`` comes from :func:`positions`. Points without shares, or beyond the purchases, are left out.
    """
    bought = placed.filter(~F.col("sale")).withColumn("month", month_start("date"))
    months = bought.groupBy(*POSITION, "month").agg(F.min(F.col("bought") - F.col("shares")).alias("_from"), F.max("bought").alias("_to"))
    columns = [c for c in points.columns if c not in POSITION]
    found = points.join(months, list(POSITION)).filter((F.col("share") > F.col("_from")) & (F.col("share") <= F.col("_to")))
    lot = F.struct("bought", "shares", "money", "paid")
    asked = found.select(*POSITION, "month", F.col("share").cast("decimal(28,6)").alias("at"), F.struct(*columns).alias("point"), F.lit(None).cast(bought.select(lot.alias("l")).schema["l"].dataType).alias("lot"))
    held = bought.select(*POSITION, "month", F.col("bought").cast("decimal(28,6)").alias("at"), F.lit(None).cast(asked.schema["point"].dataType).alias("point"), lot.alias("lot"))
    following = Window.partitionBy(*POSITION, "month").orderBy("at", F.col("lot").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    out = asked.unionByName(held).withColumn("lot", F.first("lot", ignorenulls=True).over(following)).filter("point is not null")
    rest = ((F.col("lot.bought") - F.col("at")).cast(QUANTITY) * F.col("lot.money")).cast("decimal(28,8)") / F.col("lot.shares")
    return out.select(*POSITION, "point.*", (F.col("lot.paid") - rest).cast("decimal(38,12)").alias("cost"))


def sales_with_cost(traded: DataFrame) -> DataFrame:
    """Every sale with ``covered`` shares and their ``cost``, split at one year of holding into ``long_shares`` and ``long_cost``.

    Shares are held long when sold later than one year after their purchase.
    """
    placed = positions(traded)
    sales = placed.filter("sale")
    # on one time line, purchases stand where they turn one year old, after the sales of that day
    line = placed.filter("not sale").withColumn("date", F.add_months("date", 12)).unionByName(sales)
    old = running(line, POSITION, ("date", F.desc("sale"), "file_time", "export_id", "row_no"), {"old": F.when(F.col("sale"), F.lit(0).cast(QUANTITY)).otherwise(F.col("shares"))})
    sales = old.filter("sale").withColumn("turn", F.greatest("used_before", F.least("used", "old")).cast("decimal(28,6)"))
    ends = F.explode(F.array(*[F.struct(F.lit(name).alias("end"), F.col(name).alias("share")) for name in ("used_before", "turn", "used")])).alias("p")
    points = sales.select(*POSITION, "export_id", "row_no", ends).select(*POSITION, "export_id", "row_no", "p.*")
    at = lambda name: F.coalesce(F.max(F.when(F.col("end") == name, F.col("cost"))), F.lit(0))
    costs = cost_of_first(points, placed).groupBy("export_id", "row_no").agg((at("used") - at("used_before")).alias("cost"), (at("turn") - at("used_before")).alias("long_cost"))
    out = sales.withColumn("long_shares", (F.col("turn") - F.col("used_before")).cast(QUANTITY)).join(costs, ["export_id", "row_no"], "left")
    return out.fillna(0, ["cost", "long_cost"]).select(*POSITION, "export_id", "row_no", "date", "shares", "money", "covered", "cost", "long_shares", "long_cost")


def part_of(money: Column, part: Column, whole: Column) -> Column:
    """``money * part / whole``, exact where the part is the whole."""
    return F.when(part == whole, money).otherwise((money * part).cast("decimal(28,8)") / whole)
