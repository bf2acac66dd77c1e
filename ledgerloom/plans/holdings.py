"""Investment jobs on share positions: gains on sales, portfolio value and tax totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.functions import MONEY, QUANTITY, month_start
from ledgerloom.operators.brokerage import name_activities, split_holder
from ledgerloom.operators.lots import POSITION, cents, cost_of_first, part_of, positions, sales_with_cost, trades
from ledgerloom.sources.exports import load_bank_exports, load_broker_exports
from ledgerloom.sources.tables import read_table

#: Accounts whose income and gains are taxed each year.
TAXABLE_ACCOUNTS = ("INDIVIDUAL - TOD", "JOINT WROS")


def realized_gains(activity: DataFrame) -> DataFrame:
    """Proceeds, cost and gain of every sale, the oldest shares sold first.

    Shares sold but never bought, such as those from before the first export, are
    ``uncovered``: they have neither proceeds nor cost.
    """
    sales = sales_with_cost(trades(activity))
    out = sales.select(
        "ledger_id",
        "export_id",
        "row_no",
        "date",
        "account",
        "symbol",
        F.col("shares").alias("quantity"),
        (F.col("shares") - F.col("covered")).cast(QUANTITY).alias("uncovered"),
        cents(part_of(F.col("money"), F.col("covered"), F.col("shares"))).alias("proceeds"),
        cents(F.col("cost")).alias("cost"),
    )
    return out.withColumn("gain", (F.col("proceeds") - F.col("cost")).cast(MONEY))


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return name_activities(load_broker_exports(read_table(spark, root, "broker_rows")).kept)


def realized_gains_query(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss on every brokerage sale."""
    return realized_gains(_activity(spark, root))


def month_prices(activity: DataFrame) -> DataFrame:
    """Each symbol's last known price per month: ``symbol, price``, valid from month ``_from`` until before ``_until``.

    Prices come from all households' trades; of several on the last day, the highest counts.
    """
    priced = activity.filter("symbol is not null and price is not null").groupBy("symbol", month_start("date").alias("_from"))
    last = priced.agg(F.max(F.struct("date", "price"))["price"].alias("price"))
    return last.withColumn("_until", F.lead("_from").over(Window.partitionBy("symbol").orderBy("_from")))


def portfolio_history(activity: DataFrame) -> DataFrame:
    """Shares held at every month's end with their cost and value, months without trades included."""
    placed = positions(trades(activity))
    # all three only grow, so their largest values are those of the month's end
    ends = placed.groupBy(*POSITION, month_start("date").alias("month")).agg(*[F.max(c).alias(c) for c in ("bought", "paid", "used")])
    costs = cost_of_first(ends.select(*POSITION, F.col("month").alias("end"), F.col("used").alias("share")), placed)
    costs = costs.select(*POSITION, F.col("end").alias("month"), F.col("cost").alias("used_cost"))
    ends = ends.join(costs, [*POSITION, "month"], "left").fillna(0, ["used_cost"])
    ends = ends.select(*POSITION, "month", F.struct((F.col("bought") - F.col("used")).cast(QUANTITY).alias("quantity"), cents(F.col("paid") - F.col("used_cost")).alias("cost")).alias("end"))

    latest = activity.groupBy("ledger_id").agg(F.max(month_start("date")).alias("_latest"))
    following = F.lead("month").over(Window.partitionBy(*POSITION).orderBy("month"))
    # a month's end holds until the month before the next trade
    until = F.coalesce(F.add_months(F.col("_next"), -1), F.col("_latest"))
    months = ends.withColumn("_next", following).join(latest, "ledger_id").filter("end.quantity > 0")
    months = months.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    prices = month_prices(activity)
    priced = months.join(prices.withColumnRenamed("symbol", "_symbol"), (F.col("symbol") == F.col("_symbol")) & (F.col("month") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("month") < F.col("_until"))), "left")
    out = priced.select("ledger_id", "month", "account", "symbol", "end.quantity", "end.cost", "price", cents(F.col("end.quantity") * F.col("price")).alias("value"))
    return out.withColumn("gain", (F.col("value") - F.col("cost")).cast(MONEY))


def portfolio_history_query(spark: SparkSession, root: str) -> DataFrame:
    """What each household's shares were worth at every month's end, against what they cost."""
    return portfolio_history(_activity(spark, root))


def tax_years(activity: DataFrame, bank: DataFrame, accounts: tuple[str, ...] = TAXABLE_ACCOUNTS) -> DataFrame:
    """Dividends, interest, foreign tax and short- and long-term gains per household and year.

    Interest counts from the brokerage and from bank lines that say so. A gain is long
    on shares sold later than one year after their purchase.
    """
    taxed = split_holder(activity).filter(F.col("account_name").isin(*accounts))
    sales = sales_with_cost(trades(taxed))
    proceeds = cents(part_of(F.col("money"), F.col("covered"), F.col("shares")))
    long_term = cents(part_of(F.col("money"), F.col("long_shares"), F.col("shares")) - F.col("long_cost"))
    gain = proceeds - cents(F.col("cost"))
    sums = ["dividends", "interest", "foreign_tax", "short_term", "long_term"]

    def lines(rows: DataFrame, values: dict[str, F.Column], uncovered: F.Column = F.lit(False)) -> DataFrame:
        money = [values.get(c, F.lit(0)).cast(MONEY).alias(c) for c in sums]
        return rows.select("ledger_id", F.year("date").alias("year"), *money, uncovered.alias("uncovered"))

    income = taxed.filter(F.col("activity").isin("Dividend Received", "Interest Earned", "Foreign Tax"))
    of = lambda activity, value: F.when(F.col("activity") == activity, value).otherwise(0)
    interest = bank.filter(F.lower(F.regexp_replace("description", r"\s+", " ")).contains("interest paid"))
    parts = lines(income, {"dividends": of("Dividend Received", F.col("amount")), "interest": of("Interest Earned", F.col("amount")), "foreign_tax": of("Foreign Tax", -F.col("amount"))})
    parts = parts.union(lines(interest, {"interest": F.col("amount")}))
    parts = parts.union(lines(sales, {"short_term": gain - long_term, "long_term": long_term}, F.col("covered") < F.col("shares")))
    return parts.groupBy("ledger_id", "year").agg(*[F.sum(c).cast(MONEY).alias(c) for c in sums], F.count_if("uncovered").alias("n_uncovered"))


def tax_years_query(spark: SparkSession, root: str) -> DataFrame:
    """Each household's taxable income and gains per year."""
    return tax_years(_activity(spark, root), load_bank_exports(read_table(spark, root, "bank_rows")).kept)
