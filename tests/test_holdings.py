"""Share positions against a direct queue of lots, on built trades and on the test tables."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from ledgerloom.operators.brokerage import name_activities
from ledgerloom.plans.holdings import portfolio_history, portfolio_history_query, realized_gains, realized_gains_query, tax_years, tax_years_query
from ledgerloom.sources.exports import load_bank_exports, load_broker_exports
from ledgerloom.sources.tables import read_table

SCHEMA = "ledger_id long, export_id long, row_no int, date date, account string, symbol string, activity string, quantity decimal(18,6), price decimal(18,6), amount decimal(18,2), file_time timestamp"
CENT = Decimal("0.01")


def cents(value: Fraction) -> Decimal:
    sign = -1 if value < 0 else 1
    return (Decimal(sign) * ((abs(value) * 100 + Fraction(1, 2)).__floor__()) / 100).quantize(CENT, ROUND_HALF_UP)


def one_year_on(day: dt.date) -> dt.date:
    return day.replace(year=day.year + 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year + 1)


def sold_lots(rows):
    """Every sale with the parts of purchases it takes: (row, [(shares, cost, purchase date)]); and the lots left after each row."""
    held, out = {}, []
    trades = [r for r in rows if r["symbol"] is not None and ((r["activity"] in ("Buy", "Dividend Reinvested") and (r["quantity"] or 0) > 0) or (r["activity"] == "Sell" and (r["quantity"] or 0) < 0))]
    for r in sorted(trades, key=lambda r: (r["date"], r["quantity"] < 0, r["file_time"], r["export_id"], r["row_no"])):
        lots = held.setdefault((r["ledger_id"], r["account"], r["symbol"]), [])
        taken = []
        if r["quantity"] > 0:
            lots.append((Fraction(r["quantity"]), abs(Fraction(r["amount"])), r["date"]))
        else:
            left = -Fraction(r["quantity"])
            while left and lots:
                shares, cost, day = lots.pop(0)
                part = min(shares, left)
                taken.append((part, cost * part / shares, day))
                left -= part
                if part < shares:
                    lots.insert(0, (shares - part, cost - cost * part / shares, day))
        out.append((r, taken, list(lots)))
    return out


def direct_gains(rows):
    out = []
    for r, taken, _ in sold_lots(rows):
        if r["quantity"] < 0:
            covered = sum((t[0] for t in taken), Fraction(0))
            proceeds, cost = cents(Fraction(r["amount"]) * covered / -Fraction(r["quantity"])), cents(sum((t[1] for t in taken), Fraction(0)))
            out.append((r["export_id"], r["row_no"], -r["quantity"], -r["quantity"] - Decimal(covered.numerator) / covered.denominator, proceeds, cost, proceeds - cost))
    return sorted(out)


def direct_history(rows):
    latest, lots, prices, out = {}, {}, {}, []
    for r in rows:
        latest[r["ledger_id"]] = max(latest.get(r["ledger_id"], r["date"]), r["date"])
        if r["symbol"] is not None and r["price"] is not None:
            prices.setdefault(r["symbol"], []).append((r["date"], r["price"]))
    for r, _, left in sold_lots(rows):
        lots.setdefault((r["ledger_id"], r["account"], r["symbol"]), []).append((r["date"], left))
    for (ledger, account, symbol), states in lots.items():
        month = min(s[0] for s in states).replace(day=1)
        while month <= latest[ledger]:
            following = (month + dt.timedelta(days=32)).replace(day=1)
            left = [s[1] for s in states if s[0] < following][-1]
            if left:
                quantity, cost = sum(x[0] for x in left), cents(sum(x[1] for x in left))
                price = max((p for p in prices.get(symbol, []) if p[0] < following), default=(None, None))[1]
                value = None if price is None else cents(quantity * Fraction(price))
                out.append((ledger, month, account, symbol, Decimal(quantity.numerator) / quantity.denominator, cost, price, value, None if price is None else value - cost))
            month = following
    return sorted(out, key=lambda r: r[:4])


def built_trades(seed=1, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        activity = rng.choice(["Buy", "Buy", "Dividend Reinvested", "Sell", "Sell", "Dividend Received"])
        shares = Decimal(rng.choice([1, 2, 3, 7, 10, 15])) + rng.choice([Decimal(0), Decimal("0.333333")])
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.choice([0, 59, 60, 425]) if rng.random() < 0.2 else rng.randrange(1200))
        quantity = -shares if activity == "Sell" else Decimal(0) if activity == "Dividend Received" else shares
        price = rng.choice([None, Decimal(rng.randrange(100, 999)) / 7]) if quantity else None
        rows.append((rng.choice([1, 1, 1, 2]), 100 + i // 20, i % 20, day, rng.choice(["A", "B"]), rng.choice(["X", "Y", None]), activity, quantity, price and round(price, 6), Decimal(rng.randrange(-90000, 90000)) / 100, dt.datetime(2024, 1, 1 + rng.randrange(3))))
    return rows


def columns(df, *names):
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_an_example_sale(spark):
    day = dt.datetime(2024, 1, 1)
    buy = lambda n, cost, d: (1, 1, n, dt.date(2023, 3, d), "A", "X", "Buy", Decimal(10), None, Decimal(-cost), day)
    rows = [buy(1, 100, 10), buy(2, 200, 11), (1, 1, 3, dt.date(2024, 3, 11), "A", "X", "Sell", Decimal(-15), Decimal(25), Decimal(300), day)]
    frame = spark.createDataFrame(rows, SCHEMA)
    gain = realized_gains(frame).first()
    assert (gain["cost"], gain["gain"], gain["uncovered"]) == (200, 100, 0)
    last = portfolio_history(frame).orderBy("month").collect()[-1]
    assert (last["quantity"], last["cost"], last["value"]) == (5, 100, 125)


@pytest.mark.parametrize("seed", [1, 2])
def test_built_trades_match_a_queue_of_lots(spark, seed):
    frame = spark.createDataFrame(built_trades(seed), SCHEMA)
    rows = [r.asDict() for r in frame.collect()]
    assert columns(realized_gains(frame), "export_id", "row_no", "quantity", "uncovered", "proceeds", "cost", "gain") == direct_gains(rows)
    got = sorted((tuple(r) for r in portfolio_history(frame).collect()), key=lambda r: r[:4])
    assert got == direct_history(rows)


def direct_years(rows, bank):
    out = {}
    add = lambda r, i, value: out.setdefault((r["ledger_id"], r["date"].year), [Decimal(0)] * 5 + [0]).__setitem__(i, out[r["ledger_id"], r["date"].year][i] + value)
    taxed = [r for r in rows if r["account"].removeprefix("PA ").removeprefix("PB ") in ("INDIVIDUAL - TOD", "JOINT WROS")]
    for r in taxed:
        if r["activity"] in ("Dividend Received", "Interest Earned", "Foreign Tax"):
            sign = -1 if r["activity"] == "Foreign Tax" else 1
            add(r, ("Dividend Received", "Interest Earned", "Foreign Tax").index(r["activity"]), sign * r["amount"])
    for r in bank:
        if "interest paid" in " ".join(r["description"].lower().split()):
            add(r, 1, r["amount"])
    for r, taken, _ in sold_lots(taxed):
        if r["quantity"] < 0:
            price = Fraction(r["amount"]) / -Fraction(r["quantity"])
            old = [t for t in taken if r["date"] > one_year_on(t[2])]
            gain = cents(price * sum(t[0] for t in taken)) - cents(Fraction(sum(t[1] for t in taken)))
            long = cents(Fraction(sum(price * t[0] - t[1] for t in old)))
            add(r, 3, gain - long)
            add(r, 4, long)
            add(r, 5, int(sum(t[0] for t in taken) < -r["quantity"]))
    return sorted((*key, *values) for key, values in out.items())


def test_yearly_taxes_match_a_queue_of_lots(spark):
    trades = [(*r[:4], {"A": "INDIVIDUAL - TOD", "B": "PA JOINT WROS"}[r[4]], *r[5:]) for r in built_trades(3)] + [(3, 1, 1, dt.date(2024, 1, 1), "ROTH IRA", "X", "Dividend Received", None, None, Decimal(5), dt.datetime(2024, 1, 1))]
    frame = spark.createDataFrame(trades, SCHEMA)
    bank = spark.createDataFrame([(4, dt.date(2022, 5, 1), "x INTEREST   Paid", Decimal(3)), (4, dt.date(2022, 5, 1), "Interest", Decimal(3))], "ledger_id long, date date, description string, amount decimal(18,2)")
    got = sorted(tuple(r) for r in tax_years(frame, bank).collect())
    assert got == direct_years([r.asDict() for r in frame.collect()], [r.asDict() for r in bank.collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_on_the_tables_match_a_queue_of_lots(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = [r.asDict() for r in name_activities(load_broker_exports(read_table(spark, root, "broker_rows")).kept).collect()]
    bank = [r.asDict() for r in load_bank_exports(read_table(spark, root, "bank_rows")).kept.collect()]
    gains = columns(realized_gains_query(spark, root), "export_id", "row_no", "quantity", "uncovered", "proceeds", "cost", "gain")
    assert gains and gains == direct_gains(rows)
    history = portfolio_history_query(spark, root)
    assert sorted((tuple(r) for r in history.collect()), key=lambda r: r[:4]) == direct_history(rows)
    assert sorted(tuple(r) for r in tax_years_query(spark, root).collect()) == direct_years(rows, bank)
