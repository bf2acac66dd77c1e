"""Monthly charges, trip costs and merged utility bills on small built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerloom.plans.card import ledger_frame, recurring_charges, trip_costs, trip_costs_query


def test_charges_once_a_month_form_runs(spark):
    dates = {"Film": ["2023-11-30", "2023-12-01", "2024-01-31", "2024-03-01", "2024-04-01", "2024-04-02"], "Gym": ["2024-02-05", "2024-03-05", "2024-04-05"], None: ["2024-02-05", "2024-03-05", "2024-04-05"]}
    rows = [(1, store, dt.date.fromisoformat(d), Decimal(10 + i)) for store, days in dates.items() for i, d in enumerate(days)]
    rows.append((1, "Gym", dt.date(2024, 3, 9), None))  # a refund
    ledger = spark.createDataFrame(rows, "ledger_id long, store string, date date, spent decimal(18,2)")
    latest = spark.createDataFrame([(1, dt.date(2024, 4, 1))], "ledger_id long, _latest date")
    got = {r["store"]: r for r in recurring_charges(ledger, latest).collect()}
    assert set(got) == {"Film", "Gym"}
    film, gym = got["Film"], got["Gym"]
    assert (film["first_month"], film["last_month"], film["n_months"], film["total"], film["active"]) == (dt.date(2023, 11, 1), dt.date(2024, 1, 1), 3, 33, False)
    assert (gym["first_amount"], gym["last_amount"], gym["active"]) == (10, 12, True)


def test_trips_share_out_all_travel_spending(spark, data_dir):
    ledger = spark.createDataFrame([(1, "Lake", Decimal(10), None), (1, "Lake", None, Decimal("0.05")), (1, None, Decimal(5), None)], "ledger_id long, travel string, spent decimal(18,2), refunded decimal(18,2)")
    days = spark.createDataFrame([(1, "Lake", 1), (1, "Lake", 2), (1, "Hills", 2)], "ledger_id long, label string, date int")
    got = {r["label"]: tuple(r)[2:] for r in trip_costs(ledger, days).collect()}
    assert got == {"Lake": (2, 2, 10, Decimal("0.05"), Decimal("4.98")), "Hills": (1, 0, 0, 0, 0)}
    root = f"{data_dir}/sf0.001"
    total = ledger_frame(spark, root).filter("travel is not null").agg(F.sum("spent")).first()[0]
    assert total and trip_costs_query(spark, root).agg(F.sum("spent")).first()[0] == total
