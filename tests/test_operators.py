"""Worked cases for the operators, on small rows built here (odd rows included)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import parse_date, parse_money, strip_tokens, title_case
from ledgerloom.operators.banking import allocate_buckets, category_keys, latest_split, running_balance
from ledgerloom.operators.brokerage import (
    activity_names,
    extend_target,
    lag_target,
    linear_target,
    monthly_peaks,
    monthly_ytd,
    running_totals,
    simplify_activity,
    split_holder,
)
from ledgerloom.operators.budgets import budget_curve, budget_vs_actual, cycle_spend, cycle_spine, drop_zero_series
from ledgerloom.operators.card import assign_cycle, flag_rolling, split_refunds
from ledgerloom.operators.merchants import match_by_note, match_by_stub, match_rows, recategorize_by_amount, resolve_ambiguous
from ledgerloom.operators.trips import reclassify_travel, tag_trips
from ledgerloom.plans.budgets import cycle_budget_history
from ledgerloom.plans.card import apply_reviews, match_descriptions

L = 1  # one household


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_title_case_starts_a_word_after_any_non_letter(spark):
    df = spark.createDataFrame([("TST* JOE'S 12TH-ST",), ("sq *café über",), ("",)], "t string")
    got = [r[0] for r in df.select(title_case("t")).collect()]
    assert got == ["Tst* Joe'S 12Th-St", "Sq *Café Über", ""]


def test_strip_tokens_removes_processor_tokens_and_trims(spark):
    df = spark.createDataFrame([("Tst* Joe'S Cafe",), ("Sq *Bakery  ",), ("Til*Bar",), ("Plain",)], "t string")
    got = [r[0] for r in df.select(strip_tokens(title_case("t"))).collect()]
    assert got == ["Joe'S Cafe", "Bakery", "Bar", "Plain"]


def test_money_and_dates_parse_junk_to_null(spark):
    df = spark.createDataFrame(
        [("1,234.50", "03/01/2024"), ("-$12.00", "3/1/24"), ("N/A", "--"), ("", "02/31/2024"), ("$5", "")], "a string, t string"
    )
    got = [(r[0], r[1]) for r in df.select(parse_money("a"), parse_date("t")).collect()]
    assert got[0] == (D("1234.50"), d("2024-03-01"))
    assert got[1][0] == D("-12.00")
    assert got[2] == (None, None)
    assert got[3] == (None, None)
    assert got[4][0] == D("5.00")


def _match(spark, texts, rules, **kw):
    t = spark.createDataFrame([(L, x) for x in texts], "ledger_id bigint, text string")
    r = spark.createDataFrame([(L, *x) for x in rules], "ledger_id bigint, store string, category string, sub_category string, note string")
    return t, r


def test_merchant_match_first_rule_by_category_wins_in_both_directions(spark):
    t, r = _match(spark, ["Acme Fuel 12", "Fuel", "Zed", ""], [("Acme Fuel", "Gas", None, None), ("Acme", "Food", "In", None), ("", "Bills", None, None)])
    got = {row["text"]: (row["store"], row["category"], row["matched"]) for row in match_rows(t, r, ["ledger_id", "text"]).collect()}
    assert got["Acme Fuel 12"] == ("Acme", "Food", True)
    assert got["Fuel"] == ("Acme Fuel", "Gas", True)
    assert got["Zed"] == ("Zed", None, False)
    assert got[""] == ("", None, False)


def _brute_force(texts, rules):
    out = {}
    for x in set(texts):
        hits = [
            (c, s, sub or "", n or "")
            for s, c, sub, n in rules
            if s.strip() and x.strip() and (s.lower() in x.lower() or x.lower() in s.lower())
        ]
        out[x] = min(hits)[1] if hits else None
    return out


def test_merchant_match_equals_brute_force_with_and_without_broadcasts(spark):
    # Made-up merchant texts with case, spacing and overlap differences.
    texts = ["JOES CAFE #12", "joes cafe", "Cafe", "Big Mart Fuel", "big mart", "Mart", "  ", "Corner Shop", "Shop", "x"]
    rules = [
        ("Joes Cafe", "Food", "Out", None),
        ("Cafe", "Food", None, "coffee"),
        ("BIG MART", "Groceries", None, None),
        ("Big Mart Fuel", "Gas", None, None),
        ("Shop", "Shopping", None, None),
        ("Shop", "Shopping", None, None),
        ("Corner", "Food", "In", None),
        (" ", "Bills", None, None),
    ]
    t, r = _match(spark, texts, rules)
    expected = _brute_force(texts, rules)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    for size, salts in ((usual, 1), (usual, 4), ("-1", 4)):
        spark.conf.set(limit, size)
        rows = match_rows(t.distinct(), r, ["ledger_id", "text"], salts=salts).collect()
        spark.conf.set(limit, usual)
        assert len(rows) == len(set(texts))
        assert {row["text"]: row["store"] if row["matched"] else None for row in rows} == expected
        assert all(row["store"] == row["text"] for row in rows if not row["matched"])


def test_split_refunds(spark):
    df = spark.createDataFrame([(D("20.00"),), (D("0.00"),), (D("-7.50"),), (None,)], "amount decimal(18,2)")
    got = [(r["spent"], r["refunded"]) for r in split_refunds(df).collect()]
    assert got == [(D("20.00"), None), (D("0.00"), None), (None, D("7.50")), (None, None)]


def test_statement_cycle_rolls_after_the_closing_day(spark):
    rows = spark.createDataFrame([(L, d(x)) for x in ("2024-01-20", "2024-01-21", "2024-01-31", "2024-12-25")] + [(2, d("2024-01-01"))], "ledger_id bigint, date date")
    closing = spark.createDataFrame([(L, 20)], "ledger_id bigint, close_day int")
    got = sorted((r["ledger_id"], str(r["date"]), r["cycle"]) for r in assign_cycle(rows, closing).collect())
    assert got == [
        (1, "2024-01-20", "2024-01"),
        (1, "2024-01-21", "2024-02"),
        (1, "2024-01-31", "2024-02"),
        (1, "2024-12-25", "2025-01"),
        (2, "2024-01-01", "2024-02"),
    ]


def test_rolling_flag_covers_thirteen_months(spark):
    rows = spark.createDataFrame([(L, d(x)) for x in ("2024-03-05", "2023-03-01", "2023-02-28")], "ledger_id bigint, date date")
    got = {str(r["date"]): r["rolling12"] for r in flag_rolling(rows).collect()}
    assert got == {"2024-03-05": True, "2023-03-01": True, "2023-02-28": False}


@pytest.mark.parametrize(
    "today,first,last,n",
    [("2024-03-25", "2024-03-20", "2024-04-19", 31), ("2024-03-20", "2024-02-20", "2024-03-20", 30), ("2024-12-25", "2024-12-20", "2025-01-19", 31)],
)
def test_cycle_spine(spark, today, first, last, n):
    closing = spark.createDataFrame([(L, 20), (2, None)], "ledger_id bigint, close_day int")
    days = cycle_spine(closing, d(today)).collect()
    assert {r["ledger_id"] for r in days} == {1}
    assert len(days) == n and all(r["n_days"] == n for r in days)
    assert str(min(r["date"] for r in days)) == first and str(max(r["date"] for r in days)) == last


def test_budget_curve_and_cumulative_actuals(spark):
    spine = spark.createDataFrame([(L, d("2024-03-0" + str(k)), k, 4) for k in range(1, 5)], "ledger_id bigint, date date, day_k int, n_days int")
    budgets = spark.createDataFrame([(L, "Food", "Varies", D("100.00")), (L, "Gas", "Static", D("50.00"))], "ledger_id bigint, category string, type string, budget decimal(18,2)")
    curve = budget_curve(spine, budgets)
    food = sorted((r["date"], r["budget"]) for r in curve.filter("general = 'Food'").collect())
    assert [b for _, b in food] == [D("25.00"), D("50.00"), D("75.00"), D("100.00")]
    ledger = spark.createDataFrame(
        [(L, d("2024-03-01"), "Food", D("10")), (L, d("2024-03-03"), "Food", D("5")), (L, d("2024-03-04"), "Food", D("2")), (L, d("2024-02-01"), "Food", D("99"))],
        "ledger_id bigint, date date, general string, spent decimal(18,2)",
    )
    bva = budget_vs_actual(curve, cycle_spend(ledger, spine), d("2024-03-03"))
    got = [r["actual"] for r in bva.filter("general = 'Food'").orderBy("date").collect()]
    assert got == [D("0.00"), D("10.00"), D("10.00"), None]
    gas = drop_zero_series(bva, ["ledger_id", "general"], "actual")
    assert {r["general"] for r in gas.collect()} == {"Food"}


def test_varies_budget_rounds_to_cents(spark):
    spine = spark.createDataFrame([(L, d(f"2024-03-0{k}"), k, 3) for k in range(1, 4)], "ledger_id bigint, date date, day_k int, n_days int")
    budgets = spark.createDataFrame([(L, "Food", "Varies", D("100.00"))], "ledger_id bigint, category string, type string, budget decimal(18,2)")
    assert [r["budget"] for r in budget_curve(spine, budgets).orderBy("date").collect()] == [D("33.33"), D("66.67"), D("100.00")]


def test_trip_days_move_eligible_spending_to_travel(spark):
    trips = spark.createDataFrame([(L, d("2024-03-01"), d("2024-03-03"), "Beach"), (L, d("2024-03-05"), d("2024-03-04"), "Reversed")], "ledger_id bigint, start_date date, end_date date, label string")
    rows = spark.createDataFrame(
        [
            (1, L, d("2024-03-03"), "Cafe", "Food", "Out"),
            (2, L, d("2024-03-02"), "Inn", "Hotel", None),
            (3, L, d("2024-03-02"), "Arcade", "Splurging", "Games"),
            (4, L, d("2024-03-02"), "Power", "Bills", None),
            (5, L, d("2024-03-04"), "Cafe", "Food", "Out"),
        ],
        "id int, ledger_id bigint, date date, store string, category string, sub_category string",
    )
    got = {r["id"]: (r["category"], r["sub_category"], r["travel"]) for r in reclassify_travel(tag_trips(rows, trips)).collect()}
    assert got == {
        1: ("Travel", "Food - Out", "Beach"),
        2: ("Travel", "Hotel", "Beach"),
        3: ("Splurging", "Games", None),
        4: ("Bills", None, None),
        5: ("Food", "Out", None),
    }


def test_savings_split_takes_latest_version_and_keeps_the_total(spark):
    splits = spark.createDataFrame(
        [(L, "Savings", "A", D("1.0"), d("2024-01-01")), (L, "Savings", "A", D("0.75"), d("2024-06-01")), (L, "Savings", "B", D("0.25"), d("2024-06-01")),
         (2, "Savings", "A", D("0.5"), d("2024-01-01")), (2, "Savings", "B", D("0.5"), d("2024-01-01")),
         (3, "Savings", "A", D("0.5"), d("2024-01-01"))],
        "ledger_id bigint, level1 string, bucket string, share decimal(9,6), date_started date",
    )
    rows = spark.createDataFrame(
        [(L, "Savings", None, D("-200.00")), (2, "Savings", None, D("-0.05")), (3, "Savings", None, D("-10.00")), (L, "Home", "Rent", D("-5.00"))],
        "ledger_id bigint, level1 string, level2 string, amount decimal(18,2)",
    )
    got = sorted(((r["ledger_id"], r["level2"] or "", r["amount"]) for r in allocate_buckets(rows, latest_split(splits)).collect()))
    assert got == [
        (1, "A", D("-150.00")),
        (1, "B", D("-50.00")),
        (1, "Rent", D("-5.00")),
        (2, "A", D("-0.02")),
        (2, "B", D("-0.03")),
        (3, "", D("-10.00")),
    ]


def test_action_names(spark):
    df = spark.createDataFrame(
        [("YOU BOUGHT ABC FUND (ABC) (Cash)",), ("ELECTRONIC FUNDS TRANSFER PAID (Cash)",), ("FOREIGN TAX PAID ABC",), ("REINVESTMENT ABC FUND",)], "action string"
    )
    got = {r["action"]: r["activity"] for r in activity_names(df).collect()}
    assert got == {
        "YOU BOUGHT ABC FUND (ABC) (Cash)": "Buy",
        "ELECTRONIC FUNDS TRANSFER PAID (Cash)": "Transfer Out",
        "FOREIGN TAX PAID ABC": "Foreign Tax",
        "REINVESTMENT ABC FUND": "Dividend Reinvested",
    }


def test_simplify_activity_and_holders(spark):
    df = spark.createDataFrame(
        [("Dividend Received", D("4")), ("Dividend Reinvested", D("-4")), ("Buy", D("-50")), (None, D("1"))], "activity string, amount decimal(18,2)"
    )
    got = sorted((r["action"] or "", r["amount"]) for r in simplify_activity(df).collect())
    assert got == [("", D("1")), ("Buy", D("50")), ("Dividend Reinvested", D("4"))]
    acc = spark.createDataFrame([("PA ROTH IRA",), ("INDIVIDUAL",), ("PB PB JOINT",)], "account string")
    assert {r["account"]: (r["holder"], r["account_name"]) for r in split_holder(acc).collect()} == {
        "PA ROTH IRA": ("PA", "ROTH IRA"),
        "INDIVIDUAL": ("Both", "INDIVIDUAL"),
        "PB PB JOINT": ("PB", "JOINT"),
    }


def _activity(spark, rows):
    return spark.createDataFrame(
        [(L, "Both", acc, act, d(day), dt.datetime(2024, 12, 31), 1, n, D(a)) for acc, act, day, n, a in rows],
        "ledger_id bigint, holder string, account string, action string, date date, file_time timestamp, export_id bigint, row_no int, amount decimal(18,2)",
    )


def test_monthly_peak_is_the_largest_running_sum(spark):
    act = _activity(spark, [("X", "In", "2024-01-02", 1, "100"), ("X", "In", "2024-01-03", 2, "-30"), ("X", "In", "2024-01-04", 3, "10"),
                            ("X", "Out", "2024-01-02", 4, "-100"), ("X", "Out", "2024-01-03", 5, "-50")])
    run = running_totals(act)
    peak = {r["action"]: r["monthly_total"] for r in monthly_peaks(run).collect()}
    total = {r["action"]: r["monthly_total"] for r in monthly_peaks(run, mode="sum").collect()}
    assert peak == {"In": D("100"), "Out": D("-100")}
    assert total == {"In": D("80"), "Out": D("-150")}


def test_linear_target_extends_one_month(spark):
    monthly = spark.createDataFrame(
        [(L, d("2024-01-01"), "Both", "IRA", "Added Money", D("500")), (L, d("2024-03-01"), "Both", "IRA", "Added Money", D("500"))],
        "ledger_id bigint, month date, holder string, account string, action string, monthly_total decimal(18,2)",
    )
    series = extend_target(linear_target(monthly_ytd(monthly, ["ledger_id", "holder", "account", "action"]), "1200"), "1200")
    got = [(str(r["month"]), r["target"]) for r in series.orderBy("month").collect()]
    assert got == [("2024-01-01", D("100.00")), ("2024-03-01", D("200.00")), ("2024-04-01", D("300.00"))]


def test_lag_target_steps_from_previous_ytd(spark):
    monthly = spark.createDataFrame(
        [(L, d("2024-11-01"), "Both", D("50")), (L, d("2024-12-01"), "Both", D("200")), (L, d("2025-01-01"), "Both", D("30"))],
        "ledger_id bigint, month date, holder string, monthly_total decimal(18,2)",
    )
    series = lag_target(monthly_ytd(monthly, ["ledger_id", "holder"]), "100")
    got = [(r["ytd"], r["target"]) for r in series.orderBy("month").collect()]
    assert got == [(D("50"), D("100")), (D("250"), D("150")), (D("30"), D("350"))]


def test_running_balance_carries_across_months(spark):
    rows = spark.createDataFrame(
        [(L, "A", d("2024-01-05"), 1, D("10")), (L, "A", d("2024-01-05"), 2, D("5")), (L, "A", d("2024-03-01"), 3, D("-4")),
         (L, "B", d("2024-02-01"), 4, D("7")), (2, "A", d("2024-01-01"), 5, D("1"))],
        "ledger_id bigint, bucket string, date date, row_no int, amount decimal(18,2)",
    )
    got = {r["row_no"]: r["balance"] for r in running_balance(rows, ["ledger_id", "bucket"], ["date", "row_no"]).collect()}
    assert got == {1: D("10"), 2: D("15"), 3: D("11"), 4: D("7"), 5: D("1")}


def test_repeated_rules_are_not_broadcast(spark, capsys):
    rules = spark.createDataFrame([(1, "Acme", "Food", None, None)], "ledger_id long, store string, category string, sub_category string, note string")
    rows = spark.createDataFrame([(1, "Acme Fuel"), (2, "Acme Fuel")], "ledger_id long, text string")
    matched = match_rows(rows, rules, ["ledger_id", "text"])
    matched.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r["matched"] for r in matched.collect()) == [False, True]


def test_matched_descriptions_are_not_broadcast_to_their_lines(spark, capsys):
    rules = spark.createDataFrame([(1, "Acme", "Food", None, None)], "ledger_id long, store string, category string, sub_category string, note string")
    lines = spark.createDataFrame([(1, "ACME FUEL"), (1, "ZED")], "ledger_id long, description string")
    unmatched = lines.join(match_descriptions(lines, rules), ["ledger_id", "description"], "left").filter("not matched")
    unmatched.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["description"] for r in unmatched.collect()] == ["ZED"]


def one_row(spark, *columns):
    """A table that Spark knows to be small."""
    return spark.range(1).selectExpr(*columns)


def test_trip_days_are_not_broadcast(spark, capsys):
    trips = one_row(spark, "id + 1 as ledger_id", "date'2024-01-01' as start_date", "date'2024-01-03' as end_date", "'Rome' as label")
    lines = one_row(spark, "id + 1 as ledger_id", "date'2024-01-02' as date")
    tagged = tag_trips(lines, trips)
    tagged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["trip"] for r in tagged.collect()] == ["Rome"]


def test_cycle_days_are_not_broadcast(spark, capsys):
    spine = cycle_spine(one_row(spark, "id + 1 as ledger_id", "10 as close_day"), d("2024-03-15"))
    lines = one_row(spark, "id + 1 as ledger_id", "date'2024-03-12' as date", "'Food' as general", "cast(5 as decimal(18,2)) as spent")
    spent = cycle_spend(lines, spine)
    spent.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["_day_spent"] for r in spent.collect()] == [D("5.00")]


def test_aliases_are_not_broadcast(spark, capsys):
    aliases = one_row(spark, "id + 1 as ledger_id", "'ACME' as description", "'Food' as mapping")
    keyed = category_keys(one_row(spark, "id + 1 as ledger_id", "'ACME' as description"), aliases)
    keyed.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["key"] for r in keyed.collect()] == ["Food"]


def fuel_rules(spark):
    """One store under two categories, in a table that Spark knows to be small."""
    return one_row(spark, "id + 1 as ledger_id", "'Mart' as store", "explode(array('Food', 'Gas')) as category", "'In' as sub_category", "'MART 1' as note")


def mart_line(spark, matched):
    return one_row(
        spark, "id + 1 as ledger_id", "'MART 1' as description", "'Mart' as store", "'Food' as category", "'In' as sub_category",
        "'' as notes", f"{matched} as matched", "cast(50 as decimal(18,2)) as spent",
    )


def test_notes_of_rules_are_not_broadcast(spark, capsys):
    noted = match_by_note(mart_line(spark, False), fuel_rules(spark))
    noted.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["notes"], r["matched"]) for r in noted.collect()] == [("MART 1", True)]


@pytest.mark.parametrize("move", [recategorize_by_amount, resolve_ambiguous])
def test_stores_with_two_categories_are_not_broadcast(spark, capsys, move):
    moved = move(mart_line(spark, True), fuel_rules(spark))
    moved.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["category"] for r in moved.collect()] == ["Gas"]


def test_stubs_are_not_broadcast(spark, capsys):
    known = match_by_stub(mart_line(spark, False), one_row(spark, "id + 1 as ledger_id", "'MART 1' as note"), "description")
    known.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["store"], r["notes"], r["matched"]) for r in known.collect()] == [(None, "MART 1", True)]


def test_budgets_are_not_broadcast_to_cycles(spark, capsys):
    ledger = one_row(spark, "id + 1 as ledger_id", "'2024-03' as cycle", "'Food' as general", "cast(5 as decimal(18,2)) as spent")
    history = cycle_budget_history(ledger, one_row(spark, "id + 1 as ledger_id", "'Food' as category", "cast(4 as decimal(18,2)) as budget"))
    history.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r["over"] for r in history.collect()] == [True]


def test_category_choices_are_not_broadcast(spark, capsys):
    key = ["id + 1 as ledger_id", "id as export_id", "id as row_no"]
    decisions = one_row(spark, *key, "2 as choice_no", "'gift' as note")
    choices = one_row(spark, "id + 1 as ledger_id", "2 as choice_no", "'Pets' as category")
    # only the choices are small here: Spark cannot tell the size of the ledger and the decisions
    unsized = lambda rows: spark.createDataFrame(rows.collect(), rows.schema)
    ledger = one_row(spark, *key, "'' as sub_category", "'' as notes")
    reviewed = apply_reviews(unsized(ledger), unsized(decisions), choices)
    reviewed.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r["sub_category"], r["notes"], r["reviewed"]) for r in reviewed.collect()] == [("Pets", "gift", True)]
