"""Transfers between accounts and rules across households, against direct loops."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from ledgerloom.operators.transfers import pair_transfers
from ledgerloom.plans.bank import bank_export_load_query, category_expand_query, transfer_reconciliation_query
from ledgerloom.plans.card import unknown_merchants_query

LINE = "ledger_id long, amount decimal(18,2), date date, export_id long, row_no int"


def direct_pairs(outgoing, incoming, days=5):
    """Every outgoing line in order takes the first free arrival that fits."""
    order = lambda r: (r[2], r[3], r[4])
    free, out = sorted(incoming, key=order), []
    for ledger, amount, date, export, row in sorted(outgoing, key=order):
        fits = next((r for r in free if r[:2] == (ledger, amount) and 0 <= (r[2] - date).days <= days), None)
        if fits:
            free.remove(fits)
        out.append((ledger, amount, export, row, date, *((fits[3], fits[4], fits[2], "matched") if fits else (None, None, None, "not arrived"))))
    return out + [(r[0], r[1], None, None, None, r[3], r[4], r[2], "no source") for r in free]


def same(got, want):
    return Counter(map(tuple, got)) == Counter(want)


def test_transfers_pair_like_a_direct_search(spark):
    rng = random.Random(4)
    line = lambda i: (rng.choice([1, 2]), Decimal(rng.choice([100, 250])), dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(150)), rng.randrange(5), i)
    outgoing, incoming = [line(i) for i in range(150)], [line(i) for i in range(140)]
    got = pair_transfers(spark.createDataFrame(outgoing, LINE), spark.createDataFrame(incoming, LINE)).collect()
    assert same(got, direct_pairs(outgoing, incoming))
    assert pair_transfers(spark.createDataFrame([], LINE), spark.createDataFrame([], LINE)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_savings_transfers_pair_like_a_direct_search(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    levels = {}
    for r in category_expand_query(spark, root).collect():
        levels.setdefault((r["ledger_id"], r["description"]), set()).add(r["level1"])
    rows = bank_export_load_query(spark, root).collect()
    line = lambda r: (r["ledger_id"], abs(r["amount"]), r["date"], r["export_id"], r["row_no"])
    outgoing = [line(r) for r in rows if r["account_kind"] == "checking" and r["amount"] < 0 and levels[r["ledger_id"], r["description"]] == {"Savings"}]
    incoming = [line(r) for r in rows if r["account_kind"] == "savings" and r["type"] == "Transfer" and r["amount"] > 0]
    assert outgoing and incoming
    assert same(transfer_reconciliation_query(spark, root).collect(), direct_pairs(outgoing, incoming))


def direct_suggestions(unknown, rules):
    key = lambda value: (value is not None, (value or "").encode())
    out = []
    for ledger, text, n in unknown:
        votes, low = {}, text.lower()
        for r in rules:
            store = r["store"].lower()
            if r["ledger_id"] != ledger and text.strip() and store.strip() and (store in low or low in store):
                rule = tuple(r[c] for c in ("category", "store", "sub_category", "note"))
                votes[r["ledger_id"]] = min(votes.get(r["ledger_id"], rule), rule, key=lambda x: tuple(map(key, x)))
        pairs = Counter((v[0], v[2]) for v in votes.values())
        best = min(pairs, key=lambda p: (-pairs[p], key(p[0]), key(p[1])), default=(None, None))
        out.append((ledger, text, n, *best, pairs.get(best, 0), len(votes)))
    return out
