"""Ranked search against scoring every document, on small built rows."""

import math
import random
import re

import numpy as np
import pytest

from ledgerloom.llm.lexical import BallTree, best_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def direct(docs, items, k):
    """Every document's score for every item, straight from the formula."""
    texts = [(i, words(t)) for i, t in docs]
    n_docs, total = sum(1 for _, w in texts if w), sum(len(w) for _, w in texts)
    out = []
    for item, text in items:
        found = []
        for i, w in texts:
            score = 0
            for term in words(text):
                df, tf = sum(term in x for _, x in texts), w.count(term)
                if tf:
                    m = 75 + 25 * len(w) * n_docs // total
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score and i is not None:
                found.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("sizes", [{}, {"max_words": 5, "tree_bytes": 1}])
def test_ranks_match_scoring_every_document(spark, sizes):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(["w{}", "W{},", "é{}-"]).format(int(rng.expovariate(0.1))) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(500)]
    docs += [(600 + i, "w1 w2 w2 rare") for i in range(90)] + [(700, None), (701, ""), (702, "w3 " * 9000), (None, "w1 rare"), (5, docs[5][1]), (703, "日本語 w7 ñ")]
    items = [(f"q{i}", text(rng.randrange(1, 12))) for i in range(12)] + [("copies", "w2 RARE"), ("none", None), ("unseen", "zz"), (None, "日本語")]
    rng.shuffle(docs)
    docs_df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    got = best_documents(spark, docs_df, spark.createDataFrame(items, "item_id string, text string"), 20, **sizes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(direct(docs, items, 20), key=key)


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert best_documents(spark, docs.limit(0), items).count() == 0
    assert best_documents(spark, docs, items.limit(0)).count() == 0
    assert best_documents(spark, docs, items).count() == 1


def test_tree_bounds_hold_and_prune():
    rng = np.random.default_rng(1)
    groups = rng.integers(0, 20, 3000)
    rows = [np.unique(g * 10 + rng.integers(0, 10, 6)) for g in groups]
    starts = np.append(0, np.cumsum([len(r) for r in rows]))
    terms, values = np.concatenate(rows), rng.integers(1, 10**9, starts[-1])
    tree = BallTree(starts, terms, values, 200)
    dense = np.zeros((3000, 200), np.int64)
    for i, r in enumerate(rows):
        dense[i, r] = values[starts[i] : starts[i + 1]]
    places, counts = np.array([3, 7, 9]), np.array([2, 1, 1])
    bounds = tree.bounds(slice(0, len(tree.rows)), places, counts)
    scores = dense[:, places] @ counts
    assert all(bounds[node] >= scores[members].max() for node, members in enumerate(tree.rows))
    assert bounds[[not c for c in tree.child]].min() == 0
