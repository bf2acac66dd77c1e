"""Source mixing against a direct queue on small built rows."""

import random

from pyspark.sql import functions as F

from ledgerloom.llm.mixing import in_mix_order, mix_sources, source_targets, word_count

SCHEMA = "doc_id long, source string, text string, target string"


def shared_out(sizes, weights, budget, most):
    """Targets by resharing the excess until no source is above its limit."""
    full, targets = {}, {}
    while True:
        left = [s for s in sizes if s not in full]
        rest = budget - sum(full.values())
        targets = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        over = [s for s in left if targets[s] >= most * sizes[s]]
        if not over:
            return full | targets
        full |= {s: float(most * sizes[s]) for s in over}


def built_rows(seed=3):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", "B", "é", None]), "w " * rng.randrange(40), "x") for i in range(400)]
    return rows + [(900, "rare", "one two", "x"), (901, "b", None, "x"), (902, "empty", " \t", "x"), (903, "b", "w\n" * 3000, "x"), (5, "b", "a b", "x"), (5, "b", "a b", "x")]


def test_targets_are_the_reshared_weights(spark):
    rng = random.Random(5)
    for _ in range(4):
        sizes = {i: rng.choice([0, 1, 5, 100, 4000]) for i in range(7)} | {9: 50}
        weights = {i: (5.0, 2.0, 1.0)[at % 3] for at, i in enumerate(sizes)}
        frame = spark.createDataFrame([(i, n, weights[i]) for i, n in sizes.items()], "source_no int, source_size long, weight double")
        got = {r["source_no"]: r["target"] for r in source_targets(frame, sum(sizes.values()), 3).collect()}
        want = shared_out(sizes, weights, sum(sizes.values()), 3)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_every_source_comes_near_its_target(spark):
    docs = spark.createDataFrame(built_rows(), SCHEMA)
    mixed = mix_sources(spark, docs, word_count("text"), (5, 2, 1)).collect()
    assert len(mixed) == docs.count()
    total, longest = sum(r["size"] for r in mixed), max(r["size"] for r in mixed)
    by_source = {}
    for r in mixed:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["uses"] <= 3
        by_source.setdefault(r["source"], []).append(r)
    assert total - longest < sum(r["size"] * r["uses"] for r in mixed) <= total
    for rows in by_source.values():
        assert abs(sum(r["size"] * r["uses"] for r in rows) - rows[0]["target"]) <= longest
        assert {r["source_size"] for r in rows} == {sum(r["size"] for r in rows)}


def test_the_mix_is_the_queues_in_the_order_of_their_finish_times(spark):
    docs = spark.createDataFrame(built_rows(), SCHEMA)
    mixed = mix_sources(spark, docs, word_count("text"), (5, 2, 1))
    rows = mixed.filter("size > 0").collect()
    copies = sorted((r["finish"] + c * r["source_size"] / r["target"], r["doc_id"], r["size"]) for r in rows for c in range(3))
    served, want = 0, []
    for finish, key, size in copies:
        served += size
        if served > sum(r["size"] for r in rows):
            break
        want.append((round(finish, 9), key))
    got = [(round(r["finish"], 9), r["doc_id"]) for r in in_mix_order(mixed).collect()]
    assert [f for f, _ in got] == [f for f, _ in want] and sorted(got) == sorted(want)


def test_reruns_agree_and_odd_tables_have_a_result(spark):
    docs = spark.createDataFrame(built_rows(), SCHEMA)
    runs = [sorted(map(str, mix_sources(spark, d, word_count("text"), (5, 2, 1)).collect())) for d in (docs, docs.repartition(7))]
    assert runs[0] == runs[1]
    assert mix_sources(spark, docs.limit(0), word_count("text"), (5, 2, 1)).count() == 0
    blank = mix_sources(spark, docs.withColumn("text", F.lit(None).cast("string")), word_count("text"), (5, 2, 1)).collect()
    assert len(blank) == docs.count() and not any(r["uses"] for r in blank)
    assert in_mix_order(mix_sources(spark, docs.filter("doc_id = 900"), word_count("text"), (1,))).count() == 1
