"""Mined negatives against scoring all pairs, on small built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.negatives import Coded, encode, mine_hard_negatives, rotation

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def direct(rows, is_anchor, positives=5, negatives=10):
    """Every anchor against every row, straight from the definition."""
    out = []
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows}
    for a in filter(is_anchor, whole):
        label, query = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(query, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            found = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(found[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"part_rows": 70, "part_anchors": 9}])
@pytest.mark.parametrize("width", [8, 70])
def test_negatives_match_scoring_all_pairs(spark, sizes, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(500):
        label = int(rng.integers(0, 4))
        rows.append((i, label, (centres[rng.integers(0, 4)] * 0.5 + centres[label] * 0.3 + rng.normal(size=width)).tolist()))
    rows += [(500 + i, i % 3, rows[7][2]) for i in range(60)] + [(560, 9, rows[7][2]), (570, 0, [0.0] * width)]
    odd = [(600, None, rows[0][2]), (610, 1, None), (620, 1, [None] * width), (630, 1, [float("nan")] * width), (640, 1, [float("inf")] * width), (650, 1, [1.0]), (660, 1, []), (None, 1, rows[0][2])]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + [rows[10]]], SCHEMA)
    got = mine_hard_negatives(spark, frame, F.col("vec_id") % 10 == 0, **sizes)
    assert sorted(map(tuple, got.collect())) == direct(rows, lambda i: i % 10 == 0)


def test_parts_meet_when_they_are_spread_over_many_tasks(spark):
    rng = np.random.default_rng(5)
    rows = [(i, i % 3, rng.normal(size=8).tolist()) for i in range(300)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = mine_hard_negatives(spark, frame, F.col("vec_id") % 10 == 0, part_rows=40, part_anchors=9)
        assert sorted(map(tuple, got.collect())) == direct(rows, lambda i: i % 10 == 0)
    finally:
        spark.conf.set(setting, before)


def test_tables_without_pairs_have_no_negatives(spark):
    frame = spark.createDataFrame([(0, 1, [1.0, 2.0], "x"), (1, 2, [1.0, 2.0], "x")], SCHEMA)
    for rows in (frame, frame.limit(0), frame.withColumn("label", F.lit(None).cast("int"))):
        assert mine_hard_negatives(spark, rows, F.col("vec_id") == 0).count() == 0


def test_intervals_hold_the_scores_and_narrow_the_search():
    import pandas as pd

    vectors = np.random.default_rng(3).normal(size=(4000, 64)) * 100 // 1
    codes, scales = encode(vectors, rotation(64), 3)
    frame = pd.DataFrame({"id": range(4000), "label": 0, "vector": list(vectors), "codes": list(codes.view(np.int64)), "scales": list(scales)})
    rows = Coded(frame, rotation(64))
    query = vectors[5].astype(np.int64)
    low, high = rows.intervals(query, slice(0, 4000))
    scores = vectors @ query
    assert (low <= scores).all() and (scores <= high).all()
    assert (high >= np.sort(scores)[-20]).mean() < 0.5
