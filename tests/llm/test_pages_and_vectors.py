"""Archives round trip, and neighbours against a full search."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.warc import archive_pages


def test_pages_come_back_from_the_archives(spark):
    rows = [(5, "http://a.b/c d\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (1, "u", "z\r\n\r\n" * 90_000), (2, None, "<p>é</p>"), (3, "WARC/1.1", "WARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload_bytes string")
    got = archive_pages(spark, pages).collect()
    first = {}
    for key, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", key)
    want = []
    for key, _, html in rows:
        raw = (html or "").encode()
        to = first[html or ""]
        want.append((key, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if to == key else "revisit", None if to == key else to))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:5]) for r in got)
    for r in got:
        with open(r["archive"], "rb") as file:
            file.seek(r["offset"])
            assert gzip.decompress(file.read(r["member_bytes"])).startswith(b"WARC/1.1\r\n")
    assert archive_pages(spark, pages.limit(0)).count() == 0


def full_search(vectors, queries, k):
    ids = np.array(sorted(vectors))
    points = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = points @ np.array(vectors[q])
        order = sorted((-round(s, 12), i) for s, i in zip(scores, ids) if i != q)[:k]
        out[q] = [i for _, i in order]
    return out


def test_neighbours_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).tolist() for i in range(300)}
    vectors |= {i: [1.0] * 8 for i in range(300, 400)}
    odd = [(500, None), (501, [0.0] * 8), (502, [None] * 8), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (505, [1.0]), (506, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd, (0, vectors[0])], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in nearest_neighbours(spark, rows, F.col("vec_id") % 5 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == full_search(vectors, [i for i in vectors if i % 5 == 0], 10)
    small = nearest_neighbours(spark, rows.filter("vec_id < 60"), F.col("vec_id") % 5 == 0, k=10, part_rows=2)
    assert small.count() == 12 * 10
    few = nearest_neighbours(spark, rows.filter("vec_id < 4"), F.col("vec_id") % 5 == 0).collect()
    assert len(few) == 3
    assert nearest_neighbours(spark, rows.limit(0), F.lit(True)).count() == 0


def test_recall_on_clustered_and_scattered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(6000, 32))
    points[3000:] = points[rng.integers(0, 100, 3000)] + 0.1 * rng.normal(size=(3000, 32))
    vectors = dict(enumerate(points.tolist()))
    rows = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = nearest_neighbours(spark, rows, F.col("vec_id") % 50 == 0, list_rows=100, part_rows=64).groupBy("query_id").agg(F.collect_list("vec_id").alias("ids")).collect()
    want = full_search(vectors, [i for i in vectors if i % 50 == 0], 20)
    assert sum(len(set(r["ids"]) & set(want[r["query_id"]])) for r in found) / (20 * len(want)) > 0.9


def test_recall_does_not_fall_with_the_number_of_lists(spark):
    rng = np.random.default_rng(4)
    vectors = dict(enumerate(rng.normal(size=(6000, 32)).tolist()))
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    want = full_search(vectors, [i for i in vectors if i % 100 == 0], 20)
    for list_rows in (100, 10):
        found = nearest_neighbours(spark, rows, F.col("vec_id") % 100 == 0, list_rows=list_rows).collect()
        assert sum(r["vec_id"] in want[r["query_id"]] for r in found) / (20 * len(want)) > 0.95
