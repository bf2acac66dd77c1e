"""Approximate nearest neighbours by inner product over posting lists.

Centroids are fitted on a bounded sample. Every vector is stored in the list of
its nearest centroid and, near a boundary, in those of further centroids that are
almost as near; a graph of the centroids held in memory finds them. A query reads
a fixed share of all lists, nearest first, and beyond it those whose centroid is
within a distance ratio of the nearest one. Vectors without close neighbours have
their nearest ones spread over that share however many lists there are, so a fixed
number of lists, or the ratio alone, would find fewer of them as the table grows.

Inner product becomes distance by one added component that gives every stored
vector the same length. Equal vectors are searched once and keep only their
smallest ids, as many as a result can hold. Long lists are cut into parts that
all their queries visit, so no list has to fit in one task and none is shortened.

Defined cases: null or zero vectors, and those with a null or non-finite
component, take no part, nor do vectors of another length than most. With fewer
candidates than ``k``, all are returned. Ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerloom.llm.components import stored
from ledgerloom.session import run_dir


class CentroidGraph:
    """Centroids, each linked to its nearest others and to a few at random; searched by a widening walk."""

    def __init__(self, centroids: np.ndarray, degree: int = 16, seed: int = 5) -> None:
        self.centroids = centroids
        self.squares = (centroids**2).sum(axis=1)
        count = len(centroids)
        near = min(degree, count)
        links = np.empty((count, near), np.int64)
        for at in range(0, count, 1024):
            gaps = self.squares - 2 * centroids[at : at + 1024] @ centroids.T
            links[at : at + 1024] = np.argpartition(gaps, near - 1, axis=1)[:, :near]
        random = np.random.default_rng(seed)
        self.links = np.concatenate([links, random.integers(0, count, (count, 4))], axis=1)
        self.entries = random.choice(count, min(count, 32), replace=False)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From every point to every centroid."""
        return np.sqrt(np.maximum((points**2).sum(axis=1)[:, None] + self.squares - 2 * points @ self.centroids.T, 0))

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every point the ids and distances of about ``width`` nearest centroids, nearest first."""
        count, width = len(self.centroids), min(width, len(self.centroids))
        rows = np.arange(len(points))[:, None]
        gaps = np.full((len(points), count), np.inf, np.float32)
        opened = np.zeros((len(points), count), bool)
        squares = (points**2).sum(axis=1)[:, None]
        gaps[:, self.entries] = squares + self.squares[self.entries] - 2 * points @ self.centroids[self.entries].T
        while True:
            best = np.argpartition(gaps, width - 1, axis=1)[:, :width]
            front = np.isfinite(gaps[rows, best]) & ~opened[rows, best]
            if not front.any():
                break
            who, which = np.nonzero(front)
            node = best[who, which]
            opened[who, node] = True
            who, node = np.repeat(who, self.links.shape[1]), self.links[node].ravel()
            new = np.isinf(gaps[who, node])
            who, node = np.divmod(np.unique(who[new] * count + node[new]), count)
            gaps[who, node] = squares[who, 0] + self.squares[node] - 2 * np.einsum("ij,ij->i", points[who], self.centroids[node])
        order = np.argsort(gaps[rows, best], axis=1)
        best = best[rows, order]
        return best, np.sqrt(np.maximum(gaps[rows, best], 0))


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Plain k-means; a centroid that loses all its points is set on a random one."""
    random = np.random.default_rng(seed)
    centroids = sample[random.choice(len(sample), count, replace=False)].copy()
    for _ in range(rounds):
        owner = np.concatenate([((centroids**2).sum(axis=1) - 2 * part @ centroids.T).argmin(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(owner, minlength=count)
        order = np.argsort(owner, kind="stable")
        full = np.flatnonzero(sizes)
        centroids[full] = np.add.reduceat(sample[order], np.append(0, np.cumsum(sizes[full])[:-1]), axis=0) / sizes[full][:, None]
        centroids[sizes == 0] = sample[random.choice(len(sample), int((sizes == 0).sum()))]
    return centroids


def nearest_neighbours(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    list_rows: int = 512,
    max_centroids: int = 65_536,
    sample_rows: int = 50_000,
    copies: int = 4,
    boundary_ratio: float = 1.05,
    walk_width: int = 96,
    search_share: float = 0.4,
    search_ratio: float = 1.12,
    part_rows: int = 4096,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for every row where ``is_query`` holds."""
    folder = run_dir(spark, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("asks")).filter(F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    if width is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_col} {kind}, score double")
    rows = rows.filter(F.size("vector") == width["n"])

    # equal vectors become one, with the smallest ids a result can hold
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = rows.select("id", "vector").distinct().withColumn("place", place).filter(F.col("place") <= k + 1)
    classes = classes.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("class", F.col("ids")[0])
    classes = stored(spark, classes, f"{folder}/classes")
    asked = stored(spark, rows.filter("asks").select("id", "vector").distinct().join(classes.select("vector", "class"), "vector").select("id", "class"), f"{folder}/asked")

    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = classes.agg(F.count("*"), F.max(square)).first()
    share = min(1.0, sample_rows / total)
    picked = classes.filter(F.abs(F.xxhash64("class").cast("double")) <= share * float(1 << 63)).select("vector").toPandas()["vector"]
    if not len(picked):
        picked = classes.limit(1).toPandas()["vector"]

    def lifted(points: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
        return np.concatenate([points, rest[:, None]], axis=1).astype(np.float32)

    sample = lifted(np.stack(picked))
    count = max(1, min(total // list_rows, max_centroids, len(sample)))
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(sample, count)))

    def homes(points: np.ndarray) -> list[np.ndarray]:
        near, gaps = graph.value.nearest(points, walk_width)
        return [n[:copies][g[:copies] <= boundary_ratio * g[0] + 1e-6] for n, g in zip(near, gaps)]

    def read_lists(points: np.ndarray) -> list[np.ndarray]:
        # so many are read that measuring all centroids costs less than a walk
        gaps = graph.value.distances(points)
        last = math.ceil(search_share * gaps.shape[1]) - 1
        reach = np.maximum(np.partition(gaps, last, axis=1)[:, last], search_ratio * gaps.min(axis=1) + 1e-6)
        return [np.flatnonzero(g <= far) for g, far in zip(gaps, reach)]

    def routed(stored_side: bool):
        def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out = []
                for at in range(0, len(batch), 512):
                    points = np.stack(batch[at : at + 512])
                    if stored_side:
                        out += homes(lifted(points))
                    else:
                        # a query's length doesn't change its order; scaled to the stored length it lies among them
                        scaled = points * np.sqrt(longest / (points**2).sum(axis=1))[:, None]
                        out += read_lists(np.pad(scaled, ((0, 0), (0, 1))).astype(np.float32))
                yield pd.Series(out)

        return F.pandas_udf(route, T.ArrayType(T.LongType()))

    postings = stored(spark, classes.select("class", "vector", F.explode(routed(True)("vector")).alias("list")), f"{folder}/postings")
    queries = asked.select("class").distinct().join(classes.select("class", "vector"), "class")
    probes = stored(spark, queries.select("class", "vector", F.explode(routed(False)("vector")).alias("list")), f"{folder}/probes")

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("list").agg(F.ceil(F.count("*") / part_rows).cast("int").alias(name))

    sizes = parts(postings, "stored_parts").join(parts(probes, "query_parts"), "list")

    def dealt(side: DataFrame, own: str, other: str, own_part: str, other_part: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other_part)
        return side.join(sizes, "list").select("class", "vector", "list", F.pmod(F.xxhash64("class"), F.col(own)).cast("int").alias(own_part), every)

    keys = ["list", "s", "q"]
    left = dealt(probes, "query_parts", "stored_parts", "q", "s").groupBy(*keys)
    right = dealt(postings, "stored_parts", "query_parts", "s", "q").groupBy(*keys)

    def score(asks: pd.DataFrame, holds: pd.DataFrame) -> pd.DataFrame:
        if asks.empty or holds.empty:
            return pd.DataFrame({"asking": asks["class"][:0], "best": pd.Series([], dtype=object)})
        holds = holds.sort_values("class")
        names, points = holds["class"].to_numpy(), np.stack(holds["vector"])
        most, best = min(k + 1, len(names)), []
        for at in range(0, len(asks), 512):
            found = np.stack(asks["vector"][at : at + 512]) @ points.T
            order = np.argsort(-found, axis=1, kind="stable")[:, :most]
            best += [[{"gap": -s[i], "class": names[i]} for i in row] for s, row in zip(found, order)]
        return pd.DataFrame({"asking": asks["class"].to_numpy(), "best": best})

    # one row per list and query; the lists are merged before anything is spread into rows
    scored = left.cogroup(right).applyInPandas(score, f"asking {kind}, best array<struct<gap: double, class: {kind}>>")
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, (k + 1) * copies)
    top = scored.groupBy("asking").agg(merged.alias("best")).select("asking", F.explode("best").alias("b"))
    best_first = Window.partitionBy("asking").orderBy(F.desc("score"), "class")
    top = top.groupBy("asking", F.col("b.class").alias("class")).agg(F.max(-F.col("b.gap")).alias("score"))
    top = top.withColumn("n", F.row_number().over(best_first)).filter(F.col("n") <= k + 1)
    named = top.join(classes.select("class", "ids"), "class").select("asking", "score", F.explode("ids").alias("found"))
    nearest = Window.partitionBy("asking").orderBy(F.desc("score"), "found")
    named = named.withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    pairs = asked.join(named, F.col("class") == F.col("asking")).filter("id != found")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "found"))
    return pairs.select(F.col("id").alias("query_id"), rank.alias("rank"), F.col("found").alias(id_col), "score").filter(F.col("rank") <= k)
