"""Ranked lexical search: the best documents for each query text, exactly, over ball trees.

A query scores a document by the inner product of the query's word counts with the
document's sparse vector of weighted words, all in integers (:class:`Ranking`).
Documents are turned into vectors over the words of the queries once. Each task then
puts its vectors, some thousand at a time, into ball trees and searches them for every
query best-first: a subtree is opened only while the bound from its centroid and
radius, rounded up, or from its largest weight of each word reaches the query's worst
result so far. Leaves are scored exactly, so pruning never changes a result.

Query texts are handled in blocks of bounded size; documents are never gathered.

Defined cases: a null text has no words, and such documents and queries find nothing;
documents without an id count towards the statistics but are not returned; repeated
document rows are ranked one by one; queries sharing an id are searched separately
and return that id; equal scores are ordered by id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.components import stored
from ledgerloom.llm.text import folded_words, raw_text
from ledgerloom.session import run_dir


@dataclass(frozen=True)
class Ranking:
    """Word weights of a corpus of ``documents`` texts with ``words`` words in all."""

    documents: int
    words: int

    def rarity(self, holders: int) -> int:
        """Weight of a word that ``holders`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def saturation(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Weight of a word's count in a text of the given length; it flattens, sooner in short texts."""
        relative = 100 - 25 + (25 * lengths * self.documents) // self.words
        return (1_000_000_000 * counts) // (1000 * counts + 12 * relative)


class BallTree:
    """Sparse vectors of non-negative integers in balanced balls.

    Row ``i`` has ``values[starts[i]:starts[i + 1]]`` at the places ``terms``; no row is
    empty. Children of a node are neighbours, ``child[node]`` the first; leaves have 0.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, leaf_rows: int = 64) -> None:
        self.rows: list[np.ndarray] = [np.arange(len(starts) - 1)]
        self.child = [0]
        self.entries: list[tuple] = []
        self.radius = []
        most = 4 * (len(starts) // leaf_rows + 1)
        self.centre, self.top = np.zeros((most, width)), np.zeros((most, width), np.int64)
        sizes, node = np.diff(starts), 0
        while node < len(self.rows):
            rows = self.rows[node]
            offsets = np.append(0, np.cumsum(sizes[rows]))
            flat = np.arange(offsets[-1]) + np.repeat(starts[rows] - offsets[:-1], sizes[rows])
            t, x = terms[flat], values[flat]
            dot = lambda vector: np.add.reduceat(x * vector[t], offsets[:-1])
            squares = np.add.reduceat(x.astype(float) ** 2, offsets[:-1])
            centre = self.centre[node] = np.bincount(t, x, width) / len(rows)
            own = centre @ centre
            gaps = squares - 2 * dot(centre) + own
            # the slack exceeds the rounding errors of the sums
            self.radius.append(math.sqrt(max(gaps.max(), 0) + 1e-9 * (squares.max() + own)))
            np.maximum.at(self.top[node], t, x)
            if len(rows) <= leaf_rows:
                self.entries.append((offsets[:-1], t, x))
            else:
                self.entries.append(())
                pivot = np.zeros(width)
                far = gaps.argmax()
                pivot[t[offsets[far] : offsets[far + 1]]] = x[offsets[far] : offsets[far + 1]]
                order = np.argsort(dot(pivot - centre), kind="stable")
                self.child[node] = len(self.rows)
                self.rows += [np.sort(order_part) for order_part in (rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]])]
                self.child += [0, 0]
            node += 1
        self.radius = np.array(self.radius)

    def bounds(self, nodes: slice, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each node a score that none of its rows exceeds."""
        ball = self.centre[nodes][:, places] @ counts + math.sqrt(counts @ counts) * self.radius[nodes]
        return np.minimum(self.top[nodes][:, places] @ counts, np.ceil(ball * (1 + 1e-9)).astype(np.int64) + 1)

    def search(self, places: np.ndarray, counts: np.ndarray, best: list[tuple], k: int, ids: list) -> list[tuple]:
        """``best``, up to ``k`` pairs (negative score, id) in order, with this tree's better rows; ``ids`` ascend."""
        query = np.zeros(self.top.shape[1], np.int64)
        query[places] = counts
        front = [(-int(self.bounds(slice(0, 1), places, counts)[0]), 0)]
        while front:
            bound, node = heapq.heappop(front)
            worst = best[-1] if len(best) == k else (0, None)
            if bound > worst[0] or bound == 0:
                break
            if bound == worst[0] and not ids[self.rows[node][0]] < worst[1]:
                continue
            if self.child[node]:
                first = self.child[node]
                for at, reach in enumerate(self.bounds(slice(first, first + 2), places, counts).tolist()):
                    heapq.heappush(front, (-reach, first + at))
                continue
            offsets, t, x = self.entries[node]
            scores = np.add.reduceat(x * query[t], offsets)
            good = np.flatnonzero(scores >= max(1, -worst[0]))
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), [ids[i] for i in self.rows[node][good]])])[:k]
        return best


@dataclass(frozen=True)
class QueryBlock:
    """Some queries: their ids, the places of their words and, by query, places and counts."""

    ids: list
    places: dict[bytes, int]
    queries: list[tuple[np.ndarray, np.ndarray]]


def query_blocks(items: DataFrame, item_col: str, text_col: str, max_words: int, max_queries: int = 4096) -> Iterator[QueryBlock]:
    """The queries in blocks of about ``max_words`` different words at most."""
    block = QueryBlock([], {}, [])
    for name, raw in items.select(F.col(item_col), raw_text(text_col)).toLocalIterator():
        if len(block.places) >= max_words or len(block.ids) >= max_queries:
            yield block
            block = QueryBlock([], {}, [])
        counts = Counter(folded_words(bytes(raw)))
        if counts:
            places = [block.places.setdefault(word, len(block.places)) for word in counts]
            block.ids.append(name)
            block.queries.append((np.array(places), np.array(list(counts.values()), np.int64)))
    yield block


def word_vectors(docs: DataFrame, id_col: str, text_col: str, places: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts): every text's number of words, and the counts of those with a place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for raw in batch.column(1):
                words = folded_words(raw.as_py())
                found = Counter(map(places.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms += found.keys()
                counts += found.values()
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), raw_text(text_col)).mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<int>")


def search_block(vectors: DataFrame, block: QueryBlock, k: int, tree_bytes: int) -> DataFrame:
    """(query, score, id): for each query of the block, by its number, the ``k`` best of each task's vectors."""
    ranking = Ranking(*vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first())
    holders = np.zeros(len(block.places), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    rarity = np.array([ranking.rarity(n) for n in holders.tolist()], np.int64)
    width, queries = len(rarity), block.queries
    # a tree of n rows has about n / 16 nodes, each with two numbers for every word
    most_rows = max(256, tree_bytes // max(1, width))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            batch = batch.take(pc.sort_indices(batch.column(0)))
            for at in range(0, len(batch), most_rows):
                part = batch.slice(at, most_rows)
                ids, lengths = part.column(0).to_pylist(), part.column(1).to_numpy()
                sizes = part.column(2).value_lengths().to_numpy()
                terms, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                values = rarity[terms] * ranking.saturation(counts, np.repeat(lengths, sizes))
                tree = BallTree(np.append(0, np.cumsum(sizes)), terms, values, width)
                best = [tree.search(*query, found, k, ids) for query, found in zip(queries, best)]
        rows = [(number, -score, name) for number, found in enumerate(best) for score, name in found]
        if rows:
            query, score, name = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(score, pa.int64()), pa.array(name, kind)], ["query", "score", "id"])

    held = vectors.filter(F.col("id").isNotNull() & (F.size("terms") > 0))
    return held.mapInArrow(search, f"query int, score long, id {vectors.schema['id'].dataType.simpleString()}")


def best_documents(
    spark: SparkSession,
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    max_words: int = 16_384,
    tree_bytes: int = 64_000_000,
) -> DataFrame:
    """(item, rank, id, score): the ``k`` documents with the highest score above 0 for every item."""
    folder, out = run_dir(spark, "lexical"), None
    item_kind = items.schema[item_col].dataType.simpleString()
    for number, block in enumerate(query_blocks(items, item_col, item_text_col, max_words)):
        if out is not None and not block.ids:
            break
        vectors = stored(spark, word_vectors(docs, id_col, text_col, block.places), f"{folder}/vectors-{number}")
        found = search_block(vectors, block, k, tree_bytes).withColumn("task", F.pmod(F.spark_partition_id(), F.lit(128)))
        best = [F.desc("score"), "id"]
        # merged in two steps, so that no task gets the results of all others
        for keys in (["query", "task"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(keys).orderBy(best))).filter(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query int, name {item_kind}")
        found = found.join(names, "query").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        out = found if out is None else out.union(found)
    return out
