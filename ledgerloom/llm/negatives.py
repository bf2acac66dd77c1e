"""Hard negatives: rows of other labels that score close below an anchor's positives.

Scores are inner products of integer vectors and results are exact. Every vector is
stored with a few rotated one-bit codes: the signs of the rotated vector, then those of
what the code before left over, each with its alignment (the inner product of code and
vector). Bit counts against the bits of the rounded query then estimate a score, and the
length of what the codes leave over bounds the error by the Cauchy-Schwarz inequality.
Only rows whose interval can still reach a result are scored in integers.

Anchors and rows are dealt into parts of bounded size that meet pairwise, so neither is
held in one place. The anchors are compared with all rows twice: for their positives,
and for the negatives, which depend on the positives' scores.

Defined cases: rows without an id or label, with a null vector, a null or non-finite
component, or another length than most take no part. Of rows that share an id, the one
with the smallest label and vector counts. Anchors without positives, and positives
without a negative in their band, have no rows. Ties go to the smaller id. Scores must
fit 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.components import stored
from ledgerloom.session import run_dir

#: Bits of a rounded query component.
_QUERY_BITS = 6


def rotation(width: int, seed: int = 7) -> np.ndarray:
    """A random rotation of vectors padded to whole 64-bit words."""
    padded = -(-width // 64) * 64
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(padded, padded)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes, ``levels`` after another, and their alignments, the length left over and the vector's own."""
    rest = vectors @ turn[: vectors.shape[1]]
    own, codes, scales = np.linalg.norm(rest, axis=1), [], []
    for _ in range(levels):
        positive = rest >= 0
        code = np.where(positive, 1.0, -1.0) / math.sqrt(len(turn))
        scales.append((rest * code).sum(axis=1))
        codes.append(packed(positive))
        rest = rest - scales[-1][:, None] * code
    return np.concatenate(codes, axis=1), np.stack([*scales, np.linalg.norm(rest, axis=1), own], axis=1)


class Coded:
    """Rows sorted by label and id, with their codes; scores them against one query at a time."""

    def __init__(self, rows: pd.DataFrame, turn: np.ndarray) -> None:
        rows = rows.sort_values(["label", "id"])
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"]).astype(np.int64)
        words = len(turn) // 64
        codes = np.stack(rows["codes"]).astype(np.int64).view(np.uint64)
        self.codes = [np.ascontiguousarray(codes[:, at : at + words].T) for at in range(0, codes.shape[1], words)]
        self.scales = np.ascontiguousarray(np.stack(rows["scales"]).T)
        self.bits = [np.bitwise_count(code).sum(axis=0, dtype=np.int64) for code in self.codes]
        self.turn = turn

    def label_range(self, label) -> slice:
        """Where the rows of one label stand."""
        return slice(np.searchsorted(self.labels, label, "left"), np.searchsorted(self.labels, label, "right"))

    def intervals(self, query: np.ndarray, span: slice) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the scores of the rows in ``span``."""
        turned = query @ self.turn[: len(query)]
        least = turned.min()
        step = (turned.max() - least) / (2**_QUERY_BITS - 1) or 1.0
        whole = np.rint((turned - least) / step).astype(np.int64)
        planes = [packed(whole >> bit & 1) for bit in range(_QUERY_BITS)]
        rounded = least + step * whole
        middle = 0.0
        for code, bits, scale in zip(self.codes, self.bits, self.scales):
            code = code[:, span]
            counts = sum(np.bitwise_count(word & plane[at]).astype(np.int32) << bit for bit, plane in enumerate(planes) for at, word in enumerate(code))
            middle = middle + scale[span] * (2 * (least * bits[span] + step * counts) - rounded.sum())
        middle = middle / math.sqrt(len(turned))
        rest, own = self.scales[-2][span], self.scales[-1][span]
        length = np.linalg.norm(query)
        reach = rest * length + (own + rest) * np.linalg.norm(turned - rounded)
        reach = reach + 1e-9 * own * length + 1e-6
        return middle - reach, middle + reach

    def scores(self, query: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.vectors[at] @ query


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def positives_in(rows: Coded, name, label, query: np.ndarray, k: int) -> Iterator[tuple]:
    """(id, score) of the anchor's ``k`` best rows of its own label."""
    span = rows.label_range(label)
    at = np.arange(span.start, span.stop)
    low, high = rows.intervals(query, span)
    other = rows.ids[span] != name
    at, low, high = at[other], low[other], high[other]
    if len(at) > k:
        # the rows with the best estimates give a score that the others must reach
        tried = at[np.argpartition(-(low + high), k - 1)[:k]]
        at = at[high >= rows.scores(query, tried).min()]
    scores = rows.scores(query, at)
    for i in best(scores, rows.ids[at], k):
        yield rows.ids[at[i]], int(scores[i])


def negatives_in(rows: Coded, label, query: np.ndarray, wanted: list[int], k: int, band: tuple[int, int]) -> Iterator[tuple]:
    """(positive's score, id, score) of the ``k`` best rows of other labels in the band of each wanted score."""
    own = rows.label_range(label)
    low, high = rows.intervals(query, slice(0, len(rows.ids)))
    middle = low + high
    open_ = np.ones(len(rows.ids), bool)
    open_[own] = False
    known = np.full(len(rows.ids), np.iinfo(np.int64).min)

    def score(at: np.ndarray) -> None:
        known[at] = rows.scores(query, at)
        open_[at] = False

    for positive in wanted:
        bottom, top = -(-band[0] * positive // 100), band[1] * positive // 100
        if bottom > top:
            continue
        within = lambda: np.flatnonzero((known >= bottom) & (known <= top))
        reachable = np.flatnonzero(open_ & (high >= bottom) & (low <= top))
        if len(reachable) > 8 * k:
            # rows estimated just below the top give a score that the others must reach
            gap = np.abs(middle[reachable] / 2 - top)
            score(reachable[np.argpartition(gap, 8 * k - 1)[: 8 * k]])
        found = within()
        least = known[found[best(known[found], rows.ids[found], k)[-1]]] if len(found) >= k else bottom
        score(np.flatnonzero(open_ & (high >= least) & (low <= top)))
        found = within()
        for i in found[best(known[found], rows.ids[found], k)]:
            yield positive, rows.ids[i], int(known[i])


def mine_hard_negatives(
    spark: SparkSession,
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    levels: int = 3,
    part_rows: int = 262_144,
    part_anchors: int = 65_536,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    Components become ``floor(scale * x)``. A negative's score lies within ``band``
    percent of the positive's.
    """
    folder = run_dir(spark, "negatives")
    kind, label_kind = (rows.schema[c].dataType.simpleString() for c in (id_col, label_col))
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    read = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    read = read.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    size = read.groupBy(F.size("vector").alias("n")).count().filter("n > 0").orderBy(F.desc("count"), "n").first()
    schema = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"
    if size is None:
        return spark.createDataFrame([], schema)
    turn = rotation(size["n"])

    @F.pandas_udf("codes array<long>, scales array<double>")
    def coded(vectors: pd.Series) -> pd.DataFrame:
        codes, scales = encode(np.stack(vectors).astype(float), turn, levels) if len(vectors) else ([], [])
        return pd.DataFrame({"codes": [c.view(np.int64) for c in codes], "scales": list(scales)})

    single = read.filter(F.size("vector") == size["n"]).groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    table = stored(spark, single.withColumn("code", coded("vector")).select("id", "label", "vector", "asks", "code.*"), f"{folder}/rows")
    total, asking = table.agg(F.count("*"), F.count_if("asks")).first()
    # larger tables have more parts and larger ones, so that neither side is copied too often
    row_parts, anchor_parts = -(-total // min(part_rows, 16 * math.isqrt(total))), max(1, -(-asking // part_anchors))

    def parts(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Rows dealt into their own parts, once for every part of the other side."""
        # both part numbers are ints on both sides, as equal numbers of other types go to other tasks
        dealt = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))).groupBy("row_part", "anchor_part")

    held = parts(table.select("id", "label", "vector", "codes", "scales"), "row_part", row_parts, "anchor_part", anchor_parts)
    anchors = table.filter("asks").select("id", "label", "vector")

    def meet(asking_side: DataFrame, search, result: str) -> DataFrame:
        """Every part of the anchors with every part of the rows; ``search`` returns an anchor's finds in one part."""
        names = [c.split()[0] for c in result.split(", ")]

        def find(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            if asks.empty or rows.empty:
                return pd.DataFrame({name: [] for name in names})
            coded_rows = Coded(rows, turn)
            return pd.DataFrame([(ask.id, *found) for ask in asks.itertuples() for found in search(coded_rows, ask, np.asarray(ask.vector, np.int64))], columns=names)

        # new names tell the anchors' columns from the same columns of the rows
        return parts(asking_side.toDF(*asking_side.columns), "anchor_part", anchor_parts, "row_part", row_parts).cogroup(held).applyInPandas(find, result)

    near = meet(anchors, lambda held, ask, query: positives_in(held, ask.id, ask.label, query, positives), f"anchor_id {kind}, positive_id {kind}, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = stored(spark, near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"), f"{folder}/positives")

    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("wanted"))
    far = meet(
        anchors.join(wanted, "id"),
        lambda held, ask, query: negatives_in(held, ask.label, query, [int(x) for x in ask.wanted], negatives, band),
        f"anchor_id {kind}, positive_score long, negative_id {kind}, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    far = far.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
