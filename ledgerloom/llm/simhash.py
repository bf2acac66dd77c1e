"""SimHash near-duplicates with covering locality-sensitive hashing.

Documents with near fingerprints are linked. ``2^(radius+1) - 1`` bit masks are
built so that any ``radius`` differing bits are all left out of at least one
mask: every bit gets a non-zero code of ``radius + 1`` binary digits, mask ``m``
holds the bits whose code has odd overlap with ``m``, and for any ``radius``
codes some ``m`` overlaps each of them evenly. Two fingerprints within the
radius therefore agree under some mask and meet in a bucket; none is missed.

Equal fingerprints are merged first, so copies cost nothing further. Within a
bucket, distances are checked in blocks and only a star per local component is
returned, never all pairs. A bucket above ``bucket_limit`` is split again by
masks over its remaining bits, which again miss no pair.

Defined cases: a null or empty text has fingerprint zero and is linked like any
other; a document without any link is its own component; rows sharing an id
share a component if their texts do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components, stored
from ledgerloom.llm.text import raw_text
from ledgerloom.session import run_dir

_BLOCK = 1 << 15


def fingerprint(raw: bytes, shingle: int = 4) -> int:
    """Majority bits of the shingles' XXH64 (seed 42), as a signed 64-bit number."""
    words = raw.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at : min(at + _BLOCK, total) + size - 1]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(x), 42) for x in zip(*(part[i:] for i in range(size)))])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit places such that any ``radius`` of them avoid at least one mask."""
    codes = (1 << (radius + 1)) - 1
    return [sum(1 << b for i, b in enumerate(bits) if (i % codes + 1 & m).bit_count() % 2) for m in range(1, codes + 1)]


def local_stars(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links from each value to the smallest of its component within one bucket."""
    root = np.arange(len(values))
    left = np.ones(len(values), bool)
    for start in range(len(values)):
        if not left[start]:
            continue
        left[start] = False
        front = np.array([start])
        while len(front):
            near = np.zeros(len(values), bool)
            rest = np.flatnonzero(left)
            for part in np.array_split(front, len(front) // 256 + 1):
                near[rest] |= (np.bitwise_count(values[part][:, None] ^ values[rest][None, :]) <= radius).any(axis=0)
            front = np.flatnonzero(near)
            root[front] = start
            left[front] = False
    far = np.flatnonzero(root != np.arange(len(values)))
    return list(zip(values[far].tolist(), values[root[far]].tolist()))


def bucket_links(rows: DataFrame, radius: int, limit: int | None) -> DataFrame:
    """Links (fp, other) between near values of each bucket, from rows (fp, mask).

    A bucket is a mask and the bits it keeps; its rows arrive one after another,
    so a task holds one bucket at a time. Rows of a bucket above ``limit`` come
    back as (fp, mask) with finer masks, to be linked by a second call.
    """

    def batch_of(fp, other, mask) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (fp, other, mask)], ["fp", "other", "mask"])

    def finer(group: np.ndarray) -> pa.RecordBatch:
        mask = int(group[0, 0]) & (1 << 64) - 1
        masks = covering_masks([b for b in range(64) if not mask >> b & 1], radius)
        masks = np.array([mask | m for m in masks], np.uint64).view(np.int64)
        fp = np.repeat(group[:, 2], len(masks))
        return batch_of(fp, pa.nulls(len(fp), pa.int64()), np.tile(masks, len(group)))

    def linked(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(rows)))
        fp = rows[:, 2].view(np.uint64)
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(fp[twos] ^ fp[twos + 1]) <= radius]
        more = [x for a, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in local_stars(fp[a : a + n], radius)]
        more = np.array(more, np.uint64).reshape(-1, 2).view(np.int64)
        fp = fp.view(np.int64)
        return batch_of(np.concatenate([fp[twos + 1], more[:, 0]]), np.concatenate([fp[twos], more[:, 1]]), pa.nulls(len(twos) + len(more), pa.int64()))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large = np.empty((0, 3), np.int64), None
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            if large is not None:
                more = (new[:, :2] == large).all(axis=1)
                if more.any():
                    yield finer(new[more])
                new = new[~more]
                large = None if len(new) else large
            held = np.concatenate([held, new])
            if not len(held):
                continue
            starts = np.flatnonzero(np.append(True, (held[1:, :2] != held[:-1, :2]).any(axis=1)))
            if len(starts) > 1:
                yield linked(held[: starts[-1]], starts[:-1])
                held = held[starts[-1] :]
            if limit and len(held) > limit:
                yield finer(held)
                large, held = held[0, :2].copy(), held[:0]
        if len(held):
            yield linked(held, np.array([0]))

    keyed = rows.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("kept"), "fp")
    together = keyed.repartition("mask", "kept").sortWithinPartitions("mask", "kept", "fp")
    return together.mapInArrow(links, "fp long, other long, mask long")


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    radius: int = 4,
    bucket_limit: int = 4096,
) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id): the smallest id reachable over near fingerprints."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(raw, shingle) for raw in texts], dtype="int64")

    folder = run_dir(spark, "simhash")
    marked = stored(spark, docs.select(F.col(id_col).alias("id"), fingerprints(raw_text(text_col)).alias("fp")), f"{folder}/fingerprints")
    classes = marked.groupBy("fp").agg(F.min("id").alias("first"))
    masks = np.array(covering_masks(list(range(64)), radius), np.uint64).view(np.int64).tolist()
    rows = classes.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    found = stored(spark, bucket_links(rows, radius, bucket_limit), f"{folder}/links")
    rest = bucket_links(found.filter("mask is not null").select("fp", "mask").distinct(), radius, None)
    links = found.filter("mask is null").union(rest).select("fp", "other")
    roots = connected_components(spark, links)
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.select("fp", "root").join(lowest, "root").select("fp", "component_id")
    return marked.join(component, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """Documents without those whose component has a smaller id; all columns are kept.

    Rows that repeat the kept id stay, as do rows without an id.
    """
    later = near_duplicates(spark, docs, id_col, text_col, shingle, radius).filter(F.col(id_col) != F.col("component_id"))
    return docs.join(later.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
