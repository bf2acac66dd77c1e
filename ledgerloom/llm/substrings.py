"""Removal of repeated passages found with difference-cover anchors.

Two places of a text collection that share ``window`` words in a row rarely
start at the same remainder modulo a period. With the cover {0, 1, 3, 9} modulo
13 every difference of remainders occurs between two of its members, so among
the first 13 places of such a match there is one that is a cover place in both.
Only short word runs at cover places are hashed (4 in 13), and any repeated
window contains a repeated anchor.

Anchors that occur once are dropped. Around the others, whole windows are
compared: a window counts as repeated if the same words also start earlier, in a
document with a smaller id or earlier in the same one. Its words are removed.

Each batch of texts first settles the repeats inside it and passes on one row
per hash, so a passage that stands in very many documents is one row per batch for
the task that compares its places. Rows are sorted by hash and passed over one by
one; no group is ever held in memory. Windows are equal if 128 bits of hash are.

Defined cases: a null text has no words; texts shorter than a window stay whole;
rows that repeat an id and its text don't count as earlier copies of each other;
a document without an id stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import stored
from ledgerloom.llm.text import plain_words, raw_text
from ledgerloom.session import run_dir

#: Every difference modulo PERIOD occurs between two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: ``repeated`` rows are settled and carry the document's id in place of a hash.
_ROWS = "hash long, more long, repeated boolean, id long, at int"


def _rows(parts: list[tuple[int, np.ndarray, np.ndarray]], after_first: bool) -> pa.RecordBatch:
    """The earliest place of every hash in (id, places, hashes) of some documents, and the places already known to repeat it."""
    ids = np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts])
    places = np.concatenate([p[1] for p in parts]).astype(np.int32) if parts else np.empty(0, np.int32)
    hashes = np.concatenate([p[2] for p in parts]) if parts else np.empty((0, 2), np.int64)
    order = np.lexsort((places, ids, hashes[:, 1], hashes[:, 0]))
    ids, places, hashes = ids[order], places[order], hashes[order]
    new, other = _compared(hashes, ids, places)
    known = np.flatnonzero(other if after_first else _with_firsts(new, other))
    firsts = np.flatnonzero(new)
    rows = np.append(firsts, known)
    repeated = np.arange(len(rows)) >= len(firsts)
    columns = [np.append(hashes[firsts, 0], ids[known]), np.append(hashes[firsts, 1], np.zeros(len(known), np.int64)), repeated, ids[rows], places[rows]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "more", "repeated", "id", "at"])


def _compared(keys: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted rows, those that begin a new key, and those at another place than their key's first row."""
    new = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    return new, (ids != ids[first]) | (places != places[first])


def _with_firsts(new: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``other`` and the first rows of their keys."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    found = other.copy()
    found[first[other]] = True
    return found


def _anchor_hashes(words: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    """48 bits each: anchors only tell where to look, so a chance match is harmless."""
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(b" ".join(words[p : p + length])) for p in places.tolist()]), "<i8") & -(1 << 16)
    return np.stack([hashes, np.zeros_like(hashes)], axis=1)


def _window_hashes(words: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    digest = xxhash.xxh3_128_digest
    return np.frombuffer(b"".join([digest(b" ".join(words[p : p + length])) for p in places.tolist()]), "<i8").reshape(-1, 2)


def anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """The anchors at all cover places."""
    length = window - PERIOD + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = plain_words(text.as_py())
                if len(words) >= window:
                    places = np.arange(len(words) - length + 1, dtype=np.int32)
                    places = places[np.isin(places % PERIOD, COVER)]
                    parts.append((key, places, _anchor_hashes(words, places, length)))
            yield _rows(parts, after_first=False)

    return texts.mapInArrow(anchors, _ROWS)


def repeated_rows(rows: DataFrame, after_first: bool) -> DataFrame:
    """(id, at) of rows whose hash occurs at several places; with ``after_first`` without the earliest place."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the first row of the hash that the batch before ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            if last is not None:
                table = np.concatenate([last, table])
            new, other = _compared(table[:, :3], table[:, 3], table[:, 4])
            found = table[(other if after_first else _with_firsts(new, other)) | (table[:, 2] == 1)]
            last = table[np.flatnonzero(new)[-1] :][:1]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 3]), pa.array(found[:, 4].astype(np.int32))], ["id", "at"])

    order = ("hash", "more", "repeated", "id", "at")
    return rows.repartition("hash").sortWithinPartitions(*order).mapInArrow(repeated, "id long, at int")


def window_rows(texts: DataFrame, window: int) -> DataFrame:
    """All windows that hold one of the document's repeated anchors."""
    reach = PERIOD - 1

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = plain_words(text.as_py())
                near = np.zeros(len(words) + 1, np.int32)
                anchors = anchors.values.to_numpy()
                np.add.at(near, np.maximum(anchors - reach, 0), 1)
                np.add.at(near, anchors + 1, -1)
                places = np.flatnonzero(near.cumsum()[: len(words) - window + 1] > 0)
                parts.append((key, places, _window_hashes(words, places, window)))
            yield _rows(parts, after_first=True)

    return texts.mapInArrow(windows, _ROWS)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """(id, n_words, n_removed, kept): the words left, joined by one space. Ids are whole numbers."""
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), raw_text(text_col).alias("text"))
    known = texts.filter("id is not null")  # shuffled once for both joins below
    places = repeated_rows(anchor_rows(known, window), after_first=False).groupBy("id").agg(F.collect_set("at").alias("places"))
    places = stored(docs.sparkSession, places, run_dir(docs.sparkSession, "anchors"))
    later = repeated_rows(window_rows(known.join(places, "id"), window), after_first=True)
    cuts = later.groupBy("id").agg(F.collect_set("at").alias("cuts"))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for raw, starts in zip(texts, cuts):
            words = plain_words(raw)
            total = len(words)
            if starts is not None and len(starts):
                change = np.zeros(max(total, int(starts.max())) + window + 1, np.int32)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + window, -1)
                covered = change.cumsum()
                words = [words[i] for i in np.flatnonzero(covered[:total] == 0)]
            out.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    joined = known.join(cuts, "id", "left").unionByName(texts.filter("id is null"), allowMissingColumns=True)
    return joined.select(F.col("id").alias(id_col), cut("text", "cuts").alias("r")).select(id_col, "r.*")
