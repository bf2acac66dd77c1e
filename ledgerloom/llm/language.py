"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of ``+1`` and ``-1``. Three letters in a row
are bound into one vector: the first is rotated twice, the second once, and all
three are multiplied. A text is the sum of its letter triples, a language the
sum of its labelled texts at unit length. A document gets the language whose
vector has the largest cosine with its own.

Profiles are learned from a sample of about ``train_rows`` labelled rows, shared
evenly among the languages and picked by a hash of the text; every document is
predicted.

Defined cases: a null text or one without a letter is ``und`` with score 0, and
so is everything when no labelled text exists. Ties go to the first language by
name. Rows without a label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import raw_text

UNKNOWN = "und"
_SLOTS = 128
_CACHED_TRIPLES = 1 << 15


class LetterVectors:
    """Turns texts into vectors; the same seed gives the same letters everywhere."""

    def __init__(self, width: int, seed: int) -> None:
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (_SLOTS, width))
        self.places = [np.roll(letters, turns, axis=1) for turns in (2, 1, 0)]
        self.width = width
        codes = np.arange(1 << 16)
        is_letter = np.array([chr(c).isalpha() for c in codes])
        latin = (codes >= ord("a")) & (codes <= ord("z"))
        #: 0 for anything but a letter; a to z have slots of their own, others share 101
        self.slot = np.where(latin, codes - ord("a") + 1, 27 + codes % 101) * is_letter
        self._forget()

    def _forget(self) -> None:
        self.row_of = np.full(_SLOTS**3, -1, np.int32)
        self.vectors = np.empty((_CACHED_TRIPLES, self.width), np.int8)
        self.used = 0

    def _rows(self, triples: np.ndarray) -> np.ndarray:
        new = triples[self.row_of[triples] < 0]
        if self.used + len(new) > _CACHED_TRIPLES:
            self._forget()
            new = triples
        at = slice(self.used, self.used + len(new))
        a, b, c = self.places
        self.vectors[at] = a[new // _SLOTS**2] * b[new // _SLOTS % _SLOTS] * c[new % _SLOTS]
        self.row_of[new] = np.arange(at.start, at.stop)
        self.used = at.stop
        return self.row_of[triples]

    def of(self, raw: bytes) -> np.ndarray | None:
        """The text's vector at unit length; None without a letter."""
        text = raw.decode("utf-8", "replace").lower()
        slots = self.slot[np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 0xFFFF)]
        if not slots.any() and not any(map(str.isalpha, text)):
            return None
        slots = np.concatenate([[0], slots[(slots > 0) | (np.append(0, slots[:-1]) > 0)], [0]])
        keys = (slots[:-2] * _SLOTS + slots[1:-1]) * _SLOTS + slots[2:]
        triples, counts = np.unique(keys, return_counts=True)
        total = np.zeros(self.width, np.float32)
        for at in range(0, len(triples), 8192):
            total += counts[at : at + 8192].astype(np.float32) @ self.vectors[self._rows(triples[at : at + 8192])].astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_profiles(labelled: DataFrame, text_col: str, lang_col: str, train_rows: int, width: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Languages by name and their vectors at unit length."""
    rows = labelled.select(F.col(lang_col).alias("lang"), raw_text(text_col).alias("text")).filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    # each language has the same number of rows to learn from, or all if it has fewer
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, train_rows / len(sizes) / size).otherwise(share)
    picked = rows.filter(F.abs(F.xxhash64("text").cast("double")) <= share * float(1 << 63))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, total = LetterVectors(width, seed), {}
        for batch in batches:
            for lang, raw in zip(batch["lang"], batch["text"]):
                if (vector := letters.of(raw)) is not None:
                    total[lang] = total.get(lang, 0) + vector
        if total:
            yield pd.DataFrame({"lang": list(total), "vector": [v.astype(float) for v in total.values()]})

    parts = picked.select("lang", "text").mapInPandas(sums, "lang string, vector array<double>")
    cells = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    table = cells.toPandas().pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy(dtype=np.float32)
    return list(table.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def language_of(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", train_rows: int = 20_000, width: int = 1024, seed: int = 7
) -> Column:
    """A column expression on ``text_col`` giving struct (lang_pred, score), learned from ``labelled``."""
    names, profiles = learn_profiles(labelled, text_col, lang_col, train_rows, width, seed)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = LetterVectors(width, seed)
        for texts in batches:
            out = []
            for raw in texts:
                vector = letters.of(raw) if names else None
                if vector is None:
                    out.append((UNKNOWN, 0.0))
                else:
                    near = profiles @ vector
                    out.append((names[best := int(near.argmax())], min(1.0, max(0.0, float(near[best])))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict.asNondeterministic()(raw_text(text_col))
