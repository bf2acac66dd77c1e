"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

A piece of ``n`` tokens costs ``linear * n + quadratic * n^2``: attention within
a document grows with its square. Documents of a task are buffered up to
``buffer_tokens``; full-length pieces become sequences of their own, and what is
left is assigned in descending length to the cheapest sequence that still has
room for it. A piece that fits nowhere whole fills the cheapest open sequence
and its rest is assigned again, so sequences fill without gaps. What fills no
whole sequence moves on to the next buffer; at a task's end it goes into
sequences of power-of-two length, which need no padding either.

Tokens never leave their task, so nothing is shuffled and memory is bounded by
the buffer and the longest document. Sequence ids hold the partition number and
a counter, so a task that runs again gives the same ids.

Defined cases: a null or empty text is one closing token; rows sharing an id are
packed separately; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import raw_text

PIECE_TYPE = "id {}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_length long"


#: Parts of a text that the tokenizer never merges: lower-case ASCII letters, other ASCII signs and
#: digits, or else all up to a blank. An apostrophe or a non-ASCII character keeps its surroundings whole.
_PARTS = re.compile(rb"[a-z]+(?=[ \n!-&(-`{-~]|\Z)|[!-&(-`{-~]+(?=[ \na-z]|\Z)|[^ \n]+")


class WordEncoder:
    """Token ids of whole texts as bytes, encoding each distinct word once.

    The tokenizer lower-cases, drops white space and splits words from signs
    before it merges letters, so a text's ids are those of its parts in a row.
    ``keep_words`` bounds the words remembered.
    """

    def __init__(self, tokenizer_json: str, keep_words: int = 1_200_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.keep_words = keep_words
        self.known: dict[bytes, bytes] = {}

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, raw: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if b"<|" in raw:  # may name a special token, which stands for itself
            return self._ids([raw])[0]
        words = _PARTS.findall(raw.lower())
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.keep_words:
                self.known.clear()
            new = list(set(words).difference(self.known))
            self.known.update(zip(new, self._ids(new)))
            return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that its later tasks find the words known."""
    return WordEncoder(tokenizer_json)


def assign(lengths: list[int], capacities: list[int], linear: float, quadratic: float) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int]]]:
    """Pieces (item, start, length, sequence, offset) filling every sequence, and the rests (item, start) left over.

    The items must hold at least as many tokens as the sequences.
    """
    room = np.array(capacities, np.int64)
    cost = np.zeros(len(room))
    queue = [(-n, i, 0) for i, n in enumerate(lengths)]
    heapq.heapify(queue)
    pieces, open_room = [], int(room.sum())
    while open_room:
        size, item, start = heapq.heappop(queue)
        size = -size
        fits = room >= size
        at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
        took = min(size, int(room[at]))
        pieces.append((item, start, took, at, capacities[at] - int(room[at])))
        room[at] -= took
        cost[at] += linear * took + quadratic * took * took
        open_room -= took
        if took < size:
            heapq.heappush(queue, (took - size, item, start + took))
    return pieces, [(item, start) for _, item, start in sorted(queue)]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    end_id: int = 1,
    capacity: int = 2048,
    linear: float = 1.0,
    quadratic: float = 1 / 2048,
    buffer_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece: its document, place in the document, checksum of its ids, sequence and offset there.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    fields = PIECE_TYPE.format(docs.schema[id_col].dataType.simpleString())
    id_type = docs.select(F.col(id_col)).limit(0).toArrow().schema.field(0).type

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        first_id = TaskContext.get().partitionId() << 33
        made = 0
        waiting: list[tuple] = []  # (id, all ids, start of what is not packed yet)
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal waiting, made, held
            rows, rest = [], []
            for key, ids, start in waiting:
                total = len(ids) // 4
                while total - start >= capacity:
                    rows.append((key, ids, start, capacity, first_id + made, 0, capacity))
                    made, start = made + 1, start + capacity
                if start < total:
                    rest.append((key, ids, start))
            lengths = [len(ids) // 4 - start for _, ids, start in rest]
            full, tail = divmod(sum(lengths), capacity)
            sizes = [capacity] * full + [1 << b for b in reversed(range(tail.bit_length())) if last and tail >> b & 1]
            pieces, left = assign(lengths, sizes, linear, quadratic)
            for item, start, took, sequence, offset in pieces:
                key, ids, begin = rest[item]
                rows.append((key, ids, begin + start, took, first_id + made + sequence, offset, sizes[sequence]))
            made += len(sizes)
            waiting = [(rest[i][0], rest[i][1], rest[i][2] + start) for i, start in left]
            held = sum(len(ids) // 4 - start for _, ids, start in waiting)
            columns = [
                pa.array([r[0] for r in rows], id_type),
                *(
                    pa.array(x, pa.int64())
                    for x in (
                        [r[2] for r in rows],
                        [r[3] for r in rows],
                        [zlib.crc32(memoryview(r[1])[4 * r[2] : 4 * (r[2] + r[3])]) for r in rows],
                        [len(r[1]) // 4 for r in rows],
                        [r[4] for r in rows],
                        [r[5] for r in rows],
                        [r[6] for r in rows],
                    )
                ),
            ]
            return pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"])

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                waiting.append((key, ids, 0))
                held += len(ids) // 4
                if held >= buffer_tokens:
                    yield flush(last=False)
        if waiting:
            yield flush(last=True)

    texts = docs.select(F.col(id_col).alias("id"), raw_text(text_col).alias("text"))
    return texts.mapInArrow(pack, fields).withColumnRenamed("id", id_col)
