"""Token counts under a unigram model, scored once per shared word prefix.

The best split of a word into pieces is found by dynamic programming over its
prefixes. Words are inserted in a trie whose nodes keep the score and piece count of
their prefix, so a prefix is scored once, however many words begin with it, and a
word's count is that of its last node. Each Python worker keeps its trie over its
tasks. A full trie is set aside and a new one begun; prefixes still in use move over
with their scores, and only those no longer met are forgotten. A document's count is
the sum over its words.

Piece scores follow Zipf's law by the piece's place in a public vocabulary, so
nothing is trained. Characters without a piece cost one token per UTF-8 byte.

Defined cases: a null, empty or blank text has no words and no tokens.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
#: how much less likely than the rarest piece a character without a piece is
_MISSING = 10.0
#: longer prefixes, as in words without an end, are scored but not kept
_KEPT_CHARS = 48


def zipf_pieces(model_path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a vocabulary file, by its rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ids, 1)}


class WordTrie:
    """Counts pieces of words. ``max_nodes`` bounds the prefixes kept, and again those set aside."""

    def __init__(self, pieces: dict[str, float], max_nodes: int = 600_000) -> None:
        #: every ending of a piece, with the score of those that are pieces themselves
        self.endings = {p[i:]: None for p in pieces for i in range(len(p))} | pieces
        self.missing = min(pieces.values(), default=0.0) - _MISSING
        self.max_nodes = max_nodes
        #: score and piece count of every prefix, and the same of the trie set aside
        self.nodes: dict[str, tuple[float, int]] = {}
        self.older: dict[str, tuple[float, int]] = {}
        #: piece counts of the whole words in the trie
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        """Insert words that are not in the trie; sorted, so that each starts from the path of the one before."""
        if len(self.nodes) > self.max_nodes:
            self.older, self.nodes, self.counts = self.nodes, {}, {}
        nodes, older, endings, missing = self.nodes, self.older, self.endings, self.missing
        path, trail = "", [(0.0, 0)]
        for word in sorted(words.difference(self.counts)):
            text = WORD_START + word
            shared = len(os.path.commonprefix((path, text)))
            del trail[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                prefix = text[:end] if end <= _KEPT_CHARS else None
                node = nodes.get(prefix)
                if node is None:
                    node = older.get(prefix)
                    if node is None:
                        score, count = trail[-1]
                        best, number = score + missing, count + len(text[end - 1].encode("utf-8", "replace"))
                        for start in range(end - 1, -1, -1):
                            found = endings.get(text[start:end], False)
                            if found is False:  # no piece ends this way
                                break
                            if found is not None and trail[start][0] + found > best:
                                best, number = trail[start][0] + found, trail[start][1] + 1
                        node = best, number
                    if prefix is not None:
                        nodes[prefix] = node
                trail.append(node)
            path = text
            self.counts[word] = trail[-1][1]

    def count(self, text: str) -> tuple[int, int]:
        """Words and tokens of a text."""
        words = text.split()
        try:
            return len(words), sum(map(self.counts.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return len(words), sum(map(self.counts.__getitem__, words))


@lru_cache(maxsize=1)
def shared_trie(pieces_json: str) -> WordTrie:
    """One trie per Python worker, so that its later tasks find the words counted."""
    return WordTrie(json.loads(pieces_json))


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """(id, n_words, n_tokens) per document; the vocabulary defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    pieces = docs.sparkSession.sparkContext.broadcast(json.dumps(zipf_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))))

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trie = shared_trie(pieces.value)
        for texts in batches:
            for at in range(0, len(texts), 500):
                # one walk for the words of many texts shares more prefixes
                trie.learn(set().union(*map(str.split, texts[at : at + 500])))
            yield pd.DataFrame([trie.count(text) for text in texts], columns=["n_words", "n_tokens"])

    return docs.select(F.col(id_col), counts(F.coalesce(F.col(text_col), F.lit(""))).alias("c")).select(id_col, "c.*")
