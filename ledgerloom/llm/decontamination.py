"""Benchmark decontamination with a suffix automaton of the test items.

The automaton of the test items is built once and sent to the tasks. Each
document's words run through it, tracking the longest match that ends at the
current word. A match of ``window`` words marks those words as leaked. Items
shorter than the window count when they occur whole.

An automaton must fit in a task's memory and takes over a hundred times the bytes
of its items, so items of more than ``max_item_bytes`` in total are dealt into
blocks with an automaton each. What the blocks find in a text is merged before
words are counted or cut.

Defined cases: null or empty documents have no words and no hits; null or
empty items never match; items sharing an id count once; an item without an id
still marks words but is not named. An empty items table leaves everything clean.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import folded_spans, folded_words, raw_text

LEAK_TYPE = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


class ItemAutomaton:
    """Generalised suffix automaton over the words of the items.

    ``steps[s]`` maps a word to the next state, ``link[s]`` is the suffix link
    and ``size[s]`` the longest string of state ``s``. Items are joined by
    separators that no document word equals.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int) -> None:
        self.window = window
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.size = [0]
        texts = [(name, words) for name, raw in items if (words := folded_words(raw))]
        last = 0
        for k, (_, words) in enumerate(texts):
            for word in [*words, k]:
                last = self._extend(last, word)
        #: state holding the window that ends in a state's strings
        self.window_state = [self._holder(s, window) if self.size[s] >= window else 0 for s in range(len(self.size))]
        self.window_items: dict[int, set] = {}
        whole: dict[int, set] = {}
        for name, words in texts:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= window:
                    self.window_items.setdefault(self.window_state[state], set()).add(name)
            if len(words) < window:
                whole.setdefault(self._holder(state, len(words)), set()).add((len(words), name))
        #: short items that end wherever a state's strings end
        self.short_items: dict[int, list] = {}
        for s in range(1, len(self.size)):
            found, up = [], s
            while up > 0:
                found += whole.get(up, ())
                up = self.link[up]
            if found:
                self.short_items[s] = found

    def _holder(self, state: int, length: int) -> int:
        """The state on the suffix path whose strings include the one of ``length`` words."""
        while self.size[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, word) -> int:
        steps, link, size = self.steps, self.link, self.size
        new = len(size)
        steps.append({})
        link.append(0)
        size.append(size[last] + 1)
        at = last
        while at != -1 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at != -1:
            target = steps[at][word]
            if size[target] == size[at] + 1:
                link[new] = target
            else:
                copy = len(size)
                steps.append(dict(steps[target]))
                link.append(link[target])
                size.append(size[at] + 1)
                while at != -1 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                link[target] = link[new] = copy
        return new

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged word ranges covered by leaked windows, and the items they come from."""
        steps, link, size, window, short = self.steps, self.link, self.size, self.window, self.short_items
        spans: list[list[int]] = []
        items: set = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            found = steps[state].get(word)
            while found is None and state:
                state = link[state]
                length = size[state]
                found = steps[state].get(word)
            if found is None:
                continue
            state = found
            length += 1
            longest = 0
            if length >= window:
                longest = window
                items |= self.window_items[self.window_state[state]]
            if state in short:
                for n, name in short[state]:
                    if n <= length:
                        longest = max(longest, n)
                        items.add(name)
            if longest:
                start = at - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, at])
        return spans, items


def merged_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Word ranges in order, with those that overlap or touch made one."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def item_automata(items: DataFrame, item_col: str, text_col: str, window: int, max_item_bytes: int) -> Iterator[ItemAutomaton]:
    """One automaton per block of items, at least one; an item beyond the size has a block of its own."""
    block, size = [], 0
    for name, raw in items.select(F.col(item_col).cast("string"), raw_text(text_col)).toLocalIterator():
        if block and size + len(raw) > max_item_bytes:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((name, bytes(raw)))
        size += len(raw)
    yield ItemAutomaton(block, window)


def block_leaks(docs: DataFrame, text_col: str, automaton: ItemAutomaton) -> DataFrame:
    """What one block's items leaked, by the hash of the text: flat word ranges and item names."""

    @F.pandas_udf("spans array<long>, items array<string>")
    def leaks(texts: pd.Series) -> pd.DataFrame:
        found = [automaton.scan(folded_words(raw)) for raw in texts]
        return pd.DataFrame({"spans": [sum(spans, []) for spans, _ in found], "items": [sorted(x for x in names if x is not None) for _, names in found]})

    found = docs.select(text_hash(text_col).alias("__text"), leaks.asNondeterministic()(raw_text(text_col)).alias("leak"))
    return found.filter(F.size("leak.spans") > 0)


def text_hash(text_col: str) -> Column:
    return F.sha2(raw_text(text_col), 256)


def with_known_leaks(docs: DataFrame, text_col: str, automata: Iterator[ItemAutomaton]) -> tuple[DataFrame, ItemAutomaton]:
    """The documents with ``__spans`` and ``__items`` found by all blocks but the last, and the last one's automaton."""
    automaton, found = next(automata), None
    for following in automata:
        part = block_leaks(docs, text_col, automaton)
        found = part if found is None else found.union(part)
        automaton = following
    if found is None:
        return docs.withColumns({"__spans": F.lit(None).cast("array<long>"), "__items": F.lit(None).cast("array<string>")}), automaton
    # equal texts have equal leaks, so a set holds at most one entry per block
    known = found.groupBy("__text").agg(F.collect_set("leak").alias("leaks"))
    known = known.select("__text", F.flatten("leaks.spans").alias("__spans"), F.flatten("leaks.items").alias("__items"))
    return docs.withColumn("__text", text_hash(text_col)).join(known, "__text", "left").drop("__text"), automaton


def all_spans(spans: list[list[int]], known: Sequence[int] | None) -> list[list[int]]:
    """An automaton's word ranges together with the flat ones of the other blocks."""
    return spans if known is None else merged_spans([*spans, *zip(known[::2], known[1::2])])


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    max_item_bytes: int = 2_000_000,
) -> DataFrame:
    """Per document: its word count, leaked words, the items found and the leaked word ranges."""
    docs, automaton = with_known_leaks(docs, text_col, item_automata(items, item_col, item_text_col, window, max_item_bytes))

    @F.pandas_udf(LEAK_TYPE)
    def leaks(texts: pd.Series, known_spans: pd.Series, known_items: pd.Series) -> pd.DataFrame:
        out = []
        for raw, known, others in zip(texts, known_spans, known_items):
            words = folded_words(raw)
            spans, found = automaton.scan(words)
            spans = all_spans(spans, known)
            names = sorted(x for x in found.union(() if others is None else others) if x is not None)
            out.append((len(words), sum(b - a for a, b in spans), names, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "spans"])

    return docs.select(F.col(id_col), leaks(raw_text(text_col), "__spans", "__items").alias("leak")).select(id_col, "leak.*")


def remove_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    max_coverage: float = 0.5,
    max_item_bytes: int = 2_000_000,
) -> DataFrame:
    """Cut leaked passages out of the texts; drop documents leaked beyond ``max_coverage`` of their words.

    All columns are kept. Documents without a leak keep their text as it is,
    null included.
    """
    columns = docs.columns
    docs, automaton = with_known_leaks(docs, text_col, item_automata(items, item_col, item_text_col, window, max_item_bytes))

    @F.pandas_udf("changed boolean, dropped boolean, kept string")
    def cut(texts: pd.Series, known_spans: pd.Series) -> pd.DataFrame:
        out = []
        for raw, known in zip(texts, known_spans):
            words = folded_words(raw)
            spans = all_spans(automaton.scan(words)[0], known)
            if not spans:
                out.append((False, False, None))
            elif sum(b - a for a, b in spans) > max_coverage * len(words):
                out.append((True, True, None))
            else:
                places, parts, at = folded_spans(raw), [], 0
                for a, b in spans:
                    parts.append(raw[at : places[a][0]])
                    at = places[b - 1][1]
                out.append((True, False, b"".join([*parts, raw[at:]]).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["changed", "dropped", "kept"])

    mark = "__leak"
    marked = docs.withColumn(mark, cut.asNondeterministic()(raw_text(text_col), "__spans")).filter(~F.col(f"{mark}.dropped"))
    text = F.when(F.col(f"{mark}.changed"), F.col(f"{mark}.kept")).otherwise(F.col(text_col))
    return marked.select(*[text.alias(c) if c == text_col else F.col(c) for c in columns])
