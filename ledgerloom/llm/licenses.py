"""License scan with a positional index of rare license words.

``TEMPLATES`` lists license notices and the paragraphs of license texts; each has a
key phrase that must stand in it word for word. A first pass counts in how many
documents each of their words occurs. The index then holds, for the rarest words of
every notice and the two rarest of its key phrase, the places where they stand in it.
A file's words are looked up there. Postings are intersected by the place where the
notice would begin in the file: only where two of them agree (one, for an index of
one) is the key phrase verified. The share of the notice's words in place is the
match's score. Every place of a key phrase holds its own two rarest words, so it is
always found.

Defined cases: a null or empty text has no match and score 0; in an empty table
every word counts as equally rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import folded_words, raw_text

#: Phrases counted as base places: label and phrase.
BASE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: License notices and paragraphs of license texts: label, text, key phrase in it.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    # the header of source files names the version only after the publisher
    *(
        (f"gpl-{version}", f"under the terms of the {key} of the license", key)
        for version in (2, 3)
        for choice in ("either version", "version")
        for key in [f"gnu general public license as published by the free software foundation {choice} {version}"]
    ),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use copy modify and or distribute"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
        " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "to deal in the software without restriction",
    ),
    (
        "mit",
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "apache-2",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0",
        "www apache org licenses license 2 0",
    ),
    (
        "apache-2",
        "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"
        " irrevocable copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work"
        " and such derivative works in source or object form",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
    ),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
        " in the documentation and or other materials provided with the distribution",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file"
        " you can obtain one at http mozilla org mpl 2 0",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    (
        "unlicense",
        "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"
        " for any purpose commercial or non commercial and by any means",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages"
        " arising from the use of this software",
        "in no event will the authors be held liable for any damages",
    ),
    (
        "boost-1",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"
        " covered by this license the software to use reproduce display distribute execute and transmit the software",
        "any person or organization obtaining a copy of the software",
    ),
]


def document_counts(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> tuple[int, dict[bytes, int]]:
    """Number of documents, and in how many each word of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, found = 0, dict.fromkeys(vocabulary, 0)
        for batch in batches:
            total += len(batch)
            for raw in batch["text"]:
                for word in vocabulary.intersection(folded_words(raw)):
                    found[word] += 1
        yield pd.DataFrame({"word": [b"", *found], "n": [total, *found.values()]})

    parts = docs.select(raw_text(text_col).alias("text")).mapInPandas(count, "word binary, n long")
    sums = {bytes(r["word"]): r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return sums.pop(b"", 0), sums


class NoticeIndex:
    """Postings (notice, place) of the rarest words of every notice."""

    def __init__(self, notices: list[tuple[str, str, str, bool]], total: int, counts: dict[bytes, int], rare_words: int) -> None:
        rarity = lambda word: math.log((total + 1) / (counts.get(word, 0) + 0.5))
        self.notices = []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for k, (label, text, key, base) in enumerate(notices):
            words, phrase = folded_words(text.encode()), folded_words(key.encode())
            at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
            rarest = lambda some: sorted(set(some), key=lambda w: (-rarity(w), w))
            anchors = rarest(phrase)[:2]
            self.notices.append((label, words, at, phrase, base, len(anchors)))
            chosen = {*anchors, *rarest(words)[:rare_words]}
            for place, word in enumerate(words):
                if word in chosen:
                    self.postings.setdefault(word, []).append((k, place))

    def matches(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(notice, place of its key phrase, share of its words in place) for every verified place."""
        postings = self.postings
        agreeing: dict[tuple[int, int], int] = {}
        for at in [i for i, w in enumerate(words) if w in postings]:
            for notice, place in postings[words[at]]:
                agreeing[notice, at - place] = agreeing.get((notice, at - place), 0) + 1
        found = []
        for (notice, begin), count in agreeing.items():
            _, text, at, phrase, _, least = self.notices[notice]
            if count >= least and begin + at >= 0 and words[begin + at : begin + at + len(phrase)] == phrase:
                same = sum(0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(text))
                found.append((notice, begin + at, same / len(text)))
        return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rare_words: int = 4, min_share: float = 0.6) -> DataFrame:
    """Per document: base phrase places and labels, all labels, best score and the matches themselves.

    Notices outside the base phrases count from ``min_share`` of their words in place.
    """
    notices = [(label, phrase, phrase, True) for label, phrase in BASE_PHRASES] + [(*t, False) for t in TEMPLATES]
    vocabulary = {w for _, text, _, _ in notices for w in folded_words(text.encode())}
    index_parts = (notices, *document_counts(docs, text_col, vocabulary), rare_words)

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, matches array<struct<label: string, word: long, share: double>>"

    @F.pandas_udf(fields)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = NoticeIndex(*index_parts)
        for texts in batches:
            out = []
            for raw in texts:
                words = folded_words(raw)
                found = [(index.notices[k][0], index.notices[k][4], at, share) for k, at, share in index.matches(words)]
                found = sorted(x for x in found if x[1] or x[3] >= min_share)
                base = sorted(at for _, is_base, at, _ in found if is_base)
                out.append(
                    (
                        len(words),
                        len(base),
                        base[0] if base else None,
                        base[-1] if base else None,
                        ",".join(sorted({x[0] for x in found if x[1]})),
                        ",".join(sorted({x[0] for x in found})),
                        max((x[3] for x in found), default=0.0),
                        [{"label": x[0], "word": x[2], "share": x[3]} for x in found],
                    )
                )
            frame = pd.DataFrame(out, columns=[f.split()[0] for f in fields.split(", ")[:8]])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), scan(raw_text(text_col)).alias("s")).select(id_col, "s.*")
