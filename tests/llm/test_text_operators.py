"""Operators on texts against direct, slow versions on small built rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.decontamination import find_leaks, remove_leaks
from ledgerloom.llm.language import UNKNOWN, language_of
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.simhash import covering_masks, keep_first_of_group, near_duplicates
from ledgerloom.llm.substrings import remove_repeated_passages
from ledgerloom.llm.tokens import WordTrie, count_tokens, zipf_pieces

FOLDED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return FOLDED.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def sentence(rng, words, vocabulary=40):
    return " ".join(rng.choice(["w{}", "W{}", "é{}"]).format(rng.randrange(vocabulary)) for _ in range(words))


def frame(spark, rows, schema="doc_id long, text string, n_words string"):
    """Rows with an extra column whose name the operators also return."""
    return spark.createDataFrame([(*r, "x") for r in rows], schema)


ODD = [None, "", " \n\t ", "a", "...", "a" * 50_000, "日本語 текст ñ"]


def with_odd(rows):
    rows = list(rows) + [(1000 + i, text) for i, text in enumerate(ODD)]
    return rows


@pytest.mark.parametrize("sizes", [{}, {"max_item_bytes": 200}])
def test_leaked_windows_match_a_direct_search(spark, sizes):
    rng = random.Random(1)
    items = [(i, sentence(rng, rng.choice([3, 9, 10, 14, 30]))) for i in range(12)] + [(50, None), (51, "!!"), (3, "other text for a repeated id here")]
    docs = []
    for i in range(60):
        parts = [sentence(rng, rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            words = folded(rng.choice(items)[1])
            a = rng.randrange(len(words) + 1)
            parts += [", ".join(words[a : a + rng.randrange(8, 20)]), sentence(rng, rng.randrange(4))]
        docs.append((i, " ".join(parts)))
    docs = with_odd(docs) + [docs[0]]

    def direct(text):
        words, hit, found = folded(text), set(), set()
        for key, item in items:
            item = folded(item)
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(key))
        return len(words), len(hit), sorted(found)

    bench = spark.createDataFrame(items, "item_id int, text string")
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in find_leaks(frame(spark, docs), bench, **sizes).collect())
    assert got == sorted((i, *direct(t)) for i, t in docs)
    assert any(r[2] for r in got)
    clean = find_leaks(frame(spark, docs), bench.limit(0)).filter("n_hit > 0")
    assert clean.count() == 0


def test_leaks_are_cut_out_and_columns_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"own{i}" for i in range(20))
    docs = frame(spark, [(1, f"{filler}. {passage.upper()}! End"), (2, passage), (3, None), (4, "clean  text")])
    items = spark.createDataFrame([(7, passage)], "item_id int, text string")
    kept = remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: f"{filler}. ! End", 3: None, 4: "clean  text"}


def test_leaks_of_items_in_several_blocks_are_cut_together(spark):
    words = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(words[a : a + 12])) for i, a in enumerate([10, 18, 40])], "item_id int, text string")
    docs = frame(spark, [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[10:35])), (3, None), (4, "clean  text")])
    want = [(1, " ".join(words[:10]) + "  " + " ".join(words[30:40]) + "  " + " ".join(words[52:]))] * 2 + [(3, None), (4, "clean  text")]
    for size in (10, 1000):
        kept = remove_leaks(docs, items, max_coverage=0.6, max_item_bytes=size)
        assert kept.columns == docs.columns
        assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == want
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in find_leaks(docs, items, max_item_bytes=10).collect()}
    assert found == {1: (32, ["0", "1", "2"]), 2: (20, ["0", "1"]), 3: (0, []), 4: (0, [])}


def test_license_places_match_a_direct_search(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    rng = random.Random(2)
    parts = ["Under the MIT License", "under the mit", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "license", "the", "version 2"]
    docs = with_odd((i, " ".join(rng.choice(parts) for _ in range(rng.randrange(12)))) for i in range(80))

    def direct(text):
        words, places, labels = folded(text), [], set()
        for label, phrase in phrases.items():
            want = phrase.split()
            for i in range(len(words)):
                if words[i : i + len(want)] == want:
                    places.append(i)
                    labels.add(label)
        return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))

    got = scan_licenses(frame(spark, docs)).collect()
    assert sorted(map(str, [(r["doc_id"], *r[1:6]) for r in got])) == sorted(str((i, *direct(t))) for i, t in docs)
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} for r in got)


def test_notice_beyond_the_base_phrases(spark):
    text = "Header. This work is licensed under the GNU General Public License, version 3."
    row = scan_licenses(frame(spark, [(1, text)])).first()
    assert (row["n_base"], row["base_labels"], row["labels"]) == (0, "", "gpl-3") and row["score"] == 1


def test_file_headers_of_the_gnu_licenses(spark):
    header = """/* This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {}General Public License as published by
     * the Free Software Foundation{} {} of the License{}. */"""
    later = ", or (at your option) any later version"
    docs = [(1, header.format("", ", either", "version 3", later)), (2, header.format("", "; either", "version 2", later)), (3, header.format("", ";", "version 2", "")), (4, header.format("Lesser ", ", either", "version 3", later))]
    got = {r["doc_id"]: (r["n_base"], r["labels"], r["score"]) for r in scan_licenses(frame(spark, docs)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (0, "gpl-3"), 2: (0, "gpl-2"), 3: (0, "gpl-2"), 4: (0, "lgpl")}
    assert got[1][2] == got[2][2] == got[3][2] == 1


def test_paragraphs_of_license_texts(spark):
    mit = """Copyright (c) 2020 A. Nobody. The above copyright notice and this permission notice (including the next
        paragraph) shall be included in all copies or substantial portions of the Software."""
    docs = [
        (1, mit.replace(" (including the next\n        paragraph)", "")),
        (2, "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
        (3, "In no event will the authors be held liable for any damages."),  # the key phrase without the rest of its notice
        (4, "the software is provided to any person; copies of the license, the notice and the terms are free of charge"),
    ]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(frame(spark, docs)).collect()}
    assert got == {1: ("mit", 1.0), 2: ("bsd", 1.0), 3: ("", 0.0), 4: ("", 0.0)}


def test_repeated_passages_match_a_direct_search(spark):
    rng = random.Random(3)
    shared = [sentence(rng, n, 1000) for n in (19, 20, 21, 45)]
    docs = []
    for i in range(60):
        parts = [sentence(rng, rng.randrange(15), 1000)]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), sentence(rng, rng.randrange(3), 1000)]
        docs.append((i * 7 % 61, "\n".join(parts)))
    docs = with_odd(docs) + [(200, "same " * 70), (201, "same " * 25), docs[0]]
    first = {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        words = PLAIN.findall(text or "")
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), (key, i))

    def direct(key, text):
        words, gone = PLAIN.findall(text or ""), set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (key, i):
                gone |= set(range(i, i + 20))
        return len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)

    got = sorted(tuple(r) for r in remove_repeated_passages(frame(spark, docs)).collect())
    assert got == sorted((i, *direct(i, t)) for i, t in docs)
    assert sum(r[2] for r in got) > 500


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    docs = []
    for i in range(40):
        words = sentence(rng, rng.choice([2, 60, 200]), 5000).split(" ")
        for j in range(rng.randrange(1, 6)):
            docs.append((len(docs) * 13 % 997, " ".join(words)))
            words[rng.randrange(len(words))] = f"New{j}"
    docs = with_odd({k: (k, t) for k, t in docs}.values())

    def direct(text):
        words = PLAIN.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: direct(t) for k, t in docs}
    group = {k: k for k in prints}
    for _ in range(20):
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    for limit in (4096, 2):
        got = near_duplicates(spark, frame(spark, docs), bucket_limit=limit).collect()
        assert {r[0]: (r[1], r[2]) for r in got} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert len(set(group.values())) < len(group) - 10
    kept = keep_first_of_group(spark, frame(spark, docs))
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert near_duplicates(spark, frame(spark, docs).limit(0)).count() == 0


def test_masks_cover_every_set_of_places():
    rng = random.Random(5)
    for bits in (list(range(64)), list(range(3, 30)), [5]):
        masks = covering_masks(bits, 4)
        for _ in range(3000):
            changed = sum(1 << b for b in rng.sample(bits, min(4, len(bits))))
            assert any(not m & changed for m in masks)


def test_packed_pieces_rebuild_every_document(spark):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(6)
    odd = ["it's we'll <|endoftext|> é x y\x1cz q", "İİ ﬁ ΑΣ ΑΣ.", "a\r\nb́  c\n\n", "It's don't. x!'s a.—b ab'!c «d», 12ab3.4'll e\u0301. $9,99! İI\u0307 'S <|EndOfText|>", "It's don't. x!'s a.—b ab'!c «d», 12ab3.4'll E\u0301. $9,99! A\u030a\x7f\x00 `{a}~_b '"]
    docs = with_odd((i, sentence(rng, rng.choice([0, 5, 300, 3000]))) for i in range(40)) + [(300 + i, t) for i, t in enumerate(odd)]
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in docs}
    got = pack_documents(frame(spark, docs).coalesce(2), buffer_tokens=20_000).collect()
    places, sequences = {}, {}
    for r in got:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] > 0 and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        places.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_length"]))
    for key, parts in places.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == len(ids[key])
    assert places.keys() == ids.keys()
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at == size and size <= 2048 and size & (size - 1) == 0
    assert pack_documents(frame(spark, docs).limit(0)).count() == 0


def test_token_counts_match_a_unigram_tokenizer(spark, data_dir):
    import os

    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    pieces = zipf_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = Tokenizer(Unigram([*pieces.items(), ("<none>", -99.0), *((f"<0x{b:02X}>", -99.0) for b in range(256))], unk_id=len(pieces), byte_fallback=True))
    texts = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    docs = with_odd(enumerate(texts))
    docs = [d for d in docs if len(d[1] or "") != 50_000]
    got = {r[0]: (r[1], r[2]) for r in count_tokens(frame(spark, docs)).collect()}
    for key, text in docs:
        words = (text or "").split()
        assert got[key] == (len(words), sum(len(model.encode("▁" + w).ids) for w in words)), key


def test_a_full_trie_keeps_counting_right():
    rng = random.Random(8)
    pieces = {"".join(rng.choices("ab▁", k=rng.randrange(1, 5))): -rng.random() * 9 for _ in range(60)}
    words = ["".join(rng.choices("abé", k=rng.choice([1, 4, 9, 70]))) for _ in range(400)]
    wide, narrow = WordTrie(pieces), WordTrie(pieces, max_nodes=50)
    for at in range(0, 400, 20):
        text = " ".join(words[at : at + 20] + words[:5])
        assert wide.count(text) == narrow.count(text)
        assert len(narrow.older) < 2000
    assert not wide.older and narrow.older


def test_languages_of_texts_never_seen(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    guess = language_of(docs.filter("doc_id % 4 != 2"))
    rows = docs.filter("doc_id % 4 = 2").select("lang", guess.alias("g"), "text").collect()
    right = sum(r["g"]["lang_pred"] == r["lang"] for r in rows) / len(rows)
    assert right > 0.97
    odd = frame(spark, with_odd([])).select("text", guess.alias("g")).collect()
    for text, g in odd:
        assert (g["lang_pred"] == UNKNOWN) == (not any(map(str.isalpha, text or ""))) and 0 <= g["score"] <= 1
    none = docs.limit(3).select(language_of(docs.limit(0)).alias("g")).collect()
    assert {r["g"]["lang_pred"] for r in none} == {UNKNOWN}


def test_languages_learned_where_few_or_no_rows_have_a_label(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang").filter("lang is not null and length(text) > 200")
    unlabelled = docs.limit(20).withColumn("lang", F.lit(None).cast("string")).coalesce(1)
    few = language_of(unlabelled.union(docs), train_rows=40)
    right = docs.select((few["lang_pred"] == F.col("lang")).alias("right")).agg(F.avg(F.col("right").cast("int"))).first()[0]
    assert right > 0.9
    none = unlabelled.select(language_of(unlabelled)["lang_pred"].alias("l")).distinct().collect()
    assert [r["l"] for r in none] == [UNKNOWN]


@pytest.mark.parametrize("chain", [(0, 2, 3, 4, 1), (0, 4, 3, 2, 1), (0, 1, 5, 3, 4, 2), (3, 1, 4, 0, 5, 2)])
def test_a_single_chain_is_one_component(spark, chain):
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    assert sorted(map(tuple, connected_components(spark, links).collect())) == [(n, 0) for n in range(len(chain))]
