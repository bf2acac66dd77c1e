"""Line removal against a comparison of all pairs of lines."""

import random

from ledgerloom.llm.lines import remove_similar_lines, similar_lines


def test_similar_lines_match_all_pairs(spark):
    rng = random.Random(7)
    bases = [[f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.choice([1, 2, 4, 5, 9, 10, 30, 120]))] for _ in range(40)]
    docs = []
    for i in range(120):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(bases))
            for _ in range(rng.randrange(len(words) // 6 + 2)):
                words[rng.randrange(len(words))] = f"W{rng.randrange(3000)}"
            lines.append(" ".join(words))
        docs.append((i * 11 % 127, "\n".join(lines)))
    docs += [(1000, None), (1001, ""), (1002, " \n\t\n"), (1003, "ab " * 40_000 + "\nab"), docs[3]]
    lines = sorted({(k, n, frozenset(line.split())) for k, t in docs for n, line in enumerate((t or "").split("\n"))}, key=lambda x: x[:2])
    gone = {(k, n) for i, (k, n, s) in enumerate(lines) if s and any(5 * len(s & o) >= 4 * len(s | o) for _, _, o in lines[:i] if o)}
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, line_no string")
    assert {tuple(r) for r in similar_lines(spark, rows).collect()} == gone
    assert len(gone) > 100
    kept = remove_similar_lines(spark, rows)
    assert kept.columns == rows.columns
    want = [(k, t if not any((k, n) in gone for n in range(len((t or "").split("\n")))) else "\n".join(x for n, x in enumerate(t.split("\n")) if (k, n) not in gone)) for k, t in docs]
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["text"])) for r in kept.collect())
    assert similar_lines(spark, rows.limit(0)).count() == 0
