"""Removal of lines that resemble an earlier line, as an exact set-similarity join.

A line is the set of its words, as they stand between white space. A line is
removed when an earlier one, in a document with a smaller id or earlier in the
same one, has a Jaccard similarity of at least ``similarity``.

Words are ordered from rare to frequent. Two sets that similar share a word
among the first few of both (the prefix), so only prefix words are joined.
Filters then drop pairs that cannot be similar: by their lengths, by the places
of the shared word, after which too few words may be left to share, and by bit
signatures whose differing bits never outnumber the words in which two sets
differ. Lines that pass with any other line are few; they alone are fetched in
full and compared word for word.

The first join asks only whether a partner exists, and a line is compared with
the first line of each of its prefix words before it meets any other. So a large
group of alike lines never produces its pairs. Equal lines are merged before.

Rarity is the count of a word's hash bucket over all texts, as one of 16 levels;
the buckets are fixed in number, so this table has the same size for any corpus.
Words are told apart by 59 bits of their hash.

Defined cases: a null text is one empty line; lines without a word always stay;
rows that repeat an id and its text don't count as earlier copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.components import stored
from ledgerloom.session import run_dir

_BUCKETS = 1 << 20
#: Lines with more words than this also carry signatures of three parts of their words.
_LONG = 96
_PARTS = ["part0", "part1", "part2"]
#: What a prefix row holds of its line for the filters.
_SHAPE = ["id", "line_no", "size", "bits", *_PARTS]


def text_lines(text: Column) -> Column:
    """The lines of a text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def word_hashes(line: Column) -> Column:
    """Hashes of a line's distinct words."""
    words = F.array_distinct(F.transform(F.split(line, r"\s+"), lambda w: F.xxhash64(w)))
    return F.array_remove(words, F.xxhash64(F.lit("")))


def bucket_levels(spark: SparkSession, texts: DataFrame, path: str) -> Column:
    """Frequency levels of all hash buckets as a constant array of numbers, each holding 16 levels of 4 bits.

    Levels are steps of two around the mean count, so they part words alike at any corpus size.
    """
    words = texts.select(F.explode(F.split("text", r"\s+")).alias("w"))
    bucket = F.xxhash64("w").bitwiseAND(F.lit(_BUCKETS - 1)).cast("int")
    counts = stored(spark, words.groupBy(bucket.alias("bucket")).count(), path)
    mean = (counts.agg(F.sum("count")).first()[0] or 1) / _BUCKETS
    level = F.least(F.greatest(F.floor(F.log2(F.col("count") / mean)) + 5, F.lit(0)), F.lit(15)).cast("long")
    shifted = F.call_function("shiftleft", level, F.col("bucket").bitwiseAND(F.lit(15)) * 4)
    numbers = ["0"] * (_BUCKETS // 16)
    for slot, levels in counts.groupBy(F.shiftright("bucket", 4)).agg(F.bit_or(shifted).cast("string")).collect():
        numbers[slot] = levels
    return F.split(F.lit(",".join(numbers)), ",").cast("array<long>")


def rare_first(words: Column, levels: Column) -> Column:
    """Words as numbers that sort from rare to frequent, the same way in every line."""

    def number(w: Column) -> Column:
        slot = F.shiftright(w.bitwiseAND(F.lit(_BUCKETS - 1)), 4).cast("int")
        level = F.call_function("shiftright", F.get(levels, slot), w.bitwiseAND(F.lit(15)).cast("int") * 4).bitwiseAND(F.lit(15))
        return F.shiftleft(level, 59).bitwiseOR(F.shiftrightunsigned(w, 5))

    return F.sort_array(F.transform(words, number))


def signature(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words falls on it."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w.cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w.bitwiseAND(F.lit(63)))))


def part_signatures(words: Column) -> list[Column]:
    """Signatures of three parts of a long line's words, null for others: one signature is too full to tell long lines apart."""
    part = lambda k: F.filter(words, lambda w: F.shiftright(w, 6) % len(_PARTS) == k)
    return [F.when(F.size(words) > _LONG, signature(part(k))).alias(name) for k, name in enumerate(_PARTS)]


def may_match(a: str, b: str, similarity: float) -> Column:
    """Whether two lines that share a prefix word can be similar, by sizes, the word's places and signatures."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    shared = (size_a + size_b) * (similarity / (1 + similarity)) - 1e-9
    left = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    differing = lambda bits: F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}")))
    parts = [differing(part) for part in _PARTS]
    most = size_a + size_b - 2 * shared
    return (
        (F.col(f"{a}.word") == F.col(f"{b}.word"))
        & (left >= shared)
        & (differing("bits") <= most)
        & (F.coalesce(sum(parts[1:], parts[0]), F.lit(0)) <= most)
    )


def prefix_rows(lines: DataFrame) -> DataFrame:
    """One row per prefix word, with its place in the line's order."""
    return lines.select(*_SHAPE, F.posexplode("prefix").alias("place", "word"))


def verified(pairs: DataFrame, whole: DataFrame, similarity: float) -> DataFrame:
    """(id, line_no) of lines whose pair with (other, other_no) is similar word for word."""
    others = whole.select(F.col("id").alias("other"), F.col("line_no").alias("other_no"), F.col("words").alias("other_words"))
    full = pairs.distinct().join(whole.select("id", "line_no", "words"), ["id", "line_no"]).join(others, ["other", "other_no"])
    common = F.size(F.array_intersect("words", "other_words"))
    alike = common >= (F.size("words") + F.size("other_words")) * (similarity / (1 + similarity)) - 1e-9
    return full.filter(alike).select("id", "line_no").distinct()


def prefix(words: Column, similarity: float) -> Column:
    """The first words, of which similar sets share at least one."""
    size = F.size(words)
    return F.slice(words, 1, size - F.ceil(size * similarity - 1e-9).cast("int") + 1)


def similar_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(id, line_no) of every line to remove; lines are numbered from 0."""
    folder = run_dir(spark, "lines")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    lines = texts.select("id", F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))
    levels = bucket_levels(spark, texts, f"{folder}/buckets")
    ordered = lines.select("id", "line_no", rare_first(word_hashes(F.col("line")), levels).alias("words"))
    first = F.transform(prefix(F.col("words"), similarity), lambda w: w.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    sets = ordered.select(
        "id",
        "line_no",
        F.xxhash64("words").alias("line"),
        F.size("words").alias("size"),
        signature(F.col("words")).alias("bits"),
        *part_signatures(F.col("words")),
        first.alias("prefix"),
    )
    sets = stored(spark, sets.filter("size > 0"), f"{folder}/sets")
    distinct = sets.groupBy("line").agg(F.min(F.struct(*_SHAPE, "prefix")).alias("f")).select("f.*")

    # prefix words with which a line passes the filters with any other line; these lines are fetched in full
    another = (F.col("a.line_no") != F.col("b.line_no")) | (F.col("a.id") != F.col("b.id"))
    matching = prefix_rows(distinct).alias("a").join(prefix_rows(distinct).alias("b"), may_match("a", "b", similarity) & another, "left_semi")
    close = stored(spark, matching, f"{folder}/close")
    wanted = lines.join(close.select("id", "line_no").distinct(), ["id", "line_no"], "left_semi").distinct()
    whole = stored(spark, wanted.select("id", "line_no", word_hashes(F.col("line")).alias("words")), f"{folder}/whole")

    # most have the first line with one of their prefix words as partner; only the rest meet all earlier lines
    earlier = F.struct("b.id", "b.line_no") < F.struct("a.id", "a.line_no")
    pair = [F.col("a.id").alias("id"), F.col("a.line_no").alias("line_no"), F.col("b.id").alias("other"), F.col("b.line_no").alias("other_no")]
    earliest = close.groupBy("word").agg(F.min(F.struct(*_SHAPE, "place")).alias("f")).select("word", "f.*")
    alike = may_match("a", "b", similarity) & earlier
    found = verified(close.alias("a").join(earliest.alias("b"), alike).select(pair), whole, similarity)
    found = stored(spark, found, f"{folder}/found")
    rest = close.join(found, ["id", "line_no"], "left_anti")
    alike = found.union(verified(rest.alias("a").join(close.alias("b"), alike).select(pair), whole, similarity))

    firsts = sets.groupBy("line").agg(F.min(F.struct("id", "line_no")).alias("f")).select("line", "f.*")
    firsts = firsts.join(alike.withColumn("alike", F.lit(True)), ["id", "line_no"], "left")
    firsts = firsts.select("line", F.col("id").alias("first_id"), F.col("line_no").alias("first_no"), "alike")
    later = F.col("alike").isNotNull() | (F.col("id") != F.col("first_id")) | (F.col("line_no") != F.col("first_no"))
    return sets.select("id", "line_no", "line").join(firsts, "line").filter(later).select(F.col("id").alias(id_col), "line_no").distinct()


def remove_similar_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without such lines; all columns are kept, and texts without one stay as they are."""
    cuts = similar_lines(spark, docs, id_col, text_col, similarity).groupBy(id_col).agg(F.collect_set("line_no").alias("__cuts"))
    kept = F.filter(text_lines(F.col(text_col)), lambda line, at: ~F.array_contains("__cuts", at))
    text = F.when(F.col("__cuts").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(cuts, id_col, "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
