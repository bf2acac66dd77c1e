"""The operators applied to the tables of a data folder.

Each function takes ``(spark, root)`` and reads whole tables: ``documents``
(doc_id, text, lang, source), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.language import language_of
from ledgerloom.llm.lexical import best_documents
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.lines import similar_lines
from ledgerloom.llm.mixing import mix_sources, word_count
from ledgerloom.llm.negatives import mine_hard_negatives
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.simhash import near_duplicates
from ledgerloom.llm.substrings import remove_repeated_passages
from ledgerloom.llm.tokens import count_tokens
from ledgerloom.llm.warc import archive_pages
from ledgerloom.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which ones."""
    leaks = find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, root, "documents")).drop("matches")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 20 words or more that stand earlier in the corpus."""
    cut = remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the count of its lines and the numbers of those that resemble an earlier line."""
    docs = read_table(spark, root, "documents")
    removed = similar_lines(spark, docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    counts = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines"))
    out = counts.join(removed, "doc_id", "left").withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
    return out.select("doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(spark, read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages as records of WARC archives, read back through the archives' index."""
    return archive_pages(spark, read_table(spark, root, "pages"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    guess = language_of(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("g")).select("doc_id", "held_out", "g.*")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(spark, read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes that is as large as all documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(spark, docs, F.col("size"), weights=(5, 2, 1))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for every benchmark item."""
    return best_documents(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of other labels close below the positives of every hundredth vector; a seventh of the labels is moved on by one."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark, rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
