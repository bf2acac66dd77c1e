"""Cleans a folder's documents and packs them into training sequences.

``run(spark, folder)`` takes the ``documents`` table through the stages in
order. Every stage is a function ``(spark, docs, folder)``; its result is written
to the session's shared folder and read back as the next stage's documents, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import stored
from ledgerloom.llm.decontamination import remove_leaks
from ledgerloom.llm.language import UNKNOWN, language_of
from ledgerloom.llm.lines import remove_similar_lines
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.simhash import keep_first_of_group
from ledgerloom.session import run_dir
from ledgerloom.sources.tables import read_table


#: Texts of this many characters that resemble every learned language less than this are in none of them.
TELLING_CHARS, LEAST_SCORE = 100, 0.25


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the table's labels teach.

    Texts without a letter go, null and empty ones included, and so do longer texts
    unlike all languages, such as codes or one syllable over and over. Short texts are
    too short to tell and stay. Without any label no language is known and nothing stays.
    """
    guess = docs.withColumn("__guess", language_of(docs))
    alike = (F.length("text") < TELLING_CHARS) | (F.col("__guess.score") >= LEAST_SCORE)
    return guess.filter((F.col("__guess.lang_pred") != UNKNOWN) & alike).select(docs.columns)


def without_similar_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that resemble an earlier line; ``n_chars`` follows the text."""
    return measured(remove_similar_lines(spark, docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_first_of_group(spark, docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` items; mostly leaked ones go whole."""
    return measured(remove_leaks(docs, read_table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of fixed-length training sequences."""
    return pack_documents(docs)


def measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` set to the text's length, if there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language ID", with_known_language),
    ("line dedup", without_similar_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    target = run_dir(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(spark, stage(spark, docs, folder), f"{target}/{number}")
    return docs
