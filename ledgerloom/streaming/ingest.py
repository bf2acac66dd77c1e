"""Streaming load of arriving export files into a saved table.

Export files land in an inbox folder as they arrive. A file stream reads them in
arrival order and adds every micro-batch to the table as one run (see
:mod:`ledgerloom.sources.saved`), so the table holds each row once whatever the
batching, stops and restarts. No watermark is used, since a statement can arrive
months late and must still be taken in. Empty batches write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.saved import BANK_FEED, CARD_FEED, ExportFeed, add_exports, saved_rows

__all__ = ["BANK_FEED", "CARD_FEED", "ExportFeed", "ingest_exports", "read_ledger"]


def ingest_exports(
    spark: SparkSession,
    inbox: str,
    raw_schema: StructType,
    feed: ExportFeed,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Runs the stream over every file in ``inbox`` that is not yet processed, then stops.

    The checkpoint records processed files, so a later call (after more
    files land, or after a crash) resumes without loss or repeats.
    """
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(inbox)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: add_exports(df, bid, feed, table, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ledger(spark: SparkSession, table: str, feed: ExportFeed, schema: StructType) -> DataFrame:
    """The table written by the stream, without its batch and month columns."""
    return saved_rows(spark, table, schema).select(*feed.columns)
