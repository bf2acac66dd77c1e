"""Sinks: whole-table writes, versioned tables, appends and display reports.

Plain Parquet has no atomic replace, so a ledger that readers keep using is
stored as versions::

    <table>/versions/<version>/ledger_id=.../part-*.parquet
    <table>/_commits/<version>/part-*.json

A new version is written to its own directory; only after every data file
has landed is its commit record written. Readers take the newest committed
version, so a reader during a write sees the previous complete version, and
a replaced version never leaves trailing rows behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> None:
    """Replaces the table at ``path`` whole.

    A partitioned write first rebalances rows on the partition columns, so
    each partition value is written by few tasks (few files), while adaptive
    execution still splits a partition value that holds many rows.

    ``cluster_by`` keeps rows with equal values together in few files, in order,
    without a folder for each value: the number of files follows the rows, not the values.
    """
    if cluster_by:
        df = df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back, so that it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Adds rows to the table at ``path``, keeping its existing rows."""
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], stage: str) -> None:
    """Replaces the partitions of the table at ``path`` that ``df`` has rows of; all others stay as they are.

    The rows are first written to the new folder ``stage``, so ``df`` may read the
    table, and a run stopped halfway leaves them there.
    """
    df.write.parquet(stage)
    rows = df.sparkSession.read.schema(df.schema).parquet(stage).hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def new_version_id() -> str:
    """Sortable version name: milliseconds since the epoch, then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> str:
    """Writes ``df`` as a new version of ``table`` and commits it; returns the version."""
    version = new_version_id()
    write_table(df, f"{table}/versions/{version}", partition_by, cluster_by)
    spark = df.sparkSession
    commit = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at"))
    commit.coalesce(1).write.mode("error").json(f"{table}/_commits/{version}")
    return version


def latest_version(spark: SparkSession, table: str) -> str | None:
    """The newest committed version of ``table``, or None when it has none."""
    try:
        commits = spark.read.schema("version string, committed_at timestamp").json(f"{table}/_commits/*")
        row = commits.agg(F.max("version").alias("v")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row["v"] if row else None


def read_latest(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete version of ``table``; an empty table (given a schema) or None on the first run."""
    version = latest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table}/versions/{version}")


def export_report(df: DataFrame, path: str) -> None:
    """Writes a display copy as comma-separated text files with a header; edge spaces and line breaks stay."""
    keep = {"header": True, "emptyValue": "", "escape": '"', "quoteAll": True}
    df.write.mode("overwrite").options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **keep).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a display copy back, blanks as empty text."""
    return spark.read.options(header=True, multiLine=True, escape='"').schema(schema).csv(path).fillna("")
