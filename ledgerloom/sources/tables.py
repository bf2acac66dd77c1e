"""Reading the raw tables of a data folder.

A data folder holds one Parquet table per name (``card_rows.parquet`` and
so on). Callers pass the folder; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
