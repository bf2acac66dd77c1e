"""Join helper that keeps per-household joins cheap and skew-proof.

Fact tables are large and one household may hold a large share of their
rows, so a shuffle join on ``ledger_id`` alone would send that household to
one task. Joins with small per-household tables (closing days, budgets, trip
days) carry no hint: Spark broadcasts them while their size in bytes is below
its own limit, and adaptive execution splits a skewed key beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_small(big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "left") -> DataFrame:
    """Joins a per-household table to a fact table; Spark picks the join by the table's size."""
    return big.join(small, on, how)
