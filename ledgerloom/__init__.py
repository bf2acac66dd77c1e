"""Ledger analytics on Spark.

Turns card, bank, brokerage and utility exports from many households into
clean, categorised ledgers and reports. Every operator is a plain function
from DataFrames to a DataFrame, built from Spark's own expressions, joins,
aggregates and windows; rules and thresholds are passed in as data.

Every fact table carries ``ledger_id`` (one household); it is part of every
join, group and window key.
"""

__version__ = "0.1.0"
