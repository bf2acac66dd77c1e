"""End-to-end jobs over a data folder.

Each job is a function ``(spark, root) -> DataFrame`` that reads the raw
tables under ``root``, chains the operators, and returns the result. Jobs
that keep tables write them under the session's shared folder.
"""
