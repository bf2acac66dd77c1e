"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named for what it computes and reads the raw tables under
their own names. The files serve as an independent statement of the
jobs' results, checked against the Spark jobs in the test suite.
"""

from __future__ import annotations

from importlib.resources import files


def sql_text(name: str) -> str:
    """The text of ``<name>.sql``."""
    return files(__package__).joinpath(f"{name}.sql").read_text()
