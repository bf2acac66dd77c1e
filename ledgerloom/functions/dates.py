"""Date parsing for the export and settings formats.

Formats seen: ``MM/DD/YYYY`` (card, bank, brokerage, electric), ``M/D/YY``
(water bills, savings splits; years are 20YY) and ``Fri, 3/1/24`` (trips).
Unparsable text is NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """``MM/DD/YYYY`` text to a date; any other shape, or an impossible date, is NULL.

    The fixed-width text is rearranged to ``YYYY-MM-DD`` and cast, which
    uses Spark's own date parser instead of a pattern formatter.
    """
    c = _c(col)
    shape = (F.length(c) == 10) & (F.substring(c, 3, 1) == "/") & (F.substring(c, 6, 1) == "/")
    digits = F.concat(F.substring(c, 1, 2), F.substring(c, 4, 2), F.substring(c, 7, 4)).rlike("^[0-9]{8}$")
    iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    return F.when(shape & digits, iso.try_cast("date"))


def parse_short_date(col: Column | str) -> Column:
    """``M/D/YY`` text to a date in 20YY."""
    return F.try_to_date(_c(col), "M/d/yy")


def parse_long_or_short_date(col: Column | str) -> Column:
    """``MM/DD/YYYY``, else ``M/D/YY`` as 20YY."""
    c = _c(col)
    return F.coalesce(F.try_to_date(c, "M/d/yyyy"), parse_short_date(c))


def parse_weekday_date(col: Column | str) -> Column:
    """``Fri, 3/1/24``: the weekday and comma are dropped, the rest is ``M/D/YY``."""
    c = _c(col)
    rest = F.trim(F.regexp_replace(c, r"^\s*[A-Za-z]+\s*,", ""))
    return parse_short_date(rest)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month."""
    return F.trunc(_c(col), "month")
