"""Column expressions: parsing money and dates, text normalisation."""

from ledgerloom.functions.dates import month_start, parse_date, parse_short_date, parse_weekday_date
from ledgerloom.functions.money import MONEY, QUANTITY, SHARE, parse_money
from ledgerloom.functions.text import first_words, strip_tokens, strip_ws, title_case

__all__ = [
    "MONEY",
    "QUANTITY",
    "SHARE",
    "first_words",
    "month_start",
    "parse_date",
    "parse_money",
    "parse_short_date",
    "parse_weekday_date",
    "strip_tokens",
    "strip_ws",
    "title_case",
]
