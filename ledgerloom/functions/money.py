"""Money and quantity parsing.

Exports write money as text: ``1,234.50``, ``$1,234.50``, ``-$162.62``,
sometimes blank or junk (``N/A``, ``--``). Amounts are exact decimals, never
floats, so sums and keys do not drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 6)
SHARE = DecimalType(9, 6)


def parse_money(col: Column | str, dtype: DecimalType = MONEY) -> Column:
    """Text to decimal: drops ``$``, commas and spaces; blank or junk is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[$, ]", "").try_cast(dtype)
