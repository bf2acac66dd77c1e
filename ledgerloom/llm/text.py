"""Words of a text, taken on its UTF-8 bytes.

Working on bytes avoids decoding: all separators are ASCII, and every byte of
a longer UTF-8 character is 0x80 or above.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 0x80 or c in _WORD_BYTES else 32
    for c in range(256)
)


def raw_text(name: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(name).cast("binary"), F.lit("").cast("binary"))


def folded_words(raw: bytes) -> list[bytes]:
    """ASCII letters lower-cased; words are runs of ASCII letters, digits and non-ASCII characters."""
    return raw.translate(_FOLD).split()


def folded_spans(raw: bytes) -> list[tuple[int, int]]:
    """Byte range of each folded word in the original text."""
    return [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FOLD))]


def plain_words(raw: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return raw.split()
