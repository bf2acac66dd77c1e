"""Text normalisation built from Spark's string functions.

Title case here differs from ``initcap``: a word starts after *any*
non-letter, not only after a space, so ``12TH-ST`` gives ``12Th-St`` and
``JOE'S`` gives ``Joe'S``. Letters are Unicode letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at the ends of a text.
_WS = " \t\n\r\f\u000b"

# Payment-processor tokens removed from title-cased card descriptions.
PROCESSOR_TOKENS = ("Tst*", "Sq *", "Til*")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Expressions that use an expensive value several times (a recode that
    compares it with several texts) would otherwise repeat its whole
    computation at every use once the optimizer inlines it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def recode(col: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-value recode; values not in ``mapping`` pass through. ``col`` is computed once."""
    if not mapping:
        return _c(col)
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return let(_c(col), lambda v: F.coalesce(F.element_at(table, v), v))


def title_case(col: Column | str) -> Column:
    """Lower-case, then upper-case every letter that starts the text or follows a non-letter."""
    pieces = F.split(F.lower(_c(col)), r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def strip_ws(col: Column | str) -> Column:
    """Removes white space at both ends; inner spaces stay."""
    return F.btrim(_c(col), F.lit(_WS))


def strip_tokens(col: Column | str, tokens: Sequence[str] = PROCESSOR_TOKENS) -> Column:
    """Deletes every occurrence of the tokens (case-sensitive), then trims the ends."""
    pattern = "|".join(re.escape(t) for t in tokens)
    return strip_ws(F.regexp_replace(_c(col), pattern, ""))


def first_words(col: Column | str, n: int) -> Column:
    """The first ``n`` white-space-separated words joined by one space."""
    words = F.split(strip_ws(_c(col)), r"\s+")
    return F.array_join(F.slice(words, 1, n), " ")


@dataclass(frozen=True)
class Rewrite:
    """One rewrite step: texts containing any of ``texts`` become ``whole``, or lose those characters if it is None."""

    texts: tuple[str, ...]
    whole: str | None = None


#: Clean-up of card descriptions before matching, in order.
CARD_REWRITES = (
    Rewrite(("payment thank you-mobile",), "Credit Card Paid"),
    Rewrite((".com",)),
    Rewrite(("interest charge",), "Card Fee"),
    Rewrite(("late fee", "membership fee", "card fee"), "Fees"),
)


def _replaced(pattern: str, whole: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(pattern), F.lit(whole)).otherwise(value)


def rewrite_text(col: Column | str, steps: Sequence[Rewrite]) -> Column:
    """Applies the steps in order, each to the text left by the one before; case is ignored."""
    out = _c(col)
    for step in steps:
        pattern = "(?iu)" + "|".join(re.escape(t) for t in step.texts)
        if step.whole is None:
            out = F.regexp_replace(out, pattern, "")
        else:
            out = let(out, _replaced(pattern, step.whole))
    return out
