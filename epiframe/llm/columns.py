"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a longest run of characters other than space, tab and the line-breaking controls.
WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.array_remove(F.split(text_or_empty(text), f"{BLANK}+"), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as bigint; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, n: int) -> Column:
    """A hash for each run of ``n`` successive elements; the array must be a column or bound by ``let``."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, n)]),
    )
