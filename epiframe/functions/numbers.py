"""Typing of raw text measures.

Raw exports store every number as text, with padding, thousands separators,
exponent notation and junk markers.  A value counts only when its trimmed text
is a plain finite decimal number; anything else becomes NULL.  All of this is
built from JVM-side expressions so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text (after trimming spaces): optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same pattern for Java regexes, where "$" would also match before a
# trailing line break; "\z" anchors at the very end of the text.
JVM_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# A calendar day written as yyyy-MM-dd.
ISO_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(text: Column) -> Column:
    """Trimmed text to double, NULL unless it matches NUMBER_PATTERN; too great a number is infinite."""
    return F.when(text.rlike(JVM_NUMBER_PATTERN), text.try_cast("double"))


def _finite(number: Column) -> Column:
    return F.when(~F.abs(number).eqNullSafe(F.lit(_INF)), number)


def lenient_double(c: Column | str) -> Column:
    """Text to double, NULL unless the trimmed text matches NUMBER_PATTERN and is finite."""
    return _finite(_parsed(F.trim(_col(c).cast("string"))))


def lenient_long(c: Column | str) -> Column:
    """A number truncated toward zero to a bigint, so '123.0' and '2.7' give 123 and 2.

    Whole numbers keep every digit; a number beyond the bigint range is NULL.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("long")).otherwise(_parsed(text).try_cast("long"))


def lenient_doubles(columns: Iterable[str]) -> Column:
    """An array with the ``lenient_double`` of every column.

    Written out for each column of a wide table, the generated code grows beyond what the JVM compiles and is interpreted,
    several times slower.  An array needs the code once.
    """
    parsed = F.transform(F.array(*[_col(c).cast("string") for c in columns]), lambda text: _parsed(F.trim(text)))
    return F.transform(parsed, _finite)


def lenient_longs(columns: Iterable[str]) -> Column:
    """An array with the ``lenient_long`` of every column, for the same reason as ``lenient_doubles``."""
    return F.transform(F.array(*[_col(c).cast("string") for c in columns]), lenient_long)


def is_unparsable(c: Column | str) -> Column:
    """True when a value is present but would type to NULL (e.g. '', 'n/a', 'NaN', '1,234')."""
    raw = _col(c)
    return raw.isNotNull() & lenient_double(raw).isNull()


def typed_date(c: Column | str) -> Column:
    """First ten characters of the trimmed date text as an ISO date; anything else fails the job.

    '2021-03-02' and '2021-03-02 00:00:00' give the same day.  NULL stays NULL.
    The shape is checked with a pattern, so the cast only has to reject
    impossible days such as '2021-02-30'.
    """
    raw = _col(c).cast("string")
    head = F.substring(F.trim(raw), 1, 10)
    parsed = F.when(head.rlike(ISO_DAY_PATTERN), head.try_cast("date"))
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable report date: "), raw)).cast("date"),
    ).otherwise(parsed)
