"""Exact decimal rates rounded half away from zero.

A rate such as deaths per million is ``scale * numerator / denominator``.
Reports show it with two decimals, rounded half away from zero, computed
exactly rather than through a double.  Spark's decimal division keeps a
limited number of fraction digits once precision runs out, which could round
twice, so the rounding is done on integers instead: the number of hundredths
is ``(200 * scale * |n| + |d|) div (2 * |d|)`` with the sign of ``n / d``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_rate(numerator: Column | str, denominator: Column | str, scale: int, precision: int) -> Column:
    """``scale * numerator / denominator`` as DECIMAL(precision, 2).

    NULL when either side is NULL or the denominator is 0.  A value too large
    for the type is NULL too: one odd population costs one rate, not the report.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    top = F.lit(Decimal(200 * scale)).cast(_WIDE) * F.abs(n) + F.abs(d)
    bottom = F.abs(d) * F.lit(Decimal(2)).cast(_WIDE)
    # Decimal division keeps only a few fraction digits here, so its floor can
    # be one too high; step back when the product overshoots the numerator.
    guess = F.floor(top / bottom).cast(_WIDE)
    magnitude = F.when(guess * bottom > top, guess - F.lit(Decimal(1))).otherwise(guess).cast(_WIDE)
    sign = F.signum(n) * F.signum(d)
    value = (F.when(sign < 0, -magnitude).otherwise(magnitude) * F.lit(Decimal("0.01"))).try_cast(
        DecimalType(precision, 2)
    )
    return F.when(d != 0, value)


def round_double(value: Column | str, precision: int = 10) -> Column:
    """A double rounded half away from zero to two places, as DECIMAL(precision, 2); NULL if it does not fit."""
    return _col(value).try_cast(DecimalType(precision, 2))
