"""Completeness score used to pick one row among repeated reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def completeness_score(columns: Iterable[str]) -> Column:
    """Number of the given raw columns that are not NULL (junk text counts as present)."""
    terms = [F.col(c).isNotNull().cast("int") for c in columns]
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
