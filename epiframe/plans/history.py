"""Reproducing earlier states: clean tables as published at a cutoff, and restated scorecards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators import cleaning, totals

#: The moment as of which earlier states are shown unless another is given.
DEFAULT_CUTOFF = "2022-07-01 00:00:00"
_VALUES = ("population", "total_cases", "total_deaths")


def scorecard_restatements(raw_cases: DataFrame, cutoff: str | datetime, cases: DataFrame | None = None) -> DataFrame:
    """Scorecard pairs whose population, cases or deaths differ between the cutoff and now.

    NULL equals NULL; a pair present on one side only counts as changed, with
    NULL for the other side's values.  ``cases`` is the clean table of all reports, if there is one already.
    """
    before = totals.entity_maxima(cleaning.clean_cases(cleaning.as_of(raw_cases, cutoff)))
    after = totals.entity_maxima(cleaning.clean_cases(raw_cases) if cases is None else cases)
    b = before.select("continent", "location", F.lit(True).alias("_b"), *[F.col(c).alias(f"{c}_before") for c in _VALUES])
    a = after.select("continent", "location", F.lit(True).alias("_a"), *[F.col(c).alias(f"{c}_after") for c in _VALUES])
    both = b.join(a, ["continent", "location"], "full_outer")
    changed = F.lit(False)
    for c in _VALUES:
        changed = changed | ~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after"))
    changed = changed | F.col("_b").isNull() | F.col("_a").isNull()
    cols = ["continent", "location"]
    for c in _VALUES:
        cols += [f"{c}_before", f"{c}_after"]
    return both.where(changed).select(*cols).orderBy("continent", "location")
