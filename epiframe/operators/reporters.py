"""Distinct reporting locations of any range of months, from small summaries stored per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import typed_date

#: Two to this power registers a sketch: estimates are off by 0.6% on average, and hardly ever by more than 3%.
PRECISION = 15


def daily_reporters(raw: DataFrame) -> DataFrame:
    """One row per report day: ``date`` and a mergeable ``sketch`` of the locations that reported for it."""
    return raw.groupBy(typed_date("date").alias("date")).agg(F.hll_sketch_agg("location", PRECISION).alias("sketch")).where("date IS NOT NULL")


def reporters_by_range(daily: DataFrame) -> DataFrame:
    """Estimated number of distinct locations for every range of months, from the stored daily summaries alone.

    Ranges run from each month to itself and each later one, between the months of the first and the last day;
    a range without reports has 0.  All tables here are bounded by the calendar.
    """
    month = F.trunc("date", "month")
    months = daily.groupBy(month.alias("month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    span = daily.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first IS NOT NULL")
    starts = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("first_month"), "last")
    ranges = starts.select("first_month", F.explode(F.expr("sequence(first_month, last, interval 1 month)")).alias("last_month"))
    # Each range is joined to its own months by equality.
    parts = ranges.select("*", F.explode(F.expr("sequence(first_month, last_month, interval 1 month)")).alias("month"))
    merged = parts.join(months, "month", "left").groupBy("first_month", "last_month").agg(F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return merged.select("first_month", "last_month", estimate.alias("reporting_locations"))
