"""Cases and deaths at every level of the region hierarchy, by month and over the whole period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.cleaning import countries

_DAILY = ("new_cases", "new_deaths")
_TOTALS = ("total_cases", "total_deaths")


def region_month_report(clean: DataFrame) -> DataFrame:
    """One row for the world, each continent and each country, by month and over all months.

    ``month`` is null over all months.  Daily counts are summed.  Cumulative totals are each location's greatest
    in the period, summed over locations, and never over months.  A location filed under two continents counts in both, but once in the world.

    Two aggregations with grouping sets give all levels.  The first reduces each location's rows, with and without its
    continent; the second adds locations up.  Groups are told apart by their level, so a null name never looks like a subtotal.
    """
    rows = countries(clean).select("continent", "location", F.trunc("date", "month").alias("month"), *_DAILY, *_TOTALS)
    sets = [["continent", "location", "month"], ["continent", "location"], ["location", "month"], ["location"]]
    reduced = rows.groupingSets([[F.col(c) for c in s] for s in sets], "continent", "location", "month").agg(
        F.grouping("continent").alias("of_world"),
        F.grouping("month").alias("whole"),
        *[F.sum(c).alias(c) for c in _DAILY],
        *[F.max(c).alias(c) for c in _TOTALS],
    )
    keys = ["of_world", "whole", "continent", "month"]
    added = reduced.groupingSets([[F.col(c) for c in keys], [F.col(c) for c in [*keys, "location"]]], *keys, "location").agg(
        F.grouping("location").alias("summed"), *[F.sum(c).alias(c) for c in (*_DAILY, *_TOTALS)]
    )
    level = F.when(F.col("of_world") == 1, "world").when(F.col("summed") == 1, "continent").otherwise("location")
    return added.where("of_world = 0 OR summed = 1").select(
        level.alias("region_level"), "continent", "location", "month", *_DAILY, *_TOTALS
    )
