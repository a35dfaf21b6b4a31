"""Approximate profiles for very large raw tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch; both merge partial results map-side, so no group is ever
gathered in one task.  Heavy reporters use exact grouped counts, which are
just as cheap (one partial count per location and task) and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import typed_date
from epiframe.operators.profiling import delay_days

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_locations(raw: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL location texts."""
    return raw.agg(F.approx_count_distinct("location", DISTINCT_RSD).alias("approx_distinct_locations"))


def approx_daily_reporting_locations(raw: DataFrame) -> DataFrame:
    """Per typed report day, the estimated number of distinct locations reporting."""
    return (
        raw.groupBy(typed_date("date").alias("date"))
        .agg(F.approx_count_distinct("location", DISTINCT_RSD).alias("approx_locations"))
        .orderBy("date")
    )


def approx_heavy_reporters(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Locations holding at least ``share`` of all raw rows, with their row counts.

    The total is a scalar subquery, computed once.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    per = raw.groupBy("location").agg(F.count(F.lit(1)).alias("approx_rows"))
    return per.where(F.col("approx_rows") >= F.lit(share) * total).orderBy(F.col("approx_rows").desc(), "location")


def approx_release_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Per continent (NULL continent as one group): row count and approximate p50 and p99 delays."""
    delays = raw.select("continent", delay_days(typed_date("date"), F.col("release_ts")).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.99], PERCENTILE_ACCURACY)
    out = delays.groupBy("continent").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return out.select(
        "continent", "rows", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p99")
    ).orderBy("continent")


def approx_deaths_per_million_quantiles(scorecard: DataFrame) -> DataFrame:
    """Per continent, approximate median and 90th percentile of country deaths per million."""
    vals = scorecard.where(F.col("deaths_per_million").isNotNull()).select(
        "continent", F.col("deaths_per_million").cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.9], PERCENTILE_ACCURACY)
    out = vals.groupBy("continent").agg(F.count(F.lit(1)).alias("countries"), q.alias("q"))
    return out.select(
        "continent", "countries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    ).orderBy("continent")
