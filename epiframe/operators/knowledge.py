"""What was known when: vaccination totals public at the release of each case report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import lenient_long, typed_date


def doses_known_at_release(raw_cases: DataFrame, raw_vax: DataFrame) -> DataFrame:
    """Every case report with the latest vaccination total of its location that was public at its release.

    Of the vaccination reports released by then, the one for the latest day counts, then the latest released, then the
    greatest total; all three columns are null if there is none.  Reports without a readable total are ignored.

    Both tables' release times are put into one series per location, and the best report so far is carried
    along.  It is carried first from one release day to the next, over one row a day, and then inside each day, so that a location
    with very many releases is spread over its days.
    """
    report = F.struct(typed_date("date").alias("date"), F.col("release_ts"), lenient_long("total_vaccinations").alias("total"))
    doses = raw_vax.select("location", "release_ts", report.alias("report")).where("report.total IS NOT NULL")
    cases = raw_cases.select("location", typed_date("date").alias("date"), "release_ts", lenient_long("total_cases").alias("total_cases"))
    # One row per location and release time, with the best report released at that moment.
    moments = (
        doses.unionByName(cases.select("location", "release_ts"), allowMissingColumns=True)
        .groupBy("location", "release_ts")
        .agg(F.max("report").alias("report"))
        .withColumn("day", F.floor(F.unix_seconds("release_ts") / F.lit(86_400)))
    )
    earlier = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("location", "day").agg(F.max("report").alias("report"))
    days = days.select("location", "day", F.max("report").over(earlier).alias("before"))
    until = Window.partitionBy("location", "day").orderBy("release_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.join(days, ["location", "day"]).select(
        "location", "release_ts", F.greatest("before", F.max("report").over(until)).alias("known")
    )
    return cases.join(known, ["location", "release_ts"]).select(
        "location",
        "date",
        "release_ts",
        "total_cases",
        F.col("known.date").alias("vaccination_date"),
        F.col("known.release_ts").alias("vaccination_release_ts"),
        F.col("known.total").alias("total_vaccinations"),
    )
