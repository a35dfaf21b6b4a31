"""Cases and vaccinations of each country side by side: a panel without missing days, final coverage, outcomes by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import scaled_rate
from epiframe.operators.cleaning import countries
from epiframe.operators.series import by_location

_RUNNING_MAXIMA = ("population", "total_cases", "total_deaths", "total_vaccinations")


def country_day_panel(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """One row per country and calendar day, from its first to its last day in either table.

    Daily counts are NULL where not reported.  Population and totals are the greatest value so far.  Every reported row is
    stretched over the missing days after it, so no calendar has to be joined.
    """
    left = countries(cases).where("date IS NOT NULL").select(
        "continent", "location", "date", "population", "new_cases", "new_deaths", "total_cases", "total_deaths", F.lit(True).alias("has_cases")
    )
    named = left.select("location").distinct()
    right = vax.where("date IS NOT NULL").join(named, "location", "left_semi").select(
        "location", "date", "new_vaccinations", "total_vaccinations", F.lit(True).alias("has_vaccinations")
    )
    running = by_location().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reported = left.join(right, ["location", "date"], "full_outer").withColumns(
        {c: F.max(c).over(running) for c in _RUNNING_MAXIMA}
        | {"continent": F.last("continent", ignorenulls=True).over(running), "next": F.lead("date").over(by_location())}
    )
    until = F.coalesce(F.date_sub("next", 1), F.col("date"))
    days = reported.withColumn("day", F.explode(F.sequence("date", until)))
    own = F.col("day") == F.col("date")
    return days.select(
        "continent",
        "location",
        F.col("day").alias("date"),
        "population",
        *[F.when(own, F.col(c)).alias(c) for c in ("new_cases", "new_deaths", "new_vaccinations")],
        "total_cases",
        "total_deaths",
        "total_vaccinations",
        *[(own & F.col(c).isNotNull()).alias(c) for c in ("has_cases", "has_vaccinations")],
    )


def vaccination_scorecard(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Final vaccination coverage of every country in people; countries without vaccination rows keep NULLs."""
    people = countries(cases).groupBy("location").agg(F.max("population").alias("population"))
    totals = ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters")
    given = vax.groupBy("location").agg(*[F.max(c).alias(c) for c in totals])
    return people.join(given, "location", "left").select(
        "location",
        "population",
        *totals,
        scaled_rate("people_vaccinated", "population", 100, 10).alias("vaccinated_pct"),
        scaled_rate("people_fully_vaccinated", "population", 100, 10).alias("fully_vaccinated_pct"),
        scaled_rate("total_boosters", "population", 100, 10).alias("boosters_per_100"),
    ).orderBy("location")


def deaths_around_rollout(cases: DataFrame, vax: DataFrame, threshold: int = 50) -> DataFrame:
    """Combined cases and deaths per million by week before and after each country reached ``threshold`` doses per 100.

    Week 0 opens on the first day at the threshold.  Countries that never reach it play no part.  Descriptive, not causal.
    """
    doses = vax.select("location", "date", F.coalesce("new_vaccinations", F.lit(0)).alias("doses"))
    running = by_location().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Days missing from the vaccination table add no doses and cannot be the first day.
    rolled = countries(cases).join(doses, ["location", "date"], "left").withColumn("rolling", F.sum("doses").over(running))
    reached = F.col("doses").isNotNull() & (scaled_rate("rolling", "population", 100, 10) >= threshold)
    first = F.min(F.when(reached, F.col("date"))).over(Window.partitionBy("location"))
    lined_up = rolled.withColumn("first", first).where("first IS NOT NULL AND population > 0")
    week = F.floor(F.datediff("date", "first") / 7).cast("int")
    population = F.sum(F.col("population").cast("double"))
    return lined_up.groupBy(week.alias("week")).agg(
        F.count_distinct("location").alias("countries"),
        (1_000_000 * F.sum("new_cases_smoothed") / population).alias("cases_per_million"),
        (1_000_000 * F.sum("new_deaths_smoothed") / population).alias("deaths_per_million"),
    ).orderBy("week")
