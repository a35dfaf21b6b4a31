"""Vaccination rollout: running dose totals, coverage thresholds and consistency checks.

``new_vaccinations`` counts doses, not people, so doses per 100 people can
exceed 100.  Rollout rows are the inner join of country case rows with
vaccination rows on exactly equal (location, date); days missing from either
table add nothing.  Both clean tables leave their dedup aggregation hash
partitioned by (location, date), so the join itself adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import scaled_rate
from epiframe.operators.cleaning import countries
from epiframe.operators.series import by_location



def joined_panel(cases: DataFrame, vax: DataFrame, location: str | None = None) -> DataFrame:
    """Country case rows joined to vaccination rows on (location, date).

    Continent, population and the smoothed outcomes come from the case row,
    doses from the vaccination row (NULL kept).
    """
    left = countries(cases)
    right = vax
    if location is not None:
        left = left.where(F.col("location") == F.lit(location))
        right = right.where(F.col("location") == F.lit(location))
    left = left.select(
        "continent", "location", "date", "population", "new_cases_smoothed", "new_deaths_smoothed"
    )
    return left.join(right.select("location", "date", "new_vaccinations"), ["location", "date"], "inner")


def with_rolling_doses(joined: DataFrame) -> DataFrame:
    """Running doses per location (NULL as 0) and doses per 100 people."""
    rolling = F.sum(F.coalesce(F.col("new_vaccinations"), F.lit(0))).over(by_location())
    return joined.withColumn("rolling_doses", rolling).withColumn(
        "doses_per_100", scaled_rate("rolling_doses", "population", 100, 10)
    )


ROLLOUT_COLUMNS = ("continent", "location", "date", "population", "new_vaccinations", "rolling_doses", "doses_per_100")


def vaccination_rollout(cases: DataFrame, vax: DataFrame, location: str | None = None) -> DataFrame:
    """Running dose total and doses per 100 by day, for one location or (None) every country."""
    out = with_rolling_doses(joined_panel(cases, vax, location)).select(*ROLLOUT_COLUMNS)
    return out.orderBy("date") if location is not None else out


def _first_dates(rollout: DataFrame, thresholds: tuple[int, ...]) -> list[Column]:
    return [
        F.min(F.when(F.col("doses_per_100") >= F.lit(t), F.col("date"))).alias(f"first_date_{t}_doses_per_100")
        for t in thresholds
    ]


def vaccination_thresholds(
    cases: DataFrame, vax: DataFrame, location: str | None = None, thresholds: tuple[int, ...] = (50, 100)
) -> DataFrame:
    """First days the rounded doses per 100 reach each threshold.

    For one location: always one row (NULLs when never reached or unknown).
    For every country: one row per location with joined rows.
    """
    rollout = vaccination_rollout(cases, vax, location)
    if location is not None:
        return rollout.agg(*_first_dates(rollout, thresholds))
    return rollout.groupBy("location").agg(*_first_dates(rollout, thresholds)).orderBy("location")


def global_daily_doses(vax: DataFrame) -> DataFrame:
    """World daily doses over countries (NULL as 0) with the running total.

    The running total runs over per-date sums, one row per calendar day.
    """
    daily = countries(vax).groupBy("date").agg(
        F.sum(F.coalesce(F.col("new_vaccinations"), F.lit(0))).alias("new_vaccinations")
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_doses", F.sum("new_vaccinations").over(running)).orderBy("date")


def continent_rollout(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Running doses and doses per 100 people per continent and day.

    The continent population is the sum of its countries' maximum population
    in the case table, a per-continent aggregate joined back by continent.
    """
    joined = joined_panel(cases, vax)
    daily = joined.groupBy("continent", "date").agg(
        F.sum(F.coalesce(F.col("new_vaccinations"), F.lit(0))).alias("new_vaccinations")
    )
    running = Window.partitionBy("continent").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = daily.withColumn("rolling_doses", F.sum("new_vaccinations").over(running))
    pop = (
        countries(cases)
        .groupBy("continent", "location")
        .agg(F.max("population").alias("population"))
        .groupBy("continent")
        .agg(F.sum("population").alias("population"))
    )
    out = daily.join(pop, "continent", "left")
    return out.select(
        "continent",
        "date",
        "new_vaccinations",
        "rolling_doses",
        "population",
        scaled_rate("rolling_doses", "population", 100, 10).alias("doses_per_100"),
    ).orderBy("continent", "date")


def vaccination_outcomes(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Daily dose coverage next to smoothed cases and deaths, per country and day."""
    rolled = with_rolling_doses(joined_panel(cases, vax))
    per_million = F.when(
        F.col("population") != 0,
        F.lit(1_000_000.0) * F.col("new_deaths_smoothed") / F.col("population"),
    )
    return rolled.select(
        "location",
        "date",
        "doses_per_100",
        "new_cases_smoothed",
        "new_deaths_smoothed",
        per_million.alias("deaths_smoothed_per_million"),
    )


def unmatched_panel_days(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Per location, keys only in the cases table, only in the vaccinations table, and in both."""
    left = cases.select("location", "date", F.lit(True).alias("_c"))
    right = vax.select("location", "date", F.lit(True).alias("_v"))
    both = left.join(right, ["location", "date"], "full_outer")
    c = F.col("_c").isNotNull()
    v = F.col("_v").isNotNull()
    return both.groupBy("location").agg(
        F.count(F.when(c & ~v, F.lit(1))).alias("cases_only_days"),
        F.count(F.when(v & ~c, F.lit(1))).alias("vax_only_days"),
        F.count(F.when(c & v, F.lit(1))).alias("both_days"),
    ).orderBy("location")


CONSISTENCY_RULES = (
    ("fully_exceeds_vaccinated", "people_fully_vaccinated", "people_vaccinated"),
    ("vaccinated_exceeds_doses", "people_vaccinated", "total_vaccinations"),
    ("boosters_exceed_doses", "total_boosters", "total_vaccinations"),
)


def vaccination_consistency_check(vax: DataFrame) -> DataFrame:
    """One row per (location, date, rule) whose people counts contradict each other or the doses."""
    flags = F.array(*[F.when(F.col(a) > F.col(b), F.lit(name)) for name, a, b in CONSISTENCY_RULES])
    return vax.select("location", "date", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))


def vaccination_outcome_regression(cases: DataFrame, vax: DataFrame) -> DataFrame:
    """Per continent, least-squares fit of final deaths per million on final doses per 100.

    One point per (continent, location) with a positive population:
    x = 100 * total doses / population, y = 10^6 * max total deaths / population.
    Slope and intercept are NULL with fewer than two points or constant x;
    r_squared also when y is constant.  Descriptive, not causal.
    """
    doses = joined_panel(cases, vax).groupBy("continent", "location").agg(
        F.sum(F.coalesce(F.col("new_vaccinations"), F.lit(0))).alias("doses")
    )
    finals = countries(cases).groupBy("continent", "location").agg(
        F.max("population").alias("population"), F.max("total_deaths").alias("deaths")
    )
    pts = doses.join(finals, ["continent", "location"], "inner").where(F.col("population") > 0)
    pts = pts.select(
        "continent",
        (F.lit(100.0) * F.col("doses") / F.col("population")).alias("x"),
        (F.lit(1_000_000.0) * F.col("deaths") / F.col("population")).alias("y"),
    ).where(F.col("y").isNotNull())
    fit = pts.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    ok = (F.col("countries") >= 2) & F.col("x_varies")
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return fit.select(
        "continent",
        "countries",
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & F.col("y_varies"), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias(
            "r_squared"
        ),
    ).orderBy("continent")


def top_doses_per_100(cases: DataFrame, vax: DataFrame, min_population: int = 1_000_000, k: int = 15) -> DataFrame:
    """The k countries with most doses per 100 people at their last joined day, above the floor.

    A country's population is its greatest reported one, for the floor and for the rate, as in the other
    rankings.  Ties go to the location name.
    """
    rolled = with_rolling_doses(joined_panel(cases, vax))
    last = rolled.groupBy("location").agg(
        F.max_by(F.struct("continent", "date", "rolling_doses"), "date").alias("l"),
        F.max("population").alias("population"),
    )
    out = last.select(
        "location",
        F.col("l.continent").alias("continent"),
        F.col("l.date").alias("last_date"),
        "population",
        F.col("l.rolling_doses").alias("rolling_doses"),
        scaled_rate("l.rolling_doses", "population", 100, 10).alias("doses_per_100"),
    ).where(F.col("population") >= F.lit(min_population))
    return out.orderBy(F.col("doses_per_100").desc_nulls_last(), "location").limit(k)


def dose_threshold_pace(
    cases: DataFrame, vax: DataFrame, thresholds: tuple[int, ...] = (50, 100)
) -> DataFrame:
    """Per country, days from the first joined day with doses given to each coverage threshold.

    ``start_date`` is the first joined day whose running dose total is
    positive; a threshold never reached gives NULL dates and days.
    """
    rolled = with_rolling_doses(joined_panel(cases, vax))
    per = rolled.groupBy("location").agg(
        F.min(F.when(F.col("rolling_doses") > 0, F.col("date"))).alias("start_date"),
        *_first_dates(rolled, thresholds),
    )
    cols = [F.col("location"), F.col("start_date")]
    for t in thresholds:
        first = F.col(f"first_date_{t}_doses_per_100")
        cols += [first, F.datediff(first, F.col("start_date")).alias(f"days_to_{t}")]
    return per.select(*cols).orderBy("location")
