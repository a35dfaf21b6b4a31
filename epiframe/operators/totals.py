"""Country, continent and world scorecards from cumulative series.

A cumulative measure reduces to one value per entity by MAX (not the latest
value, so downward revisions are ignored); entities roll up to a parent by
SUM of those maxima.  Rates are exact decimals rounded half away from zero.
Every function takes a clean cases table and filters countries itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import scaled_rate
from epiframe.operators.cleaning import countries


def entity_maxima(clean: DataFrame, keys: tuple[str, ...] = ("continent", "location")) -> DataFrame:
    """MAX population, total cases, total deaths and date per entity among country rows."""
    return (
        countries(clean)
        .groupBy(*keys)
        .agg(
            F.max("population").alias("population"),
            F.max("total_cases").alias("total_cases"),
            F.max("total_deaths").alias("total_deaths"),
            F.max("date").alias("latest_reporting_date"),
        )
    )


def scorecard_rows(clean: DataFrame) -> DataFrame:
    """The rows of ``country_scorecard`` in no order, for reports that shuffle them again."""
    per = entity_maxima(clean)
    return per.select(
        "continent",
        "location",
        "population",
        "total_cases",
        "total_deaths",
        "latest_reporting_date",
        scaled_rate("total_cases", "population", 100, 10).alias("infected_pct"),
        scaled_rate("total_deaths", "total_cases", 100, 10).alias("cfr_pct"),
        scaled_rate("total_deaths", "population", 1_000_000, 12).alias("deaths_per_million"),
    )


def country_scorecard(clean: DataFrame) -> DataFrame:
    """Per (continent, location): final totals, infected %, CFR % and deaths per million.

    A location filed under two continents yields one row per continent.
    Sorted by total deaths descending, then location and continent.
    """
    return scorecard_rows(clean).orderBy(F.col("total_deaths").desc(), "location", "continent")


def global_totals(clean: DataFrame) -> DataFrame:
    """Sum of each country's final cases and deaths (continent ignored) and the overall CFR."""
    per = entity_maxima(clean, ("location",))
    sums = per.agg(
        F.sum("total_cases").alias("global_total_cases"),
        F.sum("total_deaths").alias("global_total_deaths"),
    )
    return sums.select(
        "global_total_cases",
        "global_total_deaths",
        scaled_rate("global_total_deaths", "global_total_cases", 100, 10).alias("global_cfr_pct"),
    )


def continent_totals(clean: DataFrame) -> DataFrame:
    """Per continent: sums of country maxima, deaths per million and CFR from the sums."""
    per = entity_maxima(clean)
    sums = per.groupBy("continent").agg(
        F.sum("population").alias("population"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
    )
    return sums.select(
        "continent",
        "total_cases",
        "total_deaths",
        scaled_rate("total_deaths", "population", 1_000_000, 12).alias("deaths_per_million"),
        scaled_rate("total_deaths", "total_cases", 100, 10).alias("cfr_pct"),
    ).orderBy(F.col("total_deaths").desc(), "continent")


def top_deaths_per_million(clean: DataFrame, min_population: int = 1_000_000, k: int = 15) -> DataFrame:
    """The k countries with most deaths per million among those at or above the population floor."""
    per = entity_maxima(clean, ("location",)).where(F.col("population") >= F.lit(min_population))
    ranked = per.select(
        "location",
        "population",
        "total_deaths",
        scaled_rate("total_deaths", "population", 1_000_000, 12).alias("deaths_per_million"),
    )
    return ranked.orderBy(F.col("deaths_per_million").desc_nulls_last(), "location").limit(k)


def top_infected_pct(clean: DataFrame, min_population: int = 1_000_000, k: int = 15) -> DataFrame:
    """The k countries with the highest share of population ever reported infected."""
    per = entity_maxima(clean, ("location",)).where(F.col("population") >= F.lit(min_population))
    ranked = per.select(
        "location",
        "population",
        "total_cases",
        scaled_rate("total_cases", "population", 100, 10).alias("infected_pct"),
    )
    return ranked.orderBy(F.col("infected_pct").desc_nulls_last(), "location").limit(k)


def top_total_deaths(clean: DataFrame, k: int = 15) -> DataFrame:
    """The k countries with the highest total deaths."""
    per = entity_maxima(clean, ("location",)).select("location", "total_deaths", "total_cases")
    return per.orderBy(F.col("total_deaths").desc_nulls_last(), "location").limit(k)


def top_deaths_per_million_by_continent(
    clean: DataFrame, min_population: int = 1_000_000, k: int = 5
) -> DataFrame:
    """Within each continent, the k countries with most deaths per million above the floor."""
    card = scorecard_rows(clean).where(F.col("population") >= F.lit(min_population))
    w = Window.partitionBy("continent").orderBy(F.col("deaths_per_million").desc_nulls_last(), "location")
    ranked = card.withColumn("rank_in_continent", F.row_number().over(w)).where(
        F.col("rank_in_continent") <= k
    )
    return ranked.select(
        "continent",
        "location",
        "population",
        "total_deaths",
        "deaths_per_million",
        F.col("rank_in_continent").cast("int").alias("rank_in_continent"),
    ).orderBy("continent", "rank_in_continent")


def world_reconciliation(clean: DataFrame, world: str = "World") -> DataFrame:
    """Sum of country totals against the World entity's totals; differences are countries minus World.

    Both sides come from one two-level aggregation, so there is no join; the
    result is one row even when World is absent.
    """
    is_country = F.col("continent").isNotNull()
    is_world = F.col("location") == F.lit(world)
    per = clean.groupBy("location").agg(
        F.max(F.when(is_country, F.col("total_cases"))).alias("mx_cases"),
        F.max(F.when(is_country, F.col("total_deaths"))).alias("mx_deaths"),
        F.max(F.when(is_world, F.col("total_cases"))).alias("w_cases"),
        F.max(F.when(is_world, F.col("total_deaths"))).alias("w_deaths"),
    )
    sums = per.agg(
        F.sum("mx_cases").alias("sum_country_cases"),
        F.max("w_cases").alias("world_cases"),
        F.sum("mx_deaths").alias("sum_country_deaths"),
        F.max("w_deaths").alias("world_deaths"),
    )
    return sums.select(
        "sum_country_cases",
        "world_cases",
        (F.col("sum_country_cases") - F.col("world_cases")).alias("cases_diff"),
        "sum_country_deaths",
        "world_deaths",
        (F.col("sum_country_deaths") - F.col("world_deaths")).alias("deaths_diff"),
    )


def continent_reconciliation(clean: DataFrame) -> DataFrame:
    """Per continent, summed country totals against the aggregate entity named after it.

    Country rows are keyed by their continent, aggregate-entity rows by their
    location, so one grouping lines the two sides up without a join.
    """
    entity = F.col("continent").isNull()
    keyed = clean.select(
        F.when(entity, F.col("location")).otherwise(F.col("continent")).alias("group_key"),
        "location",
        entity.alias("is_entity"),
        "total_cases",
        "total_deaths",
    )
    per = keyed.groupBy("group_key", "location", "is_entity").agg(
        F.max("total_cases").alias("mx_cases"), F.max("total_deaths").alias("mx_deaths")
    )
    by_key = per.groupBy("group_key").agg(
        F.count(F.when(~F.col("is_entity"), F.lit(1))).alias("n_countries"),
        F.sum(F.when(~F.col("is_entity"), F.col("mx_cases"))).alias("sum_country_cases"),
        F.max(F.when(F.col("is_entity"), F.col("mx_cases"))).alias("entity_cases"),
        F.sum(F.when(~F.col("is_entity"), F.col("mx_deaths"))).alias("sum_country_deaths"),
        F.max(F.when(F.col("is_entity"), F.col("mx_deaths"))).alias("entity_deaths"),
    )
    return by_key.where(F.col("n_countries") > 0).select(
        F.col("group_key").alias("continent"),
        "sum_country_cases",
        "entity_cases",
        (F.col("sum_country_cases") - F.col("entity_cases")).alias("cases_diff"),
        "sum_country_deaths",
        "entity_deaths",
        (F.col("sum_country_deaths") - F.col("entity_deaths")).alias("deaths_diff"),
    ).orderBy("continent")


def population_conflicts(clean: DataFrame) -> DataFrame:
    """Countries with at least two distinct non-NULL population values."""
    per = (
        countries(clean)
        .where(F.col("population").isNotNull())
        .groupBy("location", "population")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = per.groupBy("location").agg(
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    return out.where(F.col("distinct_values") >= 2).orderBy("location")


def first_reported_dates(clean: DataFrame) -> DataFrame:
    """Per country, the first day with total cases above 0 and the first with total deaths above 0."""
    return (
        countries(clean)
        .groupBy("location")
        .agg(
            F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date"),
            F.min(F.when(F.col("total_deaths") > 0, F.col("date"))).alias("first_death_date"),
        )
        .orderBy("location")
    )


def cumulative_consistency(clean: DataFrame) -> DataFrame:
    """Per country, final cumulative totals against the sum of daily counts."""
    per = (
        countries(clean)
        .groupBy("location")
        .agg(
            F.max("total_cases").alias("max_total_cases"),
            F.sum("new_cases").alias("sum_new_cases"),
            F.max("total_deaths").alias("max_total_deaths"),
            F.sum("new_deaths").alias("sum_new_deaths"),
        )
    )
    return per.select(
        "location",
        "max_total_cases",
        "sum_new_cases",
        (F.col("max_total_cases") - F.col("sum_new_cases")).alias("cases_gap"),
        "max_total_deaths",
        "sum_new_deaths",
        (F.col("max_total_deaths") - F.col("sum_new_deaths")).alias("deaths_gap"),
    ).orderBy("location")


def monthly_country_summary(clean: DataFrame) -> DataFrame:
    """Each country's series by calendar month: days, summed daily counts and monthly maxima."""
    return (
        countries(clean)
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("location", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.max("total_cases").alias("total_cases"),
            F.max("total_deaths").alias("total_deaths"),
        )
        .orderBy("location", "month")
    )


def weekly_country_summary(clean: DataFrame) -> DataFrame:
    """Each country's series by ISO week (``week`` is its Monday): days, summed counts and maxima.

    Weekly figures smooth the weekday reporting rhythm that daily counts carry.
    """
    return (
        countries(clean)
        .withColumn("week", F.to_date(F.date_trunc("week", "date")))
        .groupBy("location", "week")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.max("total_cases").alias("total_cases"),
            F.max("total_deaths").alias("total_deaths"),
        )
        .orderBy("location", "week")
    )


def continent_conflicts(clean: DataFrame) -> DataFrame:
    """Locations filed under two or more distinct continents in the clean table."""
    per = countries(clean).groupBy("location", "continent").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("location").agg(
        F.sort_array(F.collect_list("continent")).alias("continents"),
        F.sum("n").alias("rows"),
    )
    return out.where(F.size("continents") >= 2).orderBy("location")
