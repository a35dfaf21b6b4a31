"""Forecasts of daily cases for countries, continents and the world that add up.

Every region gets a forecast of its own from its recent weeks.  These rarely add up, so they are reconciled by weighted least
squares: the forecasts that do add up and lie nearest to all of them.  A forecast's variance counts as proportional to
the cases expected below it.  The levels form a tree, for which that solution is a sum upwards and a scaling downwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.cleaning import countries
from epiframe.operators.forecasting import case_forecast

HORIZON = 14
#: A location belongs to the forecast if it has a row in so many days up to the latest.
ACTIVE_DAYS = 28
#: Weekdays share a week's cases as they did over so many days.
RHYTHM_DAYS = 56
#: Growth a day is limited to this, and fades by this factor with every day ahead.
STEEPEST, FADING = 0.05, 0.95
_LEVELS = ["region_level", "continent", "location"]


def active_locations(clean: DataFrame) -> DataFrame:
    """Countries' recent rows: ``location``, the ``continent`` of its latest row, ``date``, ``new_cases`` and the ``age`` in days.

    Only locations with a row in the last 28 days of the table are kept, with what forecasts need of their series.
    """
    rows = countries(clean).select("location", "continent", "date", "new_cases")
    end = rows.agg(F.max("date")).first()[0]
    recent = rows.withColumn("age", F.datediff(F.lit(end), "date")).where(F.col("age") < HORIZON + RHYTHM_DAYS)
    whole = Window.partitionBy("location")
    placed = recent.withColumn("continent", F.max_by("continent", "date").over(whole)).withColumn("latest", F.min("age").over(whole))
    return placed.where(F.col("latest") < ACTIVE_DAYS).drop("latest")


def _recent_sums(active: DataFrame) -> DataFrame:
    """Per location and origin: cases of the last week, of the week two weeks earlier, and of each weekday.

    ``origin`` is the age of the last day that the forecast may use.  All sums can be added up over locations.
    """
    origins = active.select("*", F.explode(F.array(F.lit(0), F.lit(HORIZON))).alias("origin"))
    cases, age = F.coalesce(F.col("new_cases").cast("double"), F.lit(0.0)), F.col("age") - F.col("origin")
    used = (age >= 0) & (age < RHYTHM_DAYS)

    def total(condition: Column) -> Column:
        return F.sum(F.when(used & condition, cases).otherwise(0.0))

    return origins.groupBy("continent", "location", "origin").agg(
        total(age < 7).alias("week"), total((age >= 14) & (age < 21)).alias("earlier"), *[total(age % 7 == d).alias(f"day_{d}") for d in range(7)]
    )


def _own_forecast(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Each region's own forecast for the days after its origin: the last week carried on by its fading growth and its weekdays."""
    weekdays = [F.greatest(F.col(f"day_{d}"), F.lit(0.0)) for d in range(7)]
    per_week = sum(weekdays[1:], weekdays[0])
    week, earlier = F.greatest("week", F.lit(0.0)), F.greatest("earlier", F.lit(0.0))
    growth = F.greatest(F.least(F.log((week + 1) / (earlier + 1)) / 14, F.lit(STEEPEST)), F.lit(-STEEPEST))
    # The last week's mean stands for its middle, four days before the first day ahead.
    days = F.lit(4.0) + (1 - F.pow(F.lit(FADING), F.col("ahead"))) / (1 - FADING)
    share = F.when(per_week > 0, F.get(F.array(*weekdays), F.pmod(-F.col("ahead"), F.lit(7))) * 7 / per_week).otherwise(1.0)
    ahead = sums.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    return ahead.select(*keys, (F.col("origin") - F.col("ahead")).alias("age"), (week / 7 * F.exp(growth * days) * share).alias("own"))


def _added(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys, "origin").agg(*[F.sum(c).alias(c) for c in sums.columns if c not in ("continent", "location", "origin")])


def reconciled(locations: DataFrame, continents: DataFrame, world: DataFrame) -> DataFrame:
    """Location forecasts after reconciliation; each input has its keys, ``age`` and its ``own`` forecast, none negative.

    Upwards, a continent's own forecast and the sum of its locations' have the same variance and are averaged; the
    world's own then counts half as much as the sum of these.  Downwards, each level's correction is shared out by variance.
    """
    below = locations.groupBy("continent", "age").agg(F.sum("own").alias("below"))
    both = below.join(continents, (below["continent"].eqNullSafe(continents["continent"])) & (below["age"] == continents["age"]))
    middle = both.select(below["continent"], below["age"], "below", ((F.col("below") + F.col("own")) / 2).alias("middle"))
    top = middle.groupBy("age").agg(F.sum("middle").alias("middles"), F.sum("below").alias("all_below")).join(world, "age")
    top = top.select("age", "all_below", ((F.col("own") - F.col("middles")) / 3).alias("correction"))
    corrected = F.col("middle") + F.col("correction") * F.col("below") / F.col("all_below")
    scale = F.when(F.col("below") > 0, F.greatest(corrected, F.lit(0.0)) / F.col("below")).otherwise(0.0)
    scales = middle.join(top, "age").select("continent", "age", scale.alias("scale"))
    return locations.join(scales, ["continent", "age"]).select("continent", "location", "age", (F.col("own") * F.col("scale")).alias("forecast_cases"))


def _all_levels(rows: DataFrame, *values: str) -> DataFrame:
    """Sums of location rows for each location, continent and the world, by ``date``."""
    sets = [["date"], ["date", "continent"], ["date", "continent", "location"]]
    summed = rows.groupingSets([[F.col(c) for c in s] for s in sets], "date", "continent", "location").agg(
        F.grouping("continent").alias("of_world"), F.grouping("location").alias("summed"), *[F.sum(v).alias(v) for v in values]
    )
    level = F.when(F.col("of_world") == 1, "world").when(F.col("summed") == 1, "continent").otherwise("location")
    return summed.select(level.alias("region_level"), "continent", "location", "date", *values)


def coherent_forecast(active: DataFrame) -> DataFrame:
    """Expected new cases of the last 14 known days and the next 14, for the world, each continent and each location.

    ``active`` comes from :func:`active_locations`, best stored, as it is read several times.  Known days are
    forecast from the rows before them, and stand beside ``actual_cases``.  A missing report counts as no cases.
    """
    end = active.select(F.max(F.date_add("date", F.col("age")))).first()[0]
    sums = _recent_sums(active)
    own = _own_forecast(sums, ["continent", "location"])
    forecast = reconciled(own, _own_forecast(_added(sums, "continent"), ["continent"]), _own_forecast(_added(sums), []))
    known = active.where(F.col("age") < HORIZON).select("location", "age", F.col("new_cases").alias("actual_cases"))
    rows = forecast.join(known, ["location", "age"], "left").withColumn("date", F.date_sub(F.lit(end), F.col("age")))
    return _all_levels(rows, "forecast_cases", "actual_cases")


def forecast_errors(forecast: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean absolute error on the known days per level, beside that of :func:`case_forecast` from the same earlier rows.

    ``case_forecast`` looks ahead from each country's last report; its values are added up for continents and the
    world.  Days without a value of it count as 0.
    """
    known = forecast.where("actual_cases IS NOT NULL")
    first = forecast.agg(F.min("date")).first()[0]
    trend = case_forecast(clean.where(F.col("date") < F.lit(first)), horizon=HORIZON + ACTIVE_DAYS)
    trend = trend.select("location", F.col("forecast_date").alias("date"), F.col("forecast_new_cases_smoothed").alias("trend_cases"))
    places = forecast.where("region_level = 'location'").select("continent", "location", "date")
    simple = _all_levels(places.join(trend, ["location", "date"], "left"), "trend_cases").withColumnsRenamed({c: f"of_{c}" for c in [*_LEVELS, "date"]})
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*_LEVELS, "date"]]
    actual = F.col("actual_cases")
    return known.join(simple, same).groupBy("region_level").agg(
        F.count(F.lit(1)).alias("region_days"),
        F.avg(actual).alias("mean_cases"),
        F.avg(F.abs(F.col("forecast_cases") - actual)).alias("mean_error"),
        F.avg(F.abs(F.coalesce("trend_cases", F.lit(0.0)) - actual)).alias("case_forecast_error"),
    )
