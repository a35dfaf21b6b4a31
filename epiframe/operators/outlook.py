"""Reports that read a country's epidemic as a whole: its waves, its reproduction number and its latest weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import scaled_rate
from epiframe.functions.numbers import lenient_long, typed_date
from epiframe.operators.cleaning import countries
from epiframe.operators.profiling import delay_days
from epiframe.operators.series import by_location, wave_segmentation

#: Percent of a case's onward infections that fall 1, 2, ... 10 reported days later.
GENERATION_PERCENTS = (5, 15, 20, 20, 15, 10, 7, 4, 3, 1)


def reproduction_estimates(clean: DataFrame, window: int = 7) -> DataFrame:
    """Each country's daily reproduction number from its case counts, next to the published one.

    Cases over ``window`` rows are divided by the infectious pressure of the rows before them: earlier cases weighted
    by ``GENERATION_PERCENTS``.  Missing and negative counts are 0.  Rows without a full history are left out; no pressure gives NULL.
    """
    cases = F.greatest(F.coalesce(F.col("new_cases").cast("double"), F.lit(0.0)), F.lit(0.0))
    recent = F.sum(cases).over(by_location().rowsBetween(1 - window, Window.currentRow))
    rows = countries(clean).select(
        "location", "date", "reproduction_rate", recent.alias("recent"), F.row_number().over(by_location()).alias("position")
    )
    # Sums of whole numbers stay exact, so a pressure of 0 is exactly 0.
    pressure = sum((p * F.lag("recent", k).over(by_location()) for k, p in enumerate(GENERATION_PERCENTS, 1)), F.lit(0.0))
    return (
        rows.withColumn("pressure", pressure)
        .where(F.col("position") >= window + len(GENERATION_PERCENTS))
        .select(
            "location",
            "date",
            F.when(F.col("pressure") != 0, 100 * F.col("recent") / F.col("pressure")).alias("estimated_r"),
            F.col("reproduction_rate").alias("published_r"),
        )
    )


def wave_summary(clean: DataFrame, spacing: int = 60) -> DataFrame:
    """Start, peak, end, cases, deaths and fatality rate of every wave of each country.

    Waves part on the day with the lowest smoothed cases between two neighbouring peaks (ties to the earliest), which opens the
    later wave.  ``clean`` is read twice, so pass a stored table.
    """
    peaks = wave_segmentation(clean, spacing).select("location", F.col("peak_date").alias("date"), "peak_value")
    running = by_location().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_peak = F.col("peak_value").isNotNull()
    marked = (
        countries(clean)
        .select("location", "date", "new_cases", "new_deaths", "new_cases_smoothed")
        .join(peaks, ["location", "date"], "left")
        .withColumn("passed", F.count("peak_value").over(running))
    )
    low = F.min(F.when(~is_peak & F.col("new_cases_smoothed").isNotNull(), F.struct("new_cases_smoothed", "date")))
    split = marked.withColumn("split", low.over(Window.partitionBy("location", "passed"))["date"]).withColumn(
        "peaks", F.count("peak_value").over(Window.partitionBy("location"))
    )
    between = (F.col("passed") > 0) & (F.col("passed") < F.col("peaks"))
    later = F.when(between & (F.col("date") >= F.col("split")), 1).otherwise(0)
    waves = (
        split.where("peaks > 0")
        .groupBy("location", F.greatest(F.col("passed") + later, F.lit(1)).cast("int").alias("wave"))
        .agg(
            F.min("date").alias("start_date"),
            F.max(F.when(is_peak, F.col("date"))).alias("peak_date"),
            F.max("date").alias("end_date"),
            F.max("peak_value").alias("peak_value"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
    )
    return waves.withColumn("cfr_pct", scaled_rate("new_deaths", "new_cases", 100, 10)).orderBy("location", "wave")


def nowcast_recent_cases(raw: DataFrame, days: int = 28) -> DataFrame:
    """Estimated true cases of each country's days in the last ``days`` days of the data.

    A count published so far is scaled by how much earlier counts of the same age were still revised; ``revision`` is
    that factor.  A day without a count yet gets the mean estimate of the country's other days.  Age is taken at the
    latest publication in ``raw``; filter by ``release_ts`` to estimate as of an earlier time.
    """
    typed = countries(raw).select(
        "location", typed_date("date").alias("date"), "release_ts", lenient_long("new_cases").cast("double").alias("cases")
    )
    end = typed.agg(F.max("date").alias("date"), F.max(delay_days(F.lit("1970-01-01").cast("date"), F.col("release_ts"))).alias("now")).first()
    if end.date is None:
        return typed.select("location", "date", F.col("cases").alias("reported_cases"), F.lit(1.0).alias("revision"), F.col("cases").alias("estimated_cases"))
    last, now = F.lit(end.date), F.lit(end.now)
    youngest = F.greatest(now - F.unix_date(last), F.lit(0))
    # Of several reports published on one day the greatest count stands.
    daily = (
        typed.where(F.col("cases") >= 0)
        .groupBy("location", "date", F.greatest(delay_days(F.col("date"), F.col("release_ts")), F.lit(0)).alias("delay"))
        .agg(F.max("cases").alias("cases"))
    )
    versions = Window.partitionBy("location", "date").orderBy("delay")
    whole = versions.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    told = daily.select(
        "*", F.lead("delay").over(versions).alias("until"), F.last("cases").over(whole).alias("final")
    )
    oldest = youngest + days - 1
    first, final = F.greatest("delay", youngest), F.least(F.coalesce(F.col("until") - 1, oldest), oldest)
    ages = told.where((F.col("date") <= F.date_sub(last, days)) & (first <= final)).select(
        F.explode(F.sequence(first, final)).alias("age"), "cases", "final"
    )
    revisions = ages.groupBy("age").agg(F.try_divide(F.sum("final"), F.sum("cases")).alias("revision"))
    recent = told.where(F.col("until").isNull() & (F.col("date") > F.date_sub(last, days))).select("location", "date", F.col("cases").alias("reported_cases"))
    calendar = typed.select("location").distinct().select(
        "location", F.explode(F.sequence(F.date_sub(last, days - 1), last)).alias("date")
    )
    joined = (
        calendar.join(recent, ["location", "date"], "left")
        .withColumn("age", youngest + F.datediff(last, F.col("date")))
        .join(F.broadcast(revisions), "age", "left")  # one row per age, at most ``days``
        .withColumn("revision", F.coalesce("revision", F.lit(1.0)))
    )
    scaled = F.col("reported_cases") * F.col("revision")
    return joined.select(
        "location", "date", "reported_cases", "revision",
        F.coalesce(scaled, F.avg(scaled).over(Window.partitionBy("location"))).alias("estimated_cases"),
    )
