"""Short-term forecasts and anomaly scores along each country's series.

Both stay in window functions and grouped aggregates: a per-location trend is
fitted by least squares over the series, recent rows counting most, and a day's
count is scored against the mean and spread of the rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.cleaning import countries
from epiframe.operators.series import by_location


def case_forecast(clean: DataFrame, horizon: int = 14, half_life_days: float = 14.0) -> DataFrame:
    """Forecast each country's smoothed daily cases for the ``horizon`` days after its last report.

    Fits ``log1p(value) = a + b * day`` by weighted least squares over the whole series of non-NULL,
    non-negative smoothed cases; a row's weight halves with every ``half_life_days`` before the last
    report.  The trend is then projected forward; a series of a single day is held flat.
    """
    series = countries(clean).where(F.col("new_cases_smoothed").isNotNull() & (F.col("new_cases_smoothed") >= 0))
    # Days count back from the last report, which keeps the sums small and exact.
    dated = series.select(
        "location",
        "date",
        F.log1p("new_cases_smoothed").alias("y"),
        F.datediff("date", F.max("date").over(Window.partitionBy("location"))).cast("double").alias("x"),
    ).withColumn("w", F.pow(F.lit(2.0), F.col("x") / F.lit(half_life_days)))
    w, x, y = F.col("w"), F.col("x"), F.col("y")
    sums = dated.groupBy("location").agg(
        F.max("date").alias("base_date"),
        F.count(F.lit(1)).alias("fit_rows"),
        F.sum(w).alias("w"),
        F.sum(w * x).alias("wx"),
        F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"),
    )
    slope = F.when(F.col("fit_rows") > 1, (w * F.col("wxy") - F.col("wx") * F.col("wy")) / (w * F.col("wxx") - F.col("wx") * F.col("wx")))
    fit = sums.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn("level", (F.col("wy") - F.col("slope") * F.col("wx")) / w)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    trend = F.col("level") + F.col("slope") * F.col("horizon")
    return steps.select(
        "location",
        "base_date",
        F.date_add("base_date", F.col("horizon")).alias("forecast_date"),
        F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.expm1(trend), F.lit(0.0)).alias("forecast_new_cases_smoothed"),
        F.col("fit_rows").cast("long").alias("fit_rows"),
    ).orderBy("location", "horizon")


def daily_count_anomalies(clean: DataFrame, baseline_rows: int = 28, threshold: float = 3.0) -> DataFrame:
    """Score each country-day's new cases and deaths against the preceding ``baseline_rows`` rows.

    The score is the z-score against the mean and population standard
    deviation of the non-NULL counts among those rows.  The deviation counts as at least the square
    root of the mean, and as at least 1, as small counts vary by chance; so a jump after a flat stretch scores high.  ``is_anomaly`` flags a score of
    at least ``threshold`` in absolute value for either count.
    """
    prior = by_location().rowsBetween(-baseline_rows, -1)

    def z(c: str) -> F.Column:
        mean = F.avg(F.col(c).cast("double")).over(prior)
        sd = F.stddev_pop(F.col(c).cast("double")).over(prior)
        return (F.col(c).cast("double") - mean) / F.greatest(sd, F.sqrt(F.greatest(mean, F.lit(1.0))))

    scored = countries(clean).select(
        "location",
        "date",
        "new_cases",
        "new_deaths",
        z("new_cases").alias("cases_score"),
        z("new_deaths").alias("deaths_score"),
    )
    flag = (F.abs(F.col("cases_score")) >= threshold) | (F.abs(F.col("deaths_score")) >= threshold)
    return scored.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))
