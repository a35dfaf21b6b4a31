"""Operators along each location's daily series.

A series is one location's clean rows in date order.  Missing days are never
filled: "7-day" means 7 rows and "14 days ago" means 14 rows earlier.  Every
window is partitioned by location, so the work spreads over locations and each
partition is bounded by the calendar span of one series.  The only windows
without a partition run over per-date sums, which hold one row per calendar
day whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.rates import round_double
from epiframe.operators.cleaning import countries



def by_location() -> Window:
    """Each location's series in date order."""
    return Window.partitionBy("location").orderBy("date")


def _trailing(n: int, partition: tuple[str, ...] = ()) -> Window:
    w = Window.partitionBy(*partition).orderBy("date") if partition else Window.orderBy("date")
    return w.rowsBetween(1 - n, Window.currentRow)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def daily_sums(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, date) sums of countries' new cases and deaths, NULL counted as 0."""
    return (
        countries(clean)
        .groupBy(*keys, "date")
        .agg(F.sum(_zero("new_cases")).alias("new_cases"), F.sum(_zero("new_deaths")).alias("new_deaths"))
    )


def with_moving_average(df: DataFrame, window: int, partition: tuple[str, ...] = ()) -> DataFrame:
    w = _trailing(window, partition)
    return df.withColumns(
        {
            f"new_cases_{window}d_avg": F.avg(F.col("new_cases").cast("double")).over(w),
            f"new_deaths_{window}d_avg": F.avg(F.col("new_deaths").cast("double")).over(w),
        }
    )


def global_daily_trend(clean: DataFrame, window: int = 7) -> DataFrame:
    """World daily sums over countries with trailing ``window``-row means."""
    return with_moving_average(daily_sums(clean), window).orderBy("date")


def continent_daily_trend(clean: DataFrame, window: int = 7) -> DataFrame:
    """Per-continent daily sums with trailing ``window``-row means within each continent."""
    return with_moving_average(daily_sums(clean, ("continent",)), window, ("continent",)).orderBy(
        "continent", "date"
    )


def country_daily_trend(clean: DataFrame, window: int = 7) -> DataFrame:
    """Every country's daily counts (as cleaned) with trailing means that count NULL as 0."""
    w = _trailing(window, ("location",))
    return countries(clean).select(
        "location",
        "date",
        "new_cases",
        "new_deaths",
        F.avg(_zero("new_cases").cast("double")).over(w).alias(f"new_cases_{window}d_avg"),
        F.avg(_zero("new_deaths").cast("double")).over(w).alias(f"new_deaths_{window}d_avg"),
    )


def _focus(df: DataFrame, location: str | None) -> DataFrame:
    return df if location is None else df.where(F.col("location") == F.lit(location))


def _top_per_location(df: DataFrame, order: list[Column], k: int, location: str | None) -> DataFrame:
    if location is not None:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy("location").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def peak_candidates(clean: DataFrame, metric: str = "new_cases_smoothed", location: str | None = None) -> DataFrame:
    """Local maxima of a country's series of non-NULL ``metric`` values.

    A row peaks when it is >= the previous value and > the next one, a missing
    neighbour counting as -1: endpoints can peak, a plateau peaks on its last
    day, and a negative lone value never does.  Adds the row's position.
    """
    series = _focus(countries(clean), location).where(F.col(metric).isNotNull())
    v = F.col(metric)
    prev = F.coalesce(F.lag(v).over(by_location()), F.lit(-1.0))
    nxt = F.coalesce(F.lead(v).over(by_location()), F.lit(-1.0))
    marked = series.select(
        "location",
        "date",
        v.alias("value"),
        F.row_number().over(by_location()).alias("position"),
        ((v >= prev) & (v > nxt)).alias("is_peak"),
    )
    return marked.where("is_peak").drop("is_peak")


def wave_peaks(
    clean: DataFrame, location: str | None, metric: str = "new_cases_smoothed", k: int = 5
) -> DataFrame:
    """The k highest local peaks of ``metric`` (ties to the earlier date), per location when ``location`` is None."""
    label = "peak_new_cases_7d_avg" if metric == "new_cases_smoothed" else (
        "peak_new_deaths_7d_avg" if metric == "new_deaths_smoothed" else f"peak_{metric}"
    )
    peaks = peak_candidates(clean, metric, location).select(
        "location", F.col("date").alias("peak_date"), F.col("value").alias(label)
    )
    top = _top_per_location(peaks, [F.col(label).desc(), F.col("peak_date")], k, location)
    return top if location is not None else top.orderBy("location", F.col(label).desc(), "peak_date")


def wave_segmentation(clean: DataFrame, spacing: int = 60, metric: str = "new_cases_smoothed") -> DataFrame:
    """Distinct waves per country: greedy peak picking with a minimum spacing in rows.

    Candidates are taken highest first (ties to the earlier date); one is kept
    unless it lies within ``spacing`` positions of a peak already kept.  Each
    location's candidates are bounded by its series length, so they are
    gathered per location and walked with a JVM-side ``aggregate``.
    """
    cands = peak_candidates(clean, metric)
    gathered = cands.groupBy("location").agg(
        F.sort_array(
            F.collect_list(F.struct((-F.col("value")).alias("neg"), "date", "position", "value"))
        ).alias("cands")
    )
    empty = F.array().cast("array<struct<neg:double,date:date,position:int,value:double>>")

    def step(kept: Column, c: Column) -> Column:
        clear = F.forall(kept, lambda p: F.abs(p["position"] - c["position"]) > spacing)
        return F.when(clear, F.concat(kept, F.array(c))).otherwise(kept)

    picked = gathered.select("location", F.aggregate("cands", empty, step).alias("kept"))
    return picked.select(
        "location", F.posexplode("kept").alias("idx", "peak")
    ).select(
        "location",
        F.col("peak.date").alias("peak_date"),
        F.col("peak.value").alias("peak_value"),
        (F.col("idx") + 1).cast("int").alias("wave_rank"),
    ).orderBy("location", "wave_rank")


def lag_adjusted_cfr(
    clean: DataFrame, location: str | None, lag: int = 14, min_cases: float = 10_000, k: int = 30
) -> DataFrame:
    """Highest fatality rates of smoothed deaths against smoothed cases ``lag`` rows earlier.

    The series keeps rows where both smoothed values are present; the case
    floor applies to the lagged value, after the window.
    """
    series = _focus(countries(clean), location).where(
        F.col("new_cases_smoothed").isNotNull() & F.col("new_deaths_smoothed").isNotNull()
    )
    ago = f"cases_{lag}_days_ago"
    pct = f"lag_cfr_{lag}_pct"
    lagged = series.select(
        "location",
        "date",
        "new_deaths_smoothed",
        F.lag("new_cases_smoothed", lag).over(by_location()).alias(ago),
    ).where(F.col(ago) >= F.lit(float(min_cases)))
    rated = lagged.withColumn(pct, round_double(F.lit(100.0) * F.col("new_deaths_smoothed") / F.col(ago)))
    top = _top_per_location(rated, [F.col(pct).desc_nulls_last(), F.col("date")], k, location)
    if location is not None:
        return top.select("date", "new_deaths_smoothed", ago, pct)
    return top.select("location", "date", "new_deaths_smoothed", ago, pct).orderBy(
        "location", F.col(pct).desc_nulls_last(), "date"
    )


def series_gaps(clean: DataFrame) -> DataFrame:
    """Runs of calendar days missing between consecutive dates of each country's series."""
    prev = F.lag("date").over(Window.partitionBy("location").orderBy("date"))
    steps = countries(clean).select("location", "date", prev.alias("prev"))
    gaps = steps.where(F.datediff("date", "prev") > 1)
    return gaps.select(
        "location",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("int").alias("missing_days"),
    ).orderBy("location", "gap_start")


def downward_revisions(clean: DataFrame) -> DataFrame:
    """Days on which a country's cumulative cases fall below the previous reported value."""
    series = countries(clean).where(F.col("total_cases").isNotNull())
    prev = F.lag("total_cases").over(by_location())
    out = series.select("location", "date", "total_cases", prev.alias("previous_total_cases"))
    return out.where(F.col("total_cases") < F.col("previous_total_cases")).select(
        "location",
        "date",
        "total_cases",
        "previous_total_cases",
        (F.col("previous_total_cases") - F.col("total_cases")).alias("drop"),
    ).orderBy("location", "date")


def negative_corrections(clean: DataFrame) -> DataFrame:
    """Clean rows (aggregates included) with a negative daily case or death count."""
    return clean.where((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)).select(
        "location", "date", "new_cases", "new_deaths"
    )


def smoothing_check(clean: DataFrame, window: int = 7, tolerance: float = 0.01) -> DataFrame:
    """Rows whose published smoothed cases differ from the trailing mean of daily cases."""
    w = _trailing(window, ("location",))
    rec = countries(clean).select(
        "location",
        "date",
        F.col("new_cases_smoothed").alias("published"),
        F.avg(F.col("new_cases").cast("double")).over(w).alias("recomputed"),
    )
    return rec.where(
        F.col("published").isNotNull()
        & F.col("recomputed").isNotNull()
        & (F.abs(F.col("published") - F.col("recomputed")) > tolerance)
    )


def per_million_check(clean: DataFrame, rel_tol: float = 0.001) -> DataFrame:
    """Rows whose published cases per million disagree with cases and population."""
    rows = clean.where(
        F.col("total_cases").isNotNull()
        & F.col("total_cases_per_million").isNotNull()
        & (F.col("population") > 0)
    )
    rec = rows.select(
        "location",
        "date",
        F.col("total_cases_per_million").alias("published"),
        (F.lit(1_000_000.0) * F.col("total_cases") / F.col("population")).alias("recomputed"),
    )
    bound = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("recomputed")))
    return rec.where(F.abs(F.col("published") - F.col("recomputed")) > bound)


def reporting_spikes(clean: DataFrame, factor: float = 10, floor: int = 100, window: int = 7) -> DataFrame:
    """Days with at least ``floor`` new cases and more than ``factor`` times the mean of the prior rows."""
    prior = Window.partitionBy("location").orderBy("date").rowsBetween(-window, -1)
    rows = countries(clean).select(
        "location", "date", "new_cases", F.avg(F.col("new_cases").cast("double")).over(prior).alias("prior_7_avg")
    )
    return rows.where(
        (F.col("new_cases") >= floor)
        & F.col("prior_7_avg").isNotNull()
        & (F.col("new_cases") > F.lit(float(factor)) * F.col("prior_7_avg"))
    )


def weekday_reporting_profile(clean: DataFrame) -> DataFrame:
    """Share of each country's reported cases falling on each weekday (1 = Monday)."""
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    per = countries(clean).groupBy("location", weekday.alias("weekday")).agg(F.sum("new_cases").alias("new_cases"))
    total = F.sum("new_cases").over(Window.partitionBy("location"))
    return per.select(
        "location",
        "weekday",
        "new_cases",
        F.when(total != 0, F.col("new_cases").cast("double") / total.cast("double")).alias("share"),
    ).orderBy("location", "weekday")


def stale_locations(clean: DataFrame, min_days: int = 28) -> DataFrame:
    """Countries whose last report lies at least ``min_days`` before the last date in the data.

    The end date over all rows is a scalar subquery, evaluated once and
    handed to every task as a value.
    """
    per = countries(clean).groupBy("location").agg(F.max("date").alias("latest_reporting_date"))
    end = clean.select(F.max("date")).scalar()
    lagging = per.select("location", "latest_reporting_date", F.datediff(end, F.col("latest_reporting_date")).alias("days_behind"))
    return lagging.where(
        F.col("latest_reporting_date").isNotNull() & (F.col("days_behind") >= min_days)
    ).select("location", "latest_reporting_date", F.col("days_behind").cast("int")).orderBy(
        F.col("days_behind").desc(), "location"
    )


def best_death_lag(clean: DataFrame, max_lag: int = 28, min_pairs: int = 30) -> DataFrame:
    """Per country, the lag in rows at which smoothed deaths correlate best with smoothed cases.

    Each row gathers the cases of its last ``max_lag + 1`` rows with one
    sliding window, then fans out into (lag, cases, deaths) pairs; one narrow
    hash aggregation per (location, lag) gives the Pearson correlation, and a
    per-location window picks the best lag (ties to the smaller one).  A lag
    counts with at least ``min_pairs`` pairs and variation on both sides.
    """
    series = countries(clean).where(
        F.col("new_cases_smoothed").isNotNull() & F.col("new_deaths_smoothed").isNotNull()
    )
    recent = by_location().rowsBetween(-max_lag, Window.currentRow)
    gathered = series.select(
        "location",
        F.col("new_deaths_smoothed").alias("y"),
        F.collect_list("new_cases_smoothed").over(recent).alias("xs"),
    )
    pairs = gathered.select("location", "y", F.size("xs").alias("n"), F.posexplode("xs").alias("p", "x")).select(
        "location", (F.col("n") - 1 - F.col("p")).alias("lag"), "x", "y"
    )
    per = pairs.groupBy("location", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("y").alias("syy"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    valid = per.where((F.col("pairs") >= min_pairs) & F.col("x_varies") & F.col("y_varies")).select(
        "location", "lag", "pairs", F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))).alias("correlation")
    ).where(F.col("correlation").isNotNull())
    w = Window.partitionBy("location").orderBy(F.col("correlation").desc(), F.col("lag"))
    best = valid.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(
        "location",
        F.col("lag").cast("int").alias("best_lag"),
        "correlation",
        F.col("pairs").cast("long").alias("pairs"),
    ).orderBy("location")
