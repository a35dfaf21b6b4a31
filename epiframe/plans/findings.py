"""The analysis in one row: coverage, world totals, hardest-hit countries, and the focus country's key dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.operators import profiling, series, totals, vaccination
from epiframe.operators.cleaning import countries
from epiframe.schema import RunParams


def _only_row(report: DataFrame) -> Column:
    """A report of at most one row as one struct value; NULL without a row."""
    return report.select(F.struct(*report.columns)).scalar()


def key_findings(raw_cases: DataFrame, cases: DataFrame, vax: DataFrame, params: RunParams) -> DataFrame:
    """Always one row; each value is that of the report it comes from, NULL where that report has no row.

    ``cases`` and ``vax`` are read by several reports, so pass stored clean tables.
    """
    focus = params.focus_country
    parts = {
        "world": totals.global_totals(cases),
        "deaths": totals.top_total_deaths(cases, k=1),
        "rate": totals.top_deaths_per_million(cases, params.min_population, k=1),
        "peak": series.wave_peaks(cases, focus, k=1),
        "peak_deaths": series.wave_peaks(cases, focus, "new_deaths_smoothed", k=1),
        "lag": series.lag_adjusted_cfr(cases, focus, k=1),
        "doses": vaccination.vaccination_thresholds(cases, vax, focus),
    }
    found = profiling.date_coverage(raw_cases).withColumns(
        {f"_{name}": _only_row(report) for name, report in parts.items()}
        | {"countries": countries(cases).agg(F.count_distinct("location")).scalar()}
    )
    return found.select(
        "dataset_start_date",
        "dataset_end_date",
        "countries",
        "_world.*",
        F.col("_deaths.location").alias("most_deaths_location"),
        F.col("_deaths.total_deaths").alias("most_deaths"),
        F.col("_rate.location").alias("most_deaths_per_million_location"),
        F.col("_rate.deaths_per_million").alias("most_deaths_per_million"),
        F.lit(focus).alias("focus_country"),
        F.col("_peak.peak_date").alias("peak_cases_date"),
        F.col("_peak.peak_new_cases_7d_avg").alias("peak_cases"),
        F.col("_peak_deaths.peak_date").alias("peak_deaths_date"),
        F.col("_peak_deaths.peak_new_deaths_7d_avg").alias("peak_deaths"),
        F.col("_lag.date").alias("worst_lag_cfr_date"),
        F.col("_lag.lag_cfr_14_pct").alias("worst_lag_cfr_pct"),
        "_doses.*",
    )
