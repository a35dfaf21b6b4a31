"""The whole analysis in one run: parameters, profiles, one cleaning, every report.

The raw tables are cleaned once and the clean tables written to storage;
every report then reads the stored clean tables, so the deduplication shuffle
runs once per table instead of once per report.  ``publish_reports`` writes
each report as a named Parquet table for dashboards, replacing earlier
versions on rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators import approx, cleaning, coverage, forecasting, outlook, profiling, series, totals, vaccination
from epiframe.plans.findings import key_findings
from epiframe.plans.history import DEFAULT_CUTOFF, scorecard_restatements
from epiframe.schema import CASE_MEASURES, VAX_MEASURES, RunParams
from epiframe.sources import tables
from epiframe.sources.store import replace_table

ReportBuilder = Callable[[DataFrame, DataFrame], DataFrame]

# Reports submitted to the scheduler at once.  Most reports are small jobs
# over the stored clean tables; running a few side by side keeps the
# executors busy through each job's short final stages.
CONCURRENT_REPORTS = 4


def build_reports(
    raw_cases: DataFrame, raw_vax: DataFrame, cases: DataFrame, vax: DataFrame, params: RunParams
) -> dict[str, DataFrame]:
    """Every report of the analysis by name, as lazy DataFrames over the given tables."""
    focus, floor = params.focus_country, params.min_population
    return {
        "date_coverage": profiling.date_coverage(raw_cases),
        "table_size": profiling.table_size(raw_cases),
        "duplicate_keys": profiling.duplicate_keys(raw_cases),
        "aggregate_entities": profiling.aggregate_entities(raw_cases),
        "vaccination_date_coverage": profiling.date_coverage(raw_vax),
        "vaccination_table_size": profiling.table_size(raw_vax),
        "vaccination_duplicate_keys": profiling.duplicate_keys(raw_vax),
        "vaccination_aggregate_entities": profiling.aggregate_entities(raw_vax),
        "unparsable_case_values": profiling.unparsable_values(raw_cases, CASE_MEASURES),
        "unparsable_vaccination_values": profiling.unparsable_values(raw_vax, VAX_MEASURES),
        "country_scorecard": totals.country_scorecard(cases),
        "global_totals": totals.global_totals(cases),
        "global_daily_trend": series.global_daily_trend(cases),
        "wave_peaks": series.wave_peaks(cases, focus),
        "wave_peaks_deaths": series.wave_peaks(cases, focus, "new_deaths_smoothed"),
        "lag_adjusted_cfr": series.lag_adjusted_cfr(cases, focus),
        "continent_totals": totals.continent_totals(cases),
        "vaccination_rollout": vaccination.vaccination_rollout(cases, vax, focus),
        "vaccination_thresholds": vaccination.vaccination_thresholds(cases, vax, focus),
        "top_deaths_per_million": totals.top_deaths_per_million(cases, floor),
        "world_reconciliation": totals.world_reconciliation(cases),
        "continent_reconciliation": totals.continent_reconciliation(cases),
        "top_total_deaths": totals.top_total_deaths(cases),
        "top_infected_pct": totals.top_infected_pct(cases, floor),
        "wave_peaks_all": series.wave_peaks(cases, None),
        "lag_adjusted_cfr_all": series.lag_adjusted_cfr(cases, None),
        "vaccination_rollout_all": vaccination.vaccination_rollout(cases, vax, None),
        "vaccination_thresholds_all": vaccination.vaccination_thresholds(cases, vax, None),
        "continent_rollout": vaccination.continent_rollout(cases, vax),
        "global_daily_doses": vaccination.global_daily_doses(vax),
        "case_forecast": forecasting.case_forecast(cases),
        "daily_count_anomalies": forecasting.daily_count_anomalies(cases),
        "late_reports": profiling.late_reports(raw_cases),
        "iso_code_conflicts": profiling.iso_code_conflicts(raw_cases),
        "conflicting_duplicates": profiling.conflicting_duplicates(raw_cases),
        "continent_conflicts": totals.continent_conflicts(cases),
        "population_conflicts": totals.population_conflicts(cases),
        "first_reported_dates": totals.first_reported_dates(cases),
        "cumulative_consistency": totals.cumulative_consistency(cases),
        "monthly_country_summary": totals.monthly_country_summary(cases),
        "weekly_country_summary": totals.weekly_country_summary(cases),
        "top_deaths_per_million_by_continent": totals.top_deaths_per_million_by_continent(cases, floor),
        "continent_daily_trend": series.continent_daily_trend(cases),
        "country_daily_trend": series.country_daily_trend(cases),
        "wave_peaks_deaths_all": series.wave_peaks(cases, None, "new_deaths_smoothed"),
        "wave_segmentation": series.wave_segmentation(cases),
        "series_gaps": series.series_gaps(cases),
        "downward_revisions": series.downward_revisions(cases),
        "negative_corrections": series.negative_corrections(cases),
        "smoothing_check": series.smoothing_check(cases),
        "per_million_check": series.per_million_check(cases),
        "reporting_spikes": series.reporting_spikes(cases),
        "weekday_reporting_profile": series.weekday_reporting_profile(cases),
        "stale_locations": series.stale_locations(cases),
        "best_death_lag": series.best_death_lag(cases),
        "vaccination_outcomes": vaccination.vaccination_outcomes(cases, vax),
        "unmatched_panel_days": vaccination.unmatched_panel_days(cases, vax),
        "vaccination_consistency_check": vaccination.vaccination_consistency_check(vax),
        "vaccination_outcome_regression": vaccination.vaccination_outcome_regression(cases, vax),
        "top_doses_per_100": vaccination.top_doses_per_100(cases, vax, floor),
        "dose_threshold_pace": vaccination.dose_threshold_pace(cases, vax),
        "country_day_panel": coverage.country_day_panel(cases, vax),
        "vaccination_scorecard": coverage.vaccination_scorecard(cases, vax),
        "deaths_around_rollout": coverage.deaths_around_rollout(cases, vax),
        "reproduction_estimates": outlook.reproduction_estimates(cases),
        "wave_summary": outlook.wave_summary(cases),
        "nowcast_recent_cases": outlook.nowcast_recent_cases(raw_cases),
        "key_findings": key_findings(raw_cases, cases, vax, params),
        "scorecard_restatements": scorecard_restatements(raw_cases, DEFAULT_CUTOFF, cases),
        "approx_distinct_locations": approx.approx_distinct_locations(raw_cases),
        "approx_daily_reporting_locations": approx.approx_daily_reporting_locations(raw_cases),
        "approx_heavy_reporters": approx.approx_heavy_reporters(raw_cases),
        "approx_release_delay_quantiles": approx.approx_release_delay_quantiles(raw_cases),
        "approx_deaths_per_million_quantiles": approx.approx_deaths_per_million_quantiles(
            totals.scorecard_rows(cases)
        ),
    }


def _run_all(reports: dict[str, DataFrame], action, workers: int = CONCURRENT_REPORTS) -> list:
    """Run ``action(name, df)`` for every report, a few Spark jobs at a time, in report order.

    Each report is an independent Spark job; the scheduler runs jobs submitted
    from several threads side by side.  Only the small per-report results come
    back to the driver.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(action, name, df) for name, df in reports.items()]
        return [f.result() for f in futures]


def clean_once(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Raw tables and the clean tables written once below ``out_dir`` (replacing earlier runs)."""
    raw_cases = tables.read_case_reports(spark, tables_dir)
    raw_vax = tables.read_vaccination_reports(spark, tables_dir)
    cases = replace_table(cleaning.clean_cases(raw_cases), f"{out_dir}/clean_cases")
    vax = replace_table(cleaning.clean_vaccinations(raw_vax), f"{out_dir}/clean_vaccinations")
    return raw_cases, raw_vax, cases, vax


def full_report_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Compute and store every report over one cleaning; returns a summary: report name and row count."""
    return publish_reports(spark, tables_dir, out_dir).select("report", "rows")


def publish_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every report as a Parquet table ``out_dir/reports/<name>``, replacing earlier versions.

    Returns the list of published tables with their paths and row counts.
    """
    params = tables.read_params(spark, tables_dir)
    raw_cases, raw_vax, cases, vax = clean_once(spark, tables_dir, out_dir)

    def publish(name: str, df: DataFrame) -> tuple[str, str, int]:
        path = f"{out_dir}/reports/{name}"
        return name, path, int(replace_table(df, path).count())

    published = _run_all(build_reports(raw_cases, raw_vax, cases, vax, params), publish)
    return spark.createDataFrame(published, "report string, path string, rows long").select(
        "report", "path", "rows", F.lit(params.focus_country).alias("focus_country")
    )
