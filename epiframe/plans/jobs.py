"""One job per report, each taking a Spark session and the folder holding the tables.

A job reads ``case_reports``, ``vaccination_reports`` and ``run_params`` from
that folder, cleans what it needs and returns the report as a lazy DataFrame.
Jobs that the analysis defines as writing a table (the clean layer, the
quarantine) store it below the session's checkpoint folder and return it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import (
    approx,
    cleaning,
    coverage,
    forecasting,
    hierarchy,
    knowledge,
    outlook,
    profiling,
    regions,
    repair,
    reporters,
    segmentation,
    series,
    similarity,
    synthetic,
    totals,
    trust,
    vaccination,
    versions,
)
from epiframe.plans import findings
from epiframe.plans.history import DEFAULT_CUTOFF
from epiframe.schema import CASE_MEASURES, VAX_MEASURES
from epiframe.sources import tables
from epiframe.sources.store import replace_table
from epiframe.sources.workspace import run_folder, stored, work_path

_log = logging.getLogger(__name__)


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_cases(tables.read_case_reports(spark, tables_dir))


def _vax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_vaccinations(tables.read_vaccination_reports(spark, tables_dir))


# Raw-table profiles -------------------------------------------------------


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_coverage(tables.read_case_reports(spark, tables_dir))


def table_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_size(tables.read_case_reports(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_keys(tables.read_case_reports(spark, tables_dir))


def aggregate_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.aggregate_entities(tables.read_case_reports(spark, tables_dir))


def vaccination_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_coverage(tables.read_vaccination_reports(spark, tables_dir))


def vaccination_table_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_size(tables.read_vaccination_reports(spark, tables_dir))


def vaccination_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_keys(tables.read_vaccination_reports(spark, tables_dir))


def vaccination_aggregate_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.aggregate_entities(tables.read_vaccination_reports(spark, tables_dir))


def _quarantine(spark: SparkSession, raw: DataFrame, columns, name: str) -> DataFrame:
    """Store offending raw rows in a quarantine table, then count junk per column and text.

    The counts read the stored quarantine (offending rows only), so the raw
    table is scanned and typed once.
    """
    stored = replace_table(profiling.flag_unparsable(raw, columns), work_path(spark, "quarantine", name))
    return profiling.unparsable_counts(stored)


def quarantine_unparsable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_case_reports(spark, tables_dir)
    return _quarantine(spark, raw, CASE_MEASURES, "case_reports")


def quarantine_unparsable_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_vaccination_reports(spark, tables_dir)
    return _quarantine(spark, raw, VAX_MEASURES, "vaccination_reports")


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_reports(tables.read_case_reports(spark, tables_dir))


def iso_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.iso_code_conflicts(tables.read_case_reports(spark, tables_dir))


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.conflicting_duplicates(tables.read_case_reports(spark, tables_dir))


# Clean layer ---------------------------------------------------------------


def clean_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean cases table (replacing an earlier one) and return it."""
    return replace_table(_cases(spark, tables_dir), work_path(spark, "tables", "clean_cases"))


def clean_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean vaccinations table (replacing an earlier one) and return it."""
    return replace_table(_vax(spark, tables_dir), work_path(spark, "tables", "clean_vaccinations"))


def clean_cases_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    raw = tables.read_case_reports(spark, tables_dir)
    return cleaning.clean_cases(cleaning.as_of(raw, cutoff))


def clean_vaccinations_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    raw = tables.read_vaccination_reports(spark, tables_dir)
    return cleaning.clean_vaccinations(cleaning.as_of(raw, cutoff))


# Scorecards and rankings ----------------------------------------------------


def country_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.country_scorecard(_cases(spark, tables_dir))


def global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.global_totals(_cases(spark, tables_dir))


def continent_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.continent_totals(_cases(spark, tables_dir))


def top_deaths_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return totals.top_deaths_per_million(_cases(spark, tables_dir), params.min_population)


def top_infected_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return totals.top_infected_pct(_cases(spark, tables_dir), params.min_population)


def top_total_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.top_total_deaths(_cases(spark, tables_dir))


def top_deaths_per_million_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return totals.top_deaths_per_million_by_continent(_cases(spark, tables_dir), params.min_population)


def world_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.world_reconciliation(_cases(spark, tables_dir))


def continent_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.continent_reconciliation(_cases(spark, tables_dir))


def population_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.population_conflicts(_cases(spark, tables_dir))


def first_reported_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.first_reported_dates(_cases(spark, tables_dir))


def cumulative_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.cumulative_consistency(_cases(spark, tables_dir))


def monthly_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.monthly_country_summary(_cases(spark, tables_dir))


def weekly_country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.weekly_country_summary(_cases(spark, tables_dir))


def continent_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return totals.continent_conflicts(_cases(spark, tables_dir))


# Series ----------------------------------------------------------------------


def global_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.global_daily_trend(_cases(spark, tables_dir))


def continent_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.continent_daily_trend(_cases(spark, tables_dir))


def country_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.country_daily_trend(_cases(spark, tables_dir))


def wave_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return series.wave_peaks(_cases(spark, tables_dir), params.focus_country)


def wave_peaks_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.wave_peaks(_cases(spark, tables_dir), None)


def wave_peaks_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return series.wave_peaks(_cases(spark, tables_dir), params.focus_country, "new_deaths_smoothed")


def wave_peaks_deaths_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.wave_peaks(_cases(spark, tables_dir), None, "new_deaths_smoothed")


def wave_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.wave_segmentation(_cases(spark, tables_dir))


def lag_adjusted_cfr(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return series.lag_adjusted_cfr(_cases(spark, tables_dir), params.focus_country)


def lag_adjusted_cfr_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.lag_adjusted_cfr(_cases(spark, tables_dir), None)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_gaps(_cases(spark, tables_dir))


def downward_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.downward_revisions(_cases(spark, tables_dir))


def negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.negative_corrections(_cases(spark, tables_dir))


def smoothing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.smoothing_check(_cases(spark, tables_dir))


def per_million_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.per_million_check(_cases(spark, tables_dir))


def reporting_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.reporting_spikes(_cases(spark, tables_dir))


def weekday_reporting_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekday_reporting_profile(_cases(spark, tables_dir))


def stale_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.stale_locations(_cases(spark, tables_dir))


def best_death_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.best_death_lag(_cases(spark, tables_dir))


def case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.case_forecast(_cases(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.daily_count_anomalies(_cases(spark, tables_dir))


# Vaccination -------------------------------------------------------------------


def vaccination_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return vaccination.vaccination_rollout(_cases(spark, tables_dir), _vax(spark, tables_dir), params.focus_country)


def vaccination_rollout_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.vaccination_rollout(_cases(spark, tables_dir), _vax(spark, tables_dir), None)


def vaccination_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return vaccination.vaccination_thresholds(_cases(spark, tables_dir), _vax(spark, tables_dir), params.focus_country)


def vaccination_thresholds_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.vaccination_thresholds(_cases(spark, tables_dir), _vax(spark, tables_dir), None)


def global_daily_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.global_daily_doses(_vax(spark, tables_dir))


def continent_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.continent_rollout(_cases(spark, tables_dir), _vax(spark, tables_dir))


def vaccination_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.vaccination_outcomes(_cases(spark, tables_dir), _vax(spark, tables_dir))


def unmatched_panel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.unmatched_panel_days(_cases(spark, tables_dir), _vax(spark, tables_dir))


def vaccination_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.vaccination_consistency_check(_vax(spark, tables_dir))


def vaccination_outcome_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.vaccination_outcome_regression(_cases(spark, tables_dir), _vax(spark, tables_dir))


# Approximate profiles -------------------------------------------------------------


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_locations(tables.read_case_reports(spark, tables_dir))


def approx_daily_reporting_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_reporting_locations(tables.read_case_reports(spark, tables_dir))


def approx_heavy_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_reporters(tables.read_case_reports(spark, tables_dir))


def approx_release_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_release_delay_quantiles(tables.read_case_reports(spark, tables_dir))


def approx_deaths_per_million_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_deaths_per_million_quantiles(totals.scorecard_rows(_cases(spark, tables_dir)))


# Batch merges, history and whole runs --------------------------------------------------


def _merge_by_release_day(spark: SparkSession, raw: DataFrame, spec, name: str) -> DataFrame:
    """Apply all release-day batches, and the last one again.

    Which batch comes first makes no difference to the stored table, so one job stores them all.
    """
    from epiframe.plans import merge

    store = merge.open_store(spark, run_folder(spark, name), spec)
    batches = merge.with_release_day_batches(raw)
    days = sorted(r[0] for r in batches.select(merge.BATCH).distinct().collect())
    if days:
        merge.merge_batches(store, batches, spec, days)
        merge.merge_batches(store, batches, spec, days[-1:])
    return merge.stored_clean(store, spec)


def merge_case_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from epiframe.schema import CASES

    return _merge_by_release_day(spark, tables.read_case_reports(spark, tables_dir), CASES, "merge_case_batches")


def merge_vaccination_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from epiframe.schema import VACCINATIONS

    raw = tables.read_vaccination_reports(spark, tables_dir)
    return _merge_by_release_day(spark, raw, VACCINATIONS, "merge_vaccination_batches")


def scorecard_restatements(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    from epiframe.plans.history import scorecard_restatements as restated

    return restated(tables.read_case_reports(spark, tables_dir), cutoff)


def full_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from epiframe.plans import report_run

    return report_run.full_report_run(spark, tables_dir, work_path(spark, "full_report_run"))


def publish_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    from epiframe.plans import report_run

    return report_run.publish_reports(spark, tables_dir, work_path(spark, "published"))


def top_doses_per_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = tables.read_params(spark, tables_dir)
    return vaccination.top_doses_per_100(_cases(spark, tables_dir), _vax(spark, tables_dir), params.min_population)


def dose_threshold_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination.dose_threshold_pace(_cases(spark, tables_dir), _vax(spark, tables_dir))


# Panels, waves and findings ---------------------------------------------------------------


def country_day_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.country_day_panel(_cases(spark, tables_dir), _vax(spark, tables_dir))


def vaccination_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.vaccination_scorecard(_cases(spark, tables_dir), _vax(spark, tables_dir))


def deaths_around_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.deaths_around_rollout(_cases(spark, tables_dir), _vax(spark, tables_dir))


def reproduction_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.reproduction_estimates(_cases(spark, tables_dir))


def wave_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.wave_summary(stored(_cases(spark, tables_dir), run_folder(spark, "wave_summary"), "clean_cases"))


def nowcast_recent_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.nowcast_recent_cases(tables.read_case_reports(spark, tables_dir))


def key_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "key_findings")
    cases = stored(_cases(spark, tables_dir), folder, "clean_cases")
    vax = stored(_vax(spark, tables_dir), folder, "clean_vaccinations")
    return findings.key_findings(tables.read_case_reports(spark, tables_dir), cases, vax, tables.read_params(spark, tables_dir))


# Shapes, changes and comparisons ------------------------------------------------------------


def similar_epidemics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_epidemics(_cases(spark, tables_dir), run_folder(spark, "similar_epidemics"))


def trend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segmentation.trend_changes(_cases(spark, tables_dir))


def synthetic_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths around the day each country reached 50 doses per 100 people, beside a mix of countries that had not."""
    folder = run_folder(spark, "synthetic_control")
    cases = stored(_cases(spark, tables_dir), folder, "clean_cases")
    reached = vaccination.vaccination_thresholds(cases, _vax(spark, tables_dir), None, (50,))
    reached = stored(reached.toDF("location", "reached"), folder, "reached")
    return synthetic.synthetic_control(cases, reached, folder)


def doses_known_at_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knowledge.doses_known_at_release(tables.read_case_reports(spark, tables_dir), tables.read_vaccination_reports(spark, tables_dir))


def region_month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_month_report(_cases(spark, tables_dir))


def stored_reporter_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of the reporting locations per day, then answer every range of months from the summaries."""
    daily = reporters.daily_reporters(tables.read_case_reports(spark, tables_dir))
    return reporters.reporters_by_range(stored(daily, run_folder(spark, "reporter_sketches"), "daily"))


# Revisions and trust -----------------------------------------------------------------------


def clean_cases_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of all versions of the clean cases (replacing an earlier one) and return it."""
    return replace_table(versions.clean_history(tables.read_case_reports(spark, tables_dir)), work_path(spark, "tables", "clean_cases_history"))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.reporting_completeness(tables.read_case_reports(spark, tables_dir))


def location_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trust.location_quality_report(tables.read_case_reports(spark, tables_dir))


def repaired_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.repaired_totals(_cases(spark, tables_dir))


def coherent_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts that add up over all levels; their errors on known days are stored beside them and logged."""
    folder = run_folder(spark, "coherent_forecast")
    cases = stored(_cases(spark, tables_dir), folder, "clean_cases")
    forecast = stored(hierarchy.coherent_forecast(stored(hierarchy.active_locations(cases), folder, "active")), folder, "forecast")
    for row in replace_table(hierarchy.forecast_errors(forecast, cases), work_path(spark, "tables", "forecast_errors")).collect():
        _log.info("Mean error of %s forecasts: %.1f cases a day (case_forecast: %.1f)", row.region_level, row.mean_error, row.case_forecast_error)
    return forecast


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of both ways of forecasting on the last known days, per level."""
    folder = run_folder(spark, "forecast_errors")
    cases = stored(_cases(spark, tables_dir), folder, "clean_cases")
    forecast = hierarchy.coherent_forecast(stored(hierarchy.active_locations(cases), folder, "active"))
    return hierarchy.forecast_errors(stored(forecast, folder, "forecast"), cases)
