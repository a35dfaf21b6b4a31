"""Physical-plan checks and properties that tie the reports together."""

from __future__ import annotations

import os
import re

import pytest
from builders import day, raw_cases
from pyspark.sql import functions as F

from epiframe.operators import cleaning, series, totals, vaccination
from epiframe.plans import jobs
from epiframe.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "country_scorecard",
        "wave_peaks_all",
        "lag_adjusted_cfr_all",
        "vaccination_rollout_all",
        "best_death_lag",
        "wave_segmentation",
        "case_forecast",
        "daily_count_anomalies",
        "quarantine_unparsable_values",
        "approx_release_delay_quantiles",
    ],
)
def test_no_python_in_plans(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["wave_peaks", "wave_peaks_all", "lag_adjusted_cfr", "lag_adjusted_cfr_all"])
def test_neighbours_come_from_windows_not_self_joins(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    assert "Join" not in plan and "Window" in plan


@pytest.mark.parametrize("name", ["country_daily_trend", "wave_peaks_all", "vaccination_rollout_all", "series_gaps"])
def test_panel_windows_are_partitioned_by_location(spark, tables_dir, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir))
    specs = re.findall(r"windowspecdefinition\(([^,]+),", plan)
    assert specs and all("location" in s for s in specs), specs


def test_focus_filter_reaches_the_scan(spark, tables_dir):
    # Frames cached by other tests would replace the Parquet scans in the plan.
    spark.catalog.clearCache()
    plan = _plan(jobs.vaccination_rollout(spark, tables_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2 and all("EqualTo(location," in s for s in scans), scans


@pytest.fixture(scope="module")
def clean(spark, tables_dir):
    return cleaning.clean_cases(tables.read_case_reports(spark, tables_dir)).cache()


@pytest.fixture(scope="module")
def vax(spark, tables_dir):
    return cleaning.clean_vaccinations(tables.read_vaccination_reports(spark, tables_dir)).cache()


def test_single_location_equals_its_slice_of_all(spark, tables_dir, clean, vax):
    focus = tables.read_params(spark, tables_dir).focus_country
    pairs = [
        (series.wave_peaks(clean, focus), series.wave_peaks(clean, None)),
        (series.wave_peaks(clean, focus, "new_deaths_smoothed"), series.wave_peaks(clean, None, "new_deaths_smoothed")),
        (vaccination.vaccination_rollout(clean, vax, focus), vaccination.vaccination_rollout(clean, vax, None)),
    ]
    for one, every in pairs:
        sliced = every.where(F.col("location") == focus)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, sliced.select(*one.columns).collect()))
    lag_one = series.lag_adjusted_cfr(clean, focus)
    lag_all = series.lag_adjusted_cfr(clean, None).where(F.col("location") == focus).drop("location")
    assert sorted(map(tuple, lag_one.collect())) == sorted(map(tuple, lag_all.collect()))
    th_one = vaccination.vaccination_thresholds(clean, vax, focus).first()
    th_all = vaccination.vaccination_thresholds(clean, vax, None).where(F.col("location") == focus).first()
    assert tuple(th_one) == tuple(th_all)[1:]


def test_continent_totals_add_up_to_global_totals(clean):
    single = clean.join(
        totals.continent_conflicts(clean).select("location"), "location", "left_anti"
    )
    g = totals.global_totals(single).first()
    c = totals.continent_totals(single).agg(F.sum("total_cases"), F.sum("total_deaths")).first()
    assert (g[0], g[1]) == (c[0], c[1])


def test_cleaning_is_idempotent(spark, clean):
    from epiframe.schema import CASES

    as_text = clean.select(*[F.col(c).cast("string").alias(c) for c in CASES.raw_columns])
    again = cleaning.clean_cases(as_text)
    key = ["location", "date"]
    diff = again.select(*key, "total_cases", "new_cases").exceptAll(clean.select(*key, "total_cases", "new_cases"))
    assert diff.count() == 0 and again.count() == clean.count()


def test_scorecard_rows_are_not_sorted_before_a_later_shuffle(spark):
    clean = cleaning.clean_cases(raw_cases(spark, [{"date": day(1), "population": "2000000", "total_deaths": "5"}]))
    plan = _plan(totals.top_deaths_per_million_by_continent(clean))
    assert plan.count("rangepartitioning") == 1
