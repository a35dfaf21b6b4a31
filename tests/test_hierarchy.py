"""Forecasts that add up: against a general least-squares solution, and on whole tables."""

from __future__ import annotations

import os
from datetime import timedelta

import numpy as np
import pytest
from builders import day, raw_cases

from epiframe.operators import cleaning, hierarchy
from epiframe.plans import jobs
from epiframe.sources import tables


def test_reconciliation_is_the_weighted_least_squares_solution(spark):
    own = {("E", "a"): 10.0, ("E", "b"): 30.0, ("W", "c"): 5.0, ("W", "d"): 0.0}
    continents, world = {"E": 50.0, "W": 4.0}, 70.0
    got = hierarchy.reconciled(
        spark.createDataFrame([(*k, 0, v) for k, v in own.items()], "continent string, location string, age int, own double"),
        spark.createDataFrame([(k, 0, v) for k, v in continents.items()], "continent string, age int, own double"),
        spark.createDataFrame([(0, world)], "age int, own double"),
    )
    got = {(r.continent, r.location): r.forecast_cases for r in got.collect()}
    # d has no variance, so it stays 0 and drops out of the equations.
    sums = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [1, 0, 0], [0, 1, 0], [0, 0, 1]], float)
    forecasts, variances = np.array([world, 50, 4, 10, 30, 5]), np.array([45, 40, 5, 10, 30, 5], float)
    weighted = sums.T / variances
    a, b, c = np.linalg.solve(weighted @ sums, weighted @ forecasts)
    assert got == {("E", "a"): pytest.approx(a), ("E", "b"): pytest.approx(b), ("W", "c"): pytest.approx(c), ("W", "d"): 0.0}


def test_steady_weeks_carry_on(spark):
    week = [0, 10, 20, 30, 40, 50, 60]
    rows = [{"date": day(i + 1), "new_cases": week[i % 7]} for i in range(84)]
    rows += [{"location": "B", "continent": "West", "date": day(84), "new_cases": None}, {"location": "Old", "date": day(50), "new_cases": 7}]
    active = hierarchy.active_locations(cleaning.clean_cases(raw_cases(spark, rows)))
    got = {(r.region_level, r.location, r.date.isoformat()): r for r in hierarchy.coherent_forecast(active).collect()}
    assert {k[1] for k in got} == {None, "A", "B"}
    for i in range(70, 98):
        row = got["location", "A", day(i + 1)]
        assert row.forecast_cases == pytest.approx(week[i % 7]) and row.actual_cases == (week[i % 7] if i < 84 else None)
        assert got["location", "B", day(i + 1)].forecast_cases == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_add_up_on_whole_tables(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = jobs.coherent_forecast(spark, tables_dir).toPandas()
    clean = cleaning.countries(cleaning.clean_cases(tables.read_case_reports(spark, tables_dir))).select("location", "continent", "date", "new_cases")
    clean = clean.toPandas().sort_values("date")
    end = clean["date"].max()
    active = clean[clean["date"] > end - timedelta(days=28)].groupby("location")["continent"].last()
    assert not rows["forecast_cases"].isna().any() and (rows["forecast_cases"] >= 0).all()
    assert set(rows["date"]) == {end + timedelta(days=d) for d in range(-13, 15)}
    by_location, by_continent, world = (rows[rows["region_level"] == level] for level in ("location", "continent", "world"))
    assert dict(zip(by_location["location"], by_location["continent"], strict=True)) == dict(active)
    assert len(rows) == 28 * (len(active) + active.nunique() + 1) == len(rows.drop_duplicates(["region_level", "continent", "location", "date"]))
    for column in ("forecast_cases", "actual_cases"):
        summed = by_location.groupby(["continent", "date"])[column].sum()
        assert np.allclose(by_continent.groupby(["continent", "date"])[column].sum(), summed, atol=1e-6, rtol=0)
        assert np.allclose(world.groupby("date")[column].sum(), by_continent.groupby("date")[column].sum(), atol=1e-6, rtol=0)
    known = clean[clean["location"].isin(active.index) & (clean["date"] > end - timedelta(days=14))]
    assert by_location["actual_cases"].sum() == known["new_cases"].sum()


def test_errors_stand_beside_those_of_the_plain_trend(spark):
    week = [0, 10, 20, 30, 40, 50, 60]
    rows = [{"location": place, "date": day(i + 1), "new_cases": week[i % 7], "new_cases_smoothed": 30} for i in range(84) for place in "AB"]
    cases = cleaning.clean_cases(raw_cases(spark, rows))
    forecast = hierarchy.coherent_forecast(hierarchy.active_locations(cases))
    got = {r.region_level: r for r in hierarchy.forecast_errors(forecast, cases).collect()}
    for level, places, days in [("location", 1, 28), ("continent", 2, 14), ("world", 2, 14)]:
        row = got[level]
        assert (row.region_days, row.mean_cases) == (days, 30 * places)
        assert row.mean_error == pytest.approx(0, abs=1e-9)
        assert row.case_forecast_error == pytest.approx(places * sum(abs(w - 30) for w in week) / 7)
