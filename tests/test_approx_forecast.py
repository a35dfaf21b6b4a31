"""Approximate profiles against exact counts, and forecasts and anomaly scores against hand computations."""

from __future__ import annotations

import math
import os

import pytest
from builders import day, raw_cases
from pyspark.sql import functions as F

from epiframe.operators import approx, cleaning, forecasting, totals
from epiframe.sources import tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return tables.read_case_reports(spark, os.path.join(data_root, "sf0.01")).cache()


def test_distinct_estimates_within_bounds(raw):
    exact = raw.select(F.count_distinct("location")).first()[0]
    est = approx.approx_distinct_locations(raw).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    from epiframe.functions import typed_date

    per_day = {r[0]: r[1] for r in raw.groupBy(typed_date("date")).agg(F.count_distinct("location")).collect()}
    got = {r["date"]: r["approx_locations"] for r in approx.approx_daily_reporting_locations(raw).collect()}
    assert set(got) == set(per_day)
    assert all(abs(got[d] - per_day[d]) <= 0.05 * per_day[d] for d in per_day)


def test_heavy_reporters(raw):
    n = raw.count()
    counts = {r[0]: r[1] for r in raw.groupBy("location").count().collect()}
    got = {r["location"]: r["approx_rows"] for r in approx.approx_heavy_reporters(raw).collect()}
    assert {loc for loc, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[loc] >= 0.04 * n and abs(got[loc] - counts[loc]) <= 0.01 * counts[loc] for loc in got)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= slack for r in ranks)


def test_quantiles_are_values_near_the_exact_rank(raw):
    from epiframe.operators.profiling import delay_days
    from epiframe.functions import typed_date

    delays = raw.select("continent", delay_days(typed_date("date"), F.col("release_ts")).alias("d")).collect()
    groups = {}
    for r in delays:
        groups.setdefault(r["continent"], []).append(r["d"])
    for row in approx.approx_release_delay_quantiles(raw).collect():
        vals = groups[row["continent"]]
        assert row["rows"] == len(vals)
        assert _rank_ok(vals, row["p50"], 0.5) and _rank_ok(vals, row["p99"], 0.99)
    card = totals.country_scorecard(cleaning.clean_cases(raw))
    per = {}
    for r in card.where(F.col("deaths_per_million").isNotNull()).collect():
        per.setdefault(r["continent"], []).append(float(r["deaths_per_million"]))
    for row in approx.approx_deaths_per_million_quantiles(card).collect():
        assert _rank_ok(per[row["continent"]], row["p50"], 0.5) and _rank_ok(per[row["continent"]], row["p90"], 0.9)


def test_forecast_recovers_an_exponential_trend(spark):
    rows = [{"date": day(i + 1), "new_cases_smoothed": repr(math.expm1(0.5 + 0.1 * i))} for i in range(40)]
    rows.append({"location": "Flat", "date": day(3), "new_cases_smoothed": "7"})
    got = forecasting.case_forecast(cleaning.clean_cases(raw_cases(spark, rows))).collect()
    a = [r for r in got if r["location"] == "A"]
    assert [r["horizon"] for r in a] == list(range(1, 15))
    for r in a:
        i = 39 + r["horizon"]
        assert abs(r["forecast_new_cases_smoothed"] - math.expm1(0.5 + 0.1 * i)) < 1e-6 * math.expm1(0.5 + 0.1 * i)
        assert r["fit_rows"] == 40
    flat = [r for r in got if r["location"] == "Flat"]
    assert len(flat) == 14 and all(abs(r["forecast_new_cases_smoothed"] - 7) < 1e-9 for r in flat)


def test_anomaly_scores_against_trailing_rows(spark):
    values = [10, 12, 8, 10, 10, 12, 8, 10, 200]
    rows = [{"date": day(i + 1), "new_cases": str(v)} for i, v in enumerate(values)]
    got = forecasting.daily_count_anomalies(cleaning.clean_cases(raw_cases(spark, rows))).collect()
    last = got[-1]
    prior = values[:-1]
    mean = sum(prior) / len(prior)
    sd = math.sqrt(sum((v - mean) ** 2 for v in prior) / len(prior))
    assert abs(last["cases_score"] - (200 - mean) / max(sd, math.sqrt(mean))) < 1e-9 and last["is_anomaly"]
    assert got[0]["cases_score"] is None and not got[0]["is_anomaly"]


def test_old_rows_count_for_the_forecast(spark):
    def forecast(first):
        values = [first] * 20 + [50.0] * 40
        rows = [{"date": day(i + 1), "new_cases_smoothed": str(v)} for i, v in enumerate(values)]
        return forecasting.case_forecast(cleaning.clean_cases(raw_cases(spark, rows))).first()["forecast_new_cases_smoothed"]

    assert abs(forecast(50.0) - 50) < 1e-6
    assert forecast(10.0) > 50.5


def test_jump_after_a_flat_stretch_is_an_anomaly(spark):
    values = [0] * 29 + [5000]
    rows = [{"date": day(i + 1), "new_cases": str(v)} for i, v in enumerate(values)]
    rows += [{"location": "Steady", "date": day(i + 1), "new_cases": str(100 + i % 3)} for i in range(30)]
    got = forecasting.daily_count_anomalies(cleaning.clean_cases(raw_cases(spark, rows))).where("is_anomaly").collect()
    assert [(r["location"], r["date"].isoformat()) for r in got] == [("A", day(30))]
