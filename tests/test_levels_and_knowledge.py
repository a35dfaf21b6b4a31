"""Hand-worked cases: subtotals, doses known at release, stored reporter summaries, entities and odd values."""

from __future__ import annotations

from datetime import date, datetime, timezone

import duckdb
import os

from builders import day, raw_cases, raw_vax
from epiframe.operators import knowledge, profiling, regions, reporters, series
from epiframe.operators.cleaning import clean_cases
from epiframe.sources.tables import read_case_reports


def at(n: int) -> datetime:
    return datetime(2021, 6, n, tzinfo=timezone.utc)


def test_a_location_under_two_continents_counts_once_in_the_world(spark):
    rows = [
        {"location": "A", "continent": "East", "date": "2021-01-30", "new_cases": 5, "total_cases": 5},
        {"location": "A", "continent": "West", "date": "2021-02-01", "new_cases": -1, "total_cases": 4},
        {"location": "B", "continent": "West", "date": "2021-02-02", "new_cases": 2, "total_cases": 9, "total_deaths": 1},
        {"location": "World", "continent": None, "date": "2021-02-02", "total_cases": 99},
    ]
    raw = raw_cases(spark, rows).selectExpr("*")
    world = raw.where("location != 'World'").unionByName(raw.where("location = 'World'").selectExpr("* EXCEPT (continent)", "CAST(NULL AS STRING) AS continent"))
    got = {(r.region_level, r.continent, r.location, str(r.month)[:7]): tuple(r)[4:] for r in regions.region_month_report(clean_cases(world)).collect()}
    assert got["world", None, None, "None"] == (6, None, 14, 1)
    assert got["continent", "West", None, "None"] == (1, None, 13, 1)
    assert got["continent", "East", None, "2021-01"] == (5, None, 5, None)
    assert got["location", "West", "A", "2021-02"] == (-1, None, 4, None)
    assert len(got) == 3 + 4 + 6


def test_only_doses_published_by_then_are_known(spark):
    cases = [{"date": day(9), "total_cases": n, "release_ts": at(n)} for n in (1, 2, 4, 6)] + [{"location": "B", "date": day(9), "release_ts": at(9)}]
    doses = [
        {"date": day(5), "total_vaccinations": 50, "release_ts": at(2)},
        {"date": day(5), "total_vaccinations": 60, "release_ts": at(2)},
        {"date": day(4), "total_vaccinations": 99, "release_ts": at(3)},
        {"date": day(8), "total_vaccinations": "n/a", "release_ts": at(3)},
        {"date": day(5), "total_vaccinations": 40, "release_ts": at(6)},
    ]
    got = knowledge.doses_known_at_release(raw_cases(spark, cases), raw_vax(spark, doses)).collect()
    assert {(r.location, r.total_cases): r.total_vaccinations for r in got} == {("A", 1): None, ("A", 2): 60, ("A", 4): 60, ("A", 6): 40, ("B", None): None}


def test_ranges_of_months_from_stored_summaries(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = {(r.first_month, r.last_month): r.reporting_locations for r in reporters.reporters_by_range(reporters.daily_reporters(read_case_reports(spark, folder))).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE TABLE r AS SELECT DISTINCT location, date_trunc('month', CAST(substr(trim(date), 1, 10) AS DATE))::DATE AS m FROM '{folder}/case_reports.parquet'")
    exact = con.sql("SELECT a.m, b.m, (SELECT count(DISTINCT location) FROM r WHERE r.m BETWEEN a.m AND b.m) FROM (SELECT DISTINCT m FROM r) a JOIN (SELECT DISTINCT m FROM r) b ON a.m <= b.m").fetchall()
    assert len(exact) == len(got)
    for first, last, number in exact:
        assert abs(got[first, last] - number) <= 0.05 * number


def test_months_without_reports_are_ranges_too(spark):
    raw = raw_cases(spark, [{"date": "2021-01-31"}, {"date": "2021-03-01"}, {"location": "B", "date": "2021-03-01 00:00:00"}])
    got = {(r.first_month.month, r.last_month.month): r.reporting_locations for r in reporters.reporters_by_range(reporters.daily_reporters(raw)).collect()}
    assert {k: round(v, 3) for k, v in got.items()} == {(1, 1): 1, (1, 2): 1, (1, 3): 2, (2, 2): 0, (2, 3): 2, (3, 3): 2}


def test_entities_are_locations_with_any_missing_continent(spark):
    table = spark.createDataFrame([("Mixed", None), ("Mixed", "East"), ("Blank", ""), ("World", None), ("World", None), (None, None)], "location string, continent string")
    assert [r.location for r in profiling.aggregate_entities(table).collect()] == [None, "Mixed", "World"]


def test_one_odd_death_count_costs_one_rate(spark):
    rows = [{"date": day(n), "new_cases_smoothed": 20_000, "new_deaths_smoothed": 1e13 if n == 15 else 100} for n in range(1, 17)]
    got = series.lag_adjusted_cfr(clean_cases(raw_cases(spark, rows)), None).collect()
    assert [(r.date, r.lag_cfr_14_pct and float(r.lag_cfr_14_pct)) for r in got] == [(date(2021, 1, 16), 0.5), (date(2021, 1, 15), None)]
