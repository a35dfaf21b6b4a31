"""Scorecards, rankings and reconciliation on a hand-worked panel."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from builders import day, raw_cases

from epiframe.operators import cleaning, totals

PANEL = [
    {"continent": "East", "location": "A", "date": day(1), "population": "2000000", "total_cases": "100", "total_deaths": "1"},
    {"continent": "East", "location": "A", "date": day(2), "population": "2000000", "total_cases": "20000", "total_deaths": "201"},
    {"continent": "East", "location": "A", "date": day(3), "population": "2000000", "total_cases": "19000"},
    {"continent": "East", "location": "B", "date": day(1), "population": "500000", "total_cases": "0", "total_deaths": "0"},
    {"continent": "West", "location": "C", "date": day(1), "population": "1000000", "total_cases": "4000", "total_deaths": "100"},
    {"continent": "West", "location": "D", "date": day(3), "total_cases": "1000"},
    {"continent": None, "location": "World", "date": day(3), "population": "3500000", "total_cases": "25500", "total_deaths": "300"},
    {"continent": None, "location": "East", "date": day(3), "total_cases": "20500", "total_deaths": "150"},
]


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_cases(raw_cases(spark, PANEL)).cache()


def test_country_scorecard(clean):
    rows = {r["location"]: r for r in totals.country_scorecard(clean).collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    a = rows["A"]
    assert (a["total_cases"], a["total_deaths"], str(a["latest_reporting_date"])) == (20000, 201, day(3))
    assert (a["infected_pct"], a["cfr_pct"], a["deaths_per_million"]) == (D("1.00"), D("1.01"), D("100.50"))
    c = rows["C"]
    assert (c["infected_pct"], c["cfr_pct"], c["deaths_per_million"]) == (D("0.40"), D("2.50"), D("100.00"))
    b = rows["B"]
    assert (b["infected_pct"], b["cfr_pct"], b["deaths_per_million"]) == (D("0.00"), None, D("0.00"))
    d = rows["D"]
    assert (d["infected_pct"], d["cfr_pct"], d["deaths_per_million"]) == (None, None, None)
    order = [r["location"] for r in totals.country_scorecard(clean).collect()]
    assert order[:2] == ["A", "C"]


def test_global_and_continent_totals(clean):
    assert tuple(totals.global_totals(clean).first()) == (25000, 301, D("1.20"))
    rows = {r["continent"]: tuple(r)[1:] for r in totals.continent_totals(clean).collect()}
    assert rows["East"] == (20000, 201, D("80.40"), D("1.01"))
    assert rows["West"] == (5000, 100, D("100.00"), D("2.00"))


def test_population_floor_and_reconciliation(clean):
    assert [r["location"] for r in totals.top_deaths_per_million(clean, 1_000_000).collect()] == ["A", "C"]
    assert tuple(totals.world_reconciliation(clean).first()) == (25000, 25500, -500, 301, 300, 1)
    rec = {r["continent"]: tuple(r)[1:] for r in totals.continent_reconciliation(clean).collect()}
    assert rec["East"] == (20000, 20500, -500, 201, 150, 51)
    assert rec["West"] == (5000, None, None, 100, None, None)


def test_world_absent_and_empty_input(spark):
    only = cleaning.clean_cases(raw_cases(spark, PANEL[:6]))
    assert tuple(totals.world_reconciliation(only).first()) == (25000, None, None, 301, None, None)
    empty = cleaning.clean_cases(raw_cases(spark, []))
    assert tuple(totals.global_totals(empty).first()) == (None, None, None)
    assert tuple(totals.world_reconciliation(empty).first()) == (None,) * 6


def test_location_under_two_continents_counts_twice_only_per_continent(spark):
    extra = PANEL + [{"continent": "East", "location": "C", "date": day(2), "population": "1000000", "total_cases": "4000", "total_deaths": "100"}]
    clean = cleaning.clean_cases(raw_cases(spark, extra))
    assert tuple(totals.global_totals(clean).first()) == (25000, 301, D("1.20"))
    east = [r for r in totals.continent_totals(clean).collect() if r["continent"] == "East"][0]
    assert east["total_cases"] == 24000
    conflicts = totals.continent_conflicts(clean).collect()
    assert [(r["location"], r["continents"], r["rows"]) for r in conflicts] == [("C", ["East", "West"], 2)]


def test_rankings_and_checks(clean):
    top = [(r["location"], r["total_deaths"]) for r in totals.top_total_deaths(clean).collect()]
    assert top == [("A", 201), ("C", 100), ("B", 0), ("D", None)]
    by_cont = [(r["continent"], r["location"], r["rank_in_continent"]) for r in totals.top_deaths_per_million_by_continent(clean, 1_000_000).collect()]
    assert by_cont == [("East", "A", 1), ("West", "C", 1)]
    first = {r["location"]: (r["first_case_date"], r["first_death_date"]) for r in totals.first_reported_dates(clean).collect()}
    assert str(first["A"][0]) == day(1) and first["B"] == (None, None)


def test_weekly_country_summary_spans_year_end(spark):
    # 2020-12-28 is a Monday; its ISO week runs into 2021, the next one starts 2021-01-04.
    rows = [
        {"continent": "East", "location": "A", "date": "2020-12-31", "total_cases": "10", "new_cases": "4"},
        {"continent": "East", "location": "A", "date": "2021-01-03", "total_cases": "8", "new_cases": "-2"},
        {"continent": "East", "location": "A", "date": "2021-01-04", "total_cases": "12"},
        {"continent": None, "location": "World", "date": "2021-01-03", "total_cases": "99", "new_cases": "9"},
    ]
    clean = cleaning.clean_cases(raw_cases(spark, rows))
    out = [tuple(r) for r in totals.weekly_country_summary(clean).collect()]
    assert [(r[0], str(r[1]), r[2], r[3], r[5]) for r in out] == [
        ("A", "2020-12-28", 2, 2, 10),
        ("A", "2021-01-04", 1, None, 12),
    ]
