"""Dose rollout, thresholds and checks on a hand-worked panel."""

from __future__ import annotations

from decimal import Decimal as D

from builders import day, raw_cases, raw_vax

from epiframe.operators import cleaning, vaccination


def _tables(spark, population="100000"):
    cases = cleaning.clean_cases(
        raw_cases(spark, [{"date": day(d), "population": population} for d in (1, 2, 4, 5)])
    )
    vax = cleaning.clean_vaccinations(
        raw_vax(
            spark,
            [
                {"date": day(1)},
                {"date": day(2), "new_vaccinations": "49995"},
                {"date": day(3), "new_vaccinations": "70000"},
                {"date": day(4), "new_vaccinations": "49999"},
                {"date": day(5), "new_vaccinations": "1"},
            ],
        )
    )
    return cases, vax


def test_rollout_skips_days_missing_from_either_table(spark):
    cases, vax = _tables(spark)
    got = [(r["date"].day, r["new_vaccinations"], r["rolling_doses"], r["doses_per_100"]) for r in vaccination.vaccination_rollout(cases, vax, "A").collect()]
    assert got == [(1, None, 0, D("0.00")), (2, 49995, 49995, D("50.00")), (4, 49999, 99994, D("99.99")), (5, 1, 99995, D("100.00"))]
    th = vaccination.vaccination_thresholds(cases, vax, "A").first()
    assert (th[0].day, th[1].day) == (2, 5)
    all_rows = vaccination.vaccination_thresholds(cases, vax, None).collect()
    assert [(r["location"], r[1].day, r[2].day) for r in all_rows] == [("A", 2, 5)]


def test_unknown_country_and_zero_population(spark):
    cases, vax = _tables(spark)
    assert vaccination.vaccination_rollout(cases, vax, "a").count() == 0
    assert tuple(vaccination.vaccination_thresholds(cases, vax, "a").first()) == (None, None)
    cases0, vax0 = _tables(spark, population="0")
    assert tuple(vaccination.vaccination_thresholds(cases0, vax0, "A").first()) == (None, None)


def test_unmatched_days_and_consistency(spark):
    cases, vax = _tables(spark)
    got = vaccination.unmatched_panel_days(cases, vax).first()
    assert tuple(got) == ("A", 0, 1, 4)
    v = cleaning.clean_vaccinations(
        raw_vax(
            spark,
            [
                {"date": day(1), "people_vaccinated": "5", "people_fully_vaccinated": "6", "total_vaccinations": "4", "total_boosters": "9"},
                {"date": day(2), "people_vaccinated": "5", "people_fully_vaccinated": None, "total_vaccinations": None},
            ],
        )
    )
    rules = sorted((r["date"].day, r["rule"]) for r in vaccination.vaccination_consistency_check(v).collect())
    assert rules == [(1, "boosters_exceed_doses"), (1, "fully_exceeds_vaccinated"), (1, "vaccinated_exceeds_doses")]


def test_regression_matches_least_squares(spark):
    import numpy as np

    rows_c, rows_v = [], []
    pts = [("P", 1000, 20, 10), ("Q", 2000, 50, 30), ("R", 4000, 10, 50), ("S", 1000, 35, 5)]
    for loc, pop, deaths, doses in pts:
        rows_c.append({"location": loc, "date": day(1), "population": str(pop), "total_deaths": str(deaths)})
        rows_v.append({"location": loc, "date": day(1), "new_vaccinations": str(doses)})
    rows_c.append({"location": "Lone", "continent": "West", "date": day(1), "population": "10", "total_deaths": "1"})
    rows_v.append({"location": "Lone", "continent": "West", "date": day(1), "new_vaccinations": "1"})
    cases = cleaning.clean_cases(raw_cases(spark, rows_c))
    vax = cleaning.clean_vaccinations(raw_vax(spark, rows_v))
    got = {r["continent"]: r for r in vaccination.vaccination_outcome_regression(cases, vax).collect()}
    x = np.array([100.0 * d / p for _, p, _, d in pts])
    y = np.array([1e6 * k / p for _, p, k, _ in pts])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    east = got["East"]
    assert east["countries"] == 4
    assert abs(east["slope"] - slope) < 1e-6 * max(1, abs(slope))
    assert abs(east["intercept"] - intercept) < 1e-6 * max(1, abs(intercept))
    assert abs(east["r_squared"] - r2) < 1e-9
    west = got["West"]
    assert (west["countries"], west["slope"], west["intercept"], west["r_squared"]) == (1, None, None, None)


def test_top_doses_and_threshold_pace(spark):
    cases, vax = _tables(spark)
    top = vaccination.top_doses_per_100(cases, vax, 100_000).collect()
    assert [(r["location"], r["last_date"].day, r["rolling_doses"], r["doses_per_100"]) for r in top] == [("A", 5, 99995, D("100.00"))]
    assert vaccination.top_doses_per_100(cases, vax, 100_001).count() == 0
    pace = vaccination.dose_threshold_pace(cases, vax).first()
    assert (pace["start_date"].day, pace["days_to_50"], pace["days_to_100"]) == (2, 0, 3)


def test_ranking_by_doses_uses_the_greatest_population(spark):
    cases = [{"location": c, "date": day(d), "population": p} for c, d, p in (("A", 1, "2000"), ("A", 2, "n/a"), ("B", 1, "900"), ("B", 2, "950"), ("C", 1, "1000"), ("C", 2, "5"))]
    doses = [{"location": c, "date": day(d), "new_vaccinations": "100"} for c in "ABC" for d in (1, 2)]
    clean = cleaning.clean_cases(raw_cases(spark, cases)), cleaning.clean_vaccinations(raw_vax(spark, doses))
    got = vaccination.top_doses_per_100(*clean, min_population=1000).collect()
    assert [(r["location"], r["population"], float(r["doses_per_100"])) for r in got] == [("C", 1000, 20.0), ("A", 2000, 10.0)]
