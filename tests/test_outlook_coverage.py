"""Panels, waves, reproduction numbers, nowcasts and the one-row findings, worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from builders import day, raw_cases, raw_vax

from epiframe.operators import cleaning, coverage, outlook
from epiframe.plans import findings
from epiframe.schema import RunParams


def _clean(spark, rows):
    return cleaning.clean_cases(raw_cases(spark, rows))


def test_panel_fills_missing_days_and_keeps_running_totals(spark):
    cases = _clean(spark, [
        {"date": day(2), "new_cases": 5, "total_cases": 9, "population": 100},
        {"date": day(5), "new_cases": None, "total_cases": 7, "population": None},
    ])
    vax = cleaning.clean_vaccinations(raw_vax(spark, [{"date": day(1), "new_vaccinations": 3}, {"location": "Other", "date": day(1)}]))
    got = sorted(coverage.country_day_panel(cases, vax).collect(), key=lambda r: r.date)
    assert [(r.date.day, r.continent, r.new_cases, r.total_cases, r.population, r.new_vaccinations, r.has_cases, r.has_vaccinations) for r in got] == [
        (1, None, None, None, None, 3, False, True),
        (2, "East", 5, 9, 100, None, True, False),
        (3, "East", None, 9, 100, None, False, False),
        (4, "East", None, 9, 100, None, False, False),
        (5, "East", None, 9, 100, None, True, False),
    ]


def test_coverage_rounds_half_up_and_keeps_countries_without_vaccinations(spark):
    cases = _clean(spark, [{"date": day(1), "population": 800}, {"location": "B", "date": day(1), "population": 5}])
    vax = cleaning.clean_vaccinations(raw_vax(spark, [{"date": day(1), "people_vaccinated": 1}, {"date": day(2), "total_boosters": 900}]))
    a, b = coverage.vaccination_scorecard(cases, vax).collect()
    assert (float(a.vaccinated_pct), a.fully_vaccinated_pct, float(a.boosters_per_100)) == (0.13, None, 112.5)
    assert b[:3] == ("B", 5, None)


def test_weeks_count_from_the_first_day_at_the_threshold(spark):
    cases = _clean(spark, [{"date": day(i), "population": 100, "new_cases_smoothed": i} for i in range(1, 17)])
    vax = cleaning.clean_vaccinations(raw_vax(spark, [{"date": day(3), "new_vaccinations": 49}, {"date": day(8), "new_vaccinations": 1}]))
    got = coverage.deaths_around_rollout(cases, vax).collect()
    assert [(r.week, r.countries, r.cases_per_million, r.deaths_per_million) for r in got] == [
        (-1, 1, 40000.0, None), (0, 1, 110000.0, None), (1, 1, 155000.0, None),
    ]


def test_steady_cases_reproduce_at_one(spark):
    rows = [{"date": day(i), "new_cases": 40} for i in range(1, 19)] + [{"location": "Z", "date": day(i), "new_cases": -1} for i in range(1, 18)]
    got = outlook.reproduction_estimates(_clean(spark, rows)).collect()
    assert sorted((r.location, r.date.isoformat(), r.estimated_r) for r in got) == [("A", day(17), 1.0), ("A", day(18), 1.0), ("Z", day(17), None)]


def test_waves_part_at_the_lowest_day_between_peaks(spark):
    smoothed = {10: 50, 40: 2, 41: 2, 90: 70}
    rows = [{"date": day(i), "new_cases_smoothed": smoothed.get(i, 9), "new_cases": 10, "new_deaths": 1} for i in range(1, 101)]
    rows += [{"location": "None", "date": day(1), "new_cases": 1}]
    got = outlook.wave_summary(_clean(spark, rows)).collect()
    assert [(r.wave, r.start_date.isoformat(), r.peak_date.isoformat(), r.end_date.isoformat(), r.peak_value, r.new_cases, float(r.cfr_pct)) for r in got] == [
        (1, day(1), day(10), day(39), 50.0, 390, 10.0), (2, day(40), day(90), day(100), 70.0, 610, 10.0),
    ]


def test_nowcast_scales_young_counts_as_earlier_ones_were_revised(spark):
    start = datetime(2021, 1, 1, 12, tzinfo=timezone.utc)
    rows = []
    for i in range(60):  # every count doubles three days after its day
        for delay, cases in ((0, 50), (3, 100)):
            if i + delay < 60 and i != 58:
                rows.append({"date": (date(2021, 1, 1) + timedelta(days=i)).isoformat(), "new_cases": cases, "release_ts": start + timedelta(days=i + delay)})
    got = sorted(outlook.nowcast_recent_cases(raw_cases(spark, rows)).collect(), key=lambda r: r.date)
    assert len(got) == 28 and all(abs(r.estimated_cases - 100) < 1e-9 for r in got)
    assert [r.reported_cases for r in got[-4:]] == [100.0, 50.0, None, 50.0]
    assert outlook.nowcast_recent_cases(raw_cases(spark, [])).count() == 0


def test_findings_are_one_row_even_without_data(spark):
    rows = [{"date": day(i), "total_deaths": i, "population": 2_000_000, "new_cases_smoothed": 5 * i} for i in (1, 2)]
    for given, deaths, peak in ((rows, 2, 10.0), ([], None, None)):
        raw = raw_cases(spark, given)
        vax = cleaning.clean_vaccinations(raw_vax(spark, []))
        (r,) = findings.key_findings(raw, cleaning.clean_cases(raw), vax, RunParams("A", 1)).collect()
        assert (r.most_deaths, r.peak_cases, r.focus_country, r.countries) == (deaths, peak, "A", len(given) and 1)
