"""Moving averages, peaks, lagged ratios and other series checks."""

from __future__ import annotations

from decimal import Decimal as D

from builders import day, raw_cases

from epiframe.operators import cleaning, series


def _clean(spark, rows):
    return cleaning.clean_cases(raw_cases(spark, rows))


def test_moving_average_is_over_rows_not_days(spark):
    rows = [{"date": day(d), "new_cases": str(v)} for d, v in zip([1, 2, 3, 4, 5, 6, 7, 8, 20], range(1, 10))]
    rows.append({"continent": None, "location": "World", "date": day(1), "new_cases": "1000"})
    got = series.global_daily_trend(_clean(spark, rows)).collect()
    assert [r["new_cases_7d_avg"] for r in got] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5, 6]
    assert all(r["new_deaths"] == 0 and r["new_deaths_7d_avg"] == 0 for r in got)


PEAK_CASES = [
    ([5, 3, None, 7, 7, 2, 4], [5, 1, 7]),
    ([9, 5, 5, 1], [1, 3]),
    ([0, 0, 0], [3]),
    ([-3], []),
    ([1, 0, 2, 0, 3, 0, 4, 0, 5, 0, 6], [11, 9, 7, 5, 3]),
    ([4, 0, 4], [1, 3]),
]


def test_wave_peaks(spark):
    for values, expected in PEAK_CASES:
        rows = [{"date": day(i + 1), "new_cases_smoothed": None if v is None else str(v)} for i, v in enumerate(values)]
        clean = _clean(spark, rows)
        got = [r["peak_date"].day for r in series.wave_peaks(clean, "A").collect()]
        assert got == expected, values
        assert [r["peak_date"].day for r in series.wave_peaks(clean, None).collect()] == expected
        assert series.wave_peaks(clean, "a").count() == 0


def test_lag_counts_rows_and_floor_applies_to_lagged_value(spark):
    rows = []
    for d in range(1, 18):
        rows.append(
            {
                "date": day(d),
                "new_cases_smoothed": str(9800 + 100 * d),
                "new_deaths_smoothed": None if d == 5 else "200",
            }
        )
    got = [tuple(r) for r in series.lag_adjusted_cfr(_clean(spark, rows), "A").collect()]
    assert len(got) == 1
    assert (str(got[0][0]), got[0][1], got[0][2], got[0][3]) == (day(17), 200.0, 10000.0, D("2.00"))


def test_gaps_revisions_and_corrections(spark):
    rows = [
        {"date": day(1), "total_cases": "10", "new_cases": "10"},
        {"date": day(2), "total_cases": "12", "new_cases": "2"},
        {"date": day(5), "total_cases": "11", "new_cases": "-1"},
        {"date": day(6), "total_cases": "15", "new_cases": "4"},
    ]
    clean = _clean(spark, rows)
    gaps = [(str(r["gap_start"]), str(r["gap_end"]), r["missing_days"]) for r in series.series_gaps(clean).collect()]
    assert gaps == [(day(3), day(4), 2)]
    rev = [(str(r["date"]), r["previous_total_cases"], r["drop"]) for r in series.downward_revisions(clean).collect()]
    assert rev == [(day(5), 12, 1)]
    assert [str(r["date"]) for r in series.negative_corrections(clean).collect()] == [day(5)]


def test_wave_segmentation_matches_greedy_reference(spark):
    import random

    rng = random.Random(11)
    values = [rng.randint(0, 100) for _ in range(300)]
    rows = [{"date": day(i + 1), "new_cases_smoothed": str(v)} for i, v in enumerate(values)]
    got = [(r["peak_date"], r["wave_rank"]) for r in series.wave_segmentation(_clean(spark, rows), spacing=20).collect()]
    # Brute force: candidates as in the peak rule, picked greedily.
    ext = [-1] + values + [-1]
    cands = [(i, values[i]) for i in range(len(values)) if ext[i + 1] >= ext[i] and ext[i + 1] > ext[i + 2]]
    kept = []
    for pos, v in sorted(cands, key=lambda c: (-c[1], c[0])):
        if all(abs(pos - k) > 20 for k in kept):
            kept.append(pos)
    from datetime import date, timedelta

    expected = [(date(2021, 1, 1) + timedelta(days=p), i + 1) for i, p in enumerate(kept)]
    assert got == expected


def test_best_death_lag_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    cases = rng.uniform(100, 1000, 120)
    deaths = np.concatenate([np.full(9, 3.0), cases[:-9] * 0.02]) + rng.normal(0, 0.05, 120)
    rows = [
        {"date": day(i + 1), "new_cases_smoothed": repr(float(c)), "new_deaths_smoothed": repr(float(d))}
        for i, (c, d) in enumerate(zip(cases, deaths))
    ]
    got = series.best_death_lag(_clean(spark, rows)).first()
    best = None
    for lag in range(29):
        x, y = cases[: 120 - lag], deaths[lag:]
        r = float(np.corrcoef(x, y)[0, 1])
        if best is None or r > best[1]:
            best = (lag, r, len(x))
    assert got["best_lag"] == best[0] == 9
    assert abs(got["correlation"] - best[1]) < 1e-9 and got["pairs"] == best[2]
