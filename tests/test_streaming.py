"""Streaming jobs: arriving files, restarts, replays and late rows."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from builders import day, raw_cases, raw_vax
from pyspark.sql import functions as F

from epiframe.operators import cleaning, series, totals, vaccination
from epiframe.streaming import jobs as streams
from epiframe.streaming.derived import KeyedTable

BASE = datetime(2021, 1, 1, tzinfo=timezone.utc)


def _case_rows():
    rows = []
    for i in range(80):
        d = 1 + i % 20
        rows.append(
            {
                "location": "ABC"[i % 3],
                "continent": "East" if i % 3 else "West",
                "date": day(d),
                "population": "1000",
                "total_cases": str(10 * d + i % 4),
                "new_cases": None if i % 7 == 0 else str(i % 5),
                "new_deaths": str(i % 2),
                "release_ts": BASE + timedelta(days=d + (40 if i % 11 == 0 else 0), minutes=i),
            }
        )
    return rows


def _arrive(df, folder, cutoffs):
    """Append one file per release window, in release order."""
    lo = None
    for hi in cutoffs:
        part = df.where(F.col("release_ts") < F.lit(hi)) if lo is None else df.where(
            (F.col("release_ts") >= F.lit(lo)) & (F.col("release_ts") < F.lit(hi))
        )
        part.coalesce(1).write.mode("append").parquet(folder)
        lo = hi


def _sorted(df, cols=None):
    return sorted(map(tuple, (df.select(*cols) if cols else df).collect()), key=str)


WINDOWS = [BASE + timedelta(days=k) for k in (8, 15, 30, 90)]


def test_clean_stream_survives_restart_and_equals_batch_cleaning(spark):
    raw = raw_cases(spark, _case_rows())
    root = tempfile.mkdtemp(prefix="stream-clean-")
    src = f"{root}/src"
    _arrive(raw, src, WINDOWS[:2])
    streams.stream_clean_cases(spark, src, f"{root}/work")
    _arrive(raw.where(F.col("release_ts") >= F.lit(WINDOWS[1])), src, WINDOWS[2:])
    got = streams.stream_clean_cases(spark, src, f"{root}/work")
    assert _sorted(got) == _sorted(cleaning.clean_cases(raw))
    again = streams.stream_clean_cases(spark, src, f"{root}/work")
    assert _sorted(again) == _sorted(got)


def test_scorecard_and_trend_streams(spark):
    raw = raw_cases(spark, _case_rows())
    root = tempfile.mkdtemp(prefix="stream-card-")
    _arrive(raw, f"{root}/src", WINDOWS)
    card = streams.stream_country_scorecard(spark, f"{root}/src", f"{root}/work_card")
    assert _sorted(card) == _sorted(totals.country_scorecard(cleaning.clean_cases(raw)))
    trend = streams.stream_global_daily_trend(spark, f"{root}/src", f"{root}/work_trend")
    assert _sorted(trend) == _sorted(series.global_daily_trend(cleaning.clean_cases(raw)))


def test_rollout_and_alert_streams(spark):
    cases = raw_cases(spark, _case_rows())
    vrows = [
        {
            "location": "ABC"[i % 3],
            "continent": "East" if i % 3 else "West",
            "date": day(1 + i % 20),
            "new_vaccinations": str(50 * (i % 6)),
            "release_ts": BASE + timedelta(days=1 + i % 20 + (50 if i % 13 == 0 else 0), minutes=i),
        }
        for i in range(70)
    ]
    vax = raw_vax(spark, vrows)
    root = tempfile.mkdtemp(prefix="stream-rollout-")
    _arrive(cases, f"{root}/cases", WINDOWS)
    _arrive(vax, f"{root}/vax", WINDOWS)
    clean_c, clean_v = cleaning.clean_cases(cases), cleaning.clean_vaccinations(vax)
    rollout = streams.stream_vaccination_rollout(spark, f"{root}/cases", f"{root}/vax", f"{root}/work")
    assert _sorted(rollout) == _sorted(vaccination.vaccination_rollout(clean_c, clean_v, None))
    alerts = streams.stream_threshold_alerts(spark, f"{root}/cases", f"{root}/vax", f"{root}/work_alerts")
    th = vaccination.vaccination_thresholds(clean_c, clean_v, None).collect()
    expected = sorted(
        [(r["location"], 50, r[1]) for r in th if r[1]] + [(r["location"], 100, r[2]) for r in th if r[2]], key=str
    )
    assert _sorted(alerts) == expected and expected


def test_rollout_is_computed_once_a_run_and_makes_up_for_a_stopped_one(spark, monkeypatch):
    cases = raw_cases(spark, _case_rows())
    vax = raw_vax(spark, [{"location": c, "date": day(d), "new_vaccinations": str(d), "release_ts": BASE + timedelta(days=d)} for c in "ABC" for d in range(1, 21)])
    root = tempfile.mkdtemp(prefix="stream-once-")
    updates, update = [], KeyedTable.update

    def counted(table, scope):
        updates.append(sorted({r.location for r in scope.collect()}))
        if len(updates) == 2:
            raise OSError("stopped")
        update(table, scope)

    monkeypatch.setattr(KeyedTable, "update", counted)

    def run():
        return streams.stream_vaccination_rollout(spark, f"{root}/cases", f"{root}/vax", f"{root}/work")

    _arrive(cases, f"{root}/cases", WINDOWS)
    _arrive(vax.where("location != 'C'"), f"{root}/vax", WINDOWS)
    run()
    _arrive(vax.where("location = 'C'"), f"{root}/vax", WINDOWS)
    with pytest.raises(OSError, match="stopped"):
        run()
    run()
    got = run()
    assert updates == [["A", "B", "C"], ["C"], ["C"]]
    assert _sorted(got) == _sorted(vaccination.vaccination_rollout(cleaning.clean_cases(cases), cleaning.clean_vaccinations(vax), None))


def test_late_quarantine_matches_brute_force(spark):
    rows = _case_rows()
    raw = raw_cases(spark, rows)
    root = tempfile.mkdtemp(prefix="stream-late-")
    _arrive(raw, f"{root}/src", WINDOWS)
    got = sorted((r["location"], r["date"].isoformat(), r["release_ts"], r["lag_days"]) for r in streams.stream_late_quarantine(spark, f"{root}/src", f"{root}/work", 5).collect())
    from datetime import date

    expected = []
    for r in rows:
        d = date.fromisoformat(r["date"])
        earlier = [date.fromisoformat(o["date"]) for o in rows if o["release_ts"] < r["release_ts"]]
        if earlier and (max(earlier) - d).days > 5:
            expected.append((r["location"], r["date"], r["release_ts"].replace(tzinfo=None), (max(earlier) - d).days))
    got = [(a, b, c.replace(tzinfo=None) if c.tzinfo else c, e) for a, b, c, e in got]
    assert sorted(got) == sorted(expected) and expected




def test_late_rows_of_a_release_split_over_files(spark):
    early, same = BASE, BASE + timedelta(days=1)
    files = [
        [{"date": day(1), "release_ts": early}, {"date": day(90), "release_ts": same}],
        [{"date": day(2), "release_ts": same}],
        [{"date": day(3), "release_ts": same + timedelta(days=1)}],
    ]
    root = tempfile.mkdtemp(prefix="stream-split-")
    for rows in files:
        raw_cases(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/src")
        got = streams.stream_late_quarantine(spark, f"{root}/src", f"{root}/work", 30).collect()
    assert [(r["date"].isoformat(), r["lag_days"]) for r in got] == [(day(3), 87)]


def test_late_rows_of_files_out_of_release_order(spark):
    root = tempfile.mkdtemp(prefix="stream-order-")
    # The second file holds the earlier release, which makes a row of the first file late.
    for rows in ([{"date": day(2), "release_ts": BASE + timedelta(days=5)}], [{"date": day(50), "release_ts": BASE}]):
        raw_cases(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/src")
        got = streams.stream_late_quarantine(spark, f"{root}/src", f"{root}/work", 30).collect()
    assert [(r["date"].isoformat(), r["lag_days"]) for r in got] == [(day(2), 48)]


def test_quarantine_stores_a_batch_from_many_tasks(spark):
    root = tempfile.mkdtemp(prefix="stream-tasks-")
    for k in range(3):
        raw_cases(spark, [{"date": day(1), "release_ts": BASE + timedelta(days=k)}]).coalesce(1).write.mode("append").parquet(f"{root}/src")
    streams.stream_late_quarantine(spark, f"{root}/src", f"{root}/work")
    assert len(list(Path(root, "work/late_quarantine/rows/batch_id=000000000000").glob("*.parquet"))) > 1


def test_jobs_share_a_work_folder(spark):
    root = tempfile.mkdtemp(prefix="stream-shared-")
    raw = raw_cases(spark, _case_rows())
    raw.write.parquet(f"{root}/src")
    clean = streams.stream_clean_cases(spark, f"{root}/src", f"{root}/work")
    card = streams.stream_country_scorecard(spark, f"{root}/src", f"{root}/work")
    assert _sorted(card) == _sorted(totals.country_scorecard(clean)) and card.count() > 0
