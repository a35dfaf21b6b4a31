"""Versions of the clean table, completeness by delay, repaired totals and defect counts against plain restatements."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from builders import day, raw_cases
from frames import assert_same, spark_rows
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.operators import cleaning, profiling, repair, series, trust, versions
from epiframe.schema import CASE_MEASURES, CASES
from epiframe.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def raw(request, spark, data_root):
    return tables.read_case_reports(spark, os.path.join(data_root, request.param)).cache()


def _at(n: int, hour: int = 0) -> datetime:
    return datetime(2021, 1, 1, hour, tzinfo=timezone.utc) + timedelta(days=n - 1)


def test_history_gives_the_clean_table_of_any_moment(raw):
    history = versions.clean_history(raw).cache()
    last, first = raw.agg(F.max("release_ts"), F.min("release_ts")).first()
    for cutoff in [first, first + (last - first) / 3, first + (last - first) / 1.5, last]:
        moment = F.lit(cutoff)
        held = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        expected = cleaning.clean_cases(raw.where(F.col("release_ts") <= moment))
        assert_same(spark_rows(held.select(*CASES.clean_columns)), spark_rows(expected))


def test_only_changed_values_open_a_version(spark):
    full = {"date": day(1), "new_cases": "5", "total_cases": "9"}
    rows = [
        {**full, "release_ts": _at(2)},
        {**full, "release_ts": _at(3)},
        {"date": day(1), "new_cases": "7", "release_ts": _at(4)},
        {**full, "new_cases": "6", "release_ts": _at(5)},
        {**full, "new_cases": "8", "release_ts": _at(5)},
        {**full, "date": day(2), "release_ts": None},
    ]
    got = versions.clean_history(raw_cases(spark, rows)).orderBy("valid_from")
    got = got.select("new_cases", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert [tuple(r) for r in got] == [(5, _at(2).timestamp(), _at(5).timestamp()), (8, _at(5).timestamp(), None)]


def test_completeness_equals_the_clean_table_of_each_cutoff(raw):
    got = {(r["location"], r["delay_days"]): r for r in versions.reporting_completeness(raw).collect()}
    latest = raw.agg(F.max(F.unix_micros("release_ts"))).first()[0] // 86_400_000_000
    final = cleaning.countries(cleaning.clean_cases(raw)).where(F.col("new_cases").isNotNull() & (F.unix_date("date") <= latest - 57))
    final = final.select("location", "date", F.col("new_cases").alias("final")).cache()
    assert len(got) == 57 * final.select("location").distinct().count() > 0
    for delay in (0, 1, 9, 56):
        cutoff = (F.unix_date(F.to_date(F.substring(F.trim("date"), 1, 10))).cast("long") + delay + 1) * 86_400_000_000
        public = cleaning.clean_cases(raw.where(F.unix_micros("release_ts") <= cutoff)).select("location", "date", "new_cases")
        sums = final.join(public, ["location", "date"], "left").groupBy("location").agg(F.coalesce(F.sum("new_cases"), F.lit(0)), F.sum("final"))
        for location, known, total in sums.collect():
            row = got[location, delay]
            assert (row["known_cases"], row["final_cases"]) == (known, total)
            assert row["known_pct"] == (pytest.approx(100 * known / total) if total else None)


def test_completeness_of_a_release_at_midnight(spark):
    rows = [
        {"date": day(1), "new_cases": "4", "release_ts": _at(2)},
        {"date": day(1), "new_cases": "10", "release_ts": _at(3, hour=1)},
        {"location": "B", "date": day(100), "new_cases": "1", "release_ts": _at(101)},
    ]
    got = versions.reporting_completeness(raw_cases(spark, rows)).orderBy("delay_days").collect()
    assert [r["known_cases"] for r in got] == [4, 4] + [10] * 55
    assert versions.reporting_completeness(raw_cases(spark, [])).collect() == []


@given(st.lists(st.integers(-20, 60), max_size=12))
def test_repaired_series_is_the_nearest_that_never_falls(totals):
    levels, rises = repair.repaired(totals)
    # The nearest never-falling value is the greatest, over all starts, of the least mean over all ends.
    for k, level in enumerate(levels):
        means = [min(sum(totals[i:j]) / (j - i) for j in range(k + 1, len(totals) + 1)) for i in range(k + 1)]
        assert level == pytest.approx(max(means))
    assert all(r >= 0 for r in rises[1:]) and rises[:1] in ([], [None])
    assert sum(levels) == pytest.approx(sum(totals))
    if totals == sorted(totals):
        assert levels == totals


def test_repaired_totals_skip_missing_values(spark):
    cases = ["10", None, "30", "20", "40"]
    rows = [{"date": day(i + 1), "total_cases": c, "continent": "West" if i == 3 else "East"} for i, c in enumerate(cases)]
    rows.append({"location": "World", "continent": None, "date": day(1), "total_cases": "5"})
    got = repair.repaired_totals(cleaning.clean_cases(raw_cases(spark, rows))).orderBy("date").collect()
    assert [(r["repaired_total_cases"], r["repaired_new_cases"]) for r in got] == [(10, None), (None, None), (25, 15), (25, 0), (40, 15)]
    assert all(r["location"] == "A" and r["repaired_total_deaths"] is None for r in got)


def test_defects_agree_with_the_single_reports(raw):
    got = {r["location"]: r.asDict() for r in trust.location_quality_report(raw).collect()}
    clean = cleaning.clean_cases(raw)

    def per_location(df):
        return {r[0]: r[1] for r in df.groupBy("location").count().collect()}

    before = F.last("total_cases", ignorenulls=True).over(series.by_location().rowsBetween(-(1 << 30), -1))
    bad = profiling.flag_unparsable(raw, CASE_MEASURES).select("location", F.explode("bad_cells"))
    expected = {
        "raw_rows": per_location(raw),
        "days": per_location(clean),
        "late_rows": per_location(profiling.late_reports(raw)),
        "unparsable_values": per_location(bad),
        "conflicting_days": per_location(profiling.conflicting_duplicates(raw)),
        "negative_days": per_location(clean.where("new_cases < 0 OR new_deaths < 0")),
        "falling_days": per_location(clean.withColumn("before", before).where("total_cases < before")),
    }
    assert set(got) == set(expected["raw_rows"])
    for name, counts in expected.items():
        assert {k: r[name] for k, r in got.items()} == {k: counts.get(k, 0) for k in got}, name


def test_missing_and_repeated_days(spark):
    rows = [{"date": day(1)}, {"date": day(1) + " 00:00:00"}, {"date": day(5)}]
    got = trust.location_quality_report(raw_cases(spark, rows)).first()
    assert (got["raw_rows"], got["days"], got["repeated_rows"], got["missing_days"]) == (3, 2, 1, 3)
