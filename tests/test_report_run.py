"""The whole analysis in one run, and publishing every report as a table."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from builders import day, raw_cases, raw_vax

from epiframe.operators import cleaning
from epiframe.plans import jobs, report_run
from epiframe.schema import RunParams


def test_full_run_produces_every_report_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="full-run-")
    summary = {r["report"]: r["rows"] for r in report_run.full_report_run(spark, tables_dir, out).collect()}
    assert len(summary) >= 60
    assert summary["global_totals"] == 1 and summary["table_size"] == 1
    assert summary["country_scorecard"] == jobs.country_scorecard(spark, tables_dir).count()
    assert summary["wave_peaks_all"] == jobs.wave_peaks_all(spark, tables_dir).count()


def test_publish_replaces_tables_on_rerun(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="publish-")
    first = {r["report"]: r["rows"] for r in report_run.publish_reports(spark, tables_dir, out).collect()}
    second = {r["report"]: r["rows"] for r in report_run.publish_reports(spark, tables_dir, out).collect()}
    assert first == second
    card = spark.read.parquet(os.path.join(out, "reports", "country_scorecard"))
    assert card.count() == first["country_scorecard"]


def test_full_run_stores_values(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="full-values-")
    summary = {r["report"] for r in report_run.full_report_run(spark, tables_dir, out).collect()}
    assert "scorecard_restatements" in summary
    stored = spark.read.parquet(os.path.join(out, "reports", "country_scorecard"))
    assert sorted(map(str, stored.collect())) == sorted(map(str, jobs.country_scorecard(spark, tables_dir).collect()))


def test_restatements_start_from_the_stored_clean_cases(spark, tmp_path):
    rows = [
        {"location": "A", "date": day(1), "total_cases": "5", "release_ts": datetime(2022, 1, 1, tzinfo=timezone.utc)},
        {"location": "A", "date": day(2), "total_cases": "9", "release_ts": datetime(2023, 1, 1, tzinfo=timezone.utc)},
    ]
    raw, vax = raw_cases(spark, rows), raw_vax(spark, [{"date": day(1)}])
    cleaning.clean_cases(raw).write.parquet(str(tmp_path / "clean"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    report = report_run.build_reports(raw, vax, clean, cleaning.clean_vaccinations(vax), RunParams())["scorecard_restatements"]
    assert sorted(report.inputFiles()) == sorted(clean.inputFiles())
    assert [(r.location, r.total_cases_before, r.total_cases_after) for r in report.collect()] == [("A", 5, 9)]
