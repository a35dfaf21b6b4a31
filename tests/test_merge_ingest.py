"""Batch upserts into a stored table, and loading report files by header."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from builders import day
from epiframe.schema import CASES, VACCINATIONS
from epiframe.sources import csv_ingest
from epiframe.sources.store import BATCH, BatchTable, replace_table


def _rows():
    base = datetime(2021, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        d = 1 + i % 7
        rows.append(
            {
                "location": "AB"[i % 2],
                "date": day(d) + ("" if i % 3 else " 00:00:00"),
                "total_cases": None if i % 5 == 0 else str(i),
                "new_cases": "n/a" if i % 4 == 0 else (None if i % 6 == 0 else str(i % 9)),
                "release_ts": base + timedelta(days=i % 10, hours=i),
            }
        )
    return rows


def _sorted(df):
    return sorted(map(tuple, df.select(*CASES.clean_columns).collect()), key=str)


def _write_csv(path, header, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(",".join(line) + "\n")


def test_csv_ingest_binds_by_header(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    cols = list(CASES.raw_columns)
    row = {c: "" for c in cols}
    row.update({"iso_code": "XAAAA", "continent": "East", "location": "Ålvik", "date": "2021-01-02 00:00:00", "total_cases": '" 1,234 "', "new_cases": "n/a"})
    _write_csv(os.path.join(root, "a.csv"), cols, [[row[c] for c in cols]] * 2)
    rev = ["note"] + cols[::-1]
    _write_csv(os.path.join(root, "b.csv"), rev, [["x"] + [row[c] for c in cols[::-1]]])
    df = csv_ingest.read_report_files(spark, [root], CASES.raw_columns)
    assert df.columns == cols
    got = df.collect()
    assert len(got) == 3
    for r in got:
        assert r["location"] == "Ålvik" and r["total_cases"] == " 1,234 "
        assert r["new_cases"] == "n/a" and r["population"] is None
    _write_csv(os.path.join(root, "c.csv"), cols[:-1], [[row[c] for c in cols[:-1]]])
    with pytest.raises(csv_ingest.MissingColumnError):
        csv_ingest.read_report_files(spark, [root], CASES.raw_columns)


def test_csv_ingest_keeps_text_verbatim(spark):
    root = tempfile.mkdtemp(prefix="ingest-verbatim-")
    cols = list(CASES.raw_columns)
    values = {c: "" for c in cols}
    values.update({"location": "A", "date": "2021-01-02", "total_cases": '" 12 "', "new_cases": '"1,234"'})
    _write_csv(os.path.join(root, "a.csv"), cols, [[values[c] for c in cols]])
    r = csv_ingest.read_report_files(spark, [root], CASES.raw_columns).first()
    assert r["total_cases"] == " 12 " and r["new_cases"] == "1,234" and r["iso_code"] is None


def test_standard_quoting_comes_back_verbatim(spark, tmp_path):
    texts = ['a ""q"" b', 'a, ""q"", b', "a,x\\", "x\\", " pad ", '""']
    for spec in (CASES, VACCINATIONS):
        lines = [[f'"{t}"' if c == "location" else "1" for c in spec.raw_columns] for t in texts]
        path = str(tmp_path / f"{len(spec.raw_columns)}.csv")
        _write_csv(path, spec.raw_columns, lines)
        got = [r["location"] for r in csv_ingest.read_report_files(spark, [path], spec.raw_columns).collect()]
        assert sorted(got) == sorted(t.replace('""', '"') for t in texts)


def test_a_stopped_rewrite_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.read.parquet(path).selectExpr("id + 1 AS id"), path).count() == 3
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_one_large_batch_is_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 4)
    table = BatchTable(spark, str(tmp_path / "table"), rows.schema)
    for _ in range(2):
        table.write(rows, "a")
    table.write(rows.limit(10), "b")
    assert len(list((tmp_path / "table" / f"{BATCH}=a").glob("*.parquet"))) == 4
    assert {r[0]: r[1] for r in table.read().groupBy(BATCH).count().collect()} == {"a": 1000, "b": 10}
