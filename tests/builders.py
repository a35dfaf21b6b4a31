"""Small raw tables built by tests: every measure is text, unspecified columns are NULL."""

from __future__ import annotations

from datetime import datetime, timezone

from epiframe.schema import CASES, VACCINATIONS

RELEASE = datetime(2021, 6, 1, tzinfo=timezone.utc)


def _rows(spec, rows, with_release):
    cols = list(spec.raw_columns)
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("iso_code", "XAAAA")
        r.setdefault("location", "A")
        r.setdefault("continent", "East")
        vals = [None if r.get(c) is None else str(r.get(c)) for c in cols]
        if with_release:
            vals.append(r.get("release_ts", RELEASE))
        out.append(tuple(vals))
    return out


def raw_cases(spark, rows, with_release=True):
    return spark.createDataFrame(_rows(CASES, rows, with_release), CASES.raw_schema(with_release))


def raw_vax(spark, rows, with_release=True):
    return spark.createDataFrame(_rows(VACCINATIONS, rows, with_release), VACCINATIONS.raw_schema(with_release))


def day(n: int) -> str:
    """Day n of January 2021 (n may run past 31 into February)."""
    from datetime import date, timedelta

    return (date(2021, 1, 1) + timedelta(days=n - 1)).isoformat()
