"""Deduplication and typing of raw reports."""

from __future__ import annotations

import random
import re
from datetime import date

from builders import day, raw_cases, raw_vax

from epiframe.operators import cleaning, profiling
from epiframe.schema import CASES


def _by_date(df):
    return {r["date"]: r for r in df.collect()}


def test_most_complete_row_wins_and_junk_counts_as_present(spark):
    raw = raw_cases(
        spark,
        [
            {"date": day(1), "total_cases": "10.0", "new_cases": "10", "total_deaths": "1"},
            {"date": day(1), "total_cases": "99"},
            {"date": day(2), "total_cases": "n/a", "new_cases": "n/a", "total_deaths": "n/a"},
            {"date": day(2), "total_cases": "20", "new_cases": "10"},
            {"date": day(3), "total_cases": "9"},
            {"date": day(3), "total_cases": "30"},
        ],
    )
    got = _by_date(cleaning.clean_cases(raw))
    assert got[date(2021, 1, 1)]["total_cases"] == 10 and got[date(2021, 1, 1)]["new_cases"] == 10
    assert got[date(2021, 1, 1)]["total_deaths"] == 1
    assert got[date(2021, 1, 2)]["total_cases"] is None and got[date(2021, 1, 2)]["new_cases"] is None
    assert got[date(2021, 1, 3)]["total_cases"] == 30
    assert len(got) == 3
    assert profiling.date_coverage(raw).first() == (date(2021, 1, 1), date(2021, 1, 3))
    assert profiling.table_size(raw).first() == (6, 1)
    assert [tuple(r) for r in profiling.duplicate_keys(raw).collect()] == [
        ("A", day(1), 2),
        ("A", day(2), 2),
        ("A", day(3), 2),
    ]


def test_two_spellings_of_a_day_are_one_key(spark):
    raw = raw_cases(
        spark,
        [
            {"date": day(1), "total_cases": "5"},
            {"date": day(1) + " 00:00:00", "total_cases": "6", "new_cases": "1"},
        ],
    )
    rows = cleaning.clean_cases(raw).collect()
    assert len(rows) == 1 and rows[0]["total_cases"] == 6
    assert profiling.duplicate_keys(raw).count() == 0


def test_ties_break_on_typed_columns_with_null_lowest(spark):
    raw = raw_cases(
        spark,
        [
            {"date": day(1), "total_cases": "5", "population": None},
            {"date": day(1), "total_cases": "5", "population": "100"},
            {"date": day(1), "iso_code": "xaaaa", "total_cases": "5", "population": "1"},
        ],
    )
    row = cleaning.clean_cases(raw).first()
    # "XAAAA" sorts before "xaaaa", so the lower-case code wins the first tie-break.
    assert row["iso_code"] == "xaaaa" and row["population"] == 1


def test_cleaning_ignores_input_order_and_partitioning(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        rows.append(
            {
                "location": rng.choice(["A", "B", "Ç"]),
                "date": day(rng.randint(1, 20)) + rng.choice(["", " 00:00:00"]),
                "total_cases": rng.choice([None, "n/a", str(rng.randint(0, 50)), f"{rng.randint(0, 50)}.0"]),
                "new_cases": rng.choice([None, "", str(rng.randint(-3, 9))]),
                "population": rng.choice([None, "100", "200"]),
                "continent": rng.choice(["East", "West", None]),
            }
        )
    a = raw_cases(spark, rows)
    b = raw_cases(spark, list(reversed(rows))).repartition(7)
    left = sorted(map(tuple, cleaning.clean_cases(a).collect()), key=str)
    right = sorted(map(tuple, cleaning.clean_cases(b).collect()), key=str)
    assert left == right
    keys = [(r[2], r[3]) for r in left]
    assert len(keys) == len(set(keys))
    again = sorted(map(tuple, cleaning.clean_cases(a).union(cleaning.clean_cases(b)).collect()), key=str)
    assert len(again) == 2 * len(left)


def test_vaccination_cleaning_scores_its_own_columns(spark):
    raw = raw_vax(
        spark,
        [
            {"date": day(1), "new_vaccinations": "5", "total_boosters": "9", "positive_rate": "0.5"},
            {"date": day(1), "new_vaccinations": "4", "total_vaccinations": "4"},
        ],
    )
    row = cleaning.clean_vaccinations(raw).first()
    assert row["new_vaccinations"] == 4 and row["total_vaccinations"] == 4 and row["total_boosters"] is None


def test_as_of_keeps_rows_released_by_the_cutoff(spark):
    from datetime import datetime, timezone

    raw = raw_cases(
        spark,
        [
            {"date": day(1), "total_cases": "1", "release_ts": datetime(2021, 1, 2, tzinfo=timezone.utc)},
            {"date": day(1), "total_cases": "2", "new_cases": "2", "release_ts": datetime(2021, 3, 1, tzinfo=timezone.utc)},
        ],
    )
    early = cleaning.clean_cases(cleaning.as_of(raw, "2021-02-01 00:00:00")).first()
    assert early["total_cases"] == 1
    assert cleaning.clean_cases(cleaning.as_of(raw, "2020-01-01 00:00:00")).count() == 0
    assert cleaning.clean_cases(cleaning.as_of(raw, "2030-01-01 00:00:00")).first()["total_cases"] == 2


def test_typing_is_short_enough_to_be_compiled(spark, capsys):
    cleaning.scored_typed(raw_cases(spark, [{"date": day(1)}]), CASES).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM only interprets methods of more than 8000 bytes.
    assert sizes and max(sizes) < 8000
