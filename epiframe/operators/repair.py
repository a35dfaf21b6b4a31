"""Repair cumulative totals that fall, changing them as little as possible.

The never-falling series with the least squared distance to the reported one is found by pooling: wherever a total lies
below the level before it, the rows involved share their mean.  Sums stay whole numbers until the end.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.cleaning import countries

TOTALS = ("total_cases", "total_deaths")


def pooled_levels(totals: list[int]) -> list[tuple[int, int]]:
    """Runs of rows that share one level, each as the sum of its totals and its number of rows."""
    runs: list[tuple[int, int]] = []
    for total in totals:
        rows = 1
        while runs and runs[-1][0] * rows > total * runs[-1][1]:
            earlier = runs.pop()
            total, rows = total + earlier[0], rows + earlier[1]
        runs.append((total, rows))
    return runs


def repaired(totals: list[int | None]) -> tuple[list[float | None], list[float | None]]:
    """Repaired totals and their rise since the row before; NULL where the total is, and no rise on the first."""
    levels: list[float] = []
    rises: list[float | None] = []
    before = None
    for total, rows in pooled_levels([t for t in totals if t is not None]):
        levels += [total / rows] * rows
        rises.append(None if before is None else (total * before[1] - before[0] * rows) / (rows * before[1]))
        rises += [0.0] * (rows - 1)
        before = total, rows
    level, rise = iter(levels), iter(rises)
    return [None if t is None else next(level) for t in totals], [None if t is None else next(rise) for t in totals]


def repaired_totals(clean: DataFrame) -> DataFrame:
    """Each country's cumulative cases and deaths as reported and repaired, with daily counts that are never negative.

    A location is one series, whatever continents it is filed under.  A task holds one
    location's series at a time, which the calendar bounds.
    """

    def repair(part: pa.Table) -> pa.Table:
        part = part.sort_by("date")
        columns = {"location": part["location"], "date": part["date"]}
        for name in TOTALS:
            levels, rises = repaired(part[name].to_pylist())
            columns[name] = part[name]
            columns[f"repaired_{name}"] = pa.array(levels, pa.float64())
            columns[f"repaired_{name.replace('total', 'new')}"] = pa.array(rises, pa.float64())
        return pa.table(columns)

    fields = [f"{c} long, repaired_{c} double, repaired_{c.replace('total', 'new')} double" for c in TOTALS]
    series = countries(clean).select("location", "date", *[F.col(c) for c in TOTALS])
    return series.groupBy("location").applyInArrow(repair, ", ".join(["location string, date date", *fields]))
