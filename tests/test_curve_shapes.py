"""Similar epidemics and trend changes against plain versions that try everything."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from builders import day, raw_cases
from epiframe.operators import segmentation
from epiframe.operators.cleaning import clean_cases
from epiframe.sources.tables import read_case_reports


def plain_distance(a, b):
    least = {(-1, -1): 0.0}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            before = min(least.get(p, math.inf) for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
            least[i, j] = before + (x - y) ** 2
    return math.sqrt(least[len(a) - 1, len(b) - 1])


def plain_neighbours(rows, k):
    weeks = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.continent is not None and r.new_cases_smoothed is not None:
            weeks[r.location][r.date - timedelta(days=r.date.weekday())].append(r.new_cases_smoothed)
    curves = {}
    for location, values in weeks.items():
        curve = np.array([sum(v) / len(v) for _, v in sorted(values.items())])
        if curve.max() - curve.min() > 1e-9:
            curves[location] = (curve - curve.mean()) / curve.std()
    out = {}
    for name in curves:
        ranked = sorted((round(plain_distance(curves[name], curves[other]), 9), other) for other in curves if other != name)
        out |= {(name, rank): (other, distance) for rank, (distance, other) in enumerate(ranked[:k], 1)}
    return out


def residual(days, values):
    fitted = np.polyval(np.polyfit(days, values, 1), days)
    return float(((values - fitted) ** 2).sum())


def test_best_split_equals_trying_every_split():
    rng = random.Random(6)
    for _ in range(25):
        n = rng.randint(3, 13)
        days = np.array(sorted(rng.sample(range(30), n)), dtype=float)
        values = np.array([rng.choice([0.0, 1.0, 4.0]) * d / 5 + rng.choice([0, 0, 3]) for d in days])
        splits = []
        for size in range(n // 3):
            for changes in itertools.combinations(range(1, n), size):
                bounds = [0, *changes, n]
                runs = list(zip(bounds, bounds[1:]))
                if all(b - a >= 3 for a, b in runs):
                    splits.append((round(sum(residual(days[a:b], values[a:b]) + 0.5 for a, b in runs), 6), size, list(changes)))
        assert segmentation.best_split(days, values, shortest=3, penalty=0.5) == min(splits)[2]


def test_early_end_of_the_search_changes_nothing(monkeypatch):
    rng = np.random.default_rng(9)
    days = np.arange(400.0)
    values = np.abs(np.cumsum(rng.normal(0, 0.2, 400)))
    looked = segmentation.best_split(days, values)
    monkeypatch.setattr(segmentation, "_FIRST_LOOK", 10_000)
    assert looked == segmentation.best_split(days, values) and looked


def test_growth_before_and_after_a_change(spark):
    # Cases grow by 10% a day for 20 days and then fall by 5% a day.
    levels = [0.1 * d for d in range(20)] + [2.0 - 0.05 * d for d in range(20)]
    rows = [{"location": "A", "date": day(d + 1), "new_cases_smoothed": math.expm1(v)} for d, v in enumerate(levels)]
    rows += [{"location": "Short", "date": day(d + 1), "new_cases_smoothed": d % 2 * 90} for d in range(27)]
    got = segmentation.trend_changes(clean_cases(raw_cases(spark, rows)), penalty=0.001).collect()
    assert [(r.location, str(r.change_date), round(r.growth_before, 6), round(r.growth_after, 6)) for r in got] == [("A", day(21), 0.1, -0.05)]


def test_costs_of_many_series_are_computed_side_by_side():
    days = np.cumsum(np.random.default_rng(5).integers(1, 3, (3, 40)), axis=1).astype(float)
    values = np.random.default_rng(6).normal(size=(3, 40))
    assert np.array_equal(segmentation.run_costs(days, values), [segmentation.run_costs(d, v) for d, v in zip(days, values, strict=True)])
