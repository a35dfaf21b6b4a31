"""Days on which a country's epidemic changed pace.

A series of log cases is split into runs that each follow a straight line.  The best split is found exactly by
dynamic programming from the end of the series.  A run's squared residuals can only grow as it gets longer, so for each
start the search ends as soon as the run alone costs more than the best split found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.cleaning import countries

SHORTEST_RUN = 14
PENALTY = 2.0
#: Costs closer than this are equal.
_SAME = 1e-9
#: Rows looked at for the end of a run at least; doubled as long as longer runs may still pay.
_FIRST_LOOK = 64
#: Starts whose costs are computed together.
_STARTS = 16


def run_costs(days: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Squared residuals of the least-squares line through the first 1, 2, ... rows, of one series or of many side by side."""
    x, y, n = days - days[..., :1], values - values[..., :1], np.arange(1, days.shape[-1] + 1)
    sx, sy = np.cumsum(x, -1), np.cumsum(y, -1)
    xx, xy, yy = np.cumsum(x * x, -1) - sx * sx / n, np.cumsum(x * y, -1) - sx * sy / n, np.cumsum(y * y, -1) - sy * sy / n
    slope = np.divide(xy, xx, out=np.zeros_like(xy), where=xx > 0)
    return np.maximum(yy - slope * xy, 0.0)


def slope(days: np.ndarray, values: np.ndarray) -> float:
    """Slope of the least-squares line."""
    x = days - days.mean()
    return float((x * (values - values.mean())).sum() / (x * x).sum())


def best_split(days: np.ndarray, values: np.ndarray, shortest: int = SHORTEST_RUN, penalty: float = PENALTY) -> list[int]:
    """First rows of all runs but the first, in the split with the least cost.

    Ties go to fewer runs, then to the earliest changes.
    """
    n = len(days)
    cost, runs, after = np.full(n + 1, np.inf), np.full(n + 1, n + 1), np.full(n + 1, n)
    cost[n], runs[n] = 0.0, 0
    look, first, near = _FIRST_LOOK, n, np.empty((0, 0))
    for start in range(n - shortest, -1, -1):
        if start < first:
            first = max(0, start + 1 - _STARTS)
            rows = np.minimum(np.arange(first, start + 1)[:, None] + np.arange(look + look // 4), n - 1)
            near = run_costs(days[rows], values[rows])
        while True:
            end = min(n, start + look)
            known = end - start <= near.shape[1]
            alone = near[start - first, : end - start] if known else run_costs(days[start:end], values[start:end])
            alone = alone[shortest - 1 :]
            total = alone + penalty + cost[start + shortest : end + 1]
            best = total.min()
            if end == n or alone[-1] + penalty > best + _SAME:
                break
            look *= 2
        # The search for the row before will end near the same place.
        look = max(_FIRST_LOOK, int(np.searchsorted(alone, best) * 1.1) + shortest)
        tied = np.flatnonzero(total <= best + _SAME) + start + shortest
        chosen = tied[np.argmin(runs[tied])]
        cost[start], runs[start], after[start] = total[chosen - start - shortest], runs[chosen] + 1, chosen
    changes, at = [], int(after[0]) if n >= shortest else n
    while at < n:
        changes.append(at)
        at = int(after[at])
    return changes


def trend_changes(clean: DataFrame, shortest: int = SHORTEST_RUN, penalty: float = PENALTY) -> DataFrame:
    """First day of every run of steady growth but a country's first, with the growth a day before and after it.

    Growth is the slope of the natural logarithm of 1 + smoothed cases (negative ones as 0) against the
    calendar day.  Runs have at least ``shortest`` rows; each costs its squared residuals plus ``penalty``.
    A task holds one country's series at a time, which the calendar bounds.
    """
    series = countries(clean).where("new_cases_smoothed IS NOT NULL").select(
        "location", "date", F.unix_date("date").cast("double").alias("day"), F.log1p(F.greatest("new_cases_smoothed", F.lit(0.0))).alias("level")
    )

    def changes(part: pa.Table) -> pa.Table:
        part = part.sort_by("day")
        days, values = part["day"].to_numpy(), part["level"].to_numpy()
        starts = best_split(days, values, shortest, penalty) if len(days) >= 2 * shortest else []
        bounds = [0, *starts, len(days)]
        slopes = [slope(days[a:b], values[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        runs = part.select(["location", "date"]).rename_columns(["location", "change_date"]).take(pa.array(starts, pa.int64()))
        return runs.append_column("growth_before", pa.array(slopes[:-1], pa.float64())).append_column("growth_after", pa.array(slopes[1:], pa.float64()))

    # The work lies in the fitting, not in the rows, so small series are not gathered in few tasks.
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
    return series.repartition(tasks, "location").groupBy("location").applyInArrow(changes, "location string, change_date date, growth_before double, growth_after double")
