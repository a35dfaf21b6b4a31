"""What the clean table said at earlier moments: its versions, and how complete a day's count was after so many days.

Both follow the best report of each location and day as reports come out.  Cleaning keeps the greatest report by a
total order, so the state at any moment is a running maximum along the releases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.cleaning import SCORE, scored_typed
from epiframe.operators.profiling import delay_days
from epiframe.schema import CASES, KEY, PanelSpec

_DAY_MICROS = 86_400_000_000


def _by_key(moment: str) -> Window:
    return Window.partitionBy(*KEY).orderBy(moment)


def _best_so_far(scored: DataFrame, moment: str, spec: PanelSpec) -> DataFrame:
    """One row per key and ``moment``, with ``best``: the score and values of the report that cleaning keeps by then.

    Reports of one moment are combined before the shuffle, as repeated reports of a key can be many.
    """
    order = [SCORE, *[c for c in spec.clean_columns if c not in KEY]]
    reports = scored.groupBy(*KEY, moment).agg(F.max(F.struct(*order)).alias("best"))
    until_now = _by_key(moment).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return reports.withColumn("best", F.max("best").over(until_now))


def clean_history(raw: DataFrame, spec: PanelSpec = CASES) -> DataFrame:
    """Every version of each clean row, with the period in which it held.

    ``valid_from`` is the release that brought the values, ``valid_to`` the next version's (NULL for the last).  A release
    that changes no value opens no version.  Reports without a release time were never public and are left out.
    """
    typed = scored_typed(raw, spec, "release_ts").where(F.col("release_ts").isNotNull())
    values = F.struct(*[F.col(f"best.{c}") for c in spec.clean_columns if c not in KEY])
    states = _best_so_far(typed, "release_ts", spec).select(*KEY, "release_ts", values.alias("best"))
    changed = ~F.col("best").eqNullSafe(F.lag("best").over(_by_key("release_ts")))
    versions = states.withColumn("changed", changed).where("changed")
    return versions.select(
        *[F.col(c if c in KEY else f"best.{c}").alias(c) for c in spec.clean_columns],
        F.col("release_ts").alias("valid_from"),
        F.lead("release_ts").over(_by_key("release_ts")).alias("valid_to"),
    )


def reporting_completeness(raw: DataFrame, longest_delay: int = 56) -> DataFrame:
    """Share of each country's final new cases that was public 0 to ``longest_delay`` days after the day they describe.

    A delay of ``d`` days ends at midnight UTC after the d-th day.  Only days older than the longest delay at the time of the
    latest release count, so that every row has had the same time.  A day not yet reported counts as 0 cases.
    """
    latest = raw.agg(F.max(F.unix_micros("release_ts"))).first()[0]
    last_day = None if latest is None else latest // _DAY_MICROS - longest_delay - 1
    # A release at midnight still belongs to the day that ends there.
    after = delay_days(F.col("date"), F.col("release_ts") - F.expr("INTERVAL '0.000001' SECOND"))
    never = F.lit(longest_delay + 1)
    typed = scored_typed(raw, CASES, "release_ts").where(F.unix_date("date") <= F.lit(last_day))
    typed = typed.withColumn("delay", F.coalesce(F.least(F.greatest(after, F.lit(0)), never), never))

    known = F.coalesce(F.col("best.new_cases"), F.lit(0))
    steps = _best_so_far(typed, "delay", CASES).select(
        "location",
        "delay",
        (known - F.coalesce(F.lag(known).over(_by_key("delay")), F.lit(0))).alias("rise"),
        F.max("best").over(Window.partitionBy(*KEY)).alias("final"),
    )
    counted = steps.where("final.continent IS NOT NULL AND final.new_cases IS NOT NULL")
    # The rises of a day add up to its final count, so a location's sums need no second look at its rows.
    rises = counted.groupBy("location", "delay").agg(F.sum("rise").alias("rise"))
    curves = rises.groupBy("location").agg(F.collect_list(F.struct("delay", "rise")).alias("rises"), F.sum("rise").alias("final_cases"))
    days = curves.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest_delay))).alias("delay_days"))
    public = F.filter("rises", lambda r: r["delay"] <= F.col("delay_days"))
    return days.select(
        "location",
        "delay_days",
        F.aggregate(public, F.lit(0).cast("long"), lambda total, r: total + r["rise"]).alias("known_cases"),
        "final_cases",
    ).withColumn("known_pct", F.lit(100.0) * F.col("known_cases") / F.nullif("final_cases", F.lit(0)))
