"""How far each location's case figures can be trusted: its defects, counted over raw and clean rows in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions import is_unparsable
from epiframe.operators.cleaning import SCORE, scored_typed
from epiframe.operators.profiling import delay_days
from epiframe.operators.series import by_location
from epiframe.schema import CASES, KEY


def location_quality_report(raw: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """One row of defect counts per location text, aggregate entities included.

    Reports of one location and day are combined first, map-side: the greatest is the clean row, and they conflict if the
    greatest and the least tuple of typed measures differ.  What is left per location is bounded by the calendar.
    """
    unparsable = sum((is_unparsable(c).cast("long") for c in CASES.measures), F.lit(0).cast("long"))
    reports = scored_typed(raw.withColumn("unparsable", unparsable), CASES, "unparsable", "release_ts")
    late = delay_days(F.col("date"), F.col("release_ts")) > max_delay_days
    measures = F.struct(*CASES.measures)
    clean_order = [SCORE, *[c for c in CASES.clean_columns if c not in KEY]]
    days = reports.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.sum("unparsable").alias("unparsable"),
        (F.min(measures) != F.max(measures)).alias("conflict"),
        F.max(F.struct(*clean_order)).alias("best"),
    )
    total = F.col("best.total_cases")
    before = F.last(total, ignorenulls=True).over(by_location().rowsBetween(Window.unboundedPreceding, -1))
    judged = days.withColumn("falling", total < before)
    number_of_days = F.count("date")
    return judged.groupBy("location").agg(
        F.sum("rows").alias("raw_rows"),
        number_of_days.alias("days"),
        (F.sum("rows") - number_of_days).alias("repeated_rows"),
        F.coalesce(F.datediff(F.max("date"), F.min("date")) + 1 - number_of_days, F.lit(0)).cast("long").alias("missing_days"),
        F.sum("late").alias("late_rows"),
        F.sum("unparsable").alias("unparsable_values"),
        F.count_if("conflict").alias("conflicting_days"),
        F.count_if((F.col("best.new_cases") < 0) | (F.col("best.new_deaths") < 0)).alias("negative_days"),
        F.count_if("falling").alias("falling_days"),
    )
