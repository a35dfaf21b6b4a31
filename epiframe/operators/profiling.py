"""Reports over raw report tables: coverage, size, repeats, entities, junk and lateness.

These read every raw row (repeats and aggregate entities included) and never
block cleaning; they tell the analyst what the export looks like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.functions import is_unparsable, lenient_double, lenient_long, typed_date
from epiframe.schema import CASES, PanelSpec

_DAY_MICROS = 86_400_000_000


def date_coverage(raw: DataFrame) -> DataFrame:
    """First and last typed report day; one row of NULLs for an empty table."""
    d = typed_date("date")
    return raw.agg(F.min(d).alias("dataset_start_date"), F.max(d).alias("dataset_end_date"))


def table_size(raw: DataFrame) -> DataFrame:
    """Row count with repeats, and distinct non-NULL location texts (aggregates included)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("location").alias("distinct_locations"),
    )


def duplicate_keys(raw: DataFrame, keys: Sequence[str] = ("location", "date")) -> DataFrame:
    """Raw keys (verbatim text) held by more than one row, with how many rows hold each."""
    counted = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_for_same_day"))
    return counted.where(F.col("rows_for_same_day") > 1).orderBy(
        F.col("rows_for_same_day").desc(), *keys
    )


def aggregate_entities(raw: DataFrame) -> DataFrame:
    """Distinct locations occurring in at least one row with a NULL continent."""
    return raw.where(F.col("continent").isNull()).select("location").distinct().orderBy("location")


def _bad_cells(columns: Sequence[str]) -> Column:
    """Array of (column_name, raw_value) for the present texts that do not type as numbers."""
    cells = F.array(
        *[
            F.when(is_unparsable(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c in columns
        ]
    )
    return F.filter(cells, lambda x: x.isNotNull())


def flag_unparsable(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raw rows holding at least one unparsable number text, verbatim, with their bad cells.

    This is what a quarantine table stores: the offending rows as received,
    plus ``bad_cells`` naming each offending column and its text.
    """
    flagged = raw.withColumn("bad_cells", _bad_cells(columns))
    return flagged.where(F.size("bad_cells") > 0)


def unparsable_counts(flagged: DataFrame) -> DataFrame:
    """Per (column_name, raw_value): rows holding that text in that column, and distinct locations."""
    cells = flagged.select("location", F.explode("bad_cells").alias("cell"))
    return (
        cells.select("cell.column_name", "cell.raw_value", "location")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("location").alias("locations"))
        .orderBy("column_name", F.col("occurrences").desc(), "raw_value")
    )


def unparsable_values(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column_name, raw_value) of present texts that do not type as numbers.

    Only offending cells are exploded, so the work after the scan is
    proportional to the junk, not to rows times columns.
    """
    return unparsable_counts(flag_unparsable(raw, columns))


def delay_days(date_col: Column, release_col: Column) -> Column:
    """Whole days from UTC midnight of the typed date to the release time, rounded down."""
    micros = F.unix_micros(release_col) - F.unix_date(date_col).cast("long") * F.lit(_DAY_MICROS)
    return F.floor(micros / F.lit(_DAY_MICROS)).cast("int")


def late_reports(raw: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Raw rows published more than ``max_delay_days`` whole days after the day they describe."""
    typed = raw.select("location", typed_date("date").alias("date"), "release_ts")
    with_delay = typed.withColumn("delay_days", delay_days(F.col("date"), F.col("release_ts")))
    return with_delay.where(F.col("delay_days") > max_delay_days)


def iso_code_conflicts(raw: DataFrame) -> DataFrame:
    """Locations whose raw rows carry two or more distinct iso_code texts."""
    per = (
        raw.where(F.col("location").isNotNull() & F.col("iso_code").isNotNull())
        .groupBy("location", "iso_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = per.groupBy("location").agg(
        F.sort_array(F.collect_list("iso_code")).alias("codes"), F.sum("n").alias("rows")
    )
    return out.where(F.size("codes") >= 2).orderBy("location")


def conflicting_duplicates(raw: DataFrame, spec: PanelSpec = CASES) -> DataFrame:
    """Location-days whose repeated reports disagree on some typed measure (NULL equals NULL).

    Counting versions is two grouped counts, both combined map-side, so a key
    republished many times never gathers its copies in one task.
    """
    typed = raw.select(
        "location",
        typed_date("date").alias("date"),
        *[(lenient_long(c) if c in spec.counts else lenient_double(c)).alias(c) for c in spec.measures],
    )
    versions = typed.groupBy("location", "date", *spec.measures).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("location", "date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("versions") >= 2).orderBy("location", "date")
