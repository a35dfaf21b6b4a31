"""Deduplicate raw reports to one typed row per (location, day).

Among repeated reports of a key the most complete one wins: the row with most
non-NULL raw texts among the scored columns (junk text counts as present).
Ties go to the greatest typed output columns in schema order, NULL lowest,
which makes the choice a total order and the result independent of input order
and partitioning.

The choice is a ``max`` over a struct of (score, typed columns...) grouped by
the key.  Unlike a ``row_number`` window it is an ordinary aggregate, so Spark
combines repeated reports map-side before the shuffle: a key republished
thousands of times (one location can hold a large share of all rows) ships one
partial row per task instead of every copy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.functions import completeness_score, lenient_doubles, lenient_longs, typed_date
from epiframe.schema import CASES, LABEL_COLUMNS, VACCINATIONS, PanelSpec

SCORE = "completeness"


def scored_typed(raw: DataFrame, spec: PanelSpec, *extra: str) -> DataFrame:
    """Raw reports typed to the clean schema, with their completeness score and any ``extra`` columns as they are."""
    typed = raw.select(
        *LABEL_COLUMNS,
        typed_date("date").alias("date"),
        lenient_longs(spec.counts).alias("_counts"),
        lenient_doubles(spec.doubles).alias("_doubles"),
        completeness_score(spec.scored).alias(SCORE),
        *extra,
    )
    counts = [F.col("_counts")[i].alias(c) for i, c in enumerate(spec.counts)]
    doubles = [F.col("_doubles")[i].alias(c) for i, c in enumerate(spec.doubles)]
    return typed.select(*LABEL_COLUMNS, "date", *counts, *doubles, SCORE, *extra)


def keep_best(scored: DataFrame, spec: PanelSpec, keep_score: bool = False) -> DataFrame:
    """One row per (location, date): the greatest (score, typed columns...) tuple.

    ``scored`` holds typed columns plus the score, e.g. from :func:`scored_typed`
    or a stored table that kept its score.
    """
    order = [SCORE, *[c for c in spec.clean_columns if c not in ("location", "date")]]
    best = scored.groupBy("location", "date").agg(F.max(F.struct(*order)).alias("_best"))
    out = [F.col(f"_best.{c}").alias(c) if c not in ("location", "date") else F.col(c) for c in spec.clean_columns]
    if keep_score:
        out.append(F.col(f"_best.{SCORE}").alias(SCORE))
    return best.select(*out)


def clean_panel(raw: DataFrame, spec: PanelSpec, keep_score: bool = False) -> DataFrame:
    return keep_best(scored_typed(raw, spec), spec, keep_score)


def clean_cases(raw: DataFrame, keep_score: bool = False) -> DataFrame:
    """Clean cases table (18 typed columns), one most complete row per (location, date).

    Aggregate entities (NULL continent) stay; callers filter for countries.
    """
    return clean_panel(raw, CASES, keep_score)


def clean_vaccinations(raw: DataFrame, keep_score: bool = False) -> DataFrame:
    """Clean vaccinations table (10 typed columns), one most complete row per (location, date)."""
    return clean_panel(raw, VACCINATIONS, keep_score)


def utc_instant(cutoff: str | datetime) -> datetime:
    """A cutoff given as UTC text ('2022-07-01 00:00:00') or datetime, as an aware UTC datetime."""
    if isinstance(cutoff, str):
        cutoff = datetime.fromisoformat(cutoff)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    return cutoff.astimezone(timezone.utc)


def as_of(raw: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Raw reports published at or before ``cutoff``, whatever the session time zone."""
    return raw.where(F.col("release_ts") <= F.lit(utc_instant(cutoff)))


def countries(clean: DataFrame) -> DataFrame:
    """Rows of countries: aggregate entities carry a NULL continent."""
    return clean.where(F.col("continent").isNotNull())
