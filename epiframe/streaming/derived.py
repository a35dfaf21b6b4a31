"""Derived tables kept current from stored clean tables, one touched scope at a time."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.operators import series, totals, vaccination
from epiframe.plans.merge import stored_clean
from epiframe.schema import CASES, VACCINATIONS
from epiframe.sources.store import BATCH, BatchTable

# Derived updates read several stores; one lock per process serialises them
# so that the last update of a key always sees every committed batch.
UPDATE_LOCK = threading.RLock()


class KeyedTable:
    """A stored table whose rows are replaced per key.

    ``compute(scope)`` returns the fresh rows for the keys in ``scope``.  An update stores, per key, the
    list of its rows; a reader takes each key's latest list, and an empty list means that the key's rows are gone.
    """

    def __init__(self, spark: SparkSession, path: str, rows: T.StructType, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame]):
        self.keys = list(keys)
        self.rows = rows
        self.compute = compute
        lists = T.StructField("rows", T.ArrayType(rows))
        self.store = BatchTable(spark, path, T.StructType([*[rows[k] for k in self.keys], lists]))

    def update(self, scope: DataFrame) -> None:
        """Replace the rows of the keys in ``scope``; doing it twice stores the same rows again."""
        scope = scope.select(*self.keys).distinct()
        fresh = self.compute(scope).select(*self.rows.fieldNames())
        lists = fresh.groupBy(*self.keys).agg(F.collect_list(F.struct(*self.rows.fieldNames())).alias("rows"))
        number = max((int(b) for b in self.store.applied_batches()), default=0) + 1
        self.store.write(scope.join(lists, self.keys, "left"), f"{number:012d}")

    def read(self) -> DataFrame:
        latest = self.store.read().groupBy(*self.keys).agg(F.max_by("rows", BATCH).alias("rows"))
        return latest.select(F.inline("rows"))


REFLECTED_SCHEMA = T.StructType([T.StructField("location", T.StringType())])


def catch_up(tables: Sequence[KeyedTable], stores: Sequence[BatchTable], reflected: BatchTable) -> None:
    """Update tables keyed by location, in order, with all batches of ``stores`` that they do not reflect yet.

    ``reflected`` holds the locations of every batch already taken in.  It is written last, so a run that
    stops halfway is made up for by the next one.
    """
    done = reflected.applied_batches()
    pending = [store.read().where(~F.col(BATCH).isin(*done)) for store in stores if store.applied_batches() - done]
    if not pending:
        return
    touched = reduce(DataFrame.unionByName, [rows.select("location", BATCH) for rows in pending]).distinct()
    for table in tables:
        table.update(touched)
    reflected.write(touched)


def scorecard_table(spark: SparkSession, path: str, cases: BatchTable) -> KeyedTable:
    """Country scorecard rows of the touched locations, recomputed from the clean cases store."""

    def compute(scope: DataFrame) -> DataFrame:
        clean = stored_clean(cases, CASES).join(scope, "location", "left_semi")
        return totals.scorecard_rows(clean)

    probe = totals.scorecard_rows(spark.createDataFrame([], CASES.clean_schema()))
    return KeyedTable(spark, path, probe.schema, ["location"], compute)


def rollout_table(spark: SparkSession, path: str, cases: BatchTable, vax: BatchTable) -> KeyedTable:
    """Rollout rows of the touched locations, recomputed from both clean stores."""

    def compute(scope: DataFrame) -> DataFrame:
        c = stored_clean(cases, CASES).join(scope, "location", "left_semi")
        v = stored_clean(vax, VACCINATIONS).join(scope, "location", "left_semi")
        return vaccination.vaccination_rollout(c, v, None)

    probe = vaccination.vaccination_rollout(
        spark.createDataFrame([], CASES.clean_schema()), spark.createDataFrame([], VACCINATIONS.clean_schema())
    )
    return KeyedTable(spark, path, probe.schema, ["location"], compute)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("first_date", T.DateType()),
    ]
)


def alerts_table(
    spark: SparkSession, path: str, rollout: KeyedTable, thresholds: tuple[int, ...] = (50, 100)
) -> KeyedTable:
    """One alert per (location, threshold) reached, from the rollout rows of touched locations."""

    def compute(scope: DataFrame) -> DataFrame:
        rows = rollout.read().join(scope, "location", "left_semi")
        per = rows.groupBy("location").agg(
            *[F.min(F.when(F.col("doses_per_100") >= t, F.col("date"))).alias(f"t{t}") for t in thresholds]
        )
        stacked = per.select(
            "location",
            F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").alias("first_date")) for t in thresholds])).alias("a"),
        )
        return stacked.select("location", "a.threshold", "a.first_date").where(F.col("first_date").isNotNull())

    return KeyedTable(spark, path, ALERT_SCHEMA, ["location"], compute)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("new_cases", T.LongType()),
        T.StructField("new_deaths", T.LongType()),
    ]
)


def daily_sums_table(spark: SparkSession, path: str, cases: BatchTable) -> KeyedTable:
    """World daily sums of the touched dates, recomputed from the clean cases store."""

    def compute(scope: DataFrame) -> DataFrame:
        clean = stored_clean(cases, CASES).join(scope, "date", "left_semi")
        return series.daily_sums(clean)

    return KeyedTable(spark, path, DAILY_SCHEMA, ["date"], compute)


def trend_from_daily(daily: DataFrame, window: int = 7) -> DataFrame:
    """Trailing means over the stored daily sums (one row per calendar day)."""
    return series.with_moving_average(daily, window).orderBy("date")
