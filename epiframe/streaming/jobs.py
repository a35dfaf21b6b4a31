"""Streaming jobs over folders where raw report files arrive in release order.

Each job reads its source folder with a file stream, processes micro-batches
in ``foreachBatch`` and keeps its tables below ``work_dir``: Spark's
checkpoint (progress), the clean stores and the derived tables.  Calling a
job again with the same ``work_dir`` resumes where it stopped.  Jobs run with
the available-now trigger, processing what has arrived and then stopping; a
long-running deployment passes ``continuous=True`` to keep polling instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from epiframe.functions import typed_date
from epiframe.plans.merge import merge_batches, open_store, stored_clean
from epiframe.schema import CASES, VACCINATIONS, PanelSpec
from epiframe.sources.store import BATCH, BatchTable
from epiframe.streaming import derived
from epiframe.streaming.derived import UPDATE_LOCK, KeyedTable


def report_stream(spark: SparkSession, source_dir: str, spec: PanelSpec) -> DataFrame:
    """A file stream of raw reports (Parquet files with text columns and ``release_ts``)."""
    return spark.readStream.schema(spec.raw_schema()).parquet(source_dir)


class CleanUpsert:
    """foreachBatch handler: upsert a micro-batch into a clean store, then refresh derived tables."""

    def __init__(self, name: str, spec: PanelSpec, store: BatchTable, derived_tables: list[KeyedTable]):
        self.name = name
        self.spec = spec
        self.store = store
        self.derived_tables = derived_tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bid = f"{self.name}-{batch_id}"
        merge_batches(self.store, batch.withColumn(BATCH, F.lit(bid)), self.spec, [bid])
        if not self.derived_tables:
            return
        with UPDATE_LOCK:
            # The store holds one row for each location and day of the batch.
            scope = self.store.read().where(F.col(BATCH) == bid).select("location", "date")
            for table in self.derived_tables:
                table.update(scope)


def _run(stream: DataFrame, handler, checkpoint: str, continuous: bool = False):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _clean_stream(spark, source_dir, work_dir, spec, name, derived_tables=(), continuous=False):
    store = open_store(spark, f"{work_dir}/clean_{name}", spec)
    handler = CleanUpsert(name, spec, store, list(derived_tables))
    return store, _run(report_stream(spark, source_dir, spec), handler, f"{work_dir}/checkpoint_{name}", continuous)


def stream_clean_cases(
    spark: SparkSession, source_dir: str, work_dir: str, continuous: bool = False
) -> DataFrame | StreamingQuery:
    """Keep the clean cases table current from arriving case report files.

    Returns the stored table once all files are in, or the running query if ``continuous``.
    """
    store, query = _clean_stream(spark, source_dir, f"{work_dir}/clean_cases", CASES, "cases", continuous=continuous)
    return query if continuous else stored_clean(store, CASES)


def stream_clean_vaccinations(
    spark: SparkSession, source_dir: str, work_dir: str, continuous: bool = False
) -> DataFrame | StreamingQuery:
    """Keep the clean vaccinations table current, as ``stream_clean_cases`` does for cases."""
    folder = f"{work_dir}/clean_vaccinations"
    store, query = _clean_stream(spark, source_dir, folder, VACCINATIONS, "vaccinations", continuous=continuous)
    return query if continuous else stored_clean(store, VACCINATIONS)


def stream_country_scorecard(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Keep every country's scorecard current; each batch recomputes only the locations it touched."""
    work_dir = f"{work_dir}/country_scorecard"  # jobs that share a work folder keep their own progress
    cases = open_store(spark, f"{work_dir}/clean_cases", CASES)
    card = derived.scorecard_table(spark, f"{work_dir}/scorecard", cases)
    _clean_stream(spark, source_dir, work_dir, CASES, "cases", [card])
    return card.read().orderBy(F.col("total_deaths").desc(), "location", "continent")


def stream_global_daily_trend(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Keep the world daily trend current; each batch recomputes the sums of the days it touched."""
    work_dir = f"{work_dir}/global_daily_trend"  # jobs that share a work folder keep their own progress
    cases = open_store(spark, f"{work_dir}/clean_cases", CASES)
    daily = derived.daily_sums_table(spark, f"{work_dir}/daily_sums", cases)
    _clean_stream(spark, source_dir, work_dir, CASES, "cases", [daily])
    return derived.trend_from_daily(daily.read())


def _rollout_streams(spark, case_dir, vax_dir, work_dir, with_alerts: bool):
    cases = open_store(spark, f"{work_dir}/clean_cases", CASES)
    vax = open_store(spark, f"{work_dir}/clean_vaccinations", VACCINATIONS)
    rollout = derived.rollout_table(spark, f"{work_dir}/rollout", cases, vax)
    tables = [rollout]
    alerts = None
    if with_alerts:
        alerts = derived.alerts_table(spark, f"{work_dir}/alerts", rollout)
        tables.append(alerts)
    case_handler = CleanUpsert("cases", CASES, cases, [])
    vax_handler = CleanUpsert("vaccinations", VACCINATIONS, vax, [])
    writers = []
    for stream, handler, name in (
        (report_stream(spark, case_dir, CASES), case_handler, "cases"),
        (report_stream(spark, vax_dir, VACCINATIONS), vax_handler, "vaccinations"),
    ):
        writers.append(
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", f"{work_dir}/checkpoint_{name}")
            .trigger(availableNow=True)
            .start()
        )
    for w in writers:
        w.awaitTermination()
    derived.catch_up(tables, [cases, vax], BatchTable(spark, f"{work_dir}/reflected", derived.REFLECTED_SCHEMA))
    return rollout, alerts


def stream_vaccination_rollout(spark: SparkSession, case_dir: str, vax_dir: str, work_dir: str) -> DataFrame:
    """Keep every country's running doses current from case and vaccination report streams.

    A late row changes every later running total of its location, so the whole series of every location
    touched is recomputed, once for all batches of both streams that arrived since the last run.
    """
    rollout, _ = _rollout_streams(spark, case_dir, vax_dir, f"{work_dir}/vaccination_rollout", with_alerts=False)
    return rollout.read()


def stream_threshold_alerts(spark: SparkSession, case_dir: str, vax_dir: str, work_dir: str) -> DataFrame:
    """One alert per (location, threshold) reached; late rows correct an alert instead of repeating it."""
    _, alerts = _rollout_streams(spark, case_dir, vax_dir, f"{work_dir}/threshold_alerts", with_alerts=True)
    return alerts.read().orderBy("location", "threshold")


_RELEASED = T.StructType([T.StructField("location", T.StringType()), T.StructField("date", T.DateType()), T.StructField("release_ts", T.TimestampType())])
_HOURS = T.StructType([T.StructField("hour", T.LongType()), T.StructField("date", T.DateType())])
_LATE = T.StructType([*_RELEASED.fields, T.StructField("lag_days", T.IntegerType())])


class LateQuarantine:
    """foreachBatch handler diverting rows that were released too far behind the latest day reported before.

    A row's watermark is the greatest typed date among all rows released strictly earlier, whatever batch they came in.  Each batch
    stores its rows, narrowed, and the greatest date of every release hour.  Then it judges the stored rows of all batches that
    hold releases after its own first one: normally itself alone, and others only if files arrived out of order.
    """

    def __init__(self, work_dir: str, spark: SparkSession, allowed_lateness: int):
        self.allowed = allowed_lateness
        self.rows = BatchTable(spark, f"{work_dir}/rows", _RELEASED)
        self.hours = BatchTable(spark, f"{work_dir}/hours", _HOURS)
        self.late = BatchTable(spark, f"{work_dir}/quarantine", _LATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        self.rows.write(batch.select("location", typed_date("date").alias("date"), "release_ts"), name)
        stored = self.rows.read()
        own = stored.where(F.col(BATCH) == name)
        hour = F.floor(F.unix_seconds("release_ts") / F.lit(3600)).alias("hour")
        self.hours.write(own.groupBy(hour, BATCH).agg(F.max("date").alias("date")))
        first = own.agg(F.min("release_ts")).first()[0]
        if first is None:
            return
        touched = [r[0] for r in stored.where(F.col("release_ts") > F.lit(first)).select(BATCH).distinct().collect()]
        judged = stored.where(F.col(BATCH).isin([name, *touched]))
        since = judged.agg(F.min(hour)).first()[0]

        releases = stored.where(F.col("release_ts") >= F.timestamp_seconds(F.lit(since * 3600)))
        releases = releases.groupBy("release_ts", hour).agg(F.max("date").alias("date"))
        # One row per release hour since the first.
        before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = self.hours.read().groupBy("hour").agg(F.max("date").alias("date")).select("hour", F.max("date").over(before).alias("before"))
        within = Window.partitionBy("hour").orderBy(F.unix_micros("release_ts")).rangeBetween(Window.unboundedPreceding, -1)
        marks = releases.join(hours, "hour").select("release_ts", F.greatest("before", F.max("date").over(within)).alias("watermark"))
        lag = F.datediff("watermark", "date")
        self.late.write(judged.join(marks, "release_ts").withColumn("lag_days", lag).where(F.col("lag_days") > self.allowed))


def stream_late_quarantine(spark: SparkSession, source_dir: str, work_dir: str, allowed_lateness: int = 30) -> DataFrame:
    """Divert case reports more than ``allowed_lateness`` days behind the watermark to a quarantine table."""
    work_dir = f"{work_dir}/late_quarantine"
    handler = LateQuarantine(work_dir, spark, allowed_lateness)
    _run(report_stream(spark, source_dir, CASES), handler, f"{work_dir}/checkpoint")
    return handler.late.read().drop(BATCH)
