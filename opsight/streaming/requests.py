"""Streaming request-log jobs: ingest, slow request report, daily latency.

All three read the log in landing order and count each log_id once even when a
redelivered copy lands in a later micro-batch or after a restart.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.common import utc_day
from opsight.functions.fields import source_key
from opsight.operators import requests as R
from opsight.plans.ingest import INGEST_COLUMNS, QUARANTINE_COLUMNS, parse_for_ingest
from opsight.session import fresh_dir
from opsight.sources.files import path_exists
from opsight.streaming.common import join_path, read_table_stream, run_to_completion

DEFAULT_LATENESS = "7 days"


def _start(stream: DataFrame, sink, checkpoint: str, mode: str, available_now: bool,
           processing_time: str):
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# -- ingest -----------------------------------------------------------------

def start_request_log_ingest(spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             processing_time: str = "1 minute"):
    """Land each micro-batch into the day-partitioned request table and the quarantine.

    The tables themselves are the de-duplication state: a batch's rows are
    anti-joined on (day, log_id) with what was already landed (a copy shares
    its original's created_at, so only the batch's days are read), which also
    makes a replayed batch a no-op.
    """
    requests_path = join_path(output_dir, "requests")
    quarantine_path = join_path(output_dir, "quarantine")
    log = read_table_stream(spark, data_dir, "request_log", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = parse_for_ingest(batch).dropDuplicates(["log_id"]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The batch's days: bounded by the calendar, and the only
            # partitions of the landed table a copy can sit in.
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            good = rows.where(F.col("parsed")).select(*INGEST_COLUMNS)
            bad = rows.where(~F.col("parsed")).select(*QUARANTINE_COLUMNS)
            if days and path_exists(spark, requests_path):
                landed = spark.read.parquet(requests_path).where(F.col("day").isin(days)).select("day", "log_id")
                good = good.join(landed, ["day", "log_id"], "left_anti")
            if path_exists(spark, quarantine_path):
                bad = bad.join(spark.read.parquet(quarantine_path).select("log_id"), "log_id", "left_anti")
            good.write.mode("append").partitionBy("day").parquet(requests_path)
            bad.write.mode("append").parquet(quarantine_path)
        finally:
            rows.unpersist()

    return _start(log, sink, checkpoint, "append", available_now, processing_time)


def stream_request_log_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over the rows available now; return the landed table."""
    root = output_dir or fresh_dir(spark, "stream_request_log_ingest")
    run_to_completion(start_request_log_ingest(spark, data_dir, root, join_path(root, "_checkpoint"),
                                               max_files_per_trigger))
    path = join_path(root, "requests")
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], "log_id bigint, created_at timestamp, info string")
        return parse_for_ingest(empty).select(*INGEST_COLUMNS)
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


# -- slow request report ----------------------------------------------------

def start_slow_request_report(spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True,
                              processing_time: str = "1 minute"):
    """Keep per-shape measures as checkpointed aggregation state and publish the
    ranked report after every micro-batch.

    De-duplication keeps every seen log_id in the state store (no lateness bound
    is known for copies), so run it with the RocksDB state store provider.
    """
    report_path = join_path(output_dir, "report")
    log = read_table_stream(spark, data_dir, "request_log", max_files_per_trigger)
    stats = R.request_shapes(R.successful_rows(log).dropDuplicates(["log_id"])) \
        .groupBy(*R.SHAPE).agg(*R.shape_measures(F.col("elapsed_ms")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = R.rank_slow_shapes(R.hot_slow_shapes(batch))
        report.write.mode("overwrite").parquet(report_path)

    return _start(stats, publish, checkpoint, "complete", available_now, processing_time)


def stream_slow_request_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the report stream over the rows available now; return the published report."""
    root = output_dir or fresh_dir(spark, "stream_slow_request_report")
    run_to_completion(start_slow_request_report(spark, data_dir, root, join_path(root, "_checkpoint"),
                                                max_files_per_trigger))
    return spark.read.parquet(join_path(root, "report"))


# -- daily latency ----------------------------------------------------------

def start_daily_source_latency(spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str,
                               lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                               available_now: bool = True, processing_time: str = "1 minute"):
    """Per-day state with an event-time watermark of ``lateness``.

    Copies are dropped within the watermark, rows up to ``lateness`` late update
    their own day, and state of older days is evicted. Each batch appends the
    days it changed, tagged with the batch id; the view keeps the latest.
    """
    updates_path = join_path(output_dir, "updates")
    log = read_table_stream(spark, data_dir, "request_log", max_files_per_trigger)
    rows = R.successful_rows(log).withWatermark("created_at", lateness) \
        .dropDuplicatesWithinWatermark(["log_id"])
    n = F.count(F.lit(1))
    daily = rows.groupBy(F.window("created_at", "1 day").alias("w"),
                         source_key(F.col("data_sources")).alias("data_source")) \
        .agg(n.alias("total_queries"), (F.sum("elapsed_ms") / 1000 / n).alias("avg_query_time_s"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(utc_day(F.col("w.start")).alias("day"), "data_source", "total_queries",
                     "avg_query_time_s", F.lit(batch_id).cast("long").alias("version")) \
            .write.mode("append").parquet(updates_path)

    return _start(daily, sink, checkpoint, "update", available_now, processing_time)


def current_daily_latency(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest update of every (day, source key) written by the daily latency stream."""
    path = join_path(output_dir, "updates")
    schema = "day date, data_source string, total_queries bigint, avg_query_time_s double"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    latest = F.max_by(F.struct("total_queries", "avg_query_time_s"), "version")
    return spark.read.parquet(path).groupBy("day", "data_source").agg(latest.alias("_r")) \
        .select("day", "data_source", "_r.total_queries", "_r.avg_query_time_s")


def stream_daily_source_latency(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily latency stream over the rows available now; return its view."""
    root = output_dir or fresh_dir(spark, "stream_daily_source_latency")
    run_to_completion(start_daily_source_latency(spark, data_dir, root, join_path(root, "_checkpoint"),
                                                 max_files_per_trigger=max_files_per_trigger))
    return current_daily_latency(spark, root)
