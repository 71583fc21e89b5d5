"""Daily latency jobs: the exported series, its gaps and its reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import latency as T
from opsight.operators import requests as R
from opsight.sources.tables import read_latency_export, read_request_log


def scan_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported daily latency series with day-first dates parsed."""
    return T.scan_daily_latency(read_latency_export(spark, data_dir))


def latency_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing inside each source's exported series."""
    return T.latency_series_gaps(scan_daily_latency(spark, data_dir))


def latency_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported daily latency next to latency computed from the log."""
    computed = R.daily_source_latency(R.successful_requests(read_request_log(spark, data_dir)))
    return T.latency_export_reconciliation(scan_daily_latency(spark, data_dir), computed)
