"""Daily latency series: the platform's exported series, its gaps, and its
reconciliation with daily latency computed from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_FORMAT = "dd/MM/yyyy"


def scan_daily_latency(export: DataFrame) -> DataFrame:
    """Drop the leftover index; parse day-first dates (NULL when they do not parse)."""
    return export.select(F.try_to_date(F.col("day"), DAY_FORMAT).alias("day"),
                         "data_source", "avg_query_time_s")


def latency_series_gaps(series: DataFrame) -> DataFrame:
    """Days strictly between a source's first and last day that have no row.

    Per source, the span [min, max] is expanded to its days (one row per day of
    the span, which grows with time, not with data volume) and anti-joined with
    the days present.
    """
    days = series.where(F.col("day").isNotNull()).select("data_source", "day").distinct()
    spans = days.groupBy("data_source").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    every = spans.select("data_source", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return every.join(days, ["data_source", "day"], "left_anti")


def latency_export_reconciliation(series: DataFrame, computed: DataFrame) -> DataFrame:
    """Exported vs computed mean seconds per (day, source); diff = computed - exported."""
    exp = series.where(F.col("day").isNotNull())
    comp = computed.select("day", "data_source", F.col("avg_query_time_s").alias("computed_s"))
    return exp.join(comp, ["day", "data_source"], "left").select(
        "day", "data_source", F.col("avg_query_time_s").alias("exported_s"), "computed_s",
        (F.col("computed_s") - F.col("avg_query_time_s")).alias("diff_s"))
