"""Request log operators: parse, filter, shape and measure logged requests.

The log holds one JSON document per platform request; redelivered requests
appear again as exact copies of the whole row, so every operator counts a
``log_id`` once. Filters on the stored columns run before parsing so Parquet
can skip data; parsing happens before de-duplication so the shuffle carries
the few extracted attributes rather than the document text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.common import utc_day, utc_timestamp
from opsight.functions.fields import source_key
from opsight.functions.requests import is_json_object, request_attribute_columns
from opsight.operators.ordering import with_rank

DEFAULT_SYSTEM = "production_data"
DEFAULT_STATUS = "successful"
DEFAULT_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_MIN_QUERIES = 50
DEFAULT_MIN_SLOW = 5
SLOW_MS = 20_000

SHAPE = ["data_sources", "base", "extra"]
MEASURES = ["total_time_elapsed_s", "total_queries", "total_queries_over_20s",
            "avg_query_time_s", "max_query_time_s", "min_query_time_s"]


def distinct_log_rows(df: DataFrame) -> DataFrame:
    """One row per ``log_id``. Copies are whole-row equal, so any one is kept."""
    return df.dropDuplicates(["log_id"])


def scan_tracking_log(log: DataFrame) -> DataFrame:
    """Typed rows of the log, one per log_id, flagging documents that are JSON objects."""
    valid = is_json_object(F.col("info"))
    return distinct_log_rows(
        log.select("log_id", "created_at", "ingested_at", valid.alias("info_valid"), "info"))


def parse_requests(log: DataFrame, *more: Column) -> DataFrame:
    """log_id, created_at, parsed and the request attributes, per log row (copies kept), with ``more`` columns."""
    return log.select("log_id", "created_at", *request_attribute_columns(F.col("info")), *more)


def request_attributes(log: DataFrame) -> DataFrame:
    """One row per log_id with the attributes read from its document."""
    return distinct_log_rows(parse_requests(log))


REQUEST_COLUMNS = ["log_id", "created_at", "data_sources", "base_fields", "request_fields",
                   "comparison_fields", "elapsed_ms"]


def successful_rows(log: DataFrame, system: str = DEFAULT_SYSTEM, status: str = DEFAULT_STATUS,
                    cutoff: str | dt.datetime = DEFAULT_CUTOFF, more: Sequence[Column] = ()) -> DataFrame:
    """Log rows of ``system`` with ``status`` created strictly after ``cutoff``
    (copies still present), with ``more`` columns of the log.

    Comparisons are exact (case and white space count). The cutoff filter is on
    a stored column and reaches the Parquet scan.
    """
    recent = log.where(F.col("created_at") > utc_timestamp(cutoff))
    parsed = parse_requests(recent, *more).where(
        (F.col("system") == F.lit(system)) & (F.col("status") == F.lit(status)))
    return parsed.select(*REQUEST_COLUMNS, *parsed.columns[len(parsed.columns) - len(more):])


def successful_requests(log: DataFrame, system: str = DEFAULT_SYSTEM,
                        status: str = DEFAULT_STATUS,
                        cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Successful requests, one row per log_id (see ``successful_rows``)."""
    return distinct_log_rows(successful_rows(log, system, status, cutoff))


def merge_columns(df: DataFrame) -> list[Column]:
    """base and extra of a request: subrequest fields plus the nested extra lists."""
    base = F.array_compact("base_fields")
    extras = F.filter(F.array(F.col("request_fields"), F.array_compact("comparison_fields")),
                      lambda x: x.isNotNull())
    extra = F.when(F.col("base_fields").isNull(), F.lit(None)).otherwise(extras)
    return [base.alias("base"), extra.alias("extra")]


def merge_field_lists(requests: DataFrame) -> DataFrame:
    """Raw shape parts of each request: sources, compacted base, nested extra lists."""
    return requests.select("log_id", "data_sources", *merge_columns(requests))


def flatten_columns() -> Column:
    """``all_fields``: base then each extra list, NULL elements removed."""
    flat = F.array_compact(F.concat(F.col("base"), F.flatten(F.col("extra"))))
    return F.when(F.col("base").isNull(), F.lit(None)).otherwise(flat).alias("all_fields")


def flatten_fields(merged: DataFrame) -> DataFrame:
    """One ordered list of field slugs per request (NULL when the base list is)."""
    return merged.select("log_id", "data_sources", flatten_columns())


def shape_measures(elapsed: Column) -> list[Column]:
    """The six latency measures of a group of requests with ``elapsed`` in ms."""
    total = F.sum(elapsed)
    n = F.count(F.lit(1))
    return [
        (total / 1000).alias("total_time_elapsed_s"),
        n.alias("total_queries"),
        F.count_if(elapsed > SLOW_MS).alias("total_queries_over_20s"),
        (total / 1000 / n).alias("avg_query_time_s"),
        (F.max(elapsed) / 1000).alias("max_query_time_s"),
        (F.min(elapsed) / 1000).alias("min_query_time_s"),
    ]


def request_shapes(requests: DataFrame) -> DataFrame:
    """Successful requests with their raw shape (data_sources, base, extra)."""
    return requests.select("log_id", "created_at", "data_sources", *merge_columns(requests),
                           "elapsed_ms")


def request_shape_stats(requests: DataFrame, *more: Column) -> DataFrame:
    """Six latency measures per raw shape, grouped exactly (order and nesting count), with ``more`` aggregates.

    A hash aggregate with map-side partial aggregation: a hot shape is combined
    in every task before the shuffle.
    """
    shaped = request_shapes(requests)
    return shaped.groupBy(*SHAPE).agg(*shape_measures(F.col("elapsed_ms")), *more)


def hot_slow_shapes(stats: DataFrame, min_queries: int = DEFAULT_MIN_QUERIES,
                    min_slow: int = DEFAULT_MIN_SLOW) -> DataFrame:
    """Shapes with more than ``min_queries`` requests and more than ``min_slow`` slow ones."""
    return stats.where((F.col("total_queries") > min_queries)
                       & (F.col("total_queries_over_20s") > min_slow))


def rank_slow_shapes(shapes: DataFrame) -> DataFrame:
    """Rank by sources ascending (NULL last), then mean time descending (NULL last)."""
    order = [F.col("data_sources").asc_nulls_last(), F.col("avg_query_time_s").desc_nulls_last()]
    return with_rank(shapes, order, "rank", tie_cols=["data_sources", "avg_query_time_s"])


def source_keys(requests: DataFrame) -> DataFrame:
    """One source key per request: sorted, trimmed sources joined by ', '."""
    return requests.select("log_id", source_key(F.col("data_sources")).alias("data_source"))


def daily_source_latency(requests: DataFrame) -> DataFrame:
    """Requests and mean seconds per UTC day and source key."""
    n = F.count(F.lit(1))
    return (requests
            .select(utc_day(F.col("created_at")).alias("day"),
                    source_key(F.col("data_sources")).alias("data_source"), "elapsed_ms")
            .groupBy("day", "data_source")
            .agg(n.alias("total_queries"),
                 (F.sum("elapsed_ms") / 1000 / n).alias("avg_query_time_s")))


def slow_request_report(log: DataFrame, min_queries: int = DEFAULT_MIN_QUERIES,
                        min_slow: int = DEFAULT_MIN_SLOW, **filters) -> DataFrame:
    """Frequent, slow production request shapes with their measures, ranked."""
    stats = request_shape_stats(successful_requests(log, **filters))
    return rank_slow_shapes(hot_slow_shapes(stats, min_queries, min_slow))


