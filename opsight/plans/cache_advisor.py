"""Cache advisor jobs: slow request report, cache models and recommendations,
field profile, cache export audit and configuration output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.operators import cache as C
from opsight.operators import models as M
from opsight.operators import requests as R
from opsight.operators import sketches as S
from opsight.operators import trends as T
from opsight.operators.load import hourly_load
from opsight.operators.ordering import with_rank
from opsight.operators.priority import plan_of_shapes, shape_totals
from opsight.operators.replay import replay_durations
from opsight.session import cut_lineage, fresh_dir
from opsight.sources import files
from opsight.sources.tables import read_cache_entries, read_field_taxonomy, read_request_log


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or fresh_dir(spark, name)


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


# -- request log ------------------------------------------------------------

def scan_tracking_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows, one per log_id, with a flag for documents that are JSON objects."""
    return R.scan_tracking_log(read_request_log(spark, data_dir))


def request_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per log_id with status, system, sources, field lists and elapsed ms."""
    return R.request_attributes(read_request_log(spark, data_dir))


def successful_requests(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Successful production requests after the cutoff, one per log_id."""
    return R.successful_requests(read_request_log(spark, data_dir), **filters)


def merge_field_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shape parts of each successful request: sources, base list, extra lists."""
    return R.merge_field_lists(successful_requests(spark, data_dir))


def flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat, ordered list of field slugs per successful request."""
    return R.flatten_fields(merge_field_lists(spark, data_dir))


def request_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six latency measures per raw request shape."""
    return R.request_shape_stats(successful_requests(spark, data_dir))


def hot_slow_shapes(spark: SparkSession, data_dir: str, min_queries: int = R.DEFAULT_MIN_QUERIES,
                    min_slow: int = R.DEFAULT_MIN_SLOW) -> DataFrame:
    """Shapes with more than ``min_queries`` requests and ``min_slow`` slow ones."""
    return R.hot_slow_shapes(request_shape_stats(spark, data_dir), min_queries, min_slow)


def rank_slow_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent slow shapes ranked by sources, then mean time from slowest."""
    return R.rank_slow_shapes(hot_slow_shapes(spark, data_dir))


def slow_request_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: log -> ranked frequent, slow shapes, written as a Parquet table."""
    report = R.slow_request_report(read_request_log(spark, data_dir))
    return files.write_table(report, _out(spark, output_dir, "slow_request_report"))


def source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source key of each successful request."""
    return R.source_keys(successful_requests(spark, data_dir))


def daily_source_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and mean seconds per UTC day and source key."""
    return R.daily_source_latency(successful_requests(spark, data_dir))


def approx_hot_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes holding more than 0.1 % of successful requests, with their counts."""
    return S.approx_hot_shapes(successful_requests(spark, data_dir))


def approx_shape_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile latency per frequent shape."""
    return S.approx_shape_latency_quantiles(successful_requests(spark, data_dir))


def approx_distinct_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw shapes per UTC day and source key."""
    return S.approx_distinct_shapes(successful_requests(spark, data_dir))


def hourly_request_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: requests started, slow ones, mean time, and the most that ran at once."""
    return hourly_load(request_attributes(spark, data_dir))


# -- cache models -----------------------------------------------------------

def request_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent slow shapes normalised to cache models (source key, field set)."""
    return M.request_models(hot_slow_shapes(spark, data_dir))


def uncached_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested models with no exactly equal cache entry."""
    return M.uncached_models(request_models(spark, data_dir), read_cache_entries(spark, data_dir))


def cached_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested models the cache already holds."""
    return M.cached_models(request_models(spark, data_dir), read_cache_entries(spark, data_dir))


def validated_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested models flagged valid when every field is a known slug."""
    return M.validated_models(request_models(spark, data_dir), read_field_taxonomy(spark, data_dir))


def classify_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested models' fields split into dimensions and metrics."""
    return M.classify_fields(request_models(spark, data_dir), read_field_taxonomy(spark, data_dir))


def validation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validation request document per distinct requested model."""
    return M.validation_requests(request_models(spark, data_dir))


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct source keys of requested models."""
    return M.distinct_sources(request_models(spark, data_dir))


def dimension_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dimension lists requested per source key."""
    return M.dimension_sets(classify_fields(spark, data_dir))


def recommended_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations without writing the configuration."""
    return M.cache_recommendations(request_models(spark, data_dir), read_cache_entries(spark, data_dir),
                                   read_field_taxonomy(spark, data_dir))


def cache_recommendations(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: recommended models, with the configuration written as JSON lines.

    Returns the recommendation table (written as Parquet beside the
    configuration) read back.
    """
    root = _out(spark, output_dir, "cache_recommendations")
    recs = files.write_table(recommended_models(spark, data_dir), _sub(root, "recommendations"))
    files.write_cache_config(recs.select(*M.MODEL), _sub(root, "config"))
    return recs


def models_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended models ranked by (data_source, fields): the configuration order."""
    return with_rank(recommended_models(spark, data_dir).select(*M.MODEL), ["data_source", "fields"], "rank")


def write_cache_config(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the recommended configuration and return it read back."""
    path = _out(spark, output_dir, "cache_config")
    files.write_cache_config(recommended_models(spark, data_dir), path)
    return files.read_cache_config(spark, path)


def request_field_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: per model dimensions, metrics and validity, plus side tables of
    distinct sources, dimension sets and validation requests."""
    root = _out(spark, output_dir, "request_field_profile")
    models = cut_lineage(request_models(spark, data_dir))
    taxonomy = read_field_taxonomy(spark, data_dir)
    distinct = M.distinct_models(models)
    prof = M.field_profile(distinct, taxonomy, M.MODEL) \
        .select(*M.MODEL, "dimensions", "metrics", "is_valid", "unknown_fields")
    profile = files.write_table(prof, _sub(root, "profile"))
    files.write_table(M.distinct_sources(models), _sub(root, "sources"))
    files.write_table(profile.select("data_source", "dimensions").distinct(), _sub(root, "dimension_sets"))
    files.write_table(M.validation_requests(models), _sub(root, "validation_requests"))
    return profile


def superset_covered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncached models a cache entry of their source covers with more fields."""
    return M.superset_covered_models(request_models(spark, data_dir), read_cache_entries(spark, data_dir))


def uncached_slow_time_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source key: frequent slow shapes and the time the cache does not serve."""
    return M.uncached_slow_time_by_source(hot_slow_shapes(spark, data_dir), read_cache_entries(spark, data_dir))


def cache_config_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge recommended models into the cache export.

    The written table has the export's columns and can be the next run's cache
    table; returns position, source, fields and whether the entry is new.
    """
    entries = read_cache_entries(spark, data_dir)
    max_pos = entries.agg(F.max("pos").alias("m")).first()["m"]
    merged = M.cache_config_upsert(entries, recommended_models(spark, data_dir), max_pos)
    written = files.write_table(merged, _out(spark, output_dir, "cache_config_upsert"))
    return written.select("pos", "source_request.data_source", "source_request.fields", "is_new")


# -- cache export -----------------------------------------------------------

def scan_cache_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries with the source request's members as columns."""
    return C.scan_cache_models(read_cache_entries(spark, data_dir))


def model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cache entry's identity: source, sorted fields and their JSON signature."""
    return M.model_signatures(read_cache_entries(spark, data_dir))


def previous_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cache entry's signature and that of the entry before it."""
    return C.previous_model(read_cache_entries(spark, data_dir))


def number_cache_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential ids of cache entries in file order."""
    return C.number_cache_models(read_cache_entries(spark, data_dir))


def duplicate_cache_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache entries repeating an earlier entry's source and fields."""
    return C.duplicate_cache_models(read_cache_entries(spark, data_dir))


def added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields each cache entry has that the entry before it lacks."""
    return C.added_fields(read_cache_entries(spark, data_dir))


def cache_duplicate_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: redundant cache entry ids, written as a table."""
    dups = C.cache_duplicate_audit(read_cache_entries(spark, data_dir))
    return files.write_table(dups, _out(spark, output_dir, "cache_duplicate_audit"))


def csv_request_models(spark: SparkSession, csv_path: str) -> DataFrame:
    """Models from an exported CSV of request shapes (the file-based route)."""
    return M.csv_request_models(files.read_request_csv(spark, csv_path))


def cache_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and time each cache entry's exact model serves (zeros: unused entries)."""
    return M.cache_entry_usage(request_shape_stats(spark, data_dir), read_cache_entries(spark, data_dir))


def cache_priority_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended models in the order in which caching them saves most request time.

    The log is read once: both the recommended models and what they serve come from its request shapes.
    """
    entries = read_cache_entries(spark, data_dir)
    shapes = cut_lineage(shape_totals(successful_requests(spark, data_dir)))
    return plan_of_shapes(shapes, M.uncached_models(M.request_models(R.hot_slow_shapes(shapes)), entries), entries)


def company_cache_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recommended model, the companies that request it, how often and for how long."""
    return M.company_requests(read_request_log(spark, data_dir), uncached_models(spark, data_dir))


def cache_duration_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cache entry: requests, and the hits and time its duration would have saved."""
    return replay_durations(successful_requests(spark, data_dir), read_cache_entries(spark, data_dir))


def cache_entry_staleness(spark: SparkSession, data_dir: str, days: int = T.DEFAULT_DAYS) -> DataFrame:
    """Each cache entry's requests a day against its refreshes a day, to tune durations."""
    return T.cache_entry_staleness(successful_requests(spark, data_dir), read_cache_entries(spark, data_dir), days)


def shape_field_drift(spark: SparkSession, data_dir: str, days: int = T.DEFAULT_DAYS) -> DataFrame:
    """Per source key, the fields whose share of requests changed most between two periods."""
    return T.shape_field_drift(successful_requests(spark, data_dir), days)


def refresh_cache_export(spark: SparkSession, export_path: str, log_table: str, output_path: str) -> DataFrame:
    """Whole job on the caching tool's own file: write its next configuration and return it.

    Redundant entries go, recommended models follow, and ids count from 1. ``log_table``
    is the name under which the catalog knows the request log. The output has the form of
    the input, one JSON array in order; run on its own output, the job changes nothing.
    """
    entries = files.read_cache_export_json(spark, export_path)
    models = M.request_models(R.hot_slow_shapes(R.request_shape_stats(R.successful_requests(spark.table(log_table)))))
    refreshed = C.refresh_export(entries, M.uncached_models(models, entries))
    source_request = F.struct(*M.MODEL, "_id").alias("source_request")
    files.write_json_document(refreshed.select("_id", "cache_duration", "refresh_interval", source_request), ["_id"], output_path)
    return C.scan_cache_models(files.read_cache_export_json(spark, output_path)).select(
        "_id", "cache_duration", "refresh_interval", *M.MODEL)


def stamped_cache_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the cache export with sequential ids stamped in; return it read back."""
    path = _out(spark, output_dir, "stamped_cache_export")
    files.write_cache_export(C.stamp_cache_ids(read_cache_entries(spark, data_dir)), path)
    return files.read_cache_export_lines(spark, path)
