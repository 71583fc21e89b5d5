"""Declared schemas of every input table.

Inputs are never schema-inferred: a declared schema keeps scans stable when a
file is empty or a column is all NULL, and lets Parquet prune columns.
"""

from pyspark.sql import types as T

REQUEST_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("info", T.StringType()),
])

PAGE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SOURCE_REQUEST = T.StructType([
    T.StructField("data_source", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("_id", T.LongType()),
])

CACHE_ENTRIES = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("cache_duration", T.LongType()),
    T.StructField("refresh_interval", T.LongType()),
    T.StructField("source_request", SOURCE_REQUEST),
])

FIELD_TAXONOMY = T.StructType([
    T.StructField("slug", T.StringType()),
    T.StructField("field_type", T.StringType()),
    T.StructField("description", T.StringType()),
])

ENGINE_RULES = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StructType([
        T.StructField("account_id", T.StringType())]))),
    T.StructField("exported_at", T.TimestampType()),
])

AD_ACCOUNTS = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("account_name", T.StringType()),
])

LATENCY_EXPORT = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("day", T.StringType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("avg_query_time_s", T.DoubleType()),
])

# Shared table of raw web pages (not a poll history: one fetch per page).
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

TABLES = {
    "request_log": REQUEST_LOG,
    "page_polls": PAGE_POLLS,
    "cache_entries": CACHE_ENTRIES,
    "field_taxonomy": FIELD_TAXONOMY,
    "engine_rules": ENGINE_RULES,
    "ad_accounts": AD_ACCOUNTS,
    "latency_export": LATENCY_EXPORT,
    "pages": PAGES,
}
