"""Request log ingest: land the raw log as a clean, day-partitioned table.

Rows are parsed once; documents that are not JSON objects go to a quarantine
table with their original text. Redelivered copies are dropped by log_id. For
the day-partitioned write rows are then brought together by day, so that each
task writes into a few day folders only, while large days are split over
several tasks. Range partitioning would do both in one shuffle, but samples its
input first and so would read and parse the whole log twice.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.common import utc_day
from opsight.functions.requests import ATTRIBUTE_NAMES, request_attribute_columns
from opsight.session import fresh_dir
from opsight.sources.tables import read_request_log

INGEST_COLUMNS = ["log_id", "day", "created_at", *ATTRIBUTE_NAMES]
QUARANTINE_COLUMNS = ["log_id", "created_at", "info"]


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


def parse_for_ingest(log: DataFrame) -> DataFrame:
    """Parsed rows with day and parse flag (copies still present).

    The original text is kept only for documents that did not parse, so the
    shuffle carries the text of quarantined rows alone.
    """
    parsed = log.select("log_id", utc_day(F.col("created_at")).alias("day"), "created_at",
                        *request_attribute_columns(F.col("info")), "info")
    return parsed.withColumn("info", F.when(~F.col("parsed"), F.col("info")))


def distinct_parsed(log: DataFrame) -> DataFrame:
    """Parsed rows, one per log_id."""
    return parse_for_ingest(log).dropDuplicates(["log_id"])


def split_parsed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine) of parsed rows; the requests are brought together by day."""
    good = rows.where(F.col("parsed")).select(*INGEST_COLUMNS).hint("rebalance", "day")
    bad = rows.where(~F.col("parsed")).select(*QUARANTINE_COLUMNS)
    return good, bad


def ingest_tables(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine) of a batch of log rows, each one row per log_id."""
    return split_parsed(distinct_parsed(log))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The landed request table, columns in their documented order."""
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


def request_log_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write parsed requests partitioned by day and the quarantine.

    Both tables are replaced as a whole, so a rerun or a restart after a stop
    yields the same tables. Returns the parsed requests read back.
    """
    root = output_dir or fresh_dir(spark, "request_log_ingest")
    rows = distinct_parsed(read_request_log(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split_parsed(rows)
        good.write.mode("overwrite").partitionBy("day").parquet(_sub(root, "requests"))
        bad.write.mode("overwrite").parquet(_sub(root, "quarantine"))
    finally:
        rows.unpersist()
    return read_ingested(spark, _sub(root, "requests"))


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantined documents of an ingest run."""
    return spark.read.parquet(_sub(output_dir, "quarantine"))
