"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of part files). Every reader applies the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsight.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


#: Session setting: deal rows of the log and of pages to this many partitions before parsing. Unset: as scanned.
SCAN_PARTITIONS = "spark.opsight.scanPartitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Deal rows to ``SCAN_PARTITIONS`` partitions where that is set.

    Of use when a table is one file with one row group, which Parquet cannot
    split and a single task would parse.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log."""
    return spread_scan(read_table(spark, data_dir, "request_log"))


def read_page_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page polls."""
    return spread_scan(read_table(spark, data_dir, "page_polls"))


def read_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache tool's export as a table."""
    return read_table(spark, data_dir, "cache_entries")


def read_field_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field taxonomy lookup."""
    return read_table(spark, data_dir, "field_taxonomy")


def read_engine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rule export."""
    return read_table(spark, data_dir, "engine_rules")


def read_ad_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account table."""
    return read_table(spark, data_dir, "ad_accounts")


def read_latency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported daily latency series."""
    return read_table(spark, data_dir, "latency_export")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared table of raw web pages."""
    return spread_scan(read_table(spark, data_dir, "pages"))
