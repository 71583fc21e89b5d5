"""Link monitor jobs over a history of page polls."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from opsight.operators import links as L
from opsight.session import fresh_dir
from opsight.sources import files
from opsight.sources.tables import read_page_polls, read_pages


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}" if "://" in root else os.path.join(root, name)


def snapshots(spark: SparkSession, data_dir: str, class_token: str | None = L.DEFAULT_CLASS) -> DataFrame:
    """Usable polls (copies once) with their ordered product links."""
    return L.link_snapshots(read_page_polls(spark, data_dir), class_token)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product anchor per usable poll, in document order."""
    return L.page_links(snapshots(spark, data_dir))


def link_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product slug of each extracted link."""
    return L.link_slugs(page_links(spark, data_dir))


def link_snapshots(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append each usable poll's snapshot to the snapshot table, once per poll.

    Polls already in the table are skipped, so re-running the job on the same
    or a grown history appends only new polls.
    """
    path = output_dir or fresh_dir(spark, "link_snapshots")
    snaps = snapshots(spark, data_dir)
    if files.path_exists(spark, path):
        snaps = snaps.join(spark.read.parquet(path).select("poll_id"), "poll_id", "left_anti")
    snaps.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product links absent from the site's previous usable poll."""
    return L.new_links(L.snapshots_with_previous(snapshots(spark, data_dir)))


def alert_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per poll that found new product links."""
    return L.alert_digests(L.snapshots_with_previous(snapshots(spark, data_dir)))


def link_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole job: write snapshots, the latest snapshot per site and alert messages."""
    root = output_dir or fresh_dir(spark, "link_alerts")
    snaps = files.write_table(snapshots(spark, data_dir), _sub(root, "snapshots"))
    files.write_table(L.current_link_snapshots(snaps), _sub(root, "current_snapshots"))
    paired = L.snapshots_with_previous(snaps)
    return files.write_table(L.alert_digests(paired), _sub(root, "alerts"))


def current_link_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot of product links per site."""
    return L.current_link_snapshots(snapshots(spark, data_dir))


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and link: first and last listing, polls listing it, times new."""
    return L.link_history(L.snapshots_with_previous(snapshots(spark, data_dir)))


def product_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and product link: when it was listed, for how many polls, and when it was gone."""
    return L.listing_spells(snapshots(spark, data_dir))


def site_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: polls, failures, error statuses, pages without links, longest gap."""
    polls = read_page_polls(spark, data_dir)
    return L.site_poll_health(polls, L.link_snapshots(polls))


def page_anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor's link of each page of the shared ``pages`` table, in document order."""
    return L.page_anchor_links(read_pages(spark, data_dir))
