"""How requests of the last weeks compare with the cache and with the weeks before.

Requests are counted per day and raw shape before anything else, so fields are
normalised once per shape and day, and hot shapes are combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.functions import fields as FF
from opsight.functions.common import utc_day
from opsight.operators import models as M
from opsight.operators import requests as R
from opsight.session import cut_lineage

DEFAULT_DAYS = 28
SECONDS_PER_DAY = 86_400


def latest_shape_counts(requests: DataFrame, days: int) -> tuple[DataFrame, dt.date]:
    """(counts per shape of the last ``days`` UTC days, the latest day of all requests)."""
    counts = cut_lineage(R.request_shapes(requests).groupBy(utc_day(F.col("created_at")).alias("day"), *R.SHAPE)
                         .agg(F.count(F.lit(1)).alias("n")))
    last = counts.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    return counts.where(F.col("day") > F.lit(last - dt.timedelta(days=days))), last


def cache_entry_staleness(requests: DataFrame, entries: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per cache entry, requests a day of its exact model against its refreshes a day.

    The last ``days`` UTC days count, up to the latest request. Refresh figures
    are NULL for entries without a positive refresh interval.
    """
    counts, _ = latest_shape_counts(requests, days)
    used = (M.request_models(counts, keep=["day", "n"]).groupBy(*M.MODEL)
            .agg(F.sum("n").alias("n"), F.count_distinct("day").alias("used_days")))
    own = entries.select("cache_duration", "refresh_interval", "pos", F.col("source_request.data_source").alias("data_source"),
                         F.array_sort("source_request.fields").alias("fields"))
    n = F.coalesce("n", F.lit(0))
    refreshes = F.when(F.col("refresh_interval") > 0, SECONDS_PER_DAY / F.col("refresh_interval"))
    return own.join(used, M.MODEL, "left").select(
        "pos", "cache_duration", "refresh_interval", n.alias("n_requests"),
        F.coalesce("used_days", F.lit(0)).alias("days_requested"), (n / days).alias("requests_per_day"),
        refreshes.alias("refreshes_per_day"), (n / days / refreshes).alias("requests_per_refresh"))


def shape_field_drift(requests: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per source key, each field's share of requests in the last ``days`` days and in those before.

    Fields are ranked by how much their share changed. Source keys without
    requests in one of the two periods are left out.
    """
    counts, last = latest_shape_counts(requests, 2 * days)
    later = F.col("day") > F.lit(last - dt.timedelta(days=days))
    shapes = counts.select(
        FF.source_key(F.col("data_sources")).alias("data_source"), R.flatten_columns(),
        F.when(later, 0).otherwise(F.col("n")).alias("before"), F.when(later, F.col("n")).otherwise(0).alias("after"))
    totals = (shapes.groupBy("data_source").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
              .where((F.col("all_before") > 0) & (F.col("all_after") > 0)))
    per_field = (shapes.select("data_source", F.explode(FF.requested_fields(F.col("all_fields"))).alias("field"), "before", "after")
                 .groupBy("data_source", "field").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    # Shares of one source key have the same two denominators, so whole numbers rank them exactly.
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    moved = F.abs(whole("after") * whole("all_before") - whole("before") * whole("all_after"))
    before, after = F.col("before") / F.col("all_before"), F.col("after") / F.col("all_after")
    return per_field.join(totals, "data_source").select(
        "data_source", "field", before.alias("share_before"), after.alias("share_after"), (after - before).alias("change"),
        F.row_number().over(Window.partitionBy("data_source").orderBy(moved.desc(), "field")).cast("long").alias("rank"))
