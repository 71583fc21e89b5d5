"""How many requests run at once, hour by hour.

Each request is two changes: one more runs from its start, one less from its end.
Changes are summed per instant, and a running total over the instants gives the number
running at each. The total is carried from one range of time to the next, so neither
one task nor a join of overlapping requests has to see the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators.ordering import with_running_total
from opsight.operators.requests import SLOW_MS

MICROS_PER_HOUR = 3_600_000_000


def hourly_load(attributes: DataFrame) -> DataFrame:
    """(hour, n_started, n_over_20s, avg_query_time_s, peak_running) of each UTC hour in which a request starts.

    All parsed requests with a positive time count, whatever their status. A request runs
    from its start until before its end. ``peak_running`` is the greatest number running
    at the start of any request of the hour, with those that began earlier.
    """
    start = F.unix_micros("created_at")
    length = F.greatest(F.round(F.col("elapsed_ms") * 1000).cast("long"), F.lit(1))
    change = lambda at, by, ms: F.struct(at.alias("at"), F.lit(by).alias("change"), ms.alias("ms"))
    changes = attributes.where(F.col("parsed") & (F.col("elapsed_ms") > 0)).select(F.inline(F.array(
        change(start, 1, F.col("elapsed_ms")), change(start + length, -1, F.lit(None).cast("double")))))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), F.count("ms").alias("started"), F.sum("ms").alias("ms"),
                                         F.count_if(F.col("ms") > SLOW_MS).alias("slow"))
    running = with_running_total(instants, "at", "change", "running").where("started > 0")
    hour = F.timestamp_micros(F.col("at") - F.pmod("at", F.lit(MICROS_PER_HOUR))).alias("hour")
    return running.groupBy(hour).agg(
        F.sum("started").alias("n_started"), F.sum("slow").alias("n_over_20s"),
        (F.sum("ms") / F.sum("started") / 1000).alias("avg_query_time_s"), F.max("running").alias("peak_running"))
