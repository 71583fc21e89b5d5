"""Heavy hitters, latency percentiles and distinct counts of raw request shapes.

Each is a grouped aggregate with map-side partial aggregation, or (for the
percentiles) a range-partitioned sort, so a shape holding a large share of all
requests never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.common import utc_day
from opsight.functions.fields import source_key
from opsight.operators import requests as R
from opsight.operators.ordering import SEQ, with_sequence
from opsight.session import cut_lineage

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def approx_hot_shapes(requests: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Shapes holding more than ``phi`` of all requests, with their request counts.

    Counts are exact (a partial-aggregated group-by), which meets any error
    bound ``eps``; the reporting threshold is ``phi * N``. The per-shape counts
    are materialised once; N, one scalar, is their sum.
    """
    shaped = R.request_shapes(requests)
    counts = cut_lineage(shaped.groupBy(*R.SHAPE).agg(F.count(F.lit(1)).alias("est_queries")))
    total = counts.agg(F.sum("est_queries").alias("n")).first()["n"] or 0
    return counts.where(F.col("est_queries") > F.lit(phi * total))


def approx_shape_latency_quantiles(requests: DataFrame, min_queries: int = R.DEFAULT_MIN_QUERIES) -> DataFrame:
    """Nearest-rank median, 95th and 99th percentile of elapsed ms per frequent shape.

    Rows are numbered in (shape, elapsed) order with a range-partitioned sort;
    a shape's k-th smallest value is the row at its first position + k - 1, so
    each wanted value is found by an equi-join on the position. The result is
    exact, which is within any rank tolerance.
    """
    shaped = R.request_shapes(requests).select(*R.SHAPE, "elapsed_ms")
    order = [F.col(c).asc_nulls_first() for c in R.SHAPE] + [F.col("elapsed_ms").asc_nulls_last()]
    indexed = with_sequence(shaped, order)
    per = indexed.groupBy(*R.SHAPE).agg(
        F.min(SEQ).alias("_first"), F.count("elapsed_ms").alias("n"),
        F.count(F.lit(1)).alias("_total"))
    per = per.where((F.col("_total") > min_queries) & (F.col("n") > 0))
    wanted = F.array(*[F.struct(F.lit(name).alias("_q"), F.least(
        F.greatest(F.round(F.col("n") * F.lit(q)).cast("long"), F.lit(1)), F.col("n")).alias("_k"))
        for name, q in QUANTILES.items()])
    targets = per.select(*R.SHAPE, "n", F.col("_first"), F.inline(wanted)) \
        .select(*R.SHAPE, "n", "_q", (F.col("_first") + F.col("_k") - 1).alias(SEQ))
    values = targets.join(indexed.select(SEQ, "elapsed_ms"), SEQ)
    return values.groupBy(*R.SHAPE, "n").agg(
        *[F.max(F.when(F.col("_q") == name, F.col("elapsed_ms"))).alias(name) for name in QUANTILES])


def approx_distinct_shapes(requests: DataFrame) -> DataFrame:
    """Distinct raw shapes per UTC day and source key (exact).

    Two grouped aggregates: (day, source key, shape) first, then a count per
    (day, source key). Both combine map-side, so a day or source with most
    requests is never gathered into one task. The count is exact, which meets
    any relative error bound; HyperLogLog registers miss small groups by one.
    """
    shaped = R.request_shapes(requests)
    per_shape = shaped.select(utc_day(F.col("created_at")).alias("day"),
                              source_key(F.col("data_sources")).alias("data_source"), *R.SHAPE) \
        .distinct()
    return per_shape.groupBy("day", "data_source") \
        .agg(F.count(F.lit(1)).cast("double").alias("est_shapes"))
