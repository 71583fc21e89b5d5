"""In which order to cache recommended models: each next one saves the most time that is left.

A cached model also serves requests for fewer fields, so what a model is worth depends on
those cached before it. Requests are summed per model first, and models that the same
candidates serve are summed again. What remains is a small table of groups and candidates.

A candidate that is worth more than every other that shares a group with it keeps its
worth until its turn, as only those others could take groups from it. All such candidates
are settled in one pass, so passes are far fewer than candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.operators import models as M
from opsight.operators import requests as R
from opsight.operators.ordering import with_rank
from opsight.session import cut_lineage

#: Milliseconds as decimals: their sums are exact, so equal totals tie.
EXACT = "decimal(38,6)"


def served_by(requested: DataFrame, holders: DataFrame) -> DataFrame:
    """``requested`` with holder_fields: once for each holder of the source that has all of a requested model's fields.

    A model meets only the holders with its rarest field, not all of its source, and none where a field has no holder.
    """
    having = (holders.select("data_source", F.col("fields").alias("holder_fields"), F.explode(F.array_distinct("fields")).alias("field"))
              .where("field is not null"))
    # One number for each field in use at a source: bounded by the fields there are, not by models or requests.
    spread = (having.groupBy("data_source", "field").agg(F.count("*").alias("holders"))
              .groupBy("data_source").agg(F.map_from_entries(F.collect_list(F.struct("field", "holders"))).alias("spread")))
    by_spread = F.transform("fields", lambda field: F.struct(F.coalesce(F.col("spread")[field], F.lit(0)).alias("holders"), field.alias("field")))
    # Generated, as a filter on a plain column would work the field out again.
    rarest = requested.join(F.broadcast(spread), "data_source").select(
        *requested.columns, F.inline(F.filter(F.array(F.array_min(by_spread)), lambda least: least["holders"] > 0)))
    return (rarest.join(having, ["data_source", "field"])
            .where(F.size(F.array_except("fields", "holder_fields")) == 0).select(*requested.columns, "holder_fields"))


def shape_totals(requests: DataFrame) -> DataFrame:
    """The measures of each raw request shape, however rare, and its exact milliseconds."""
    return R.request_shape_stats(requests, F.coalesce(F.sum(F.col("elapsed_ms").cast(EXACT)), F.lit(0)).cast(EXACT).alias("ms"))


def model_totals(shapes: DataFrame) -> DataFrame:
    """Requests and their exact milliseconds per model, from ``shape_totals``."""
    return (M.request_models(shapes, keep=["total_queries", "ms"]).groupBy(*M.MODEL)
            .agg(F.sum("total_queries").alias("n"), F.sum("ms").cast(EXACT).alias("ms")))


def settle(shares: DataFrame) -> DataFrame:
    """(candidate, n, ms): what each candidate newly serves when the most valuable goes first.

    ``shares`` has a row for each group of requests and candidate that serves it, with the
    group's requests and time. Of equal candidates the smaller number goes first. Those
    that would add no time are left out.
    """
    settled = []
    while True:
        worth = shares.groupBy("candidate").agg(F.sum("n").alias("all_n"), F.sum("ms").cast(EXACT).alias("all_ms")).where("all_ms > 0")
        rivals = shares.join(worth, "candidate")
        first = rivals.groupBy("group").agg(F.min_by("candidate", F.struct(-F.col("all_ms"), "candidate")).alias("first"))
        wins = (rivals.join(first, "group").groupBy("candidate", "all_n", "all_ms")
                .agg(F.bool_and(F.col("first") == F.col("candidate")).alias("wins")).where("wins"))
        won = cut_lineage(wins.select("candidate", F.col("all_n").alias("n"), F.col("all_ms").alias("ms")))
        settled.append(won)
        if won.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        served = shares.join(won.select("candidate"), "candidate", "left_semi").select("group").distinct()
        shares = cut_lineage(shares.join(served, "group", "left_anti"))


def priority_plan(requests: DataFrame, uncached: DataFrame, entries: DataFrame) -> DataFrame:
    """(rank, data_source, fields, n_requests, served_time_s) of each uncached model that saves time.

    A model serves the requests of its source whose fields it has. Requests that a cache
    entry serves already are left out; each other one counts for the first model that
    serves it. Ties go to the smaller source, then the smaller fields.
    """
    return plan_of_shapes(shape_totals(requests), uncached, entries)


def plan_of_shapes(shapes: DataFrame, uncached: DataFrame, entries: DataFrame) -> DataFrame:
    """``priority_plan`` of requests summed by ``shape_totals``.

    Most models are requested once and no candidate serves them, so only those that one
    does serve are compared with the cache entries.
    """
    candidates = with_rank(M.distinct_models(uncached), M.MODEL, "candidate")
    numbered = candidates.select("data_source", F.col("fields").alias("holder_fields"), "candidate")
    wanted = cut_lineage(served_by(model_totals(shapes), candidates.select(*M.MODEL)).join(numbered, ["data_source", "holder_fields"])
                         .groupBy(*M.MODEL, "n", "ms").agg(F.sort_array(F.collect_list("candidate")).alias("group")))
    cached = entries.select("source_request.data_source", "source_request.fields").distinct()
    left = wanted.join(served_by(wanted.select(*M.MODEL), cached).select(*M.MODEL).distinct(), M.MODEL, "left_anti")
    groups = left.groupBy("group").agg(F.sum("n").alias("n"), F.sum("ms").cast(EXACT).alias("ms"))
    shares = cut_lineage(groups.select("group", F.explode("group").alias("candidate"), "n", "ms"))
    ranked = with_rank(settle(shares).join(candidates, "candidate"), [F.desc("ms"), F.col("candidate")], "rank")
    return ranked.select("rank", *M.MODEL, F.col("n").alias("n_requests"), (F.col("ms").cast("double") / 1000).alias("served_time_s"))
