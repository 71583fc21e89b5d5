"""Replays the request log against cache entries: what would each entry's duration have saved?

Which request stores a result depends on the one that stored before it, so a model's
requests form one long chain. It is cut by calendar days. For each day a step function
tells, for every time at which the next result may be stored, what the day then adds:
results stored, their time, and when the last of them was stored. Days are computed side
by side and joined in ever longer spans. A span's function has no more steps than requests
that fall within one duration, however many requests the model has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions import fields as FF
from opsight.functions.common import MICROS_PER_DAY
from opsight.operators import models as M
from opsight.operators import requests as R
from opsight.operators.joins import join_null_safe
from opsight.operators.ordering import with_rank
from opsight.session import cut_lineage

#: Spans joined into one at a time.
JOINED = 16

#: Requests from ``due`` back to the step before store ``stored`` results taking ``ms``, the last one at ``last``.
STEPS = pa.schema([("replay", pa.int64()), ("span", pa.int64()), ("wait", pa.int64()), ("due", pa.int64()),
                   ("last", pa.int64()), ("stored", pa.int64()), ("ms", pa.float64())])
STEP_COLUMNS = "replay long, span long, wait long, due long, last long, stored long, ms double"


def day_steps(at: np.ndarray, ms: np.ndarray, wait: int) -> tuple[np.ndarray, ...]:
    """(due, last, stored, ms) for requests at the sorted times ``at``, a result lasting ``wait``."""
    count = len(at)
    jump = np.append(np.searchsorted(at, at + wait), count)
    last, stored, ms = np.append(at, 0), np.append(np.ones(count, np.int64), 0), np.append(ms, 0.0)
    # Each pass doubles how many stored results a request looks ahead.
    while (jump[:count] < count).any():
        last = np.where(jump < count, last[jump], last)
        stored, ms, jump = stored + stored[jump], ms + ms[jump], jump[jump]
    # The result before this day is older than its first request, so no later request can be the first to store.
    # Of requests at the same time only the first can store.
    reached = np.flatnonzero(np.append(True, np.diff(at) > 0))
    reached = reached[:np.searchsorted(at[reached], at[0] + wait) + 1]
    return tuple(part[reached] for part in (at, last, stored, ms))


def follow(first: tuple[np.ndarray, ...], then: tuple[np.ndarray, ...], wait: int) -> tuple[np.ndarray, ...]:
    """The steps of two spans of which one follows the other."""
    due, last, stored, ms = first
    place = np.searchsorted(then[0], last + wait)
    more = np.minimum(place, len(then[0]) - 1)
    adds = place < len(then[0])
    joined = due, np.where(adds, then[1][more], last), stored + adds * then[2][more], ms + adds * then[3][more]
    if due[-1] >= due[0] + wait:
        return joined
    # The first span may pass without storing a result; then the second starts with what was stored before both.
    reached = np.searchsorted(then[0], due[0] + wait) + 1
    return tuple(np.concatenate([a, b[:reached]]) for a, b in zip(joined, then))


def steps_of_day(requests: pa.Table) -> pa.Table:
    """The step function of one replay's requests of a day."""
    requests = requests.sort_by([("at", "ascending"), ("log_id", "ascending")])
    replay, span, wait = (requests[name][0].as_py() for name in ("replay", "span", "wait"))
    due, last, stored, ms = day_steps(requests["at"].to_numpy(), requests["ms"].to_numpy(), wait)
    fixed = [np.full(len(due), value) for value in (replay, span, wait)]
    return pa.table([*fixed, due, last, stored, ms], schema=STEPS)


def steps_of_spans(steps: pa.Table) -> pa.Table:
    """The step function of several spans of one replay."""
    steps = steps.sort_by([("span", "ascending"), ("due", "ascending")])
    replay, wait, spans = steps["replay"][0].as_py(), steps["wait"][0].as_py(), steps["span"].to_numpy()
    parts = [steps[name].to_numpy() for name in ("due", "last", "stored", "ms")]
    edges = [0, *(np.flatnonzero(np.diff(spans)) + 1), len(spans)]
    whole = tuple(part[:edges[1]] for part in parts)
    for start, end in zip(edges[1:-1], edges[2:]):
        whole = follow(whole, tuple(part[start:end] for part in parts), wait)
    fixed = [np.full(len(whole[0]), value) for value in (replay, spans[0] // JOINED, wait)]
    return pa.table([*fixed, *whole], schema=STEPS)


def replay_durations(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """(pos, cache_duration, n_requests, n_hits, saved_time_s) of each cache entry.

    An entry gets the requests whose normalised model equals its source and sorted
    fields, in order of time, then log id. The first stores a result; later ones are hits
    while it is younger than the duration, and the next one stores again. Without a
    positive duration nothing is a hit. Entries do not affect each other.
    """
    own = entries.select("pos", "cache_duration", F.col("source_request.data_source").alias("data_source"),
                         F.array_sort("source_request.fields").alias("fields"))
    asked = requests.select("log_id", F.unix_micros("created_at").alias("at"), FF.source_key(F.col("data_sources")).alias("data_source"),
                            *R.merge_columns(requests), F.coalesce("elapsed_ms", F.lit(0.0)).alias("ms"))
    models = own.select(*M.MODEL).distinct()
    asked = cut_lineage(asked.select("log_id", "at", "ms", "data_source", FF.model_fields(R.flatten_columns()).alias("fields"))
                        .join(models, M.MODEL, "left_semi"))
    totals = asked.groupBy(*M.MODEL).agg(F.count("*").alias("n"), F.sum("ms").alias("all_ms"))
    replays = with_rank(own.where("cache_duration > 0").select(*M.MODEL, "cache_duration").distinct(),
                        [*M.MODEL, "cache_duration"], "replay")

    timed = asked.join(replays, M.MODEL).select(
        "replay", F.floor(F.col("at") / MICROS_PER_DAY).alias("span"),
        # No duration needs to be longer than a thousand years.
        (F.least("cache_duration", F.lit(1000 * 366 * 86_400)) * 1_000_000).alias("wait"), "at", "log_id", "ms")
    days = asked.agg(F.min("at"), F.max("at")).first()
    steps = timed.groupBy("replay", "span").applyInArrow(steps_of_day, STEP_COLUMNS)
    first, last = (value // MICROS_PER_DAY if value is not None else 0 for value in days)
    while first != last:
        steps = steps.groupBy("replay", F.floor(F.col("span") / JOINED)).applyInArrow(steps_of_spans, STEP_COLUMNS)
        first, last = first // JOINED, last // JOINED
    stored = steps.groupBy("replay").agg(F.min_by(F.struct("stored", "ms"), "due").alias("first")).select("replay", "first.*")

    found = join_null_safe(own, totals, M.MODEL, "left")
    found = join_null_safe(found, replays.join(stored, "replay").drop("replay"), [*M.MODEL, "cache_duration"], "left")
    hits = F.coalesce(F.col("n") - F.col("stored"), F.lit(0))
    return found.select("pos", "cache_duration", F.coalesce("n", F.lit(0)).alias("n_requests"), hits.alias("n_hits"),
                        F.when(hits > 0, (F.col("all_ms") - F.col("ms")) / 1000).otherwise(0.0).alias("saved_time_s"))
