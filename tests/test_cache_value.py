"""Caching order, cache durations and hourly load against plain-Python versions, on made-up and given logs."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from opsight.functions import fields as FF
from opsight.operators import models as M
from opsight.operators import requests as R
from opsight.operators.load import hourly_load
from opsight.operators.priority import priority_plan, served_by
from opsight.operators.replay import replay_durations
from opsight.plans import cache_advisor
from opsight.sources.tables import read_cache_entries

REQUESTS = ("log_id long, created_at timestamp, data_sources array<string>, base_fields array<string>, "
            "request_fields array<string>, comparison_fields array<string>, elapsed_ms double")
ENTRIES = "pos long, cache_duration long, refresh_interval long, source_request struct<data_source:string,fields:array<string>,_id:long>"
MODELS = "data_source string, fields array<string>"
START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
FIXED = ["account_id", "date"]


def requests(spark, rows):
    """Requests of (seconds after the start, source, fields, milliseconds)."""
    return spark.createDataFrame([(i, START + dt.timedelta(seconds=s), [source], fields, None, None, ms)
                                  for i, (s, source, fields, ms) in enumerate(rows)], REQUESTS)


def entries(spark, rows):
    """Cache entries of (duration, source, fields)."""
    return spark.createDataFrame([(i, duration, None, (source, None if fields is None else fields + FIXED, None))
                                  for i, (duration, source, fields) in enumerate(rows)], ENTRIES)


def modelled(log):
    """(source, fields, micros, log id, milliseconds) of each request."""
    rows = log.select("log_id", "created_at", "data_sources", *R.merge_columns(log), "elapsed_ms")
    rows = rows.select(FF.source_key(F.col("data_sources")).alias("s"), FF.model_fields(R.flatten_columns()).alias("f"),
                       F.unix_micros("created_at").alias("at"), "log_id", "elapsed_ms")
    return [(r.s, tuple(r.f), r.at, r.log_id, r.elapsed_ms or 0.0) for r in rows.collect()]


def greedy(log, uncached, cached):
    """The caching order by trying every candidate in every round."""
    held = [(r.source_request.data_source, set(r.source_request.fields or ())) for r in cached.collect()]
    serves = lambda holder, row: holder[0] == row[0] and set(row[1]) <= set(holder[1])
    left = [row for row in modelled(log) if not any(serves(h, row) for h in held)]
    candidates, out = sorted({(r.data_source, tuple(r.fields)) for r in uncached.collect()}), []
    while candidates:
        worth = {c: round(sum(row[4] for row in left if serves(c, row)), 6) for c in candidates}
        best = min(candidates, key=lambda c: (-worth[c], c))
        if worth[best] <= 0:
            break
        out.append((len(out) + 1, *best, sum(serves(best, row) for row in left), round(worth[best] / 1000, 6)))
        left = [row for row in left if not serves(best, row)]
        candidates.remove(best)
    return out


def replayed(log, cached):
    """Hits and saved seconds of each entry by walking through its requests."""
    by_model, out = defaultdict(list), {}
    for source, fields, *request in modelled(log):
        by_model[source, fields].append(request)
    for r in cached.collect():
        own = sorted(by_model[r.source_request.data_source, tuple(sorted(r.source_request.fields or ()))])
        stored, hits, saved = None, 0, 0.0
        for at, _, ms in own:
            if stored is not None and at - stored < (r.cache_duration or 0) * 1_000_000:
                hits, saved = hits + 1, saved + ms
            else:
                stored = at
        out[r.pos] = (len(own), hits, round(saved / 1000, 6))
    return out


def plan(df):
    return sorted((r.rank, r.data_source, tuple(r.fields), r.n_requests, round(r.served_time_s, 6)) for r in df.collect())


def hits(df):
    return {r.pos: (r.n_requests, r.n_hits, round(r.saved_time_s, 6)) for r in df.collect()}


def test_a_wider_model_leaves_less_for_the_next(spark):
    log = requests(spark, [(0, "a", ["x"], 50.0), (1, "a", ["y"], 40.0), (2, "a", ["x", "y"], 30.0), (3, "a", ["x", "y"], None),
                           (4, "a", ["z"], 45.0), (5, "b", ["x"], 45.0), (6, "a", ["held"], 900.0), (7, "b", ["q"], None)])
    models = spark.createDataFrame([(s, sorted(f + FIXED)) for s, f in
                                    [("a", ["x"]), ("a", ["x", "y"]), ("a", ["x", "y"]), ("a", ["z"]), ("b", ["x"]), ("b", ["q"]), ("c", ["x"])]], MODELS)
    got = plan(priority_plan(log, models, entries(spark, [(60, "a", ["held", "more"]), (60, "b", None)])))
    assert got == [(1, "a", ("account_id", "date", "x", "y"), 4, 0.12), (2, "a", ("account_id", "date", "z"), 1, 0.045),
                   (3, "b", ("account_id", "date", "x"), 1, 0.045)]


def test_order_equals_trying_every_candidate(spark):
    rng = random.Random(7)
    some = lambda most: rng.sample("abcdefgh", rng.randrange(1, most))
    log = requests(spark, [(i, rng.choice("st"), some(4), rng.choice([1.0, 2.5, 0.1, None])) for i in range(400)])
    models = spark.createDataFrame([(rng.choice("st"), sorted(some(7) + FIXED)) for _ in range(40)], MODELS)
    cached = entries(spark, [(60, "s", ["a", "b"]), (60, "t", ["c"])])
    assert plan(priority_plan(log, models, cached)) == greedy(log, models, cached)
    assert priority_plan(log.limit(0), models, cached).count() == priority_plan(log, models.limit(0), cached).count() == 0


def test_the_caching_order_reads_the_log_once(spark, data_root, monkeypatch):
    reads, read = [], cache_advisor.read_request_log
    monkeypatch.setattr(cache_advisor, "read_request_log", lambda *where: reads.append(where) or read(*where))
    cache_advisor.cache_priority_plan(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(reads) == 1


def test_holders_have_every_field_of_a_model(spark):
    models = spark.createDataFrame([("a", ["x"], 1), ("a", ["x", "y"], 2), ("a", ["y", "z"], 3), ("b", ["x"], 4), ("c", ["x"], 5)], MODELS + ", n long")
    holders = spark.createDataFrame([("a", ["y", None, "x"]), ("a", ["x", "x"]), ("a", None), ("b", []), (None, ["x"]), ("c", ["x", "w"])], MODELS)
    got = sorted((r.n, r.data_source, r.fields, r.holder_fields[0]) for r in served_by(models, holders).collect())
    assert got == [(1, "a", ["x"], "x"), (1, "a", ["x"], "y"), (2, "a", ["x", "y"], "y"), (5, "c", ["x"], "x")]


def test_a_result_serves_until_its_duration_ends(spark):
    log = requests(spark, [(s, "a", ["x"], 1000.0 + s) for s in (0, 5, 9, 10, 19, 20, 86_400, 86_405, 86_409, 86_410)] + [(0, "a", ["x"], None)])
    cached = entries(spark, [(10, "a", ["x"]), (None, "a", ["x"]), (0, "a", ["x"]), (10, "a", ["y"]), (10, "b", None), (2**60, "a", ["x"])])
    # Stored at 0, 10, 20, 86400 and 86410 seconds; of the two requests at 0 the one with the smaller id stores.
    assert hits(replay_durations(log, cached)) == {
        0: (11, 6, 177.847), 1: (11, 0, 0.0), 2: (11, 0, 0.0), 3: (0, 0, 0.0), 4: (0, 0, 0.0), 5: (11, 10, 354.687)}


def test_replay_equals_walking_through_the_log(spark):
    rng = random.Random(8)
    log = requests(spark, [(rng.choice([rng.randrange(40 * 86_400), rng.randrange(5000)]), "a", [rng.choice("xxxy")], rng.randrange(9) / 2)
                           for _ in range(3000)])
    durations = [1, 30, 600, 3600, 86_399, 86_400, 86_401, 200_000, 3_000_000, 9_000_000]
    cached = entries(spark, [(d, "a", [f]) for d in durations for f in "xy"])
    got = hits(replay_durations(log, cached))
    assert got == replayed(log, cached)
    for field in (0, 1):  # A longer duration never gives fewer hits.
        found = [got[2 * i + field][1] for i in range(len(durations))]
        assert found == sorted(found) and found[0] < found[-1]
    assert hits(replay_durations(log.limit(0), cached)) == {pos: (0, 0, 0.0) for pos in got}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    log, cached = cache_advisor.successful_requests(spark, data), read_cache_entries(spark, data)
    assert hits(cache_advisor.cache_duration_replay(spark, data)) == replayed(log, cached)
    assert plan(cache_advisor.cache_priority_plan(spark, data)) == greedy(log, cache_advisor.uncached_models(spark, data), cached)


def test_requests_running_at_once(spark):
    hour = 3600
    rows = [(0, 3_000_000.0), (10, 5.0), (10, 25_000.0), (35, 1.0), (35.5, 20_000.0), (hour, 1.0), (hour + 1, None), (hour + 2, 0.0),
            (hour + 3, -4.0), (2 * hour - 1, 2000.0), (2 * hour, 1.0), (2 * hour + 1, 1.0)]
    table = spark.createDataFrame([(i, START + dt.timedelta(seconds=s), True, ms) for i, (s, ms) in enumerate(rows)]
                                  + [(99, START, False, 7.0), (98, START, None, None)],
                                  "log_id long, created_at timestamp, parsed boolean, elapsed_ms double")
    # At 10 s three run; at 35 s the one of 25 s has just ended.
    got = sorted((r.hour.hour, r.n_started, r.n_over_20s, round(r.avg_query_time_s, 6), r.peak_running) for r in hourly_load(table).collect())
    assert got == [(0, 5, 2, 609.0012, 3), (1, 2, 0, 1.0005, 1), (2, 2, 0, 0.001, 2)]
    assert hourly_load(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_equals_counting_overlaps(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rows = [(r.at, r.at + round(r.elapsed_ms * 1000)) for r in cache_advisor.request_attributes(spark, data)
            .where("parsed and elapsed_ms > 0").select(F.unix_micros("created_at").alias("at"), "elapsed_ms").collect()]
    changes, running, peak = Counter(), 0, defaultdict(int)
    for start, end in rows:
        changes[start] += 1
        changes[end] -= 1
    starts = {start for start, _ in rows}
    for at in sorted(changes):
        running += changes[at]
        if at in starts:
            peak[at // 3_600_000_000] = max(peak[at // 3_600_000_000], running)
    got = cache_advisor.hourly_request_load(spark, data).select((F.unix_micros("hour") / 3_600_000_000).cast("long").alias("h"), "peak_running", "n_started")
    assert {r.h: r.peak_running for r in got.collect()} == dict(peak)
    assert got.agg(F.sum("n_started")).first()[0] == len(rows)


def test_requests_of_a_model_by_company(spark):
    # Request documents made up for the test.
    scopes = ['{"company_id":7}', '{"company_id":7}', '{"company_id":"7"}', '{"company_id":7.5}', '{"company_id":99999999999999999999}', "{}",
              "null", '{"company_id":-8}', '{"company_id":null}']
    info = ('{"status":"successful","request":{"origin":{"system":"production_data"},"scope":%s,"subrequests":[{"properties":'
            '{"data_sources":["a"]},"fields":["%s"]}]},"metrics_internal":{"executor_time_elapsed":%s}}')
    rows = [(i, START, START, info % (scope, "x", 20_000 + i)) for i, scope in enumerate(scopes)]
    rows += [rows[0], (50, START, START, info % (scopes[0], "other", 5)), (51, START, START, info % (scopes[0], "x", "null"))]
    log = spark.createDataFrame(rows, "log_id long, created_at timestamp, ingested_at timestamp, info string")
    models = spark.createDataFrame([("a", FIXED + ["x"])] * 2, MODELS)
    got = {r.company_id: (r.n_requests, r.n_over_20s, round(r.total_time_s, 6)) for r in M.company_requests(log, models).collect()}
    assert got == {7: (3, 1, 40.001), -8: (1, 1, 20.007), None: (6, 6, 120.028)}


def test_every_recommended_model_has_a_company(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    found = cache_advisor.company_cache_recommendations(spark, data)
    usage = defaultdict(int)
    for r in found.collect():
        usage[r.data_source, tuple(r.fields)] += r.n_requests
    uncached = {(r.data_source, tuple(r.fields)) for r in cache_advisor.uncached_models(spark, data).collect()}
    log = Counter(row[:2] for row in modelled(cache_advisor.successful_requests(spark, data)))
    assert usage == {model: log[model] for model in uncached} and found.where("company_id is not null").count() > 0
