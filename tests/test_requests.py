"""Request-log operators on small logs built by the test, including odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from opsight.functions import fields as FF
from opsight.functions.requests import request_attribute_columns
from opsight.operators import requests as R
from opsight.operators import models as M

UTC = dt.timezone.utc


def doc(sources=("adwords",), fields=("spend",), elapsed=1000, status="successful",
        system="production_data", extra_sub=None, request_fields=None, comparison=None):
    # Request documents made up for the test.
    subs = [{"properties": {"data_sources": list(sources) if sources is not None else None},
             "fields": list(fields) if fields is not None else None}]
    if extra_sub:
        subs.append(extra_sub)
    d = {"status": status, "request": {"origin": {"system": system}, "subrequests": subs},
         "metrics_internal": {"executor_time_elapsed": elapsed}}
    if request_fields is not None:
        d["data_request"] = {"fields": request_fields}
    if comparison is not None:
        d["request"]["comparison"] = {"fields": comparison}
    return json.dumps(d)


def log_df(spark, docs, start=dt.datetime(2024, 1, 1, tzinfo=UTC)):
    rows = []
    for i, (info, created) in enumerate(docs):
        at = created or start + dt.timedelta(seconds=i)
        rows.append((i, at, at, info))
    return spark.createDataFrame(rows, "log_id long, created_at timestamp, ingested_at timestamp, info string")


def test_thresholds_are_strict(spark):
    docs = []
    # shape A: 51 requests, 6 slow -> kept; shape B: 50 requests -> dropped;
    # shape C: 60 requests, 5 slow (one exactly 20000 ms) -> dropped
    docs += [(doc(fields=["a"], elapsed=30000 if i < 6 else 100), None) for i in range(51)]
    docs += [(doc(fields=["b"], elapsed=30000), None) for _ in range(50)]
    docs += [(doc(fields=["c"], elapsed=(20001 if i < 5 else 20000 if i == 5 else 1)), None) for i in range(60)]
    report = R.slow_request_report(log_df(spark, docs)).collect()
    assert [(r.base, r.total_queries, r.total_queries_over_20s, r.rank) for r in report] == [(["a"], 51, 6, 1)]


def test_filters_copies_and_malformed(spark):
    rows = [
        (doc(), dt.datetime(2020, 1, 1, tzinfo=UTC)),              # exactly the cutoff: dropped
        (doc(), dt.datetime(2020, 1, 1, 0, 0, 0, 1, tzinfo=UTC)),  # just after: kept
        (doc(status="Successful"), None),                          # case variant: dropped
        (doc(system="production_data "), None),                    # stray space: dropped
        ('{"status": "successful", "request": {"origin"', None),   # truncated: dropped
        ("", None),                                                # empty: dropped
        ('"successful"', None),                                    # bare value: dropped
    ]
    df = log_df(spark, rows)
    df = df.unionByName(df.where(F.col("log_id") == 1))  # a redelivered copy
    ok = R.successful_requests(df).select("log_id").collect()
    assert [r.log_id for r in ok] == [1]
    attrs = {r.log_id: r for r in R.request_attributes(df).collect()}
    assert attrs[4].parsed is False and attrs[4].status is None
    assert attrs[5].parsed is False and attrs[6].parsed is False
    valid = {r.log_id: r.info_valid for r in R.scan_tracking_log(df).collect()}
    assert valid == {0: True, 1: True, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_shape_parts_and_measures(spark):
    rows = [
        (doc(fields=["x", None, "y"], request_fields=["r", None], comparison=[None, "c"],
             extra_sub={"properties": {"data_sources": ["bing"]}, "fields": ["ignored"]}), None),
        (doc(fields=None, request_fields=["r"]), None),           # no base list
        (doc(fields=["x"], comparison=[], elapsed=None), None),   # empty comparison list, no elapsed
        (doc(fields=["x"], comparison=[]), None),
    ]
    merged = {r.log_id: r for r in R.merge_field_lists(R.successful_requests(log_df(spark, rows))).collect()}
    assert merged[0].base == ["x", "y"] and merged[0].extra == [["r", None], ["c"]]
    assert merged[1].base is None and merged[1].extra is None
    assert merged[2].extra == [[]]
    flat = {r.log_id: r.all_fields for r in R.flatten_fields(R.merge_field_lists(
        R.successful_requests(log_df(spark, rows)))).collect()}
    assert flat[0] == ["x", "y", "r", "c"] and flat[1] is None
    stats = {tuple(r.base or ()): r for r in R.request_shape_stats(R.successful_requests(log_df(spark, rows))).collect()}
    s = stats[("x",)]
    assert s.total_queries == 2 and s.total_time_elapsed_s == 1.0 and s.avg_query_time_s == 0.5


def test_model_normalisation_laws(spark):
    # Field lists made up for the test: order, repeats, tags, stray white space.
    cases = [
        (["spend", "date", "campaign_tags:brand"], ["campaign_tags:other", " spend", "spend"]),
        (["ad_tags:a", "adgroup_tags:b", "Spend"], ["adgroup_tags:z", "Spend", "ad_tags:q"]),
        ([], [""]),
    ]
    df = spark.createDataFrame([(a, b) for a, b in cases], "a array<string>, b array<string>")
    out = df.select(FF.model_fields(F.col("a")).alias("ma"), FF.model_fields(F.col("b")).alias("mb"))
    again = out.select(FF.model_fields(F.col("ma")).alias("twice"), "ma", "mb").collect()
    for r in again:
        assert r.ma == r.mb
        assert r.twice == r.ma
    assert again[0].ma == ["account_id", "campaign_id", "date", "spend"]
    assert again[1].ma == ["Spend", "account_id", "ad_id", "adgroup_id", "date"]
    assert again[2].ma == ["account_id", "date"]


def test_source_keys(spark):
    df = spark.createDataFrame([(["facebook_ads", " adwords"],), (None,), ([],), (["o'brien"],)], "s array<string>")
    keys = [r.k for r in df.select(FF.source_key(F.col("s")).alias("k")).collect()]
    assert keys == ["adwords, facebook_ads", "null", "", "obrien"]


def test_validation_request_document(spark):
    models = spark.createDataFrame([("adwords, bing", ["account_id", "date"])], "data_source string, fields array<string>")
    got = json.loads(M.validation_requests(models).first().request_json)
    sub = got["subrequests"][0]
    assert sub["properties"] == {"data_sources": ["adwords", "bing"]}
    assert sub["taxons"] == ["account_id", "date"]
    assert sub["scope"]["filters"]["clauses"] == [
        {"type": "taxon_value", "operator": "=", "value": 1, "taxon": "company_id"}]


def test_positional_tag_rewrite_reproduces_the_export_behaviour(spark):
    # The older rewrite drops leading tokens, not the tags themselves.
    df = spark.createDataFrame([(["ad_name", "campaign_tags:x", "spend"],),
                                (["campaign_tags:a", "campaign_tags:b", "spend"],)], "f array<string>")
    got = [r.m for r in df.select(FF.model_fields(F.col("f"), positional_tags=True).alias("m")).collect()]
    assert got[0] == ["account_id", "campaign_id", "campaign_tags:x", "date", "spend"]
    assert got[1] == ["account_id", "campaign_id", "date", "spend"]


def test_distinct_shape_estimate_is_within_five_percent(spark, data_root):
    import os
    from opsight.operators import sketches as S
    from opsight.sources.tables import read_request_log
    ok = R.successful_requests(read_request_log(spark, os.path.join(data_root, "sf0.01")))
    est = {(r.day, r.data_source): r.est_shapes for r in S.approx_distinct_shapes(ok).collect()}
    shaped = R.request_shapes(ok)
    exact = shaped.select(R.utc_day(F.col("created_at")).alias("day"),
                          FF.source_key(F.col("data_sources")).alias("data_source"),
                          F.to_json(F.struct(*R.SHAPE)).alias("s")) \
        .groupBy("day", "data_source").agg(F.count_distinct("s").alias("n")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[(r.day, r.data_source)] - r.n) <= 0.05 * r.n


def test_a_document_is_exactly_one_json_object(spark):
    # Documents made up for the test.
    texts = {'{"status":"a"}': (True, "a"), '{"status":"a","status":"b"}': (True, "b"), '{"status":"a"} tail': (False, None),
             '{"status":"a"},{"status":"b"}': (False, None), "[]": (False, None), "7": (False, None), "": (False, None),
             '{"status":': (False, None), "{}": (True, None), "{'status':'a'}": (False, None), '{"status":"a","n":NaN}': (False, None)}
    rows = spark.createDataFrame([(t,) for t in texts], "info string").select("info", *request_attribute_columns(F.col("info")))
    assert {r.info: (r.parsed, r.status) for r in rows.collect()} == texts


def test_percentiles_of_large_and_small_shapes_keep_their_rank(spark):
    import random

    from opsight.operators.sketches import QUANTILES, approx_shape_latency_quantiles

    rng = random.Random(7)
    values = {n: [float(v) for v in rng.sample(range(10 * n), n)] for n in (51, 77, 99, 500, 30_000)}
    rows = [(str(n), v) for n, vs in values.items() for v in vs] + [("rare", 1.0)] * 50 + [("99", None)]
    requests = spark.createDataFrame(rows, "source string, elapsed_ms double").selectExpr(
        "monotonically_increasing_id() AS log_id", "current_timestamp() AS created_at",
        "array(source) AS data_sources", "array('spend') AS base_fields", "cast(null AS array<string>) AS request_fields",
        "cast(null AS array<string>) AS comparison_fields", "elapsed_ms")
    got = {int(r.data_sources[0]): r for r in approx_shape_latency_quantiles(requests).collect()}
    assert set(got) == set(values)
    for n, vs in values.items():
        assert got[n].n == n
        for name, q in QUANTILES.items():
            rank = sorted(vs).index(got[n][name]) + 1
            assert abs(rank - q * n) <= 0.01 * n, (n, name, rank)


def test_ingest_places_rows_without_sampling_them(spark):
    from opsight.plans.ingest import ingest_tables

    # Documents made up for the test. Range partitioning would parse all of them once more to find its ranges.
    log = log_df(spark, [("{}", None), ("{", None), (doc(), None)])
    good, bad = ingest_tables(log.union(log))
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(day" in plan and "rangepartitioning" not in plan
    assert sorted(r.log_id for r in good.collect()) == [0, 2] and [r.info for r in bad.collect()] == ["{"]
