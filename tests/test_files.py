"""File sources and sinks: exact round trips through each file layout."""

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from opsight.operators import cache as C
from opsight.sources import files
from opsight.sources.tables import read_cache_entries, read_engine_rules, read_latency_export


def test_cache_export_json_keeps_file_order(spark, data_root):
    data = os.path.join(data_root, "odd")
    table = read_cache_entries(spark, data).orderBy("pos").collect()
    entries = [{"cache_duration": r.cache_duration, "refresh_interval": r.refresh_interval,
                "source_request": r.source_request.asDict()} for r in table]
    folder = tempfile.mkdtemp(prefix="cache-export-")
    with open(os.path.join(folder, "export.json"), "w") as fh:
        json.dump(entries, fh)
    read = files.read_cache_export_json(spark, folder).orderBy("pos").collect()
    assert [r.pos for r in read] == list(range(len(table)))
    assert [(r.source_request.asDict(), r.cache_duration) for r in read] == \
        [(r.source_request.asDict(), r.cache_duration) for r in table]
    # The audit gives the same answer on the file as on the table, up to positions.
    by_table = sorted((r._id, r.first_pos) for r in C.cache_duplicate_audit(read_cache_entries(spark, data)).collect())
    rank = {r.pos: i for i, r in enumerate(table)}
    by_file = sorted((r._id, r.first_pos) for r in C.cache_duplicate_audit(
        files.read_cache_export_json(spark, folder)).collect())
    assert by_file == [(i, rank[p]) for i, p in by_table]


def test_rules_json_envelope(spark, data_root):
    data = os.path.join(data_root, "odd")
    rules = read_engine_rules(spark, data).collect()
    envelope = {"data": [{"id": r.rule_id, "platform": r.platform, "scope": r.scope,
                          "attachments": None if r.attachments is None else [a.asDict() for a in r.attachments]}
                         for r in rules]}
    folder = tempfile.mkdtemp(prefix="rules-json-")
    with open(os.path.join(folder, "rules.json"), "w") as fh:
        json.dump(envelope, fh, indent=2)
    read = files.read_rules_json(spark, folder).collect()
    def key(r):
        return (r.rule_id, r.platform, r.scope, str(r.attachments))
    assert sorted(map(key, read)) == sorted(map(key, rules))


def test_latency_csv(spark, data_root):
    data = os.path.join(data_root, "odd")
    pdf = pd.read_parquet(os.path.join(data, "latency_export.parquet"))
    folder = tempfile.mkdtemp(prefix="latency-csv-")
    out = pdf.set_index("idx")[["day", "data_source", "avg_query_time_s"]]
    out.columns = ["DAY", "DATA_SOURCE", "AVG_QUERY_TIME_S"]
    out.index.name = None
    out.to_csv(os.path.join(folder, "sources_by_day.csv"))
    read = files.read_latency_csv(spark, folder)
    want = read_latency_export(spark, data)
    assert sorted(read.collect()) == sorted(want.collect())


def test_cache_config_round_trip(spark):
    models = spark.createDataFrame([("b", ["date"]), ("a", ["x", "account_id"]), ("a", ["account_id"])],
                                   "data_source string, fields array<string>")
    folder = os.path.join(tempfile.mkdtemp(prefix="config-"), "config")
    files.write_cache_config(models, folder)
    files.write_cache_config(models.where(F.col("data_source") == "a"), folder)  # replaces the first
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".json"):
            with open(os.path.join(folder, name)) as fh:
                lines += [json.loads(line) for line in fh]
    assert lines == [{"source_request": {"data_source": "a", "fields": ["account_id"]}},
                     {"source_request": {"data_source": "a", "fields": ["x", "account_id"]}}]


def test_request_csv_export_quirks(spark):
    # An export made up for the test: misspelt header, quoted cells with
    # commas, doubled quotes and a newline, and a blank cell.
    text = (
        'DATA_SOURCE,ALL_FIELDSS,TOTAL_QUERIES\n'
        '"[""adwords"",""bing""]","[""spend"",""date"",[""clicks""]]",60\n'
        '"[""facebook_ads""]","[""a\nb"",""c""]",70\n'
        '"[""twitter""]",,80\n'
    )
    folder = tempfile.mkdtemp(prefix="export-csv-")
    with open(os.path.join(folder, "result.csv"), "w") as fh:
        fh.write(text)
    rows = [(r.data_source, r.fields) for r in files.read_request_csv(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted([
        ('["adwords","bing"]', '["spend","date",["clicks"]]'),
        ('["facebook_ads"]', '["a\nb","c"]'),
        ('["twitter"]', None),
    ], key=str)
    from opsight.operators.models import csv_request_models
    models = {r.data_source: list(r.fields) for r in csv_request_models(files.read_request_csv(spark, folder)).collect()}
    assert models == {"adwords, bing": ["account_id", "clicks", "date", "spend"],
                      "facebook_ads": ["a\nb", "account_id", "c", "date"],
                      "twitter": ["account_id", "date"]}


def test_stamped_cache_export_round_trip(spark, data_root):
    from opsight.plans import cache_advisor
    data = os.path.join(data_root, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="stamped-"), "export")
    back = cache_advisor.stamped_cache_export(spark, data, output_dir=out).orderBy("pos").collect()
    table = read_cache_entries(spark, data).orderBy("pos").collect()
    assert [r.source_request._id for r in back] == list(range(1, len(table) + 1))
    assert [(r.pos, r.cache_duration, r.refresh_interval, r.source_request.data_source, r.source_request.fields)
            for r in back] == [(r.pos, r.cache_duration, r.refresh_interval, r.source_request.data_source,
                                r.source_request.fields) for r in table]
