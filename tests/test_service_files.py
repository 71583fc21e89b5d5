"""Jobs that start from the tools' own files and from named tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from opsight.plans import cache_advisor, rule_assignment
from opsight.sources import files
from opsight.sources.tables import read_ad_accounts, read_cache_entries, read_engine_rules, read_request_log

MODEL = ["data_source", "fields"]


def contents(folder):
    """The JSON document in a written folder."""
    part, = [name for name in os.listdir(folder) if name.startswith("part-")]
    with open(os.path.join(folder, part), encoding="utf-8") as file:
        return json.load(file)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_export(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    entries = read_cache_entries(spark, data)
    files.write_json_document(entries.withColumnRenamed("pos", "_pos"), ["_pos"], f"{tmp_path}/export")
    read_request_log(spark, data).createOrReplaceTempView("landed_requests")
    got = [tuple(r) for r in cache_advisor.refresh_cache_export(spark, f"{tmp_path}/export", "landed_requests", f"{tmp_path}/1")
           .orderBy("_id").collect()]
    kept, seen = [], set()
    for r in entries.orderBy("pos").collect():
        source, fields = r.source_request.data_source, r.source_request.fields
        model = source, None if fields is None else tuple(sorted(fields))
        if model not in seen:
            kept.append((r.cache_duration, r.refresh_interval, source, fields))
        seen.add(model)
    new = cache_advisor.uncached_models(spark, data).select(*MODEL).distinct().collect()
    kept += [(None, None, *model) for model in sorted(map(tuple, new))]
    assert new and len(seen) < entries.count() and got == [(i, *row) for i, row in enumerate(kept, 1)]
    again = cache_advisor.refresh_cache_export(spark, f"{tmp_path}/1", "landed_requests", f"{tmp_path}/2")
    assert [tuple(r) for r in again.orderBy("_id").collect()] == got and contents(f"{tmp_path}/1") == contents(f"{tmp_path}/2")
    assert list(contents(f"{tmp_path}/1")[0]) == ["cache_duration", "refresh_interval", "source_request"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assignment_from_a_response_file(spark, data_root, tmp_path, folder):
    data = os.path.join(data_root, folder)
    rules = read_engine_rules(spark, data).select(F.col("rule_id").alias("id"), "platform", "scope", "attachments")
    files.write_json_document(rules, ["id"], f"{tmp_path}/rules", '{"data": [', "]}")
    read_ad_accounts(spark, data).createOrReplaceTempView("landed_accounts")
    plan = rule_assignment.assign_from_service_files(spark, f"{tmp_path}/rules", "landed_accounts", f"{tmp_path}/out")
    want = rule_assignment.rule_assignment_plan(spark, data)
    assert sorted(map(tuple, plan.collect())) == sorted(map(tuple, want.collect())) and plan.count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/link_actions").count() == plan.count()
    assert spark.read.parquet(f"{tmp_path}/out/run_actions").count() == plan.select("rule_id").distinct().count()
    added = plan.groupBy(F.col("rule_id").alias("id")).agg(F.collect_list(F.struct("account_id")).alias("added"))
    none = F.array().cast("array<struct<account_id:string>>")
    linked = rules.join(added, "id", "left").withColumn("attachments", F.concat(F.coalesce("attachments", none), F.coalesce("added", none)))
    files.write_json_document(linked.drop("added"), ["id"], f"{tmp_path}/linked", '{"data": [', "]}")
    assert rule_assignment.assign_from_service_files(spark, f"{tmp_path}/linked", "landed_accounts", f"{tmp_path}/again").count() == 0


def test_rules_without_attachments_and_an_empty_array(spark, tmp_path):
    # A response and accounts made up for the test.
    (tmp_path / "rules.json").write_text(json.dumps({"data": [
        {"id": "r1", "platform": "facebook", "scope": "7"}, {"id": "r2", "platform": "bing", "scope": "7", "attachments": []},
        {"id": "r2", "platform": "bing", "scope": "7", "attachments": []}, {"id": "r3", "platform": "bing", "scope": "8", "attachments": None}]}))
    spark.createDataFrame([(7, "1", "facebook_old", "n"), (7, "2", "bing", "n"), (7, "2", "bing", "m"), (7, None, "bing", "n"), (9, "3", "bing", "n")],
                          "company_id long, account_id string, platform string, account_name string").createOrReplaceTempView("few_accounts")
    plan = rule_assignment.assign_from_service_files(spark, str(tmp_path / "rules.json"), "few_accounts", f"{tmp_path}/out")
    assert sorted(map(tuple, plan.collect())) == [("r1", "1", "facebook", "/api/r1/links"), ("r2", "2", "bing", "/api/r2/links")]
    files.write_json_document(spark.createDataFrame([], "a int"), ["a"], f"{tmp_path}/empty")
    assert contents(f"{tmp_path}/empty") == []
