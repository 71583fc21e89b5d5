"""Cache-export and rule-assignment operators on small tables built by the test."""

from collections import Counter

from opsight.operators import cache as C
from opsight.operators import models as M
from opsight.operators import rules as U

ENTRY = "pos long, cache_duration long, refresh_interval long, source_request struct<data_source:string, fields:array<string>, _id:long>"


def entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY)


def test_order_uses_pos_not_its_values(spark):
    df = entries(spark, [
        (10, 1, 1, ("a", ["y", "x"], None)),
        (3, None, 1, ("a", ["x", "y"], 99)),
        (7, 1, None, ("b", [], None)),
        (42, 1, 1, ("a", ["x", "y", "z"], None)),
    ])
    ids = {r.pos: r._id for r in C.number_cache_models(df).collect()}
    assert ids == {3: 1, 7: 2, 10: 3, 42: 4}
    prev = {r.pos: r.previous_signature for r in C.previous_model(df).collect()}
    assert prev == {3: None, 7: '["x","y","a"]', 10: '["b"]', 42: '["x","y","a"]'}
    added = {r.pos: r.added_fields for r in C.added_fields(df).collect()}
    assert added == {3: ["x", "y"], 7: [], 10: ["x", "y"], 42: ["z"]}
    dups = [(r.pos, r._id, r.first_pos) for r in C.duplicate_cache_models(df).collect()]
    assert dups == [(10, 3, 3)]


def test_superset_cover(spark):
    cache = entries(spark, [(0, 1, 1, ("a", ["account_id", "date", "x", "y"], None)),
                            (1, 1, 1, ("a", ["account_id", "date", "x"], None)),
                            (2, 1, 1, ("b", ["account_id", "date", "x", "y"], None))])
    models = spark.createDataFrame([(["a"], ["x"], [], "a", ["account_id", "date", "x"]),
                                    (["a"], ["y"], [], "a", ["account_id", "date", "y"]),
                                    (["a"], ["q"], [], "a", ["account_id", "date", "q"])],
                                   "data_sources array<string>, base array<string>, extra array<array<string>>, data_source string, fields array<string>")
    got = {tuple(r.fields): r.n_covering for r in M.superset_covered_models(models, cache).collect()}
    # The first model is cached exactly (pos 1), so it is not an uncached model.
    assert got == {("account_id", "date", "y"): 1}


RULES = "rule_id string, platform string, scope string, attachments array<struct<account_id:string>>, exported_at timestamp"


def test_rule_assignment_cases(spark):
    # Rules and accounts made up for the test.
    rules = spark.createDataFrame([
        ("r1", "facebook", "1", [("a1",), ("a1",)], None),
        ("r2", "facebook", "1", [], None),              # second rule for the same company and platform
        ("r3", "adwords", "2", [("a9",)], None),        # attaches an account of another company
        ("r4", "bing", "3", None, None),                # no attachments, company without accounts
        ("r1", "facebook", "1", [("a1",), ("a1",)], None),  # exported twice
        ("r5", "adwords", "1", [(None,)], None),
    ], RULES)
    accounts = spark.createDataFrame([
        (1, "a1", "facebook", "n"), (1, "a2", "facebook", "n"), (1, "a2", "facebook_old", "n"),
        (1, None, "facebook", "n"), (2, "a9", "adwords", "n"), (1, "a9", "adwords", "n"),
        (1, "a3", "adwords", "n"), (1, "a4", "twitter", "n"),
    ], "company_id long, account_id string, platform string, account_name string")
    attachments = U.rule_attachments(U.scan_rules(rules))
    distinct = U.distinct_rules(rules)
    accs = U.normalize_accounts(U.scan_accounts(accounts))
    matches = U.match_accounts_to_rules(accs, attachments, distinct)
    plan = sorted((r.rule_id, r.account_id, r.data_source) for r in U.rule_assignment_plan(matches).collect())
    assert plan == [("r1", "a2", "facebook"), ("r2", "a2", "facebook"), ("r5", "a3", "adwords")]
    runs = {r.rule_id: r.n_accounts for r in U.rule_run_actions(U.assignment_actions(matches)).collect()}
    assert runs == {"r1": 1, "r2": 1, "r5": 1}
    assert sorted(r.rule_id for r in U.orphan_rules(distinct, attachments).collect()) == ["r2", "r4", "r5"]
    cross = {(r.rule_id, r.account_id): r.reason for r in U.cross_platform_attachments(attachments, accs).collect()}
    assert cross == {}
    merged = {r.rule_id: (r.account_ids, r.n_added) for r in
              U.rule_attachment_upsert(distinct, attachments, U.rule_assignment_plan(matches)).collect()}
    assert merged["r1"] == (["a1", "a2"], 1) and merged["r4"] == ([], 0)
    # Applying the plan and planning again gives nothing.
    applied = spark.createDataFrame(
        [(k, "x", "x", [(a,) for a in v[0]], None) for k, v in merged.items()], RULES)
    again = U.match_accounts_to_rules(accs, U.rule_attachments(U.scan_rules(applied)), distinct)
    assert again.count() == 0
    summary = {(r.scope, r.platform): (r.n_rules, r.n_accounts, r.n_attached, r.n_planned)
               for r in U.rule_coverage_summary(distinct, accs, attachments, U.rule_assignment_plan(matches)).collect()}
    assert summary[("1", "facebook")] == (2, 2, 1, 1)
    assert summary[("3", "bing")] == (1, 0, 0, 0)
    assert Counter(r.n_planned + r.n_attached == r.n_accounts for r in
                   U.rule_coverage_summary(distinct, accs, attachments, U.rule_assignment_plan(matches)).collect()) \
        == Counter({True: len(summary)})


def test_recommendations_vanish_once_merged_into_the_cache(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from opsight.plans import cache_advisor
    from opsight.sources.tables import read_cache_entries

    data = os.path.join(data_root, "sf0.01")
    recs = cache_advisor.recommended_models(spark, data)
    assert recs.count() > 0
    entries = read_cache_entries(spark, data)
    max_pos = entries.agg(F.max("pos")).first()[0]
    merged = M.cache_config_upsert(entries, recs, max_pos)
    assert merged.where("is_new").count() == recs.count()
    assert merged.where("is_new").agg(F.min("pos")).first()[0] > max_pos
    models = cache_advisor.request_models(spark, data)
    assert M.uncached_models(models, merged).count() == 0
    # Merging again adds nothing.
    again = M.cache_config_upsert(merged, M.cache_recommendations(
        models, merged, spark.createDataFrame([], "slug string, field_type string, description string")),
        merged.agg(F.max("pos")).first()[0])
    assert again.where("is_new").count() == 0


def with_table_replaced(data, name, path):
    """A data folder whose table ``name`` is the one written at ``path``."""
    import os
    import tempfile

    folder = tempfile.mkdtemp(prefix="merged-")
    for table in os.listdir(data):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(data, table), os.path.join(folder, table))
    os.symlink(path, os.path.join(folder, f"{name}.parquet"))
    return folder


def test_written_upserts_serve_as_the_next_input_and_add_nothing(spark, data_root):
    import os
    import tempfile

    from opsight.plans import cache_advisor, rule_assignment

    data = os.path.join(data_root, "sf0.01")
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "cache")
    first = cache_advisor.cache_config_upsert(spark, data, path)
    assert first.where("is_new").count() > 0
    again = cache_advisor.cache_config_upsert(spark, with_table_replaced(data, "cache_entries", path))
    assert again.where("is_new").count() == 0 and again.count() == first.count()

    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "rules")
    first = rule_assignment.rule_attachment_upsert(spark, data, path)
    assert first.where("n_added > 0").count() > 0
    merged = with_table_replaced(data, "engine_rules", path)
    assert rule_assignment.planned_links(spark, merged).count() == 0
    again = rule_assignment.rule_attachment_upsert(spark, merged)
    assert {(r.rule_id, tuple(r.account_ids)) for r in again.collect()} \
        == {(r.rule_id, tuple(r.account_ids)) for r in first.collect()}
    assert again.where("n_added > 0").count() == 0


def test_attachments_outside_company_or_platform_get_their_reason(spark):
    attachments = spark.createDataFrame([
        ("r1", "facebook", "1", "a1"), ("r1", "facebook", "1", "a2"), ("r1", "facebook", "1", "a3"),
        ("r1", "facebook", "1", "a9"), ("r1", "facebook", "1", None),
    ], "rule_id string, platform string, scope string, account_id string")
    accounts = spark.createDataFrame([
        (1, "a1", "facebook", "n"), (1, "a2", "bing", "n"), (2, "a3", "facebook", "n"),
    ], "company_id long, account_id string, platform string, account_name string")
    got = U.cross_platform_attachments(attachments, U.normalize_accounts(U.scan_accounts(accounts)))
    assert {(r.account_id, r.reason) for r in got.collect()} == {
        ("a2", "other_platform"), ("a3", "other_company"), ("a9", "unknown_account")}
