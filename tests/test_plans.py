"""Physical plans of the batch queries stay in the JVM and never pair all rows."""

import os

import pytest

from opsight.plans import cache_advisor, latency, link_monitor, rule_assignment

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]

QUERIES = {
    "slow_request_report": cache_advisor.rank_slow_shapes,
    "request_models": cache_advisor.request_models,
    "recommended_models": cache_advisor.recommended_models,
    "classify_fields": cache_advisor.classify_fields,
    "superset_covered_models": cache_advisor.superset_covered_models,
    "uncached_slow_time_by_source": cache_advisor.uncached_slow_time_by_source,
    "approx_shape_latency_quantiles": cache_advisor.approx_shape_latency_quantiles,
    "approx_distinct_shapes": cache_advisor.approx_distinct_shapes,
    "duplicate_cache_models": cache_advisor.duplicate_cache_models,
    "cache_entry_usage": cache_advisor.cache_entry_usage,
    "added_fields": cache_advisor.added_fields,
    "previous_model": cache_advisor.previous_model,
    "match_accounts_to_rules": rule_assignment.match_accounts_to_rules,
    "rule_coverage_summary": rule_assignment.rule_coverage_summary,
    "accounts_without_rules": rule_assignment.accounts_without_rules,
    "cross_platform_attachments": rule_assignment.cross_platform_attachments,
    "new_links": link_monitor.new_links,
    "alert_digests": link_monitor.alert_digests,
    "page_anchor_links": link_monitor.page_anchor_links,
    "link_history": link_monitor.link_history,
    "site_poll_health": link_monitor.site_poll_health,
    "latency_series_gaps": latency.latency_series_gaps,
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_python_and_no_all_pairs(spark, data_root, name):
    text = plan_text(QUERIES[name](spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, (name, word)
    # Global order comes from range-partitioned sorts, never from a window.
    assert "Window" not in text, name


def test_request_scan_prunes_columns_and_pushes_the_cutoff(spark, data_root):
    text = plan_text(cache_advisor.successful_requests(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in text
    read_schema = text.split("ReadSchema: ")[1].split(">")[0]
    assert "ingested_at" not in read_schema


def test_each_document_is_parsed_once(spark, data_root):
    text = plan_text(cache_advisor.successful_requests(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("from_json(") == 1
