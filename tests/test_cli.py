"""The command-line entry point lists the jobs and runs one."""

import os

from opsight.__main__ import jobs, main


def test_jobs_cover_the_plan_functions():
    names = jobs()
    for name in ["slow_request_report", "cache_recommendations", "rule_assignment_plan", "link_alerts",
                 "request_log_ingest", "stream_alert_digests", "latency_series_gaps"]:
        assert name in names


def test_main_runs_a_job(spark, data_root, capsys):
    main(["distinct_rules", os.path.join(data_root, "sf0.001"), "--show", "2"])
    out = capsys.readouterr().out
    assert "rule_id" in out and "platform" in out
