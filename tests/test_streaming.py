"""Streaming jobs equal their batch forms however the input is split into
micro-batches, and after a restart from the checkpoint."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from opsight.operators import links as L
from opsight.plans import cache_advisor, ingest, link_monitor
from opsight.streaming import links as SL
from opsight.streaming import requests as SR
from opsight.streaming.common import join_path, run_to_completion
from tests.compare import norm


def split_table(data_root, name, parts, sort_by=None, folder_name="odd"):
    """Write table ``name`` of a data folder as ``parts`` files in arrival order.

    Page polls are stored in arrival order in sf0.01 (the odd copy is shuffled);
    request log rows arrive in ingestion order.
    """
    table = pq.read_table(os.path.join(data_root, folder_name, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by(sort_by)
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        arrive(path, i)
        files.append(path)
    return folder, files


def arrive(path, i, start=1_700_000_000):
    """Give file ``i`` its own modification time: a file stream takes new files
    in modification-time order, and files written within one millisecond tie."""
    os.utime(path, (start + 10 * i, start + 10 * i))


def rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def polls_input(data_root):
    folder, files = split_table(data_root, "page_polls", 4, folder_name="sf0.01")
    data_dir = tempfile.mkdtemp(prefix="polls-")
    os.symlink(folder, os.path.join(data_dir, "page_polls.parquet"))
    return data_dir


def test_stream_new_links_equals_batch(spark, data_root, polls_input):
    batch = link_monitor.new_links(spark, os.path.join(data_root, "sf0.01"))
    cols = ["poll_id", "site", "polled_at", "pos", "link"]
    got = SL.stream_new_links(spark, polls_input, max_files_per_trigger=1)
    assert rows(got, cols) == rows(batch, cols)


def test_stream_alerts_survive_restart(spark, data_root):
    folder, files = split_table(data_root, "page_polls", 4, folder_name="sf0.01")
    live = tempfile.mkdtemp(prefix="polls-live-")
    table_dir = os.path.join(live, "page_polls.parquet")
    os.makedirs(table_dir)
    out = tempfile.mkdtemp(prefix="alerts-out-")
    ckpt = join_path(out, "_checkpoint")
    for i, path in enumerate(files):
        os.symlink(path, os.path.join(table_dir, os.path.basename(path)))
        if i in (1, 3):  # stop and restart after the second and the last file
            run_to_completion(SL.start_poll_results(spark, live, out, ckpt, max_files_per_trigger=1))
    got = SL.current_alerts(spark, out)
    want = link_monitor.alert_digests(spark, os.path.join(data_root, "sf0.01"))
    cols = ["poll_id", "site", "polled_at", "subject", "n_links", "text_body", "html_body"]
    assert rows(got, cols) == rows(want, cols)


def test_late_polls_and_old_copies_are_placed_whatever_their_age(spark):
    import pyarrow as pa

    def poll(poll_id, minute, *links):
        # A page made up for the test.
        anchors = "".join(f'<a class="look_for_me" href="{link}">x</a>' for link in links)
        return {"poll_id": poll_id, "site": "shop", "polled_at": start + dt.timedelta(minutes=minute),
                "http_status": 200, "html": f"<html>{anchors}</html>"}

    start = dt.datetime(2024, 3, 1, 23, 50, tzinfo=dt.timezone.utc)
    batches = [[poll(1, 0, "/a")], [poll(2, 10, "/a", "/b")], [poll(3, 39, "/a", "/b", "/c")],
               [poll(4, 1, "/a", "/b", "/d")],  # 38 minutes older than the newest; /b is news here, not in poll 2
               [poll(1, 0, "/a"), poll(5, 90, "/c")],  # a copy of a poll that left the buffer
               [poll(6, -2000, "/z")]]  # older than the site's first poll
    folder = tempfile.mkdtemp(prefix="late-polls-")
    table_dir = os.path.join(folder, "page_polls.parquet")
    os.makedirs(table_dir)
    schema = pa.schema([("poll_id", pa.int64()), ("site", pa.string()), ("polled_at", pa.timestamp("us", tz="UTC")),
                        ("http_status", pa.int32()), ("html", pa.string())])
    for i, polls in enumerate(batches):
        path = os.path.join(table_dir, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(polls, schema=schema), path)
        arrive(path, i)
    out = tempfile.mkdtemp(prefix="late-polls-out-")
    got = SL.stream_new_links(spark, folder, output_dir=out, max_files_per_trigger=1)
    assert {(r.poll_id, r.pos, r.link) for r in got.collect()} == {
        (1, 0, "/a"), (4, 1, "/b"), (4, 2, "/d"), (3, 2, "/c")}
    assert rows(got, got.columns) == rows(link_monitor.new_links(spark, folder), got.columns)
    alerts, want = SL.current_alerts(spark, out), link_monitor.alert_digests(spark, folder)
    assert rows(alerts, want.columns) == rows(want, want.columns)  # poll 2's alert was withdrawn


def snapshot_batch(spark, *polls):
    """Polls of (id, site, minutes after 1 March, links), with pages made up for the test."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    page = lambda links: "".join(f'<a class="look_for_me" href="{link}">x</a>' for link in links)
    return spark.createDataFrame([(i, site, start + dt.timedelta(minutes=m), 200, page(links)) for i, site, m, links in polls],
                                 "poll_id long, site string, polled_at timestamp, http_status int, html string")


def test_a_batch_run_twice_is_stored_once(spark):
    out = tempfile.mkdtemp(prefix="replay-out-")
    batches = [snapshot_batch(spark, (1, "s", 0, ["/a"]), (2, "s", 1, ["/a", "/b"])),
               snapshot_batch(spark, (3, "s", 2, ["/c"]), (4, "s", 2000, ["/d"])), snapshot_batch(spark, (5, "s", 1, ["/e"]))]
    for i, batch in enumerate(batches):
        for _ in range(2):
            SL.merge_poll_batch(spark, batch, i, out)
    written = spark.read.parquet(join_path(out, "alerts"))
    assert sorted((r.poll_id, r.version) for r in written.collect()) == [(2, 0), (3, 1), (3, 2), (4, 1), (5, 2)]
    assert {(r.poll_id, r.text_body) for r in SL.current_alerts(spark, out).collect()} == {(2, "/b"), (3, "/c"), (4, "/d"), (5, "/e")}


def test_late_polls_open_only_the_days_around_them(spark, monkeypatch):
    opened, out, day = [], tempfile.mkdtemp(prefix="days-out-"), 1440
    read = SL.read_days
    monkeypatch.setattr(SL, "read_days", lambda spark, path, schema, days: opened.append(days) or read(spark, path, schema, days))
    polls = [(10 * d + i, "busy", d * day + 100 * i, [f"/{d}/{i}"]) for d in range(8) for i in range(3)]
    quiet = [(100, "quiet", 5, ["/q"]), (101, "quiet", 7 * day, ["/q", "/r"])]
    SL.merge_poll_batch(spark, snapshot_batch(spark, *polls, *quiet), 0, out)
    SL.merge_poll_batch(spark, snapshot_batch(spark, (200, "busy", 8 * day, ["/x"])), 1, out)
    assert opened == []
    SL.merge_poll_batch(spark, snapshot_batch(spark, (201, "busy", 4 * day + 150, ["/4/1", "/4/2"]), polls[3]), 2, out)
    assert [d for days in opened for d in days] == ["2024-03-02", "2024-03-05"]  # the copy's day and the late poll's
    opened.clear()
    SL.merge_poll_batch(spark, snapshot_batch(spark, (202, "busy", 3 * day + 300, ["/late"])), 3, out)
    assert [d for days in opened for d in days] == ["2024-03-04", "2024-03-05"]
    SL.merge_poll_batch(spark, snapshot_batch(spark, (203, "quiet", 4 * day, ["/r"]), (204, "busy", -day, ["/0/0"])), 4, out)
    everything = snapshot_batch(spark, *polls, *quiet, (200, "busy", 8 * day, ["/x"]), (201, "busy", 4 * day + 150, ["/4/1", "/4/2"]),
                                (202, "busy", 3 * day + 300, ["/late"]), (203, "quiet", 4 * day, ["/r"]), (204, "busy", -day, ["/0/0"]))
    want = L.new_links(L.snapshots_with_previous(L.link_snapshots(everything)))
    assert rows(SL.current_new_links(spark, out), want.columns) == rows(want, want.columns)


@pytest.fixture(scope="module")
def log_input(data_root):
    folder, _ = split_table(data_root, "request_log", 5, sort_by="ingested_at")
    data_dir = tempfile.mkdtemp(prefix="log-")
    os.symlink(folder, os.path.join(data_dir, "request_log.parquet"))
    return data_dir


def test_stream_slow_request_report_equals_batch(spark, data_root, log_input):
    want = cache_advisor.slow_request_report(spark, os.path.join(data_root, "odd"))
    got = SR.stream_slow_request_report(spark, log_input, max_files_per_trigger=1)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_stream_daily_latency_equals_batch(spark, data_root, log_input):
    want = cache_advisor.daily_source_latency(spark, os.path.join(data_root, "odd"))
    got = SR.stream_daily_source_latency(spark, log_input, max_files_per_trigger=1)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_stream_ingest_equals_batch_and_reruns_cleanly(spark, data_root, log_input):
    want = ingest.request_log_ingest(spark, os.path.join(data_root, "odd"))
    out = tempfile.mkdtemp(prefix="ingest-out-")
    got = SR.stream_request_log_ingest(spark, log_input, output_dir=out, max_files_per_trigger=2)
    assert rows(got, want.columns) == rows(want, want.columns)
    # A second query over the same input and tables lands nothing new.
    again = SR.stream_request_log_ingest(spark, log_input, output_dir=out + "-again")
    assert again.count() == want.count()
    run_to_completion(SR.start_request_log_ingest(spark, log_input, out, join_path(out, "_other_ckpt")))
    assert spark.read.parquet(join_path(out, "requests")).count() == want.count()


def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, log_input, polls_input):
    data = os.path.join(data_root, "odd")
    utc_daily = rows(cache_advisor.daily_source_latency(spark, data), ["day", "data_source", "total_queries"])
    utc_links = rows(SL.stream_new_links(spark, polls_input), ["poll_id", "polled_at", "pos", "link"])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        daily = rows(cache_advisor.daily_source_latency(spark, data), ["day", "data_source", "total_queries"])
        streamed = rows(SR.stream_daily_source_latency(spark, log_input), ["day", "data_source", "total_queries"])
        links = rows(SL.stream_new_links(spark, polls_input), ["poll_id", "polled_at", "pos", "link"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert daily == utc_daily and streamed == utc_daily
    assert links == utc_links


def test_stream_report_and_daily_latency_survive_restart(spark, data_root):
    _, files = split_table(data_root, "request_log", 5, sort_by="ingested_at")
    live = tempfile.mkdtemp(prefix="log-live-")
    table_dir = os.path.join(live, "request_log.parquet")
    os.makedirs(table_dir)
    report_out = tempfile.mkdtemp(prefix="report-out-")
    daily_out = tempfile.mkdtemp(prefix="daily-out-")
    for i, path in enumerate(files):
        os.symlink(path, os.path.join(table_dir, os.path.basename(path)))
        if i in (1, 4):  # stop after two files, restart from the checkpoints for the rest
            run_to_completion(SR.start_slow_request_report(
                spark, live, report_out, join_path(report_out, "_checkpoint"), max_files_per_trigger=1))
            run_to_completion(SR.start_daily_source_latency(
                spark, live, daily_out, join_path(daily_out, "_checkpoint"), max_files_per_trigger=1))
    data = os.path.join(data_root, "odd")
    want = cache_advisor.slow_request_report(spark, data)
    got = spark.read.parquet(join_path(report_out, "report"))
    assert rows(got, want.columns) == rows(want, want.columns)
    want_daily = cache_advisor.daily_source_latency(spark, data)
    got_daily = SR.current_daily_latency(spark, daily_out)
    assert rows(got_daily, want_daily.columns) == rows(want_daily, want_daily.columns)


def test_daily_latency_accepts_rows_up_to_seven_days_late(spark):
    import json

    import pyarrow as pa

    def row(log_id, created, ingested):
        # A request document made up for the test.
        info = json.dumps({"status": "successful", "request": {"origin": {"system": "production_data"},
                           "subrequests": [{"properties": {"data_sources": ["adwords"]}, "fields": ["spend"]}]},
                           "metrics_internal": {"executor_time_elapsed": 1000}})
        return {"log_id": log_id, "created_at": created, "ingested_at": ingested, "info": info}

    utc = dt.timezone.utc
    day = dt.datetime(2024, 3, 1, 12, tzinfo=utc)
    batches = [
        [row(1, day, day), row(2, day + dt.timedelta(days=10), day + dt.timedelta(days=10))],
        [row(3, day + dt.timedelta(days=5), day + dt.timedelta(days=10, hours=1)),   # 5 days late
         row(1, day, day + dt.timedelta(days=10, hours=1))],                        # a late copy
        [row(4, day - dt.timedelta(days=1), day + dt.timedelta(days=10, hours=2))],  # 11 days late
    ]
    folder = tempfile.mkdtemp(prefix="late-log-")
    table_dir = os.path.join(folder, "request_log.parquet")
    os.makedirs(table_dir)
    schema = pa.schema([("log_id", pa.int64()), ("created_at", pa.timestamp("us", tz="UTC")),
                        ("ingested_at", pa.timestamp("us", tz="UTC")), ("info", pa.string())])
    for i, rows_ in enumerate(batches):
        path = os.path.join(table_dir, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows_, schema=schema), path)
        arrive(path, i)
    got = {(r.day.isoformat(), r.total_queries) for r in
           SR.stream_daily_source_latency(spark, folder, max_files_per_trigger=1).collect()}
    assert got == {("2024-03-01", 1), ("2024-03-06", 1), ("2024-03-11", 1)}
