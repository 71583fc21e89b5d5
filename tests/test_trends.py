"""Request trends on small made-up request logs, worked out by hand."""

import datetime as dt

from opsight.operators import trends

REQUESTS = ("log_id long, created_at timestamp, data_sources array<string>, base_fields array<string>, "
            "request_fields array<string>, comparison_fields array<string>, elapsed_ms double")
ENTRIES = ("pos long, cache_duration long, refresh_interval long, "
           "source_request struct<data_source:string,fields:array<string>>")


def requests(spark, rows):
    """Requests of (days before the last, source, fields)."""
    last = dt.datetime(2024, 5, 31, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(i, last - dt.timedelta(days=ago), [source], fields, None, None, 1.0) for i, (ago, source, fields) in enumerate(rows)],
        REQUESTS)


def test_staleness_counts_the_last_days_only(spark):
    log = requests(spark, [(0, "a", ["x"]), (0, "a", ["x", "x"]), (3, "a", ["x"]), (4, "a", ["x"]), (0, "b", ["x"])])
    model = ("a", ["x", "date", "account_id"])
    entries = spark.createDataFrame([(0, 60, 43_200, model), (1, None, 0, model), (2, 60, None, ("c", None))], ENTRIES)
    got = {r.pos: tuple(r)[3:] for r in trends.cache_entry_staleness(log, entries, days=4).collect()}
    assert got == {0: (3, 2, 0.75, 2.0, 0.375), 1: (3, 2, 0.75, None, None), 2: (0, 0, 0.0, None, None)}
    assert {r.n_requests for r in trends.cache_entry_staleness(log.limit(0), entries).collect()} == {0}


def test_drift_ranks_fields_by_change_of_share(spark):
    log = requests(spark, [(0, "a", ["x", "y", "y"]), (1, "a", ["x"]), (2, "a", ["x", "z"]), (3, "a", ["z"]), (4, "a", ["old"]),
                           (0, "only_later", ["x"])])
    got = [tuple(r) for r in trends.shape_field_drift(log, days=2).orderBy("data_source", "rank").collect()]
    assert got == [("a", "z", 1.0, 0.0, -1.0, 1), ("a", "x", 0.5, 1.0, 0.5, 2), ("a", "y", 0.0, 0.5, 0.5, 3)]
    assert trends.shape_field_drift(log.limit(0)).count() == 0
