"""Streaming link monitor: new product links and alert digests per poll.

Each site's state is a short buffer of its most recent usable polls (those
within ``max_delay`` of the newest, plus the last one before that horizon)
with their link lists, kept as a small Parquet table in two alternating slots
under the output folder. A poll is placed by ``polled_at`` whenever it arrives,
and the poll after it is compared again, so the result does not depend on how
polls are split into micro-batches. For a poll older than its site's buffer the
stored results of its day, which hold every poll's links, tell a redelivered copy
(by ``poll_id``) from a late poll and give its neighbours.

Every (re)computed poll is stored in ``poll_results``, and its alert in ``alerts``,
in folders by day and batch. A batch that runs again replaces its folders. Where a
late poll changed another's news, current views take the latest batch's row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.functions.common import utc_day
from opsight.operators import links as L
from opsight.operators.ordering import attach_previous
from opsight.session import cut_lineage, fresh_dir
from opsight.sources.files import path_exists, read_days, stored_days, write_batch
from opsight.streaming.common import join_path, read_table_stream, run_to_completion

DEFAULT_MAX_DELAY_S = 30 * 60

SNAPSHOT_COLUMNS = ["poll_id", "site", "polled_at", "links"]
SNAPSHOT_SCHEMA = "poll_id long, site string, polled_at timestamp, links array<string>"
RESULT_SCHEMA = f"{SNAPSHOT_SCHEMA}, new_pos array<int>, new_links array<string>, day date, version long"
ALERT_SCHEMA = ("poll_id long, site string, polled_at timestamp, subject string, n_links int, "
                "text_body string, html_body string, day date, version long")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one before its first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _read_buffer(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The buffer written by the previous batch (empty before the first)."""
    stored = _stored(spark, join_path(root, f"slot={(batch_id - 1) % 2}"), f"{SNAPSHOT_SCHEMA}, version long")
    return stored.where(F.col("version") == batch_id - 1).select(*SNAPSHOT_COLUMNS)


def _neighbours(spark: SparkSession, path: str, late: DataFrame, own: DataFrame, day: str, days: list[str],
                batch_id: int) -> DataFrame:
    """Stored polls of the sites of ``late``, with those just before and after each late poll of a day.

    ``own`` are the day's stored polls. Where a site has none before (or after) a late
    poll, the next earlier (or later) days are read, ever more at a time, until it has.
    """
    near = own.join(late.select("site").distinct(), "site", "left_semi")
    for sides, earlier in (([d for d in reversed(days) if d < day], True), ([d for d in days if d > day], False)):
        read = 1
        while sides:
            other = near.select("site", F.col("polled_at").alias("_at"))
            beside = F.col("_at") < F.col("polled_at") if earlier else F.col("_at") > F.col("polled_at")
            alone = cut_lineage(late.join(other, (late["site"] == other["site"]) & beside, "left_anti").select("site").distinct())
            if alone.isEmpty():
                break
            more = read_days(spark, path, RESULT_SCHEMA, sides[:read]).where(F.col("version") < batch_id)
            near = near.unionByName(more.select(*SNAPSHOT_COLUMNS).join(alone, "site", "left_semi"))
            sides, read = sides[read:], 2 * read
    return near


def _admit_older_polls(spark: SparkSession, path: str, fresh: DataFrame, known: DataFrame, horizon: DataFrame,
                       batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Drop copies of polls that left the buffer, and find the neighbours of real late polls.

    Copies share their original's ``polled_at``, so they are found in the stored polls of
    their day. A batch without older polls opens no stored day.
    """
    day = utc_day(F.col("polled_at")).cast("string").alias("day")
    older = lambda polls: polls.join(horizon, "site").where(F.col("polled_at") < F.col("_horizon")).select("site", "polled_at", day)
    # The days of this batch's older polls: bounded by the calendar, mostly none.
    wanted = sorted(r["day"] for r in older(fresh).select("day").distinct().collect())
    if not wanted:
        return fresh, known
    days = stored_days(spark, path)
    own = read_days(spark, path, RESULT_SCHEMA, [d for d in wanted if d in days]).where(F.col("version") < batch_id)
    own = cut_lineage(own.select(*SNAPSHOT_COLUMNS, F.col("day").cast("string").alias("_day")))
    fresh = cut_lineage(fresh.join(own.select("poll_id"), "poll_id", "left_anti"))
    late = cut_lineage(older(fresh))
    for one in sorted(r["day"] for r in late.select("day").distinct().collect()):
        known = known.unionByName(_neighbours(spark, path, late.where(F.col("day") == one),
                                              own.where(F.col("_day") == one).drop("_day"), one, days, batch_id))
    return fresh, known.join(fresh.select("poll_id"), "poll_id", "left_anti").dropDuplicates(["poll_id"])


def _compared(paired: DataFrame) -> DataFrame:
    """Positions and links that each paired snapshot has and the one before it lacks."""
    pairs = F.transform("links", lambda x, i: F.struct(i.alias("pos"), x.alias("link")))
    kept = F.when(F.col("_has_prev"), F.filter(pairs, lambda p: ~F.array_contains(F.col("prev_links"), p["link"]))) \
        .otherwise(F.filter(pairs, lambda p: F.lit(False)))
    return paired.select(*SNAPSHOT_COLUMNS, "_fresh", F.transform(kept, lambda p: p["pos"]).alias("new_pos"),
                         F.transform(kept, lambda p: p["link"]).alias("new_links"))


def merge_poll_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_dir: str,
                     class_token: str | None = L.DEFAULT_CLASS,
                     max_delay_s: int = DEFAULT_MAX_DELAY_S) -> None:
    """Fold one micro-batch of polls into the buffer; append its results and alerts."""
    delay = F.expr(f"INTERVAL {int(max_delay_s)} SECONDS")
    buffer_root, results_path = join_path(output_dir, "buffer"), join_path(output_dir, "poll_results")
    version = F.lit(batch_id).cast("long").alias("version")
    known = _read_buffer(spark, buffer_root, batch_id)
    horizon = known.groupBy("site").agg((F.max("polled_at") - delay).alias("_horizon"))
    fresh = cut_lineage(L.link_snapshots(batch, class_token).join(known.select("poll_id"), "poll_id", "left_anti"))
    fresh, known = _admit_older_polls(spark, results_path, fresh, known, horizon, batch_id)

    combined = known.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    paired = attach_previous(combined, L.POLL_ORDER, ["site"], {"links": "prev_links", "_fresh": "_after_fresh"})
    results = _compared(paired.where(F.col("_fresh") | F.coalesce("_after_fresh", F.lit(False))))
    day = utc_day(F.col("polled_at")).alias("day")
    write_batch(results.select(*SNAPSHOT_COLUMNS, "new_pos", "new_links", day, version), results_path)
    # A poll compared again may have lost its news: its row without links withdraws the earlier alert.
    news = results.where((F.size("new_links") > 0) | ~F.col("_fresh"))
    write_batch(news.select("poll_id", "site", "polled_at", *L.digest_columns(F.col("new_links")), day, version),
                join_path(output_dir, "alerts"))

    newest = combined.groupBy("site").agg((F.max("polled_at") - delay).alias("_cut"))
    cut = combined.join(newest, "site")
    recent = cut.where(F.col("polled_at") >= F.col("_cut")).select(*SNAPSHOT_COLUMNS)
    base = cut.where(F.col("polled_at") < F.col("_cut")).groupBy("site") \
        .agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS), F.struct("polled_at", "poll_id")).alias("_b")) \
        .select("_b.*")
    recent.unionByName(base).select("*", version) \
        .write.mode("overwrite").parquet(join_path(buffer_root, f"slot={batch_id % 2}"))


def start_poll_results(spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str = "1 minute"):
    """Start the stream that keeps the per-poll results and alerts below ``output_dir``."""
    polls = read_table_stream(spark, data_dir, "page_polls", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_poll_batch(spark, batch, batch_id, output_dir)

    writer = polls.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest(stored: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every poll's row."""
    return stored.groupBy("poll_id").agg(F.max_by(F.struct(*columns), "version").alias("_r")) \
        .select("poll_id", "_r.*")


def current_new_links(spark: SparkSession, output_dir: str) -> DataFrame:
    """New-link rows of all polls seen so far."""
    results = _latest(_stored(spark, join_path(output_dir, "poll_results"), RESULT_SCHEMA),
                      ["site", "polled_at", "new_pos", "new_links"])
    return results.select("poll_id", "site", "polled_at",
                          F.inline(F.arrays_zip(F.col("new_pos").alias("pos"), F.col("new_links").alias("link"))))


def current_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The written alerts that stand: one per poll with new links."""
    alerts = _latest(_stored(spark, join_path(output_dir, "alerts"), ALERT_SCHEMA),
                     ["site", "polled_at", "subject", "n_links", "text_body", "html_body"])
    return alerts.where(F.col("n_links") > 0)


def _run(spark: SparkSession, data_dir: str, output_dir: str | None, name: str,
         max_files_per_trigger: int | None) -> str:
    root = output_dir or fresh_dir(spark, name)
    run_to_completion(start_poll_results(spark, data_dir, root, join_path(root, "_checkpoint"),
                                         max_files_per_trigger))
    return root


def stream_new_links(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the polls available now; return the new links so far."""
    return current_new_links(spark, _run(spark, data_dir, output_dir, "stream_new_links", max_files_per_trigger))


def stream_alert_digests(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the polls available now; return one alert per poll with news."""
    return current_alerts(spark, _run(spark, data_dir, output_dir, "stream_alert_digests", max_files_per_trigger))
