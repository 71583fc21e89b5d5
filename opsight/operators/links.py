"""Link monitor: product links per page poll, and links new since the previous poll.

A usable poll is a fetch with HTML (an error or empty page is usable and lists
no links); failed fetches (NULL html) are skipped. Each site's usable polls are
ordered by (polled_at, poll_id); the first seeds silently and every later poll
is compared with the one just before it. The ordering is a range-partitioned
global sort, so a site holding most polls is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.functions.html import html_escape, product_links
from opsight.operators.ordering import SEQ, attach_previous, with_sequence

DEFAULT_CLASS = "look_for_me"
ALERT_SUBJECT = "Eshop ALERT"
POLL_ORDER = ["site", "polled_at", "poll_id"]


def link_snapshots(polls: DataFrame, class_token: str | None = DEFAULT_CLASS) -> DataFrame:
    """One row per usable poll (copies once) with its ordered product links.

    Links are extracted before de-duplication so the shuffle carries link lists,
    not page HTML.
    """
    return (polls.where(F.col("html").isNotNull())
            .select("poll_id", "site", "polled_at", product_links(F.col("html"), class_token).alias("links"))
            .dropDuplicates(["poll_id"]))


def page_links(snapshots: DataFrame) -> DataFrame:
    """One row per product anchor per poll, with its 0-based position."""
    return snapshots.select("poll_id", "site", "polled_at", F.posexplode("links").alias("pos", "link"))


def page_anchor_links(pages: DataFrame, class_token: str | None = None) -> DataFrame:
    """Links of every anchor with an href (or with ``class_token``) of each page, in order."""
    return pages.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.posexplode(product_links(F.col("html"), class_token)).alias("pos", "link"))


def link_slugs(links: DataFrame) -> DataFrame:
    """The fifth '/'-separated piece of each link (NULL when there are fewer)."""
    return links.select("poll_id", "pos", "link", F.get(F.split("link", "/", -1), 4).alias("slug"))


def snapshots_with_previous(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the links and id of the site's previous usable poll."""
    return attach_previous(snapshots, POLL_ORDER, ["site"],
                           {"links": "prev_links", "poll_id": "prev_poll_id"})


def _new_mask(link):
    return ~F.array_contains(F.col("prev_links"), link)


def new_links(paired: DataFrame) -> DataFrame:
    """Link occurrences absent from the previous snapshot (order and repeats kept)."""
    return (paired.where(F.col("_has_prev"))
            .select("poll_id", "site", "polled_at", "prev_links",
                    F.posexplode("links").alias("pos", "link"))
            .where(_new_mask(F.col("link")))
            .select("poll_id", "site", "polled_at", "pos", "link"))


def digest_columns(fresh) -> list:
    """subject, n_links, text_body and html_body of an alert for the new links ``fresh``."""
    items = F.transform(fresh, lambda l: F.concat(
        F.lit('<li><a href="'), html_escape(l), F.lit('">'), html_escape(l), F.lit("</a></li>")))
    html = F.concat(F.lit("<html><body><p>New products:</p><ul>"), F.array_join(items, ""),
                    F.lit("</ul></body></html>"))
    return [F.lit(ALERT_SUBJECT).alias("subject"), F.size(fresh).cast("int").alias("n_links"),
            F.array_join(fresh, "\n").alias("text_body"), html.alias("html_body")]


def alert_digests(paired: DataFrame) -> DataFrame:
    """One alert per poll with new links: subject, count, text and HTML bodies.

    Computed per snapshot row (the new links of a poll stay together), so no
    regrouping shuffle is needed.
    """
    fresh = F.filter(F.col("links"), _new_mask)
    return (paired.where(F.col("_has_prev"))
            .select("poll_id", "site", "polled_at", fresh.alias("_new"))
            .where(F.size("_new") > 0)
            .select("poll_id", "site", "polled_at", *digest_columns(F.col("_new"))))


def current_link_snapshots(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot per site (greatest polled_at, then poll_id)."""
    latest = F.max_by(F.struct("poll_id", "polled_at", "links"), F.struct("polled_at", "poll_id"))
    return snapshots.groupBy("site").agg(latest.alias("_s")) \
        .select("site", "_s.poll_id", "_s.polled_at", "_s.links")


def link_history(paired: DataFrame) -> DataFrame:
    """Per (site, link): first and last listing, polls listing it, times alerted as new."""
    rows = paired.select("poll_id", "site", "polled_at", "_has_prev", "prev_links",
                         F.explode(F.array_distinct("links")).alias("link"))
    is_new = F.col("_has_prev") & _new_mask(F.col("link"))
    return rows.groupBy("site", "link").agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_polls_listed"),
        F.count_if(is_new).alias("n_times_new"),
    )


def listing_spells(snapshots: DataFrame) -> DataFrame:
    """Per site and link, each unbroken run of usable polls that list it.

    Polls are numbered once. A spell starts where a poll lists a link that the one before
    it lacks, and ends where the next one lacks it; after a site's last poll ``gone_at`` is
    NULL. Only these changes are kept, so a product that is listed throughout costs two
    rows. In (site, link, poll) order each end stands right behind its start.
    """
    polls = with_sequence(snapshots, POLL_ORDER).withColumn("links", F.array_distinct("links"))
    before = polls.select("site", (F.col(SEQ) + 1).alias(SEQ), F.col("polled_at").alias("last_at"), F.col("links").alias("last_links"))
    pairs = polls.join(before, ["site", SEQ], "full")
    none = F.array().cast("array<string>")
    now, last = F.coalesce("links", none), F.coalesce("last_links", none)
    # A spell of one poll starts and ends at the same number: the end comes second.
    starts = pairs.select("site", F.explode(F.array_except(now, last)).alias("link"), F.col(SEQ).alias("at"), F.lit(0).alias("ends"),
                          F.col("poll_id").alias("poll"), F.col("polled_at").alias("seen"), F.lit(None).cast("timestamp").alias("gone_at"))
    ends = pairs.select("site", F.explode(F.array_except(last, now)).alias("link"), (F.col(SEQ) - 1).alias("at"), F.lit(1).alias("ends"),
                        F.lit(None).cast("long").alias("poll"), F.col("last_at").alias("seen"), F.col("polled_at").alias("gone_at"))
    spells = attach_previous(starts.unionByName(ends), ["site", "link", "at", "ends"], ["site", "link"],
                             {"poll": "first_poll_id", "seen": "listed_from", "at": "_from"})
    return spells.where("ends = 1").select("site", "link", "first_poll_id", "listed_from", F.col("seen").alias("last_listed_at"),
                                           (F.col("at") - F.col("_from") + 1).alias("n_polls"), "gone_at")


def site_poll_health(polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per site: polls, failures, error statuses, pages without links, longest gap."""
    distinct = polls.select("poll_id", "site", "polled_at", "http_status",
                            F.col("html").isNull().alias("failed")).dropDuplicates(["poll_id"])
    linkless = snapshots.where(F.size("links") == 0).select("poll_id", F.lit(True).alias("_linkless"))
    gaps = attach_previous(distinct.select(*POLL_ORDER), POLL_ORDER, ["site"],
                           {"polled_at": "_prev_at"}) \
        .select("poll_id", ((F.unix_micros("polled_at") - F.unix_micros("_prev_at")) / 1e6).alias("_gap"))
    rows = distinct.join(linkless, "poll_id", "left").join(gaps, "poll_id", "left")
    return rows.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if("failed").alias("n_failed"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).alias("n_error_status"),
        F.count_if(F.coalesce("_linkless", F.lit(False))).alias("n_without_links"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.max("_gap").alias("max_gap_s"),
    )
