"""Link extraction and new-link detection against a plain-Python version."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from opsight.functions.html import html_escape, product_links
from opsight.operators import links as L
from opsight.plans import link_monitor
from tests import brute


@pytest.fixture(scope="module")
def polls_pdf(data_root):
    return pd.read_parquet(os.path.join(data_root, "odd", "page_polls.parquet"))


def test_page_links_match_html_parser(spark, data_root, polls_pdf):
    got = Counter((r.poll_id, r.pos, r.link) for r in
                  link_monitor.page_links(spark, os.path.join(data_root, "odd")).collect())
    want = Counter()
    for row in brute.snapshots(polls_pdf).itertuples():
        want.update((row.poll_id, p, link) for p, link in enumerate(row.links))
    assert got == want


def test_new_links_match_brute_force(spark, data_root, polls_pdf):
    got = Counter((r.poll_id, r.pos, r.link) for r in
                  link_monitor.new_links(spark, os.path.join(data_root, "odd")).collect())
    assert got == Counter(brute.new_links(polls_pdf))


# Pages below are made up for the test.
ODD_PAGES = [
    '<a href="/p/1" class="look_for_me">x</a>',
    "<A CLASS=look_for_me HREF=/p/2>x</A>",
    "<a class='x look_for_me y' href='/p/3?a=1&amp;b=2'>x</a>",
    '<a class="look_for_me_not" href="/p/4">decoy</a><a class="look_for_me">no href</a>',
    '<!-- <a class="look_for_me" href="/hidden">x</a> --><script>var s = \'<a class="look_for_me" href="/s">\';</script>',
    '<style>a{}</style><a data-class="look_for_me" href="/p/5">x</a><a href="/p/6" class="look_for_me" title="a>b">x</a>',
    '<a class="look_for_me" href="/p/7">x</a><a class="look_for_me" href="/p/7">again</a>',
    "",
    '<a class="look_for_me" href="/caf&#233;/&lt;x&gt;">x</a>',
    '<a class="look_for_me" href="/&#353;/&scaron;&eacute;/&#38;lt;/&#x1F600;?a=1&b">x</a>',
    '<a title="see href=/x" class="look_for_me" href="/real">x</a><a title="class=look_for_me " href="/decoy">x</a>',
    "<a class=look_for_me href=/p/it's>x</a><a/class=look_for_me/href=/p/slash>x</a>",
    '<p title="<!--">x</p><a class="look_for_me" href="/after">x</a><!-- <p title="-->"><a class="look_for_me" href="/b">x</a>',
]


@pytest.mark.parametrize("token", ["look_for_me", None])
def test_extraction_edge_cases(spark, token):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(ODD_PAGES)], "i int, html string")
    got = {r.i: list(r.links) for r in df.select("i", product_links(F.col("html"), token).alias("links")).collect()}
    for i, page in enumerate(ODD_PAGES):
        assert got[i] == brute.links_of(page, token), (i, page)


def test_reference_names_in_query_strings_stay(spark):
    # '&copy' before '=' is a parameter, not a reference, by the HTML standard.
    page = '<a class="look_for_me" href="/x?a=1&copy=2&amp;copy=3">x</a>'
    got = spark.range(1).select(product_links(F.lit(page)).alias("links")).first().links
    assert got == ["/x?a=1&copy=2&copy=3"]


def test_html_escape_matches_python(spark):
    text = "a&b<c>\"d'e"
    got = spark.range(1).select(html_escape(F.lit(text)).alias("e")).first()["e"]
    assert got == brute.escape(text)


def test_returning_link_is_new_again_and_first_poll_seeds(spark):
    # Polls made up for the test: a link that disappears and comes back, an
    # empty page, a failed fetch and a repeated poll row.
    rows = [
        (1, "s", "2024-01-01 00:00:00", '<a class="look_for_me" href="/a">a</a>'),
        (2, "s", "2024-01-01 00:01:00", '<a class="look_for_me" href="/b">b</a>'),
        (3, "s", "2024-01-01 00:02:00", None),
        (4, "s", "2024-01-01 00:03:00", '<a class="look_for_me" href="/a">a</a><a class="look_for_me" href="/a">a</a>'),
        (4, "s", "2024-01-01 00:03:00", '<a class="look_for_me" href="/a">a</a><a class="look_for_me" href="/a">a</a>'),
        (5, "s", "2024-01-01 00:04:00", ""),
        (6, "s", "2024-01-01 00:05:00", '<a class="look_for_me" href="/a">a</a>'),
    ]
    polls = spark.createDataFrame(rows, "poll_id long, site string, polled_at string, html string") \
        .select("poll_id", "site", F.to_timestamp("polled_at").alias("polled_at"), F.lit(200).alias("http_status"), "html")
    paired = L.snapshots_with_previous(L.link_snapshots(polls))
    got = sorted((r.poll_id, r.pos, r.link) for r in L.new_links(paired).collect())
    assert got == [(2, 0, "/b"), (4, 0, "/a"), (4, 1, "/a"), (6, 0, "/a")]
    digests = {r.poll_id: r for r in L.alert_digests(paired).collect()}
    assert sorted(digests) == [2, 4, 6]
    assert digests[4].n_links == 2 and digests[4].text_body == "/a\n/a"
    assert digests[4].subject == "Eshop ALERT"
    current = L.current_link_snapshots(L.link_snapshots(polls)).collect()
    assert [(r.site, r.poll_id, list(r.links)) for r in current] == [("s", 6, ["/a"])]


def test_link_history_and_poll_health_match_brute_force(spark, data_root, polls_pdf):
    data = os.path.join(data_root, "odd")
    snaps = brute.snapshots(polls_pdf).sort_values(["site", "polled_at", "poll_id"])
    new = Counter((pid, link) for pid, _, link in brute.new_links(polls_pdf))
    want = {}
    for row in snaps.itertuples():
        for link in set(row.links):
            first, last, n, k = want.get((row.site, link), (row.polled_at, row.polled_at, 0, 0))
            want[(row.site, link)] = (min(first, row.polled_at), max(last, row.polled_at), n + 1,
                                      k + (1 if new[(row.poll_id, link)] else 0))
    got = {(r.site, r.link): (r.first_seen, r.last_seen, r.n_polls_listed, r.n_times_new)
           for r in link_monitor.link_history(spark, data).collect()}
    assert {k: (v[2], v[3]) for k, v in got.items()} == {k: (v[2], v[3]) for k, v in want.items()}
    assert all(pd.Timestamp(got[k][0]).tz_localize("UTC") == want[k][0] for k in want)

    polls = polls_pdf.drop_duplicates("poll_id")
    health = {r.site: r for r in link_monitor.site_poll_health(spark, data).collect()}
    linkless = set(snaps[snaps["links"].map(len) == 0]["poll_id"])
    for site, g in polls.groupby("site"):
        h = health[site]
        assert h.n_polls == len(g)
        assert h.n_failed == int(g["html"].isna().sum())
        assert h.n_error_status == int((g["http_status"].notna() & (g["http_status"] != 200)).sum())
        assert h.n_without_links == len(set(g["poll_id"]) & linkless)
        gaps = g["polled_at"].sort_values().diff().dt.total_seconds().dropna()
        assert (h.max_gap_s is None and gaps.empty) or abs(h.max_gap_s - gaps.max()) < 1e-6


def test_link_slugs(spark):
    df = spark.createDataFrame([(1, 0, "https://h/product/x/"), (1, 1, "/short"), (1, 2, "https://h/p/ñ-é/z")],
                               "poll_id long, pos int, link string")
    got = {r.pos: r.slug for r in L.link_slugs(df).collect()}
    assert got == {0: "x", 1: None, 2: "ñ-é"}


def test_truncated_page_is_handled_quickly(spark):
    import time
    # A made-up page cut off inside an anchor tag.
    page = "<ul>" + '<li><a class="look_for_me" href="/p/1">x</a></li>' * 2000 + '<a class="look_for_me" href="/p/cut' + " x" * 50000
    df = spark.createDataFrame([(page,)], "html string")
    start = time.time()
    got = df.select(product_links(F.col("html")).alias("l")).first()["l"]
    assert len(got) == 2000 and time.time() - start < 30


def test_anchor_links_of_shared_pages_match_html_parser(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    pages = pd.read_parquet(os.path.join(data, "pages.parquet"))
    want = Counter()
    for row in pages.itertuples():
        if row.html is not None:
            want.update((row.page_id, p, link) for p, link in enumerate(brute.links_of(row.html, None)))
    got = Counter((r.page_id, r.pos, r.link) for r in link_monitor.page_anchor_links(spark, data).collect())
    assert got == want and sum(want.values()) > 0


def spells_by_hand(snapshots):
    """Each site's polls in order, with the links listed at each."""
    out, polls = [], defaultdict(list)
    for r in snapshots.collect():
        polls[r.site].append((r.polled_at, r.poll_id, set(r.links)))
    for site, rows in polls.items():
        rows.sort(key=lambda row: row[:2])
        open_spells = {}
        for at, poll_id, links in [*rows, (None, None, set())]:
            for link in set(open_spells) - links:
                out.append((site, link, *open_spells.pop(link), at))
            for link in links:
                first, since, _, n = open_spells.get(link, (poll_id, at, at, 0))
                open_spells[link] = first, since, at, n + 1
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spells_equal_a_walk_through_the_polls(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    spells = link_monitor.product_listing_spells(spark, data)
    snapshots = link_monitor.snapshots(spark, data)
    assert Counter(map(tuple, spells.collect())) == spells_by_hand(snapshots)
    # Spells that do not begin with a site's first poll are the times a link was new.
    first = snapshots.groupBy("site").agg(F.min_by("poll_id", F.struct("polled_at", "poll_id")).alias("first_poll_id"))
    later = spells.join(first, ["site", "first_poll_id"], "left_anti").groupBy("site", "link").count()
    history = link_monitor.link_history(spark, data).where("n_times_new > 0").select("site", "link", "n_times_new")
    assert Counter(map(tuple, later.collect())) == Counter(map(tuple, history.collect()))


def test_spells_of_one_site(spark):
    # Polls made up for the test: /a stays, /b comes back, /c is listed once, twice on the page.
    listed = [["/a", "/b"], ["/a"], ["/b", "/a", "/c", "/c"], [], ["/a"]]
    rows = [(10 + i, "shop", dt.datetime(2024, 1, 1, 0, i), links) for i, links in enumerate(listed)]
    table = spark.createDataFrame([*rows, (5, "shop without links", dt.datetime(2024, 1, 1), [])],
                                  "poll_id long, site string, polled_at timestamp, links array<string>")
    minutes = lambda at: None if at is None else at.minute
    got = sorted((r.link, r.first_poll_id, minutes(r.listed_from), minutes(r.last_listed_at), r.n_polls, minutes(r.gone_at) or 0)
                 for r in L.listing_spells(table).collect())
    assert got == [("/a", 10, 0, 2, 3, 3), ("/a", 14, 4, 4, 1, 0), ("/b", 10, 0, 0, 1, 1), ("/b", 12, 2, 2, 1, 3), ("/c", 12, 2, 2, 1, 3)]
    assert L.listing_spells(table.limit(0)).count() == 0
