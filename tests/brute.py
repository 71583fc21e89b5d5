"""Plain-Python versions of the link monitor, used as a brute-force check."""

from __future__ import annotations

import html as htmllib
from html.parser import HTMLParser

import pandas as pd


class _Anchors(HTMLParser):
    def __init__(self, token):
        super().__init__(convert_charrefs=True)
        self.token, self.links = token, []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        values = {}
        for k, v in attrs:
            values.setdefault(k, v)
        if values.get("href") is None:
            return
        if self.token is not None and self.token not in (values.get("class") or "").split():
            return
        self.links.append(values["href"])


def links_of(page: str, token: str | None = "look_for_me") -> list[str]:
    parser = _Anchors(token)
    parser.feed(page)
    parser.close()
    return parser.links


def snapshots(polls: pd.DataFrame) -> pd.DataFrame:
    usable = polls[polls["html"].notna()].drop_duplicates("poll_id").copy()
    usable["links"] = usable["html"].map(links_of)
    return usable[["poll_id", "site", "polled_at", "links"]]


def new_links(polls: pd.DataFrame) -> list[tuple]:
    out = []
    snaps = snapshots(polls).sort_values(["site", "polled_at", "poll_id"])
    for _, group in snaps.groupby("site"):
        prev = None
        for row in group.itertuples():
            if prev is not None:
                out += [(row.poll_id, p, link) for p, link in enumerate(row.links) if link not in prev]
            prev = set(row.links)
    return out


def escape(text: str) -> str:
    return htmllib.escape(text, quote=True)
