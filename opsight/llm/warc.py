"""Metadata and plain-text conversion records for archived web responses.

For every WARC response record two linked records are derived: a ``metadata``
record with facts about the capture, and a ``conversion`` record with the page's
text. Both name the response in WARC-Refers-To, repeat its target and date, and
carry digests of their own and of the source.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = ("source_id string, record_type string, record_id string, refers_to string, target_uri string, "
           "warc_date string, content_type string, source_headers array<struct<name:string,value:string>>, "
           "source_digest string, payload_digest string, headers string, content string")
HIDDEN = {"script", "style", "noscript", "template", "head"}
#: What can stand in a head; any other tag, or text, begins the body.
HEAD_ONLY = {"title", "meta", "link", "base", "basefont", "bgsound", "script", "style", "noscript", "noframes", "template"}
LINES = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figure", "footer", "form", "h1",
         "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td",
         "th", "tr", "ul"}


class PageText(HTMLParser):
    """Visible text by lines, title and links of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.line: list[str] = []
        self.title: list[str] = []
        self.links: list[str] = []
        self.hidden: list[str] = []
        self.in_title = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_ONLY:
            self.end_head()
        if tag == "title":
            self.in_title = True
        elif tag == "body":
            self.hidden.clear()
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in LINES:
            self.end_line()
        if tag == "a" and (href := dict(attrs).get("href")):
            self.links.append(href)

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections, such as ``<![if IE]>``, are comments in HTML, whatever they hold."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_endtag(self, tag: str) -> None:
        if tag == "title":
            self.in_title = False
        elif tag in self.hidden:
            del self.hidden[self.hidden.index(tag):]
        elif tag in LINES:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if self.in_title:
            self.title.append(data)
            return
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.line.append(data)

    def end_head(self) -> None:
        """Leave a head whose end tag was left out; what is hidden within it stays hidden."""
        if self.hidden[-1:] == ["head"]:
            self.hidden.pop()

    def end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            self.lines.append(text)
        self.line = []


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(block: str | None) -> tuple[str, list[tuple[str, str]]]:
    """Status code and header fields, in order, of an HTTP header block; folded lines are joined."""
    lines = re.sub(r"\r?\n[ \t]+", " ", block or "").splitlines()
    status = re.match(r"HTTP/\S+\s+(\d{3})", lines[0]) if lines else None
    fields = [line.partition(":") for line in lines[bool(status):]]
    return status[1] if status else "", [(n.strip(), v.strip()) for n, colon, v in fields if colon and n.strip()]


def unchunked(body: bytes) -> bytes:
    """A body sent in chunks, joined; what does not parse is kept as it is."""
    out, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if n == 0:
            return b"".join(out)
        out.append(body[size.end():size.end() + n])
        at = size.end() + n + 2
    return body


def unpacked(packing: str, body: bytes) -> bytes:
    """A body without one layer of compression; ValueError for kinds that cannot be read."""
    if packing in ("gzip", "x-gzip"):
        return gzip.decompress(body)
    if packing == "deflate":
        try:
            return zlib.decompress(body)
        except zlib.error:
            return zlib.decompress(body, -zlib.MAX_WBITS)  # some servers leave out the header
    if packing == "identity":
        return body
    raise ValueError(f"unknown content encoding {packing}")


def payload_text(fields: dict[str, str], body: bytes) -> str | None:
    """The decoded payload of a textual response; None for any other kind, and where its packing cannot be read."""
    kind = fields.get("content-type", "text/html").lower()
    if not re.match(r"\s*(text/|application/(xhtml\+xml|xml|json))", kind):
        return None
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = unchunked(body)
    for packing in reversed(re.findall(r"[^\s,]+", fields.get("content-encoding", "").lower())):
        try:
            body = unpacked(packing, body)
        except (OSError, EOFError, zlib.error, ValueError):
            return None
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", kind) or re.search(
        r"<meta[^>]{0,200}charset\s*=\s*[\"']?([\w.:-]+)", body[:2048].decode("latin-1"), re.I)
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def one_line(text: str) -> str:
    return " ".join(text.split())


def derive(source: str | None, target: str | None, date: str | None, http_headers: str | None,
           body: bytes | None) -> list[dict]:
    """The records derived from one response, as rows of ``DERIVED``."""
    body = body or b""
    status, fields = parse_headers(http_headers)
    known = {name.lower(): value for name, value in reversed(fields)}
    source_digest = digest(body)
    text = payload_text(known, body)
    is_page = text is not None and re.match(r"\s*(text/html|application/xhtml)", known.get("content-type", "text/html"), re.I)
    page = PageText()
    if is_page:
        page.feed(text)
        page.close()
        page.end_line()
        text = "\n".join(page.lines)
    facts = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in fields),
             ("source-payload-digest", source_digest), ("source-payload-length", str(len(body))),
             ("title", one_line("".join(page.title))), *(("outlink", one_line(link)) for link in page.links)]
    made = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in facts if v))]
    if text is not None:
        made.append(("conversion", "text/plain; charset=utf-8", text))
    rows = []
    for kind, content_type, content in made:
        data = content.encode("utf-8", "replace")
        record = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {target} {date} {source_digest}')}>"
        headers = [("WARC-Type", kind), ("WARC-Record-ID", record), ("WARC-Refers-To", source),
                   ("WARC-Target-URI", target), ("WARC-Date", date), ("WARC-Block-Digest", digest(data)),
                   ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        rows.append({"source_id": source, "record_type": kind, "record_id": record, "refers_to": source,
                     "target_uri": target, "warc_date": date, "content_type": content_type,
                     "source_headers": [{"name": n, "value": v} for n, v in fields], "source_digest": source_digest,
                     "payload_digest": digest(data), "content": data.decode(),
                     "headers": "WARC/1.1\r\n" + "".join(f"{n}: {one_line(v)}\r\n" for n, v in headers if v)})
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of response records.

    ``responses`` has record_id, target_uri, warc_date, http_headers (strings) and
    payload (binary or string); further columns are ignored. ``headers``, an empty
    line and ``content`` make up a derived record in the archive format. Its id
    follows from the response, so a second run makes the same records.

    Every response gets a metadata record. Textual payloads get a conversion
    record too: pages their visible text by lines, other text as it is. A missing
    payload is an empty page; a missing header or id is left out of the record.
    Repeated responses give repeated records.
    """
    schema = pa.schema([(n, pa.string()) for n in ("source_id", "record_type", "record_id", "refers_to", "target_uri",
                                                   "warc_date", "content_type")]
                       + [("source_headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])))]
                       + [(n, pa.string()) for n in ("source_digest", "payload_digest", "headers", "content")])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_pylist([r for row in rows for r in derive(*row)], schema)

    return (responses.select("record_id", "target_uri", "warc_date", "http_headers", F.col("payload").cast("binary"))
            .mapInArrow(records, DERIVED))
