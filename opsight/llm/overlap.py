"""Benchmark decontamination with an Aho-Corasick automaton.

Test questions and answers are cut into windows of consecutive words, and one
automaton over all windows finds every occurrence in a document while reading
it once, however many windows there are. Its symbols are whole words: each word
of the benchmark has a number, and every other word is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import LETTERS_AND_DIGITS, plain_words, table
from opsight.session import cut_lineage

RESULT = ("n_words long, n_hit long, items array<string>, words array<struct<first:long,last:long>>, "
          "spans array<struct<start:long,end:long>>")


@dataclass
class Windows:
    """Runs of words to search for: the number of each word, and the automaton over these numbers.

    A match carries the window's length and its items.
    """

    numbers: dict[bytes, int]
    automaton: ahocorasick.Automaton

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple[int, tuple[str, ...]]]]:
        """(ordinal of the last word, match) of each window that stands in ``words``."""
        return self.automaton.iter(tuple(self.numbers.get(word, 0) for word in words))


def build_windows(items: list[tuple[str, bytes | None]], size: int) -> Windows | None:
    """All runs of ``size`` words of the items; a shorter item is one window. None if no item has words."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        words = [numbers.setdefault(word, len(numbers) + 1) for word in plain_words(text)]
        for i in range(max(1, len(words) - size + 1) if words else 0):
            owners.setdefault(tuple(words[i:i + size]), set()).add(item)
    if not owners:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, of in owners.items():
        automaton.add_word(window, (len(window), tuple(sorted(of))))
    automaton.make_automaton()
    return Windows(numbers, automaton)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans joined where they overlap or touch; ends are inclusive."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def scan(windows: Windows | None, text: str | None, before: dict | None) -> dict:
    """One document's matches, added to those of earlier windows."""
    raw = (text or "").encode()
    words = plain_words(raw)
    found, items = set(), set(before["items"]) if before else set()
    if words and windows:
        for last, (n, of) in windows.occurrences(words):
            found.add((last - n + 1, last))
            items.update(of)
    hit = merged([*found, *((w["first"], w["last"]) for w in (before["words"] if before else []))])
    spans = []
    if hit:
        edges = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(LETTERS_AND_DIGITS))]
        chars = lambda at: len(raw[:at].decode("utf-8", "ignore"))
        spans = [{"start": chars(edges[a][0]), "end": chars(edges[b][1])} for a, b in hit]
    return {"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in hit), "items": sorted(items),
            "words": [{"first": a, "last": b} for a, b in hit], "spans": spans}


def overlap_column(windows: Windows | None, text: Column, before: Column,
                   spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(windows)
    pairs = lambda a, b: pa.list_(pa.struct([(a, pa.int64()), (b, pa.int64())]))
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("words", pairs("first", "last")), ("spans", pairs("start", "end"))])

    @F.arrow_udf(RESULT)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield pa.array([scan(shared.value, t.as_py(), e.as_py()) for t, e in zip(texts, earlier)], kind)

    return find.asNondeterministic()(text, before)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 13, block_chars: int = 8_000_000,
                      out_col: str = "overlap") -> DataFrame:
    """``docs`` with ``out_col``: the words that also stand in benchmark items.

    A word counts as hit inside any occurrence of ``window`` consecutive words of
    an item (of all its words, if it has fewer). ``out_col`` is a struct of the
    number of words and of hit words, the items found, the hit runs of words
    (``words``, by ordinal from 0) and their character offsets in the original
    text (``spans``, end exclusive). It replaces a column of that name.

    A null text or one without words has no words and no hits. Items without
    words or without an id are left out; repeated items count once.

    A benchmark of up to ``block_chars`` characters makes one automaton, which is
    sent to every executor and takes about 100 bytes of memory a character. A
    larger one is dealt to several of that size, and the documents are read once
    for each; results are the same.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    out = docs.withColumn(out_col, F.lit(None).cast(f"struct<{RESULT.replace(' array', ':array').replace(' long', ':long')}>"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = build_windows([(r.item, r.text.encode()) for r in own.collect()], window)
        out = out.withColumn(out_col, overlap_column(windows, F.col(text_col), F.col(out_col), docs.sparkSession))
        if block < blocks - 1:
            out = cut_lineage(out)
    return out


def is_contaminated(overlap: str = "overlap") -> Column:
    """True where at least a twentieth of a document's words are hit."""
    hit = F.col(f"{overlap}.n_hit")
    return (hit > 0) & (20 * hit >= F.col(f"{overlap}.n_words"))


def document_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items, and in which."""
    found = benchmark_overlap(table(spark, data_dir, "documents").select("doc_id", "text"),
                              table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit",
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), F.col("overlap.spans").alias("spans"))
