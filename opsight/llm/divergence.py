"""How far the sources of a language differ in their words, and by which words.

Each source's word shares are compared with those of every other source of its
language. The comparison runs row by row as in Gustavson's sparse matrix product: a
source looks up each of its terms in an index from terms to sources, and adds what it
finds to one total per other source. Pairs of index entries are never written out.
Terms that a source lacks still have a small share; what these add follows from how
often each share occurs, and is put right where both sources have the term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.llm.text import stored, table

#: Lower-cases A-Z and turns every other ASCII byte that is no letter into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Different terms that a task counts before it hands them on.
COUNTED = 400_000

TALLY = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("uses", pa.int64()), ("docs", pa.int64())])
TOTALS = pa.schema([("source", pa.string()), ("peer", pa.string()), ("value", pa.int64()), ("lang", pa.string())])


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, per language and source.

    Each language and source also gets a row with an empty term, so that those without terms are known.
    """
    uses: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            terms, having = list(found), docs[lang, source]
            columns = [pa.array([lang], pa.string()).take(pa.array([0] * len(terms), pa.int32())),
                       pa.array([source], pa.string()).take(pa.array([0] * len(terms), pa.int32())),
                       pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                       pa.array([having[term] for term in terms], pa.int64())]
            yield pa.record_batch(columns, schema=TALLY)
        uses.clear()
        docs.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[name] for name in ("lang", "source", "text"))):
            key = lang.as_py(), source.as_py()
            if key not in uses:
                uses[key], docs[key] = Counter({b"": 0}), Counter()
            words = text.as_py().translate(LETTERS).split()
            before = len(uses[key])
            uses[key].update(words)
            docs[key].update(set(words))
            size += len(uses[key]) - before
            if size >= COUNTED:
                yield from counted()
                size = 0
    yield from counted()


def differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def row_totals(terms: np.ndarray, owners: np.ndarray, shares: np.ndarray, unused: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each source in ``rows`` and every other, the sum of ``differ`` over all different ``terms``.

    Entry i says that source ``owners[i]`` uses term ``terms[i]`` with ``shares[i]``. A
    source has the share ``unused[source]`` in every term that it does not use.
    """
    count = len(unused)
    by_term = np.argsort(terms, kind="stable")
    peers, peer_shares = owners[by_term], shares[by_term]
    vocabulary, starts, sizes = np.unique(terms[by_term], return_index=True, return_counts=True)
    kinds, times = np.unique(np.column_stack([owners, shares]), axis=0, return_counts=True) if len(terms) else \
        (np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
    used = np.bincount(owners, minlength=count)
    by_owner = np.argsort(owners, kind="stable")
    edges = np.append(0, np.cumsum(used))
    kind_edges = np.searchsorted(kinds[:, 0], np.arange(count + 1))
    totals = np.zeros((len(rows), count), np.int64)
    for at, row in enumerate(rows):
        own = by_owner[edges[row]:edges[row + 1]]
        neither = differ(unused[row], unused)
        total = (len(vocabulary) - used[row] - used) * neither
        for _, share, often in zip(*kinds[kind_edges[row]:kind_edges[row + 1]].T, times[kind_edges[row]:kind_edges[row + 1]]):
            total += often * differ(share, unused)
        only_peer = times * differ(kinds[:, 1], unused[row])
        total += np.diff(np.append(0, np.cumsum(only_peer))[kind_edges])
        # The row's terms in the index: every use by a peer corrects that peer's total.
        place = np.searchsorted(vocabulary, terms[own])
        length = sizes[place]
        entry = np.repeat(starts[place] - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
        share, peer, other = np.repeat(shares[own], length), peers[entry], peer_shares[entry]
        np.add.at(total, peer, differ(share, other) - differ(share, unused[peer]) - differ(unused[row], other) + neither[peer])
        totals[at] = total
    return totals


def compare_sources(uses: pa.Table, sources: pa.Table) -> pa.Table:
    """What the given terms add to the difference of each source marked ``asks`` from every other."""
    names = sources["source"].combine_chunks()
    place = {name: i for i, name in enumerate(names.to_pylist())}
    owners = np.array([place[name] for name in uses["source"].to_pylist()], np.int64)
    terms = uses["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(uses) else np.zeros(0, np.int32)
    rows = np.flatnonzero(sources["asks"].to_numpy())
    totals = row_totals(terms, owners, uses["share"].to_numpy(), sources["unused"].to_numpy(), rows)
    at, peer = np.nonzero(rows[:, None] != np.arange(len(names)))
    lang = sources["lang"].combine_chunks()[:1].take(pa.array(np.zeros(len(at), np.int32)))
    return pa.table([names.take(pa.array(rows[at])), names.take(pa.array(peer)), totals[at, peer], lang], schema=TOTALS)


def share(uses: str, size: str, terms: str) -> Column:
    """A smoothed share in parts of a thousand million, exact in whole numbers."""
    return F.expr(f"1 + CAST(1000000000 AS DECIMAL(12,0)) * ({uses} + 2) DIV greatest({size} + 2 * {terms}, 1)")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 10, top_terms: int = 10, block_rows: int = 1_000_000,
                      slice_sources: int = 1000) -> DataFrame:
    """(lang, source, part, item, value, rank): the differences of each source, greatest first.

    Terms are runs of ASCII letters and all non-ASCII characters, A-Z lower-cased. A
    language keeps those in ``least_docs`` or more of its documents. Part ``pair`` ranks
    every other source of the language by its difference over all kept terms. Part
    ``term`` ranks the ``top_terms`` terms that a source uses more than its language does.
    Ties go to the smaller item.

    Nulls count as empty text, so a null language is one of its own. A source without
    terms is compared too, and in a language that keeps no term all differences are 0.
    Repeated rows are documents of their own. The terms of a language are compared in
    blocks of about ``block_rows`` uses by a source, for about ``slice_sources`` sources at a time.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    read = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).cast("binary").alias("text"))
    counts = stored(read.mapInArrow(tally, "lang string, source string, term string, uses long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "term-counts")
    terms = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= least_docs).drop("docs"))
    kept = stored(counts.where("term != ''").drop("docs").join(terms, ["lang", "term"]), "kept-terms")
    langs = (kept.groupBy("lang", "term").agg(F.sum("uses").alias("uses"))
             .groupBy("lang").agg(F.sum("uses").alias("lang_size"), F.count("*").alias("terms")))
    sizes = kept.groupBy("lang", "source").agg(F.sum("uses").alias("size"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    sources = (counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
               .select("lang", "source", zero("size"), zero("lang_size"), zero("terms")))
    sources = stored(sources.withColumn("unused", share("0", "size", "terms")), "sources")
    rated = kept.join(sources, ["lang", "source"]).select("lang", "source", "term", share("uses", "size", "terms").alias("share"),
                                                          share("lang_uses", "lang_size", "terms").alias("usual"))

    # Tasks hold some of the terms and answer for some of the sources, so neither grows with the corpus.
    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    blocks, slices = max(1, -(-kept.count() // block_rows)), -(-most // slice_sources)
    dealt = lambda name, number: F.pmod(F.xxhash64(name), F.lit(number)).cast("int")
    each = lambda name, number: F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)
    keys = ["lang", "block", "slice"]
    asking = sources.select("lang", "source", "unused", each("block", blocks)).select("*", each("slice", slices))
    found = (rated.select("lang", "source", "term", "share", dealt("term", blocks).alias("block"), each("slice", slices)).groupBy(*keys)
             .cogroup(asking.withColumn("asks", dealt("source", slices) == F.col("slice")).groupBy(*keys))
             .applyInArrow(compare_sources, "source string, peer string, value long, lang string"))
    pairs = found.groupBy("lang", "source", F.col("peer").alias("item")).agg(F.sum("value").alias("value"))
    over = rated.where("share > usual").select("lang", "source", F.col("term").alias("item"),
                                               F.expr("(share - usual) * (share - usual) DIV (share + usual)").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(over, "term").where(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the sources of each language, over all documents."""
    return source_divergence(table(spark, data_dir, "documents"))
