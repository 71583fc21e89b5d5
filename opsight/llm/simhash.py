"""Near-duplicate documents by SimHash and vantage-point trees.

Fingerprints are points in Hamming space. A vantage-point tree over a sample
deals them to shards: at each node a fingerprint goes inside or outside a ball
around the node's vantage point. By the triangle inequality two fingerprints
within ``max_bits`` of each other can lie on different sides only if both are
near the ball's surface, so each fingerprint is also sent, as a query, to the
shards across every surface it is that near to. Each shard then searches its own
fingerprints with a tree of the same kind, down to leaves that are compared bit
by bit. All links are found; no bucket is capped.

For uniformly spread fingerprints and two bits the number of comparisons grows
as the number of distinct fingerprints to the power 1.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.components import connected_components
from opsight.llm.text import hash_sample, spaced_words, table, utf8
from opsight.session import cut_lineage

SEED = 42
LEAF = 256


def fingerprint(text: bytes | None, shingle: int) -> int:
    """64 majority bits over the hashes of a text's shingles, as a signed integer."""
    words = spaced_words(text)
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    set_bits, total, digest = np.zeros(64, dtype=np.int64), 0, xxhash.xxh64_digest
    while part := [digest(s, SEED) for s in islice(shingles, 65536)]:
        bits = np.unpackbits(np.frombuffer(b"".join(part), dtype=np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
        total += len(part)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t, shingle) for t in utf8(batch)], pa.int64())

    return fingerprints.asNondeterministic()(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits."""
    return np.bitwise_count(a ^ b)


def vantage(points: np.ndarray) -> tuple[np.ndarray, np.uint64, int] | None:
    """Distances to the first point, that point, and the radius that halves the points.

    None if no ball around it divides them.
    """
    away = distance(points, points[0])
    radius = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
    if radius == away.max():
        radius -= 1
    return (away, points[0], radius) if radius >= 0 and len(points) > 1 else None


def build_tree(sample: np.ndarray, shards: int, first: int = 0) -> tuple | int:
    """Nested (vantage point, radius, inside, outside); a leaf is a shard's number."""
    split = vantage(sample) if shards > 1 and len(sample) else None
    if split is None:
        return first
    away, point, radius = split
    half = shards // 2
    return (point, radius, build_tree(sample[away <= radius], half, first),
            build_tree(sample[away > radius], shards - half, first + half))


def route(tree: tuple | int, points: np.ndarray, slack: int) -> list[tuple[np.ndarray, int]]:
    """(rows, shard) pairs: the shards whose points can lie within ``slack`` bits of each row."""
    out, todo = [], [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            out.append((rows, node))
            continue
        point, radius, inside, outside = node
        away = distance(points[rows], point).astype(np.int64)
        todo += [(inside, rows[away <= radius + slack]), (outside, rows[away > radius - slack])]
    return out


def roots(size: int, a: np.ndarray, b: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """The smallest index reachable from each index over the links a-b."""
    root = np.arange(size) if known is None else known
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != (up := root[root])).any():
            root = up


def search(points: np.ndarray, own: np.ndarray, max_bits: int) -> np.ndarray:
    """Roots of the links between ``points`` and those of them marked ``own``.

    Walks the queries down a vantage-point tree over the own points. Links are
    folded into the roots leaf by leaf, so a dense group never piles up pairs.
    """
    root = np.arange(len(points))
    todo = [(np.flatnonzero(own), np.arange(len(points)))]
    while todo:
        index, queries = todo.pop()
        if not len(index) or not len(queries):
            continue
        split = vantage(points[index]) if len(index) > LEAF else None
        if split is None:
            for at in range(0, len(queries), 8192):
                block = queries[at:at + 8192]
                near = distance(points[block][:, None], points[index][None, :]) <= max_bits
                q, x = np.nonzero(near)
                root = roots(len(points), block[q], index[x], root)
            continue
        away, point, radius = split
        from_point = distance(points[queries], point).astype(np.int64)
        todo += [(index[away <= radius], queries[from_point <= radius + max_bits]),
                 (index[away > radius], queries[from_point > radius - max_bits])]
    return root


def near_links(prints: DataFrame, max_bits: int, shard_rows: int = 16384) -> DataFrame:
    """(a, b) ids of a spanning forest of all links; ``prints`` has distinct ``print`` and its ``id``.

    The tree that deals fingerprints to shards is built from about 16 of them a
    shard, about 65,536 at most.
    """
    total = prints.count()
    shards = min(4096, -(-total // shard_rows)) or 1
    sample = sorted(r[0] for r in hash_sample(prints, "print", 16 * shards, total).select("print").collect())
    shared = prints.sparkSession.sparkContext.broadcast(
        build_tree(np.array(sample, dtype=np.int64).view(np.uint64), shards))

    @F.arrow_udf("array<struct<shard:int,own:boolean>>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            points = batch.to_numpy(zero_copy_only=False).view(np.uint64)
            home = np.zeros(len(points), dtype=np.int64)
            for rows, shard in route(shared.value, points, 0):
                home[rows] = shard
            found: list[list[dict]] = [[] for _ in points]
            for rows, shard in route(shared.value, points, max_bits):
                for row in rows.tolist():
                    found[row].append({"shard": shard, "own": bool(home[row] == shard)})
            yield pa.array(found, pa.list_(pa.struct([("shard", pa.int32()), ("own", pa.bool_())])))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        root = search(group["print"].to_numpy().view(np.uint64), group["own"].to_numpy(), max_bits)
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    dealt = prints.select("id", "print", F.explode(places.asNondeterministic()("print")).alias("to"))
    return dealt.select("id", "print", "to.shard", "to.own").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Per document (``id_col``, ``fingerprint``, ``component_id``).

    A fingerprint has the bits set in more than half of the XXH64 hashes of the
    text's word shingles; documents whose fingerprints differ in at most
    ``max_bits`` bits are linked, and ``component_id`` is the smallest id
    reachable over links. Ids must be integers.

    A text of fewer words than a shingle is one shingle; a null, empty or blank
    text has fingerprint 0, linked like any other. Rows that repeat an id are all
    returned. A row without an id gets the component its fingerprint belongs to,
    null if that holds no id.
    """
    prints = cut_lineage(docs.select(id_col, fingerprint_column(F.col(text_col), shingle).alias("fingerprint")))
    distinct = cut_lineage(prints.where(F.col(id_col).isNotNull()).groupBy(F.col("fingerprint").alias("print"))
                           .agg(F.min(F.col(id_col).cast("long")).alias("id")))
    component = connected_components(near_links(distinct, max_bits), "a", "b")
    named = (distinct.join(component, F.col("id") == F.col("node"), "left")
             .select(F.col("print"), F.coalesce("root", "id").alias("component_id")))
    return (prints.join(named, F.col("fingerprint") == F.col("print"), "left")
            .select(id_col, "fingerprint", "component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
