"""Hard negatives: rows of another label that score almost as high as an anchor's own.

Scores are inner products of whole-number vectors. An extra component that brings
every candidate to the same length puts all of them on one sphere, where a large
inner product with an anchor means a small angle. A cover tree over the sphere has
in each node a centre and the radius that covers its rows; the radius bounds the
inner products of all of them. The search takes nodes from the best bound down,
skips those whose bounds lie outside an anchor's window of scores or below the
answers it has, and computes the rows of the others exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.llm.text import stored, unused

#: Children of a node at most, and rows of a node that is not divided further.
CHILDREN, LEAF_ROWS = 16, 64

ANSWERS = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of whole numbers as the rows of a matrix."""
    lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


@dataclass
class Level:
    """Nodes of one depth: centres on the sphere, covering radii as angles, parents, and row ranges."""

    centres: np.ndarray
    angles: np.ndarray
    parents: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class CoverTree:
    """A cover tree over the rows of a whole-number matrix.

    ``order`` lists the rows so that those of every node stand together. A node's
    children are rows far from each other, chosen until each row lies within half the
    node's radius of one of them or there are ``CHILDREN``; rows go to the nearest.
    """

    def __init__(self, points: np.ndarray) -> None:
        squares = (points.astype(float) ** 2).sum(1)
        self.length = max(1.0, float(np.sqrt(squares.max())))
        sphere = np.column_stack([points, np.sqrt(np.maximum(0, self.length**2 - squares))]) / self.length
        self.order = np.arange(len(points))
        self.levels: list[Level] = []
        self.leaves: list[tuple[int, int]] = []
        nodes = [(0, 0, len(points), 0)]
        while nodes:
            found, following = [], []
            for parent, start, end, centre in nodes:
                rows = self.order[start:end]
                away = self.distance(sphere, rows, centre)
                radius = away.max()
                found.append((sphere[centre], 2 * np.arcsin(min(1.0, radius / 2)), parent, start, end))
                if len(rows) <= LEAF_ROWS or radius < 1e-7:
                    self.leaves.append((len(self.levels), len(found) - 1))
                    continue
                nearest, centres = np.zeros(len(rows), int), [centre]
                while away.max() > radius / 2 and len(centres) < CHILDREN:
                    centres.append(rows[away.argmax()])
                    other = self.distance(sphere, rows, centres[-1])
                    nearest[other < away] = len(centres) - 1
                    away = np.minimum(away, other)
                self.order[start:end] = rows[np.argsort(nearest, kind="stable")]
                edges = start + np.append(0, np.cumsum(np.bincount(nearest, minlength=len(centres))))
                following += [(len(found) - 1, a, b, c) for a, b, c in zip(edges[:-1], edges[1:], centres) if b > a]
            self.levels.append(Level(*map(np.array, zip(*found))))
            nodes = following

    @staticmethod
    def distance(sphere: np.ndarray, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (sphere[rows] @ sphere[centre])))

    def leaf_bounds(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ranges of the leaves' rows, upper bound of each anchor's scores in each leaf).

        The bound is minus infinity where a leaf, or a node above it, lies outside ``low`` to ``high``.
        """
        size = np.maximum(np.sqrt((asked.astype(float) ** 2).sum(1)), 1e-300)
        slack = 1 + 1e-9 * size * self.length
        leaves, bounds = [], []
        inside = np.ones((len(asked), 1), bool)
        for depth, level in enumerate(self.levels):
            angle = np.arccos(np.clip(asked @ level.centres[:, :-1].T / size[:, None], -1, 1))
            scale = (size * self.length)[:, None]
            upper = scale * np.cos(np.maximum(0, angle - level.angles)) + slack[:, None]
            lower = scale * np.cos(np.minimum(np.pi, angle + level.angles)) - slack[:, None]
            inside = inside[:, level.parents] & (upper >= low[:, None]) & (lower <= high[:, None])
            own = [node for at, node in self.leaves if at == depth]
            leaves += [(level.starts[node], level.ends[node]) for node in own]
            bounds.append(np.where(inside[:, own], upper[:, own], -np.inf))
        return np.array(leaves), np.concatenate(bounds, axis=1)


def search(points: np.ndarray, ids: np.ndarray, groups: np.ndarray, asked: np.ndarray, own_ids: np.ndarray,
           own_groups: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> tuple[np.ndarray, ...]:
    """(anchor, slot, row, score) of the ``count`` best rows in each of an anchor's windows.

    ``low`` and ``high`` have a column for each window. Rows must share the anchor's
    group, or differ from it unless ``same``; ties go to the smaller id.
    """
    tree = CoverTree(points)
    slots = low.shape[1]
    leaves, bound = tree.leaf_bounds(asked, low.min(1), high.max(1))
    # Products are exact in floating point up to 2^53, beyond that in 64-bit integers.
    product = float if float(np.sqrt((asked.astype(float) ** 2).sum(1).max())) * tree.length < 2**52 else np.int64
    points, asked = points.astype(product), asked.astype(product)
    best_first = np.argsort(-bound, axis=1, kind="stable")
    least = np.full((len(asked), slots), -np.inf)
    kept = tuple(np.zeros(0, np.int64) for _ in range(3))  # anchor and slot in one number, row, score
    done, step = 0, 1
    while done < len(leaves):
        turn = best_first[:, done:done + step]
        wanted = np.take_along_axis(bound, turn, 1)
        anchors, places = np.nonzero((wanted > -np.inf) & (wanted >= least.min(1)[:, None]))
        if not len(anchors):
            break
        visits = turn[anchors, places]
        by_leaf = np.argsort(visits, kind="stable")
        anchors, visits = anchors[by_leaf], visits[by_leaf]
        news = [kept]
        for some in np.split(np.arange(len(anchors)), np.flatnonzero(np.diff(visits)) + 1):
            who, (start, end) = anchors[some], leaves[visits[some[0]]]
            rows = tree.order[start:end]
            scores = asked[who] @ points[rows].T
            allowed = (own_groups[who][:, None] == groups[rows]) == same
            allowed &= own_ids[who][:, None] != ids[rows]
            for slot in range(slots):
                floor = np.maximum(low[who, slot], least[who, slot])[:, None]
                a, b = np.nonzero(allowed & (scores >= floor) & (scores <= high[who, slot][:, None]))
                news.append((who[a] * slots + slot, rows[b], scores[a, b].astype(np.int64)))
        where, row, score = (np.concatenate(part) for part in zip(*news))
        order = np.lexsort((ids[row], -score, where))
        where, row, score = where[order], row[order], score[order]
        first = np.searchsorted(where, where)
        rank = np.arange(len(where)) - first
        full = where[rank == count - 1]
        least[full // slots, full % slots] = score[rank == count - 1]
        kept = tuple(part[rank < count] for part in (where, row, score))
        done, step = done + step, step * 2
    return kept[0] // slots, kept[0] % slots, kept[1], kept[2]


def best_rows(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, same: bool, count: int) -> DataFrame:
    """(anchor_id, slot, found_id, score): the ``count`` best rows of each anchor's windows, over all rows.

    ``anchors`` has the windows as equally long lists ``low`` and ``high``. Every part
    of the rows meets every block of anchors in a task of its own.
    """
    def answer(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        if not len(candidates) or not len(questions):
            return ANSWERS.empty_table()
        pick = lambda table, name: table[name].to_numpy()
        groups = pa.chunked_array([*candidates["group"].chunks, *questions["group"].chunks]).combine_chunks() \
            .dictionary_encode().indices.to_numpy()
        own = pick(questions, "anchor_id")
        who, slot, row, score = search(
            matrix(candidates["vector"]), pick(candidates, "id"), groups[:len(candidates)], matrix(questions["vector"]), own,
            groups[len(candidates):], matrix(questions["low"]), matrix(questions["high"]), same, count)
        return pa.table([own[who], slot.astype(np.int32), pick(candidates, "id")[row], score], schema=ANSWERS)

    spread = lambda name, number: F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)
    dealt = lambda name, number: F.pmod(F.xxhash64(name), F.lit(number)).cast("int")
    left = rows.select("id", "group", "vector", dealt("id", parts).alias("part"), spread("block", blocks))
    right = anchors.select("anchor_id", "group", "vector", "low", "high", dealt("anchor_id", blocks).alias("block"), spread("part", parts))
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        answer, "anchor_id long, slot int, found_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256, part_rows: int = 16_384) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row marked ``is_anchor``.

    Each component becomes the whole number ``floor(scale * x)``, and a score is the
    inner product with the anchor; it must fit in 64 bits. An anchor's positives are
    the ``positives`` best other rows of its label. Its negatives for a positive are the
    ``negatives`` best rows of other labels that score at least ``least_percent`` and at
    most ``most_percent`` of what the positive scores, so a positive below zero has none.
    Ties go to the smaller id. Ids must be integers.

    Rows without an id, label or vector, with a null or non-finite component, or of
    another length than most take no part; exact copies of a row count once. Of rows
    equal in vector and label only as many are searched as an answer can name, those
    with the smallest ids. All others are searched, about ``part_rows`` in a task.
    """
    spark = vectors.sparkSession
    marked = unused(vectors, "_asks")
    usable = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)
              & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (vectors.withColumn(marked, F.coalesce(is_anchor, F.lit(False))).where(usable)
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("group"),
                    whole.alias("vector"), F.col(marked).alias("asks")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors"))
    most = sizes.orderBy(F.desc("rows"), "size").first()
    if most is None:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("vector") == most["size"])
    alike = Window.partitionBy("vector", "group").orderBy("id")
    index = stored(rows.select("id", "group", "vector").withColumn("at", F.dense_rank().over(alike))
                   .where(F.col("at") <= max(positives, negatives) + 1).drop("at").distinct(), "negative-candidates")
    parts, blocks = -(-most["rows"] // part_rows), max(1, -(-most["anchors"] // part_rows))
    anchors = rows.where("asks").select(F.col("id").alias("anchor_id"), "group", "vector").distinct()

    bounds = lambda value: F.array(F.lit(value).cast("long")).alias("low" if value < 0 else "high")
    own = best_rows(index, anchors.select("*", bounds(-2**62), bounds(2**62)), parts, blocks, True, positives)
    positive = stored(own.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("own")),
                      "positives")
    part = lambda percent: lambda score: (score * percent).cast("decimal(20,0)") / 100

    def window(name: str, bound, empty: int) -> Column:
        """A bound for each positive; one that nothing fits where there is none, or its score is below zero."""
        score = lambda i: F.get("own", i)["score"]
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
            F.when(score(i) >= 0, bound(score(i)).cast("long")), F.lit(empty).cast("long"))).alias(name)

    asked = anchors.join(positive, "anchor_id").select(
        "anchor_id", "group", "vector", window("low", lambda s: F.ceil(part(least_percent)(s)), 1),
        window("high", lambda s: F.floor(part(most_percent)(s)), 0))
    found = best_rows(index, asked, parts, blocks, False, negatives)
    chosen = F.get("own", F.col("slot"))
    return found.join(positive, "anchor_id").select(
        "anchor_id", chosen["found_id"].alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        chosen["score"].alias("positive_score"), F.col("score").alias("negative_score"))
