"""Approximate nearest neighbours with an adaptive scan of dimensions.

Vectors are dealt to lists by their nearest centroid, and a query looks through
the lists nearest to it. Within a list vectors are rotated at random and read in
blocks of columns. After a rotation every block is a fair sample of the whole
distance, so a partial distance tests the hypothesis that a candidate is nearer
than the best found; most candidates are dropped after one or two blocks. Those
that pass to the end are measured exactly on their original components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.llm.text import hash_sample, stored, table

COLUMNS = 16
#: Strictness of the test: chances of wrongly dropping a neighbour fall with its square.
DOUBT = 2.1
FOUND = "query long, vec_id long, score double"


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles from a list column of equally long lists."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Lists:
    """Random rotation and the lists' centroids."""

    rotation: np.ndarray
    centroids: np.ndarray

    def away(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to each centroid, less the vector's own square."""
        return (self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T


def fit_lists(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> Lists:
    """k-means centroids of a sample, and a rotation drawn at random."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1], sample.shape[1])))[0]
    distinct = np.unique(sample, axis=0)
    model = Lists(rotation, distinct[random.permutation(len(distinct))[:lists]])
    for _ in range(rounds):
        nearest = model.away(distinct).argmin(1)
        full = np.unique(nearest)
        model = Lists(rotation, np.stack([distinct[nearest == i].mean(0) for i in full]))
    return model


def lists_to_probe(sample: np.ndarray, model: Lists, neighbours: int, recall: float, queries: int = 256,
                   seed: int = 7) -> int:
    """How many of a query's nearest lists hold ``recall`` of its true neighbours in the sample.

    Tried on ``queries`` of the sample's distinct vectors, drawn at random.
    """
    chosen = np.random.default_rng(seed).permutation(np.unique(sample, axis=0, return_index=True)[1])[:queries]
    asked = sample[chosen]
    square = (sample ** 2).sum(1) - 2 * asked @ sample.T
    square[np.arange(len(asked)), chosen] = np.inf
    near = np.argsort(square, axis=1, kind="stable")[:, :min(neighbours, len(sample) - 1)]
    if not near.size:
        return 1
    list_of = model.away(sample).argmin(1)
    position = model.away(asked).argsort(1, kind="stable").argsort(1)
    return 1 + int(np.quantile(np.take_along_axis(position, list_of[near], axis=1), recall, method="higher"))


def scan(columns: list[np.ndarray], rows: np.ndarray, rotated: np.ndarray, query: np.ndarray, turned: np.ndarray,
         keep: int) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, exact distances) of the nearest ``keep`` rows, by the adaptive scan."""
    size = len(query)
    exact = lambda at: np.sqrt(((rows[at] - query) ** 2).sum(1))
    partial = ((columns[0] - turned[:COLUMNS]) ** 2).sum(1)
    alive = np.arange(len(rows))
    if len(rows) > keep:
        likely = np.argpartition(partial, keep - 1)[:keep]
        limit = ((rotated[likely] - turned) ** 2).sum(1).max()
        for number, block in enumerate(columns[1:], 1):
            read = number * COLUMNS
            alive_now = partial * (size / read) <= limit * (1 + DOUBT / np.sqrt(read)) ** 2 + 1e-12
            alive_now[np.isin(alive, likely)] = True
            alive, partial = alive[alive_now], partial[alive_now]
            partial = partial + ((block[alive] - turned[read:read + COLUMNS]) ** 2).sum(1)
        alive = alive[partial <= limit * (1 + 1e-9) + 1e-12]
    return alive, exact(alive)


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    neighbours: int = 10, recall: float = 0.96, sample_rows: int = 20_000,
                    block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each row marked ``is_query``.

    Every row is a candidate for all queries but itself. ``score`` is the
    Euclidean distance of the original vectors in double precision; ties go to
    the smaller id. Ids must be integers. Rows without an id or vector, with a
    null or non-finite component, with nothing but zeros, or of another length
    than most take no part.

    The lists are fitted on about ``sample_rows`` rows and hold every row. A query
    probes as many of its nearest lists as hold ``recall`` of the true neighbours
    within the sample, and more while these hold too few rows to answer. Vectors
    without clusters need many lists, those with clusters few.
    Of identical vectors only as many as an answer can name are searched, those
    with the smallest ids, and identical queries are searched once, so a very
    common vector costs no more than another. Lists are searched in blocks of
    about ``block_rows`` rows.
    """
    spark = vectors.sparkSession
    usable = (F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)
              & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
              & F.exists(vector_col, lambda x: x != 0))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["size"])
    take = neighbours + 1
    sample = matrix(hash_sample(rows, "vec_id", sample_rows, lengths["count"]).orderBy("vec_id").select("vector").toArrow()["vector"])
    model = fit_lists(sample, int(min(1024, max(1, lengths["count"] ** 0.5 / 2))))
    probes = lists_to_probe(sample, model, neighbours, recall)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("int")
    def list_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.away(matrix(batch)).argmin(1) if len(batch) else [], pa.int32())

    same = Window.partitionBy("vector").orderBy("vec_id")
    index = stored(rows.select("vec_id", "vector").withColumn("at", F.row_number().over(same)).where(F.col("at") <= take)
                   .select("vec_id", "vector", list_of.asNondeterministic()("vector").alias("list")), "vector-lists")
    sizes = np.zeros(len(model.centroids), dtype=np.int64)
    for r in index.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    blocks = np.maximum(1, -(-sizes // block_rows))

    @F.arrow_udf("array<struct<list:int,block:int>>")
    def probed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for order in (np.argsort(shared.value.away(matrix(batch)), axis=1, kind="stable") if len(batch) else []):
                count = max(probes, 1 + int(np.searchsorted(np.cumsum(sizes[order]), take)))
                out.append([{"list": i, "block": b} for i in order[:count].tolist() for b in range(blocks[i])])
            yield pa.array(out, pa.list_(pa.struct([("list", pa.int32()), ("block", pa.int32())])))

    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query"))
    queries = (asked.withColumn("to", F.explode(probed.asNondeterministic()("vector")))
               .select("query", "vector", "to.list", "to.block"))
    block_of = F.pmod(F.xxhash64("vec_id"), F.element_at(F.array(*map(F.lit, blocks.tolist())), F.col("list") + 1))

    def search(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        out: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(candidates) and len(questions):
            candidates = candidates.sort_by("vec_id")
            own, ids = matrix(candidates["vector"]), candidates["vec_id"].to_numpy()
            rotated = own @ shared.value.rotation
            columns = [np.ascontiguousarray(rotated[:, at:at + COLUMNS]) for at in range(0, own.shape[1], COLUMNS)]
            asked = matrix(questions["vector"])
            for query, vector, turned in zip(questions["query"].to_pylist(), asked, asked @ shared.value.rotation):
                at, distance = scan(columns, own, rotated, vector, turned, take)
                best = np.lexsort((ids[at], distance))[:take]
                out.append((query, ids[at[best]], distance[best]))
        many = lambda i, kind: pa.array(np.concatenate([o[i] for o in out]) if out else [], kind)
        return pa.table({"query": pa.array(np.repeat([o[0] for o in out], [len(o[1]) for o in out]).astype(np.int64)
                                           if out else [], pa.int64()),
                         "vec_id": many(1, pa.int64()), "score": many(2, pa.float64())})

    found = (index.withColumn("block", block_of.cast("int")).groupBy("list", "block")
             .cogroup(queries.groupBy("list", "block")).applyInArrow(search, FOUND))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    top = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= take).drop("at")
    names = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(asked, "vector").drop("vector")
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (names.distinct().join(top, "query").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
