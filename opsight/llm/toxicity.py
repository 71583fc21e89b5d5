"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over their words, each word also weighted by how far its
presence goes with the label: with plain weights, the many rare words of a text hide the
few that make it toxic. An inverted index finds the examples of greatest cosine exactly. Examples with similar words stand together in blocks, and the
index holds each term's greatest weight in every block. These give a bound for a whole
block, so a text computes the blocks of greatest bound first and skips all that cannot
hold a nearer example than those found. Neighbours vote with weights that fall with
distance, and the vote is calibrated on the examples themselves, each held out in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import fold, hash_sample, plain_words, table, utf8
from opsight.session import cut_lineage

#: Examples in a block.
BLOCK = 64
#: Terms that more than one of this many examples have are kept as a dense matrix.
COMMON = 16


class ExampleIndex:
    """Labelled examples by term, in blocks of similar ones."""

    def __init__(self, ids: list, toxic: np.ndarray, texts: list[bytes | None], neighbours: int) -> None:
        self.neighbours, self.levels = neighbours, None
        counts = [Counter(plain_words(text)) for text in texts]
        empty = np.array([not words for words in counts], bool)
        self.prior, self.wordless = (toxic.sum() + 0.5) / (len(toxic) + 1), toxic[empty].sum() / (empty.sum() + 1)
        self.terms = {word: i for i, word in enumerate(dict.fromkeys(word for words in counts for word in words))}
        term = np.array([self.terms[word] for words in counts for word in words], np.int64)
        example = np.repeat(np.arange(len(counts)), [len(words) for words in counts])
        having = np.bincount(term, minlength=len(self.terms))
        with_toxic = np.bincount(term, toxic[example], len(self.terms))
        self.idf = np.log((1 + len(counts)) / (1 + having)) * relevance(with_toxic, having, toxic.sum(), len(counts))
        weight = (1 + np.log([n for words in counts for n in words.values()])) * self.idf[term]
        weight /= np.maximum(np.sqrt(np.bincount(example, weight**2, len(counts))), 1e-12)[example]

        often = np.flatnonzero(having * COMMON > len(counts))
        self.column = np.full(len(self.terms), -1)
        self.column[often] = np.arange(len(often))
        dense = np.zeros((-(-max(1, len(counts)) // BLOCK) * BLOCK, len(often)))
        own = self.column[term] >= 0
        dense[example[own], self.column[term[own]]] = weight[own]
        order = self.alike(dense, len(counts))
        place = np.argsort(order)
        self.ids, self.toxic = [ids[i] for i in order], toxic[order]
        self.common = np.concatenate([dense[order], dense[len(order):]]).reshape(-1, BLOCK, len(often))
        self.common_most = self.common.max(1)

        term, example, weight = term[~own], place[example[~own]], weight[~own]
        by_term = np.lexsort((example, term))
        term, self.example, self.weight = term[by_term], example[by_term], weight[by_term]
        # One entry for each term and block: its postings, and the greatest weight among them.
        group = term * len(self.common) + self.example // BLOCK
        start = np.flatnonzero(np.append(True, np.diff(group) > 0)) if len(group) else np.zeros(0, np.int64)
        self.entry_start, self.entry_end = start, np.append(start[1:], len(group))[:len(start)]
        self.entry_block = self.example[start] // BLOCK
        self.entry_most = np.maximum.reduceat(self.weight, start) if len(group) else self.weight
        self.term_start = np.searchsorted(term[start], np.arange(len(self.terms) + 1))

    @staticmethod
    def alike(dense: np.ndarray, count: int) -> np.ndarray:
        """An order in which examples with the same common words, such as those of one language, are neighbours."""
        if not dense.shape[1]:
            return np.arange(count)
        axes = np.linalg.eigh(dense.T @ dense)[1][:, ::-1][:, :6]
        along = (dense @ axes)[:count]
        return np.lexsort((along[:, 0], *(along[:, 1:] > 0).T))

    def nearest(self, words: list[bytes], skip: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(example, cosine) of the nearest examples, nearest first; those without a common term and ``skip`` are left out.

        Words that no example has do not count in the text's length.
        """
        found = [(self.terms[word], n) for word, n in Counter(words).items() if word in self.terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not found:
            return best, cosines
        term, times = np.array(found).T
        weight = (1 + np.log(times)) * self.idf[term]
        weight /= max(np.sqrt((weight**2).sum()), 1e-12)
        column, common = self.column[term], np.zeros(self.common.shape[2])
        common[column[column >= 0]] = weight[column >= 0]
        term, weight = term[column < 0], weight[column < 0]
        entry, of_term = ranges(self.term_start[term], self.term_start[term + 1])
        weight, block = weight[of_term], self.entry_block[entry]
        bound = self.common_most @ common + np.bincount(block, weight * self.entry_most[entry], len(self.common))
        order, done, step, least = np.argsort(-bound), 0, 4, 1e-9
        while done < len(order):
            now = order[done:done + step]
            now = now[bound[now] >= least - 1e-9]
            if not len(now):
                break
            place = np.full(len(order), -1)
            place[now] = np.arange(len(now))
            sums = (self.common[now] @ common).ravel()
            chosen = place[block] >= 0
            posting, of_entry = ranges(self.entry_start[entry[chosen]], self.entry_end[entry[chosen]])
            example = self.example[posting]
            sums += np.bincount(place[example // BLOCK] * BLOCK + example % BLOCK, weight[chosen][of_entry] * self.weight[posting], len(sums))
            near = np.flatnonzero(sums >= least - 1e-9)
            example = now[near // BLOCK] * BLOCK + near % BLOCK
            keep = ~np.isin(example, skip) if skip else slice(None)
            best, cosines = np.append(best, example[keep]), np.append(cosines, sums[near][keep])
            first = np.lexsort((best, -cosines.round(9)))[:self.neighbours]
            best, cosines = best[first], cosines[first]
            least = cosines[-1] if len(best) == self.neighbours else least
            done, step = done + step, step * 2
        return best, cosines

    def vote(self, found: np.ndarray, scores: np.ndarray) -> float:
        """Share of toxic among neighbours; votes fall with the square of the cosine.

        A twentieth of the nearest one's vote goes to the examples' overall share, all of it where there is none.
        """
        votes, rest = scores**2, 0.05 * scores.max(initial=0.01) ** 2
        return float(((votes * self.toxic[found]).sum() + rest * self.prior) / (votes.sum() + rest))

    def calibrated(self, vote: float) -> float:
        return float(np.interp(vote, *self.levels)) if self.levels else vote


def ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(all numbers from each start to before its end, the place of the range that each is from)."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size), np.repeat(np.arange(len(size)), size)


def relevance(toxic_with: np.ndarray, having: np.ndarray, toxic: float, size: int) -> np.ndarray:
    """Correlation of each term's presence with the label, in either direction, plus what chance gives.

    So no term weighs nothing; where all examples have one label, all weigh the same.
    """
    clean = size - toxic
    spread = np.sqrt(np.maximum(having * (size - having), 1) * max(toxic * clean, 1))
    return np.abs(toxic_with * clean - (having - toxic_with) * toxic) / spread + size**-0.5


def rising_levels(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of labels on votes: points of a rising curve."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist())):
        pools.append([label, 1, vote])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            label_sum, n, total = pools.pop()
            pools[-1] = [pools[-1][0] + label_sum, pools[-1][1] + n, pools[-1][2] + total]
    return np.array([t / n for _, n, t in pools]), np.array([(s + 0.5) / (n + 1) for s, n, _ in pools])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_examples: int = 4_000, neighbours: int = 15) -> ExampleIndex | None:
    """Index labelled documents; None when there are none.

    About ``max_examples`` at most are indexed, chosen by a hash of their id, with
    every word they have. Each is held out in turn to calibrate the votes.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    total = rows.count()
    if not total:
        return None
    sample = cut_lineage(hash_sample(rows, id_col, max_examples, total).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")))
    found = sample.toArrow()
    if not len(found):
        return None
    texts = [text for chunk in found["text"].chunks for text in utf8(chunk)]
    index = ExampleIndex(found["id"].to_pylist(), found["toxic"].to_numpy().astype(float), texts, neighbours)
    shared = sample.sparkSession.sparkContext.broadcast(index)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, places = shared.value, {}
        for at, i in enumerate(index.ids):
            places.setdefault(i, []).append(at)
        for batch in batches:
            worded = [(words, places[i], toxic) for text, i, toxic in zip(utf8(batch["text"]), *(batch[c].to_pylist() for c in ("id", "toxic")))
                      if (words := plain_words(text))]
            votes = [index.vote(*index.nearest(words, own)) for words, own, _ in worded]
            yield pa.RecordBatch.from_arrays([pa.array([w[2] for w in worded], pa.int32()), pa.array(votes, pa.float64())], ["toxic", "vote"])

    votes = sample.repartition(32).mapInArrow(held_out, "toxic int, vote double").toArrow()
    shared.destroy()
    if len(votes):
        index.levels = rising_levels(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    return index


def toxicity_column(index: ExampleIndex | None, text: Column, spark: SparkSession) -> Column:
    """struct<score, evidence>: evidence lists the voting examples' ids and cosines, nearest first."""
    shared = spark.sparkContext.broadcast(index)
    evidence = pa.list_(pa.struct([("id", pa.string()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    @F.arrow_udf("score double, evidence array<struct<id:string,toxic:int,cosine:double>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for batch in batches:
            scores, votes = np.zeros(len(batch)), [[] for _ in range(len(batch))]
            for i, words in enumerate(map(plain_words, utf8(batch)) if index else ()):
                found, cosines = index.nearest(words)
                scores[i] = index.calibrated(index.vote(found, cosines)) if words else index.wordless
                votes[i] = [{"id": str(index.ids[e]), "toxic": int(index.toxic[e]), "cosine": c}
                            for e, c in zip(found.tolist(), cosines.tolist())]
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(votes, evidence)],
                                             ["score", "evidence"])

    return score.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", out_col: str = "toxicity",
                   **options) -> DataFrame:
    """``docs`` with ``out_col``: struct<score, evidence>, learnt from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1; null rows are left
    out), or the columns named in ``options`` of :func:`train`. Texts are read
    whole. A text without words, such as a null or empty one, scores the share of
    toxic among examples without words, 0 if there are none; with nothing labelled
    every score is 0. A column already named ``out_col`` is replaced.
    """
    return docs.withColumn(out_col, toxicity_column(train(labelled, **options), F.col(text_col), docs.sparkSession))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two of three folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    labelled = docs.where(~F.col("held_out")).join(labels, "doc_id")
    scored = score_toxicity(docs, labelled)
    return scored.select("doc_id", "held_out", "toxicity.score",
                         (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"), "toxicity.evidence")
