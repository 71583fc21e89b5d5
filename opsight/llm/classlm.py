"""Text scores from a Brown class-based bigram model.

Each word belongs to one class, and a text's probability is the product of
P(class | class before) * P(word | class). Exchange clustering gives every word
of the training text its class (``word_classes``).

Word counts cover the whole training text. Words outside the most frequent ones
are looked up by a join, since their number grows with the corpus.

The model's events are the words of the training text and one more, the unknown
word. Absolute discounting moves probability from the seen words of each class to
the unknown one, and class transitions are interpolated with class frequencies
(Witten-Bell), so after any word the probabilities of all events add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsight.llm.text import fold, stored, table
from opsight.llm.word_classes import END, Vocabulary, cluster_words, count_words, places, token_runs

RARE = "word:binary,before:int,after:int,next:binary,times:int"


@dataclass
class ClassModel:
    """The fixed-size part of the model; all logarithms are to base 10.

    ``step[i, j]`` is the log probability of class j after class i. The unknown
    word is a class of its own, the last.
    """

    frequent: dict[bytes, int]
    frequent_class: np.ndarray
    frequent_base: np.ndarray
    frequent_log: np.ndarray
    step: np.ndarray
    class_total: np.ndarray
    discount: float
    tokens: int
    words: int


def transitions(pairs: np.ndarray, totals: np.ndarray, unknown: np.ndarray) -> np.ndarray:
    """Log probabilities of each class after each class, the unknown word being the last.

    ``unknown`` is the probability that a class gives to the unknown word. What
    follows the unknown word follows the classes in which it is likely.
    """
    share = (totals + 1) / (totals + 1).sum()
    kinds = (pairs > 0).sum(1, keepdims=True) + 1
    known = (pairs + kinds * share) / (pairs.sum(1, keepdims=True) + kinds)
    weight = share * unknown
    known = np.vstack([known, weight / weight.sum() @ known])
    return np.log10(np.column_stack([known, known @ unknown]))


def train(texts: DataFrame, classes: int = 48, frequent: int = 200_000) -> tuple[ClassModel, DataFrame]:
    """The model, and the table (word, n, kind) of all words it does not hold, from one text column.

    Of the vocabulary, the driver and the executors hold at most the ``frequent``
    most frequent words and the end token.
    """
    counts = stored(count_words(texts), "word-counts")
    least, words = 1, 0
    for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += r.words
        if words > frequent:
            least = r.n + 1
            break
    top = counts.where((F.col("n") >= least) | (F.col("word") == F.lit(END))).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    held, n = top["word"].to_pylist(), top["n"].to_numpy().astype(np.float64)
    of = lambda times: F.count_if(F.col("n") == times)
    once, twice = counts.agg(of(1), of(2)).first()
    discount = once / (once + 2 * twice) if once and twice else 0.5

    kind, pairs = np.empty(0, dtype=np.int64), np.zeros((classes, classes))
    others = counts.withColumn("kind", F.lit(0))
    if held:
        vocabulary = Vocabulary(texts, held)
        kind, pairs = cluster_words(vocabulary, classes)
        others = stored(vocabulary.others(kind, pairs), "other-words")
        near = others.select("kind", F.inline("near"))
        before, after = (F.col("around") / (classes + 1)).cast("int"), F.col("around") % (classes + 1)
        for a, b in ((before, F.col("kind")), (F.col("kind"), after)):
            for r in near.groupBy(a.alias("a"), b.alias("b")).agg(F.sum("n").alias("n")).collect():
                if max(r.a, r.b) < classes:
                    pairs[r.a, r.b] += r.n
    totals, sizes = np.bincount(kind, weights=n, minlength=classes), np.bincount(kind, minlength=classes)
    for r in others.groupBy("kind").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[r.kind] += r.n
        sizes[r.kind] += r.words
    unknown = np.where(totals > 0, discount * sizes / np.maximum(totals, 1), 1)
    class_total = np.log10(np.maximum(totals, 1))
    return ClassModel({word: i for i, word in enumerate(held)}, kind, np.log10(n + 1),
                      np.log10(n - discount) - class_total[kind], transitions(pairs, totals, unknown), class_total,
                      discount, int(totals.sum()), int(sizes.sum())), others.select("word", "n", "kind")


def score_texts(docs: DataFrame, model: ClassModel, others: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the add-one unigram log10 probability of the text,
    ``score`` that of the class model. A null or empty text is its end token alone.
    Columns of ``docs`` already named like the new ones are replaced. Without
    training text every score is 0.

    Executors score runs of frequent words at once. For every other word they
    return the classes around it, or the next word if that is not frequent
    either; joins with ``others`` supply the missing classes.
    """
    end = int(model.frequent_class[model.frequent[END]]) if model.frequent else -1
    packed = pa.array(list(model.frequent), pa.binary())  # a tenth of the dictionary's memory
    shared = docs.sparkSession.sparkContext.broadcast((packed, replace(model, frequent={})))
    rare = pa.struct([("word", pa.binary()), ("before", pa.int32()), ("after", pa.int32()), ("next", pa.binary()), ("times", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, model = shared.value
        for batch in batches:
            done = 0
            for texts in token_runs(batch.column(0)):
                sizes, tokens = texts.value_lengths().to_numpy(), texts.flatten()
                place = places(tokens, frequent)
                seen = place >= 0
                kind, worth, base = np.full(len(tokens), -1), np.zeros(len(tokens)), np.zeros(len(tokens))
                kind[seen] = model.frequent_class[place[seen]]
                worth[seen] = model.frequent_log[place[seen]]
                base[seen] = model.frequent_base[place[seen]]
                before = np.r_[end, kind[:-1]]
                both = seen & (before >= 0)
                worth[both] += model.step[before[both], kind[both]]
                starts = np.r_[0, np.cumsum(sizes)[:-1]]
                text_of = np.repeat(np.arange(len(sizes)), sizes)
                at = np.flatnonzero(~seen) if len(frequent) else np.empty(0, dtype=np.int64)
                after = kind[at + 1]
                following = pc.if_else(pa.array(after < 0), tokens.take(pa.array(at + 1)), None)
                found = pa.table([text_of[at], tokens.take(pa.array(at)), pa.array(before[at], pa.int32()), pa.array(after, pa.int32()), following],
                                 ["text", "word", "before", "after", "next"])
                found = found.group_by(found.column_names).aggregate([([], "count_all")]).sort_by("text")
                ends = np.searchsorted(found["text"].to_numpy(), np.arange(len(sizes) + 1))
                columns = [found[name].combine_chunks() for name in ("word", "before", "after", "next", "count_all")]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                    [values.cast(field.type) for values, field in zip(columns, rare)], fields=list(rare)))
                scores = pa.StructArray.from_arrays(
                    [pa.array(sizes, pa.int64()), pa.array(np.add.reduceat(seen.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(worth, starts)), lists],
                    ["n_tokens", "n_known", "base", "score", "rare"])
                kept = batch.slice(done, len(sizes)).columns[1:]
                yield pa.RecordBatch.from_arrays([*kept, scores], [*batch.schema.names[1:], "_lm"])
                done += len(sizes)

    rest = docs.drop(text_col)
    kinds = StructType([*rest.schema.fields, *StructType.fromDDL(
        f"_lm struct<n_tokens:long,n_known:long,base:double,score:double,rare:array<struct<{RARE}>>>").fields])
    scored = stored(docs.select(text_col, *rest.columns).mapInArrow(score, kinds)
                    .withColumn("_row", F.monotonically_increasing_id()), "class-scores")
    unknown = len(model.class_total)
    steps, totals = F.lit(model.step.ravel()), F.lit(np.r_[model.class_total, 0.0])
    step = lambda a, b: F.when((F.col(a) >= 0) & (F.col(b) >= 0), F.get(steps, F.col(a) * (unknown + 1) + F.col(b))).otherwise(0.0)
    own = F.coalesce("kind", F.lit(unknown))
    rows = scored.select("_row", F.inline("_lm.rare"))
    words = rows.join(others, "word", "left").withColumn("own", own)
    emitted = F.when(F.col("n").isNotNull(), F.log10(F.col("n") - model.discount) - F.get(totals, F.col("own"))).otherwise(0.0)
    alone = words.select("_row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
                         F.when(F.col("n").isNotNull(), F.col("times") * F.log10(F.col("n") + 1)).otherwise(0.0).alias("base"),
                         (F.col("times") * (step("before", "own") + step("own", "after") + emitted)).alias("score"))
    next_words = others.select(F.col("word").alias("next"), F.col("kind").alias("next_kind"))
    chained = (words.where(F.col("next").isNotNull()).join(next_words, "next", "left")
               .withColumn("next_own", F.coalesce("next_kind", F.lit(unknown)))
               .select("_row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), (F.col("times") * step("own", "next_own")).alias("score")))
    looked_up = alone.unionByName(chained).groupBy("_row").agg(
        F.sum("known").alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score"))
    scale = float(np.log10(model.tokens + model.words + 1))
    add = lambda part, more: F.col(f"_lm.{part}") + F.coalesce(F.col(more), F.lit(0))
    return (scored.join(looked_up, "_row", "left")
            .withColumns({"n_tokens": F.col("_lm.n_tokens"), "n_known": add("n_known", "_known"),
                          "train_tokens": F.lit(model.tokens).cast("long"),
                          "base_score": add("base", "_base") - F.col("_lm.n_tokens") * scale,
                          "score": add("score", "_score") if model.tokens else F.lit(0.0)})
            .drop("_row", "_lm", "_known", "_base", "_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learnt from six of seven folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id", 7) == 2)
    model, others = train(docs.where(~F.col("held_out")).select("text"))
    scored = score_texts(docs, model, others)
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
