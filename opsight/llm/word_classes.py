"""Brown word classes by exchange clustering of a whole vocabulary.

A word moves to the class that raises the likelihood of the class bigrams most.
The classes start from the thousand most frequent words, which move one by one.
Then all words that fit the executors' memory move in rounds: Spark counts each
word's neighbouring classes, and each word takes its best class by these counts
and the table of class pairs. Last, every other word of the corpus takes the best
class by the same measure, once: such words are too rare to move their neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.llm.text import stored

#: The token after a text's last word; no word is empty.
END = b""
RUN_BYTES = 2_000_000
BLOCK_WORDS = 1000


def token_runs(texts: pa.Array) -> Iterator[pa.ListArray]:
    """The tokens of some of the ``texts`` at a time: words between ASCII white space, A-Z lower-cased, then END.

    A null text is empty.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.string()), "")
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // RUN_BYTES
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]]).tolist()
    for start, stop in zip(starts, [*starts[1:], len(run)]):
        part = pc.ascii_trim_whitespace(pc.ascii_lower(texts[start:stop]))
        closed = pc.if_else(pc.equal(part, ""), "", pc.binary_join_element_wise(part, "", " "))
        yield pc.ascii_split_whitespace(closed).cast(pa.list_(pa.binary()))  # what follows the last space is END
    pa.default_memory_pool().release_unused()  # idle workers keep what they have


def places(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    """The position of each token in ``words``; -1 for others."""
    return pc.fill_null(pc.index_in(tokens, value_set=words), -1).to_numpy()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the one text column of ``texts``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in token_runs(batch.column(0)):
                yield pa.RecordBatch.from_arrays(pc.value_counts(tokens.flatten()).flatten(), ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(table: np.ndarray) -> float:
    """The part of the log-likelihood of the class bigrams that depends on the classes."""
    return float(h(table).sum() - h(table.sum(0)).sum() - h(table.sum(1)).sum())


def joining(after: np.ndarray, before: np.ndarray, twice: np.ndarray, apart: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What each word outside ``table`` adds to ``likelihood`` by joining each class.

    Row i of ``after`` and ``before`` counts the classes of the words next to word
    i, ``twice`` its occurrences next to itself, which the rows leave out. Cells
    shared with the class ``apart`` are left to the caller; -1 stands for none.
    """
    change = np.zeros(after.shape)
    for near, cells in ((after, table), (before, table.T)):
        word, kind = np.nonzero(near)
        if len(word):
            now = cells[:, kind].T
            joined = h(now + near[word, kind][:, None]) - h(now)
            joined[np.arange(len(kind)), kind] = 0  # the class' pairs with itself follow below
            joined[kind == apart[word]] = 0
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            change[word[starts]] += np.add.reduceat(joined, starts)
        of = cells.sum(1)
        change -= h(of + (near.sum(1) + twice)[:, None]) - h(of)
    both = np.diag(table)
    return change + h(both + after + before + twice[:, None]) - h(both)


def gains(after: np.ndarray, before: np.ndarray, twice: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """What each word's move from its ``own`` class to each class adds to ``likelihood``; 0 for its own class."""
    rows, both = np.arange(len(own)), np.diag(table)
    change = joining(after, before, twice, own, table)
    for near, cells in ((after, table), (before, table.T)):
        left = h(cells[own] - near) - h(cells[own])
        left[rows, own] = 0
        change += left.sum(1, keepdims=True) - left
        total, of = near.sum(1) + twice, cells.sum(1)
        change -= (h(of[own] - total) - h(of[own]))[:, None]
    to, back = after[rows, own], before[rows, own]
    change += (h(both[own] - to - back - twice) - h(both[own]))[:, None]
    change += h(table[:, own].T + to[:, None] - before) - h(table[:, own].T)
    change += h(table[own] + back[:, None] - after) - h(table[own])
    change[rows, own] = 0
    return change


def exchange(pairs: np.ndarray, classes: int, rounds: int = 20) -> np.ndarray:
    """The class of each word of a table of word pairs; words move one by one.

    Words start in turn by frequency. It ends when no move helps or after ``rounds`` visits to each word.
    """
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    label = np.empty(len(pairs), dtype=np.int64)
    label[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for word in order.tolist():
            after = np.bincount(label, weights=pairs[word], minlength=classes)
            before = np.bincount(label, weights=pairs[:, word], minlength=classes)
            own, twice = label[word], pairs[word, word]
            after[own] -= twice
            before[own] -= twice
            gain = gains(after[None], before[None], np.array([twice]), np.array([own]), table)[0]
            best = int(gain.argmax())
            if gain[best] > 1e-6:
                for kind, sign in ((own, -1), (best, 1)):
                    table[kind] += sign * after
                    table[:, kind] += sign * before
                    table[kind, kind] += sign * twice
                label[word] = best
                moved += 1
        if not moved:
            break
    return label


class Vocabulary:
    """The most frequent words, numbered from 0 by falling frequency, and the texts as such numbers. END is among the words.

    The texts are cut into words once. A row of ``tokens`` holds some whole texts:
    ``numbers`` packs the number of each token, -1 for words without one, which ``other`` lists.
    """

    def __init__(self, texts: DataFrame, words: list[bytes]) -> None:
        self.size, self.end, self.spark = len(words), words.index(END), texts.sparkSession
        shared = self.spark.sparkContext.broadcast(pa.array(words, pa.binary()))

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = shared.value
            for batch in batches:
                for tokens in token_runs(batch.column(0)):
                    tokens = tokens.flatten()
                    own = places(tokens, words)
                    other = tokens.filter(pa.array(own < 0))
                    yield pa.RecordBatch.from_arrays([pa.array([own.astype(np.int32).tobytes()], pa.binary()),
                                                      pa.ListArray.from_arrays(pa.array([0, len(other)], pa.int32()), other)], ["numbers", "other"])

        self.tokens = stored(texts.mapInArrow(number, "numbers binary, other array<binary>"), "numbered-words")

    def first_pairs(self, size: int) -> np.ndarray:
        """How often each of the first ``size`` words follows each other one."""
        end = self.end

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(size * size, dtype=np.int64)
            for batch in batches:
                for before, own in numbered(batch, end):
                    among = (before >= 0) & (before < size) & (own >= 0) & (own < size)
                    np.add.at(seen, before[among] * size + own[among], 1)
            pairs = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs, pa.int32()), "n": pa.array(seen[pairs], pa.int64())})

        found = self.tokens.select("numbers").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(size * size)
        out[found["pair"].to_numpy()] = found["n"].to_numpy()
        return out.reshape(size, size)

    def neighbours(self, label: np.ndarray, classes: int) -> DataFrame:
        """(block, counts): for ``BLOCK_WORDS`` words a row, how often each class stands next to each word.

        ``counts`` packs one line a word: classes before it, classes after it, and the word next to itself.
        """
        kinds, size, end, width = self.spark.sparkContext.broadcast(label), self.size, self.end, 2 * classes + 1

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen, kind = np.zeros(size * width, dtype=np.int32), kinds.value
            for batch in batches:
                for before, own in numbered(batch, end):
                    same = before == own
                    apart = (before >= 0) & (own >= 0) & ~same
                    a, b = before[apart], own[apart]
                    for at in (b * width + kind[a], a * width + classes + kind[b], own[same & (own >= 0)] * width + width - 1):
                        np.add.at(seen, at, np.int32(1))  # a plain 1 is cast cell by cell
            for block, at in enumerate(range(0, len(seen), BLOCK_WORDS * width)):
                part = seen[at:at + BLOCK_WORDS * width]
                if part.any():
                    yield packed(block, part)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, total = -1, np.zeros(BLOCK_WORDS * width, dtype=np.int64)
            for batch in batches:
                for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    if block != now:
                        if now >= 0:
                            yield packed(now, total)
                        now = block
                        total[:] = 0
                    at, n = unpacked(counts)
                    total[at] += n
            if now >= 0:
                yield packed(now, total)

        return (self.tokens.select("numbers").mapInArrow(count, "block int, counts binary").repartition("block").sortWithinPartitions("block")
                .mapInArrow(add, "block int, counts binary"))

    def others(self, label: np.ndarray, table: np.ndarray) -> DataFrame:
        """(word, n, kind, near) of every word that the vocabulary lacks: its count and best class.

        ``near`` counts its neighbours: ``around`` is the class before it times
        (classes + 1) plus the class after it; the number of classes stands for another such word.
        """
        classes, end = len(table), self.end
        kinds = self.spark.sparkContext.broadcast(np.r_[label, classes])  # number -1 is the last

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = kinds.value
            for batch in batches:
                for (before, own), words in zip(numbered(batch, end), batch.column("other")):
                    at = np.flatnonzero(own < 0)  # never the last token, which is END
                    if len(at):
                        around = kind[before[at]] * (classes + 1) + kind[own[at + 1]]
                        found = pa.table({"word": words.values, "around": pa.array(around, pa.int32())}).group_by(["word", "around"])
                        yield from found.aggregate([([], "count_all")]).rename_columns(["word", "around", "n"]).to_batches()

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 500):
                    batch = whole.slice(at, 500)
                    near = batch.column("near")
                    row = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
                    around, n = (near.flatten().field(i).to_numpy() for i in range(2))
                    before, after = (
                        np.bincount(row * (classes + 1) + kind, n, len(near) * (classes + 1)).reshape(-1, classes + 1)
                        for kind in (around // (classes + 1), around % (classes + 1)))
                    none = np.zeros(len(near))
                    best = joining(after[:, :classes], before[:, :classes], none, none - 1, table).argmax(1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int32())], [*batch.schema.names, "kind"])

        near = "near array<struct<around:int,n:long>>"
        return (self.tokens.mapInArrow(count, "word binary, around int, n long").groupBy("word", "around").agg(F.sum("n").alias("n"))
                .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("around", "n")).alias("near"))
                .mapInArrow(place, f"word binary, n long, {near}, kind int"))


def numbered(batch: pa.RecordBatch, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the token before, own number) of the tokens of each row of ``Vocabulary.tokens``."""
    for numbers in batch.column("numbers"):
        own = np.frombuffer(numbers.as_buffer(), dtype=np.int32).astype(np.int64)
        yield np.r_[end, own[:-1]], own


def packed(block: int, counts: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(counts)
    data = zlib.compress(at.astype(np.int32).tobytes() + counts[at].astype(np.int64).tobytes(), 1)
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": pa.array([data], pa.binary())})


def unpacked(counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and counts other than 0."""
    data = zlib.decompress(counts)
    size = len(data) // 12
    return np.frombuffer(data, np.int32, size), np.frombuffer(data, np.int64, size, size * 4)


def lines(counts: bytes, words: int, width: int) -> np.ndarray:
    """The counts of a block of ``neighbours``, one line a word."""
    out = np.zeros(words * width, dtype=np.int64)
    at, n = unpacked(counts)
    out[at] = n
    return out.reshape(words, width)


def class_pairs(near: DataFrame, label: np.ndarray, classes: int) -> np.ndarray:
    """How often each class follows each other class, from ``neighbours``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((classes, classes), dtype=np.int64)
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = label[block * BLOCK_WORDS:][:BLOCK_WORDS]
                counts = lines(counts, len(own), 2 * classes + 1)
                member = np.eye(classes, dtype=np.int64)[own]
                table += member.T @ counts[:, classes:-1] + np.diag(counts[:, -1] @ member)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(np.arange(classes * classes), pa.int32()), "n": pa.array(table.ravel())})

    found = near.mapInArrow(add, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(classes * classes)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(classes, classes)


def moved(near: DataFrame, label: np.ndarray, table: np.ndarray, turn: int) -> np.ndarray:
    """The classes after words have moved to their best ones: all in turn 0, then every other word.

    Words that follow each other would otherwise chase each other's former classes.
    """
    classes = len(table)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                own = label[block * BLOCK_WORDS:][:BLOCK_WORDS]
                counts = lines(counts, len(own), 2 * classes + 1).astype(np.float64)
                number = block * BLOCK_WORDS + np.arange(len(own))
                gain = gains(counts[:, classes:-1], counts[:, :classes], counts[:, -1], own, table)
                best = gain.argmax(1)
                free = (gain.max(1) > 1e-6) & ((number + turn) % 2 == 0 if turn else True)
                yield pa.RecordBatch.from_pydict({"word": pa.array(number[free], pa.int32()), "kind": pa.array(best[free], pa.int32())})

    found, out = near.mapInArrow(move, "word int, kind int").toArrow(), label.copy()
    out[found["word"].to_numpy()] = found["kind"].to_numpy()
    return out


def cluster_words(vocabulary: Vocabulary, classes: int, first_words: int = 1000, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word of the vocabulary, and the table of class pairs.

    ``first_words`` words start the classes; all others begin together in the last
    class and leave it in the first round. Since words move at the same time, a
    round can lower the likelihood; then its moves are dropped and the search ends.
    """
    first = min(first_words, vocabulary.size)
    label = np.full(vocabulary.size, classes - 1)
    label[:first] = exchange(vocabulary.first_pairs(first), max(1, classes - 1))
    best, table = label, np.zeros((classes, classes))
    for turn in range(rounds + 1):
        near = stored(vocabulary.neighbours(label, classes), "class-neighbours")
        now = class_pairs(near, label, classes)
        if turn and likelihood(now) <= likelihood(table):
            break
        best, table = label, now
        if turn < rounds:
            label = moved(near, label, table, turn)
    return best, table
