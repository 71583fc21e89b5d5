"""Token shards in training order.

Documents are encoded and joined into one stream of token ids, in the order of a
hash of their ids and texts, however the input is split. The stream is cut into
sequences of equal length. A keyed Feistel permutation gives every sequence its
slot in the training order: a shuffle of any size that needs no sort, no table
and no memory, and that the key alone reproduces. Slots are dealt in ranges to
shards whose records all have the same size, so a trainer reads forward through
files and resumes at any slot by arithmetic.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import stored, table

#: Split pattern of the byte-pair rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The encoder cannot take a million spaces in a row.
LONG_SPACE = 100_000


@dataclass(frozen=True)
class Layout:
    """Shape of the shards: ``total`` tokens in sequences of ``length``, ``per_shard`` to a shard."""

    total: int
    length: int = 1024
    per_shard: int = 1024
    key: int = 0

    @property
    def sequences(self) -> int:
        return -(-self.total // self.length)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        """Slot of each sequence: a permutation of 0 .. ``sequences`` - 1.

        Four Feistel rounds permute the numbers of the next even count of bits;
        one that lands outside the range is permuted again until it falls inside.
        """
        half = max(1, (max(self.sequences - 1, 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half) - 1)
        out = sequences.astype(np.uint64)
        todo = np.arange(len(out))
        while len(todo):
            left, right = out[todo] >> np.uint64(half), out[todo] & mask
            for turn in range(4):
                left, right = right, left ^ (self._mix(right, turn) & mask)
            out[todo] = (left << np.uint64(half)) | right
            todo = todo[out[todo] >= self.sequences]
        return out.astype(np.int64)

    def _mix(self, value: np.ndarray, turn: int) -> np.ndarray:
        seed = (self.key * 4 + turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
        value = (value + np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
        value = (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return value ^ (value >> np.uint64(32))


def read_ranks(path: str | None) -> dict[bytes, int]:
    """A rank file's tokens; without a path, ``byte_bpe_50k.tiktoken`` of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_ids(coder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. White space of over ``LONG_SPACE`` characters in a row is encoded in slices of that length."""
    parts = re.split(rf"(\s{{{LONG_SPACE}}})", text) if len(text) > LONG_SPACE else [text]
    return [i for part in parts if part for i in coder.encode_ordinary(part)]


def encode_stream(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None,
                  id_col: str = "doc_id") -> tuple[DataFrame, np.dtype, int]:
    """The token stream as a stored table, its item type, and the id that ends each text.

    One row per text: ``part`` and ``start`` place it in the stream, ``tokens``
    holds its ids, packed and compressed. A null or empty text is its end token alone.

    Texts follow each other by a hash of id and text, or of the text alone where
    ``docs`` has no column ``id_col``. Rows equal in both are interchangeable.
    """
    ranks = read_ranks(ranks_path)
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if end < 1 << 16 else "<u4")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            texts = [np.array([*token_ids(coder, t or ""), end], dtype=kind) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "place": batch.column(0), "n": pa.array([len(t) for t in texts], pa.int64()),
                "tokens": pa.array([zlib.compress(t.tobytes(), 1) for t in texts], pa.binary())})

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = start + np.cumsum(batch.column("n").to_numpy())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(ends), part, dtype=np.int32)), "start": pa.array(ends - batch.column("n").to_numpy()),
                "n": batch.column("n"), "tokens": batch.column("tokens")})
            start = int(ends[-1]) if len(ends) else start

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.xxhash64(*(F.col(c).cast("string") for c in (id_col, text_col) if c in docs.columns))
    share = F.shiftrightunsigned("place", 32) * tasks  # of 2 ** 32: tasks take ranges of places
    stream = (docs.select(place.alias("place"), text_col).mapInArrow(encode, "place long, n long, tokens binary")
              .repartitionById(tasks, F.shiftright(share, 32).cast("int"))
              .sortWithinPartitions(F.shiftrightunsigned("place", 32), "place", "tokens")
              .mapInArrow(locate, "part int, start long, n long, tokens binary"))
    return stored(stream, "token-stream"), kind, end


def training_shards(docs: DataFrame, text_col: str = "text", length: int = 1024, per_shard: int = 1024, key: int = 0,
                    ranks_path: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """One row per shard: shard, first_slot, n_sequences, record_bytes, data.

    ``data`` holds ``n_sequences`` records of ``record_bytes`` bytes: little-endian
    ids, 16 bits wide if the vocabulary allows, else 32. Record i is the sequence
    in slot ``first_slot`` + i. The last sequence of the stream is filled up with
    end tokens. Without documents there are no shards.

    Pieces of texts carry their place in their shard, so a task fills one shard
    at a time in any order of arrival and holds no more than that shard.
    """
    stream, kind, end = encode_stream(docs, text_col, ranks_path, id_col)
    parts = sorted(stream.groupBy("part").agg(F.sum("n").alias("n")).collect())
    starts, total = {}, 0
    for part, n in parts:  # one number per partition
        starts[part] = total
        total += n
    layout = Layout(total, length, per_shard, key)
    shards = -(-layout.sequences // per_shard)
    tasks = max(1, min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_of, place, data = [], [], []
            for part, start, n, tokens in zip(*(batch[c].to_pylist() for c in ("part", "start", "n", "tokens"))):
                first, tokens = starts[part] + start, zlib.decompress(tokens)
                edges = [first, *range((first // length + 1) * length, first + n, length), first + n]
                for a, b in zip(edges, edges[1:]):
                    slot_of.append(a // length)
                    place.append(a % length)
                    data.append(tokens[(a - first) * kind.itemsize:(b - first) * kind.itemsize])
            slots = layout.slots(np.array(slot_of, dtype=np.int64))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(slots // per_shard, pa.int32()),
                "place": pa.array(slots % per_shard * length + np.array(place, dtype=np.int64)), "data": pa.array(data, pa.binary())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(shard: int, buffer: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_slot": pa.array([shard * per_shard], pa.int64()),
                "n_sequences": pa.array([len(buffer) // length], pa.int32()),
                "record_bytes": pa.array([length * kind.itemsize], pa.int32()), "data": pa.array([buffer.tobytes()], pa.binary())})

        now, buffer = -1, np.empty(0, dtype=kind)
        for batch in batches:
            for shard, place, data in zip(*(batch[c].to_pylist() for c in ("shard", "place", "data"))):
                if shard != now:
                    if now >= 0:
                        yield row(now, buffer)
                    now = shard
                    buffer = np.full(min(per_shard, layout.sequences - shard * per_shard) * length, end, dtype=kind)
                buffer[place:place + len(data) // kind.itemsize] = np.frombuffer(data, dtype=kind)
        if now >= 0:
            yield row(now, buffer)

    return (stream.mapInArrow(cut, "shard int, place long, data binary")
            .repartitionById(tasks, (F.col("shard").cast("long") * tasks / F.lit(max(shards, 1))).cast("int"))
            .sortWithinPartitions("shard")
            .mapInArrow(fill, "shard int, first_slot long, n_sequences int, record_bytes int, data binary"))


def write_shards(shards: DataFrame, folder: str) -> None:
    """Write each shard to a file of its own below ``folder/shard=<number>/``.

    A file is the shard's records and one closing line feed.
    """
    shards.select("shard", F.col("data").cast("string").alias("value")).write.partitionBy("shard").text(folder)


def read_slots(spark: SparkSession, folder: str, record_bytes: int, per_shard: int = 1024, first_slot: int = 0) -> DataFrame:
    """(slot, record) of written shards from ``first_slot`` on; earlier shards are not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    rows = files.where(F.col("shard") >= first_slot // per_shard).select("shard", "content")
    count = (F.length("content") / record_bytes).cast("int")
    return (rows.select("shard", "content", F.explode(F.sequence(F.lit(0), count - 1)).alias("at"))
            .select((F.col("shard").cast("long") * per_shard + F.col("at")).alias("slot"),
                    F.substring("content", F.col("at") * record_bytes + 1, F.lit(record_bytes)).alias("record"))
            .where(F.col("slot") >= first_slot))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards in training order."""
    return training_shards(table(spark, data_dir, "documents"))
