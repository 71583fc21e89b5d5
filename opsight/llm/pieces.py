"""SentencePiece encoding and decoding as a weighted transducer.

A model file is compiled into three transducers over characters: the normaliser
(spaces become ``▁``, one is put in front), the pieces, and byte fallback for
characters that no piece covers. Composed with a text they give a lattice whose
arcs are pieces; the encoding is its shortest path in the tropical semiring,
where weights add along a path and the least total wins.

For a unigram model an arc weighs the piece's negative log probability. A
byte-pair model has no such weights: its encoding is the one path on which no
two neighbours would have been merged across their border. There an arc weighs
one, and passing from a piece to a neighbour it would not stay apart from weighs
infinity. The result equals the merge procedure's.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import table

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
UNIGRAM, MERGES = 1, 2
#: Most entries of a worker's tables of known words and neighbours.
CACHED = 700_000


def message_fields(data: bytes) -> dict[int, int | bytes]:
    """Fields of a serialised protocol-buffer message; the last of a number wins."""
    out: dict[int, int | bytes] = {}
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            out[field] = number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            out[field] = data[at:at + size]
            at += size
    return out


class PieceTransducer:
    """Encoder and decoder compiled from a model file's bytes."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = message_fields(model)
        trainer, rules = message_fields(spec.get(2, b"")), message_fields(spec.get(3, b""))
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, MERGES):
            raise ValueError("only unigram and byte-pair models can be compiled")
        if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
            raise ValueError("only models that keep characters and spaces as they are can be compiled")
        self.prefix = SPACE if rules.get(3, 1) else ""
        size = source.get_piece_size()
        names = [source.id_to_piece(i) for i in range(size)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i)
                   for i in range(size)]
        self.ids = {name: i for i, name in enumerate(names) if not special[i]}
        self.scores = {name: source.get_score(i) for name, i in self.ids.items()}
        self.starts = {name[:n] for name in self.ids for n in range(1, len(name) + 1)}
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if source.is_byte(i)}
        self.unknown = source.unk_id()
        self.output = [bytes([int(names[i][3:5], 16)]) if source.is_byte(i)
                       else b"" if source.is_control(i)
                       else " ⁇ ".encode() if source.is_unknown(i)
                       else names[i].replace(SPACE, " ").encode() for i in range(size)]
        # Texts can be cut where no piece reaches across; each part is then its own shortest path.
        inner = "".join(n for n in self.ids if len(n) > 1)
        alone = "".join(c for c in "\n\t\r" if c not in inner)
        words = [n.lstrip(SPACE) for n in self.ids]
        mixed = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]")
        latin = "" if any(mixed.search(w) for w in words) else LATIN
        self.parts = re.compile(
            r"[\s\S]+" if any(SPACE in w for w in words) else
            (f"{SPACE}*[{latin}]+|" if latin else "") + f"{SPACE}*[^{SPACE}{alone}{latin}]+|{SPACE}+"
            + (f"|[{alone}]" if alone else ""))
        self.paths: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.built: dict[str, list[tuple[float, str, str]] | None] = {}

    def merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Merges that build a piece from characters: best first, leftmost of equals.

        Each as (score, first symbol, last symbol) of the state it leads to, after
        an entry for the start. None if merging stops short of the piece.
        """
        known = self.built.get(piece, False)
        if known is not False:
            return known
        symbols = list(piece)
        out = [(0.0, symbols[0], symbols[-1])]
        while pairs := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                        if a + b in self.scores]:
            cost, i = min(pairs)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            out.append((-cost, symbols[0], symbols[-1]))
        self.built[piece] = out if len(symbols) == 1 else None
        return self.built[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces.

        Replays the merges of both sides, best next one first, and looks whether
        the symbols at the border would be merged before either side goes on.
        """
        a, b = self.merges(left) if left else [(0.0, "", "")], self.merges(right)
        if a is None or b is None:
            return False
        i = j = 0
        while True:
            next_a = a[i + 1][0] if i + 1 < len(a) else -inf
            next_b = b[j + 1][0] if j + 1 < len(b) else -inf
            across = self.scores.get(a[i][2] + b[j][1], -inf) if left else -inf
            if across > next_a and across >= next_b:
                return False
            if next_a == next_b == -inf:
                return True
            if next_a >= next_b:
                i += 1
            else:
                j += 1

    def shortest_path(self, text: str) -> bytes:
        """Piece ids of the least-weight path, as packed 32-bit integers.

        Weights and the passage from a path's last piece are looked up as the
        transducers are composed, so the lattice is never stored.
        """
        ids, starts, scores, apart, by_merges = self.ids, self.starts, self.scores, self.apart, self.kind == MERGES
        size = len(text)
        least, origin, last = [0.0] + [inf] * size, [0] * (size + 1), [""] * (size + 1)
        for at in range(size):
            so_far, before = least[at], last[at]
            if so_far == inf:
                continue
            for end in range(at + 1, size + 1):
                piece = text[at:end]
                if piece in ids:
                    total = so_far + (1.0 if by_merges else -scores[piece])
                elif end == at + 1:
                    total = so_far + 1e6
                elif piece in starts:
                    continue
                else:
                    break
                if total >= least[end]:
                    continue
                if by_merges:
                    stays = apart.get((before, piece))
                    if stays is None:
                        if len(apart) >= CACHED:
                            apart.clear()
                        stays = apart[before, piece] = self.stay_apart(before, piece)
                    if not stays:
                        continue
                least[end], origin[end], last[end] = total, at, piece
        out: list[int] = []
        at = size
        while at:
            piece = last[at]
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.bytes[b] for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            at = origin[at]
        out.reverse()
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Piece ids of a whole text, packed; nothing for None or the empty text."""
        if not text:
            return b""
        paths = self.paths
        if len(paths) >= CACHED:
            paths.clear()
        out = []
        for part in self.parts.findall(self.prefix + text.replace(" ", SPACE)):
            path = paths.get(part)
            if path is None:
                path = self.shortest_path(part)
                if len(part) <= 64:
                    paths[part] = path
            out.append(path)
        return b"".join(out)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of lists of piece ids; broken UTF-8 becomes U+FFFD."""
        pieces = pa.array(self.output, pa.binary()).take(ids.flatten())
        size = pc.list_value_length(ids).fill_null(0).to_numpy()
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]), pieces.cast(pa.large_binary()))
        drop = 1 if self.prefix else 0
        return pa.array([(t[drop:] if t[:drop] == b" " else t).decode("utf-8", "replace")
                         for t in pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).to_pylist()], pa.string())


def read_model(path: str | None) -> bytes:
    """A model file's bytes; without a path, ``piece_bpe_32k.model`` of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_column(text: Column, spark: SparkSession, model_path: str | None = None) -> Column:
    """struct<ids, lossless>: a text's piece ids, and whether they decode to it.

    The model file is read on the driver only. The compiled transducer stays in
    each Python worker from task to task, with the words it has already met.
    """
    shared = spark.sparkContext.broadcast(PieceTransducer(read_model(model_path)))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            packed = [model.encode(t) for t in batch.to_pylist()]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield pa.StructArray.from_arrays([ids, pc.equal(model.decode(ids), batch.fill_null(""))],
                                             ["ids", "lossless"])

    return encode.asNondeterministic()(text)


def decode_column(ids: Column, spark: SparkSession, model_path: str | None = None) -> Column:
    """The text of an array<int> of piece ids; the empty text for null."""
    shared = spark.sparkContext.broadcast(PieceTransducer(read_model(model_path)))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shared.value.decode(batch)

    return decode.asNondeterministic()(ids)


def encode_documents(docs: DataFrame, text_col: str = "text", out_col: str = "pieces",
                     model_path: str | None = None) -> DataFrame:
    """``docs`` with ``out_col``: struct<ids, lossless> of each whole text.

    ``lossless`` tells whether decoding the ids gives the text back; only a text
    that holds ``▁``, which the model reads as a space, does not. A null or empty
    text has no pieces. A column already named ``out_col`` is replaced.
    """
    return docs.withColumn(out_col, encode_column(F.col(text_col), docs.sparkSession, model_path))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    encoded = encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"),
                          F.col("pieces.ids").alias("piece_ids"), F.col("pieces.lossless").alias("round_trip"))
