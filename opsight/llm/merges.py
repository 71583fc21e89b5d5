"""Byte-pair encoding of whole texts, by merge passes over many words at once.

A batch's different words stand end to end in one array of symbols. Each pass
looks up every neighbouring pair in the sorted table of merges, finds each word's
lowest-ranked one, and joins it wherever it stands in that word. Words without a
known pair leave the array, so later passes work on ever fewer symbols.

The tokenizer file says which words a text has and how they merge. Texts are put
in composed form and lower case; white space is dropped; words end in a suffix.
The file's special tokens are recognised in texts. Decoding joins the tokens by
spaces, suffixes included, as these files prescribe no decoder.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.text import table

#: Characters of text whose words are looked up together, and words kept in a worker's memory.
TOGETHER, REMEMBERED = 1 << 20, 300_000

#: Longer words are not remembered.
LONG_WORD = 64

NONE = np.int64(1 << 62)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the tokenizer's vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordMerger:
    """The merges of a tokenizer file, and the words met so far."""

    def __init__(self, text: str) -> None:
        spec = json.loads(text)
        model, steps = spec["model"], [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splitter = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if (model["type"], steps, splitter.get("type"), spec["decoder"]) != ("BPE", ["NFC", "Replace", "Lowercase"], "Split", None):
            raise ValueError("expected a BPE tokenizer of lower-cased words with an end-of-word suffix and no decoder")
        ids, suffix, letters = model["vocab"], model["end_of_word_suffix"], byte_letters()
        self.pattern = splitter["pattern"]["Regex"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {number: token for token, number in [*ids.items(), *self.special.items()]}
        self.inside = np.array([ids[letter] for letter in letters])
        self.ending = np.array([ids[letter + suffix] for letter in letters])
        self.size = max(self.tokens) + 1
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.joined = np.array([ids[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ = state
        self.words = regex.compile(self.pattern)
        self.parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "parts")} | {"known": {}}

    def ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place; NONE where no merge joins it."""
        after = np.minimum(places + 1, len(symbols) - 1)
        key = symbols[places] * self.size + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (owner[places] == owner[after]) & (after > places), self.rank[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, packed as 32-bit integers. Words must not be empty."""
        sizes = np.array([len(word) for word in words])
        letters = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inside[letters]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.ending[letters[last]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owners = [], []
        rank = self.ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            stays = least != NONE
            done_symbols.append(symbols[~stays])
            done_owners.append(owner[~stays])
            # Of neighbouring places in a run like "aaa" every second one is joined, from the left.
            places = np.flatnonzero((rank == least) & stays)
            order, run = np.arange(len(places)), np.append(True, np.diff(places) != 1)[:len(places)]
            places = places[(order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0]
            symbols[places] = self.joined[rank[places]]
            stays[places + 1] = False
            joined = (np.cumsum(stays) - 1)[places]
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            changed = np.concatenate([joined, joined[joined > 0] - 1])
            rank[changed] = self.ranks(symbols, owner, changed)
        owners = np.concatenate(done_owners)
        packed = np.concatenate(done_symbols)[np.argsort(owners, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owners, minlength=len(words))) * 4
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def words_of(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stand as they are."""
        out: list[str] = []
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                # Each letter is lowered alone: a sigma at the end of a word is no other letter.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += self.words.findall(lowered)
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each whole text; nothing for None or a text of white space."""
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            waiting.append(self.words_of(text) if text else [])
            size += len(text or "")
            if size >= TOGETHER:
                yield from self.encode_words(waiting)
                waiting, size = [], 0
        yield from self.encode_words(waiting)

    def encode_words(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        known.update((token, np.array([number], "<u4").tobytes()) for token, number in self.special.items())
        new = [word for word in set().union(*texts) if word not in known]
        if new:
            known.update(zip(new, self.merge([word.encode("utf-8") for word in new])))
        packed = [b"".join([known[word] for word in words]) for words in texts]
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return packed

    def decode(self, packed: bytes | None) -> str:
        """The tokens of packed ids, joined by spaces; the empty text for None."""
        return " ".join([self.tokens[i] for i in np.frombuffer(packed or b"", "<u4").tolist()])


def read_tokenizer(path: str | None) -> str:
    """A tokenizer file's text; without a path, ``word_bpe_49k.json`` of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def decode_column(ids: Column, spark: SparkSession, tokenizer_path: str | None = None) -> Column:
    """The text of a column of packed ids; the empty text for null."""
    shared = spark.sparkContext.broadcast(WordMerger(read_tokenizer(tokenizer_path)))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shared.value.decode(packed) for packed in batch.to_pylist()], pa.string())

    return decode.asNondeterministic()(ids)


def encode_documents(docs: DataFrame, text_col: str = "text", out_col: str = "bpe",
                     tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``out_col``: struct<ids, decoded> of each whole text.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the form
    in which token files are written; ``decoded`` is their text again. Both are empty
    for a null or empty text and for one of white space only. A column already named
    ``out_col`` is replaced. The tokenizer file is read where the job is started;
    the workers keep the words they have met from one task to the next.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordMerger(read_tokenizer(tokenizer_path)))

    @F.arrow_udf("ids binary, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = shared.value
        for batch in batches:
            packed = list(merger.encode(text.as_py() for text in batch))
            yield pa.StructArray.from_arrays(
                [pa.array(packed, pa.binary()), pa.array([merger.decode(ids) for ids in packed], pa.string())], ["ids", "decoded"])

    return docs.withColumn(out_col, encode.asNondeterministic()(F.col(text_col)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and the digests of its ids and of their decoded text."""
    encoded = encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", (F.octet_length("bpe.ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("bpe.ids", 256).alias("ids_sha256"), F.sha2(F.col("bpe.decoded").cast("binary"), 256).alias("decoded_sha256"))
