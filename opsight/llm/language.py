"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled text.
A document is then parsed greedily into the longest phrases that occur
somewhere in that sample; text in the sample's language needs few, long
phrases. Phrase counts are normalised to bits (a phrase costs the logarithm of
the sample's length), and the language that needs the fewest bits wins.

The automata are stored as one transition table, and a whole Arrow batch of
documents is parsed at once: texts are cut into blocks of ``BLOCK`` bytes that
advance together, one byte per step, for every language. A phrase ends where
its block ends, which costs each language the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsight.llm.text import fold, table

BLOCK = 512
UNDETERMINED = "und"
#: Symbol of everything between words; the bytes of letters get 1 and up.
GAP = 0


@dataclass(frozen=True)
class CrossParser:
    """Automata of all languages, in one table.

    ``steps[state, symbol]`` is twice the next state, plus one where a new
    phrase begins. The last symbol column pads short blocks and changes nothing.
    ``letters`` marks the code points that are letters; ``symbols`` translates bytes.
    """

    languages: list[str]
    letters: np.ndarray
    symbols: bytes
    steps: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray


def suffix_automaton(sample: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of ``sample``.

    Row 0 is the start; -1 marks a missing transition.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    out = np.full((len(moves), width), -1, dtype=np.int32)
    for state, row in enumerate(moves):
        out[state, list(row)] = list(row.values())
    return out


def letter_bytes(text: str, letters: np.ndarray) -> bytes:
    """UTF-8 bytes of a text's lower-case letters, one zero byte between words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    own = letters[points]
    keep = own.copy()
    keep[1:] |= own[:-1]
    return (points * own)[keep].astype("<u4").tobytes().decode("utf-32-le").encode()


def to_symbols(text: str, parser: CrossParser) -> np.ndarray:
    return np.frombuffer(letter_bytes(text, parser.letters).translate(parser.symbols), dtype=np.uint8)


def equal_shares(parts: list[bytes], total: int) -> bytes:
    """``total`` bytes at most, from all parts alike; what short ones leave goes to the longer."""
    out, left = [], total
    for number, part in enumerate(sorted(parts, key=len)):
        out.append(part[:max(0, left // (len(parts) - number) - 1)])
        left -= len(out[-1]) + 1
    return b"\0".join(out)


def build_parser(samples: dict[str, list[str]], sample_chars: int) -> CrossParser:
    """Automata over equally long samples; ``sample_chars`` is their total length in bytes.

    Symbols are the bytes of UTF-8, so every letter of every script is told
    apart. Bytes that no sample holds share one symbol, which no automaton knows.
    """
    languages = sorted(samples)
    letters = np.array([chr(p).isalpha() for p in range(0x110000)])
    own = {lang: equal_shares([letter_bytes(t, letters) for t in texts], sample_chars // len(languages))
           for lang, texts in samples.items()}
    seen = sorted(set(b"".join(own.values())) - {GAP})
    unknown = len(seen) + 1
    symbol_of = {GAP: GAP} | {byte: i for i, byte in enumerate(seen, 1)}
    symbols = bytes(symbol_of.get(byte, unknown) for byte in range(256))
    width = unknown + 2
    # A phrase costs the same in every language, so one with little text gives no cheap phrases.
    price = np.log2(max(map(len, own.values())) + 2)
    tables, roots, offset = [], [], 0
    for language in languages:
        sample = np.frombuffer(own[language].translate(symbols), dtype=np.uint8)
        known = suffix_automaton(sample, width)
        restart = np.maximum(known[0], 0)
        steps = np.where(known >= 0, 2 * (known + offset), 2 * (restart + offset) + 1)
        steps[:, -1] = 2 * (np.arange(len(known)) + offset)
        tables.append(steps.astype(np.int32))
        roots.append(offset)
        offset += len(known)
    return CrossParser(languages, letters, symbols, np.concatenate(tables), np.array(roots, dtype=np.int32),
                       np.full(len(roots), price))


def phrase_counts(parser: CrossParser, texts: list[np.ndarray]) -> np.ndarray:
    """Phrases each text (row) needs in each language (column)."""
    lanes = np.array([max(1, -(-len(t) // BLOCK)) for t in texts])
    first = np.concatenate([[0], np.cumsum(lanes)])
    width = parser.steps.shape[1]
    padded = np.full((first[-1], BLOCK), width - 1, dtype=np.uint8)
    flat = padded.reshape(-1)
    for at, text in zip(first.tolist(), texts):
        flat[at * BLOCK: at * BLOCK + len(text)] = text
    columns = np.ascontiguousarray(padded.T)
    steps = parser.steps.reshape(-1)
    state = np.repeat(parser.roots[:, None], first[-1], axis=1)
    phrases = np.ones(state.shape, dtype=np.int32)
    for column in columns:
        moved = steps.take(state * width + column)
        phrases += moved & 1
        state = moved >> 1
    return np.add.reduceat(phrases, first[:-1], axis=1).T


def language_column(parser: CrossParser | None, text: Column, spark: SparkSession) -> Column:
    """struct<lang, score> of each text; ``score`` is the winner's share of belief."""
    shared = spark.sparkContext.broadcast(parser)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            langs, scores = np.full(len(batch), UNDETERMINED, dtype=object), np.zeros(len(batch))
            if model:
                texts = [to_symbols(t or "", model) for t in batch.to_pylist()]
                rows = [i for i, t in enumerate(texts) if t.any()]
                # A slice of texts at a time keeps the parsed block matrix near 16 MB.
                sizes = np.cumsum([len(texts[i]) + BLOCK for i in rows]) // 16_000_000
                for part in np.unique(sizes) if rows else []:
                    own = [i for i, s in zip(rows, sizes) if s == part]
                    bits = phrase_counts(model, [texts[i] for i in own]) * model.phrase_bits
                    best = bits.argmin(axis=1)
                    belief = np.exp2(-(bits - bits.min(axis=1, keepdims=True)) / 8)
                    langs[own] = [model.languages[b] for b in best]
                    scores[own] = 1 / belief.sum(axis=1)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return predict.asNondeterministic()(text)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_chars: int = 120_000, docs_per_language: int = 60) -> CrossParser | None:
    """Learn from labelled text; None when there is none.

    The model is bounded: ``docs_per_language`` different texts a language, taken in
    the order of their hash, share its part of ``sample_chars`` bytes equally.
    Copies count once, however many there are; only hashes are shuffled to find them. A long text gives an excerpt from a place its hash decides, so that
    what many texts begin with weighs no more than the rest. Rows without text or
    language are left out.
    """
    size = 2 * sample_chars // docs_per_language
    start = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - size, F.lit(0)) + 1).cast("int") + 1
    excerpt = F.substring(F.col(text_col), start, F.lit(size))
    rows = (labelled.where(F.col(lang_col).isNotNull() & (F.length(F.trim(text_col)) > 0))
            .select(F.col(lang_col).cast("string").alias("lang"), excerpt.alias("excerpt"), F.xxhash64(text_col).alias("by")))
    order = Window.partitionBy("lang").orderBy("by")
    first = (rows.select("lang", "by").distinct().withColumn("at", F.row_number().over(order))
             .where(F.col("at") <= docs_per_language))
    sample = rows.join(F.broadcast(first), ["lang", "by"]).groupBy("lang", "at").agg(F.min("excerpt").alias("excerpt")).collect()
    if not sample:
        return None
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.lang, r["at"])):
        texts.setdefault(row.lang, []).append(row.excerpt)
    return build_parser(texts, sample_chars)


def identify_languages(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       out_col: str = "language") -> DataFrame:
    """``docs`` with ``out_col``: struct<lang, score>, learnt from ``labelled``.

    Every text is parsed whole. A null text, or one without a letter, is ``und``
    with score 0, as is everything when nothing is labelled. Of languages that
    need equally few phrases the first by name wins. Other columns are kept; one
    already named ``out_col`` is replaced.
    """
    parser = train(labelled, text_col, lang_col)
    return docs.withColumn(out_col, language_column(parser, F.col(text_col), docs.sparkSession))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    found = identify_languages(docs, docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
