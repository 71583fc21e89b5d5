"""Byte-pair encoding against the tokenizers library. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from opsight.llm import merges

DOCS = "doc_id long, text string, bpe string"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    parts = ["a", "b", "'s", "'LL", " ", "\n", " ", "\x1c", "É", "é", "İ", "Σ", "ß", "9", "٣", "½", "!", "?!", "ko", "안녕", "漢字",
             "😀", "the", "ing", "<|endoftext|>", "<|startoftext", "|>"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 80))) for _ in range(3000)]
    long = ["a" * 50_001, "".join(rng.choices("etaoinshrdlu", k=20_000)), "ab " * 100_000, "ΑΣ ΑΣΣ", "", " \t\n", "�\x00"]
    return made + long + made[:5]


def test_ids_and_decoded_text_equal_the_library(spark, library, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.bpe for r in merges.encode_documents(docs).collect()}
    for i, encoded in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == encoded.ids, texts[i][:80]
        assert got[i].decoded == library.decode(encoded.ids, skip_special_tokens=False)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "hi", "x"), (1, "hi", "x"), (None, "", None)], DOCS)
    got = merges.encode_documents(docs)
    assert got.columns == docs.columns  # the column of that name is replaced
    assert sorted((r.doc_id or 0, r.bpe.decoded) for r in got.collect()) == [(0, ""), (1, ""), (1, "hi</w>"), (1, "hi</w>")]
    assert {r.text for r in got.select(merges.decode_column(got["bpe.ids"], spark).alias("text")).collect()} == {"", "hi</w>"}
    assert merges.encode_documents(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, library, tmp_path):
    spark.createDataFrame([(7, "Hello, it's 2024", "x"), (8, None, "x")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in merges.document_tokens(spark, str(tmp_path)).collect()}
    ids = library.encode("Hello, it's 2024", add_special_tokens=False).ids
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert got == {7: (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids, skip_special_tokens=False).encode())),
                   8: (0, digest(b""), digest(b""))}
