"""The document pipeline over small tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "_language int, _line_stats int, _overlap int, component_id int, fingerprint string")
SHARED = "this line of more than forty letters stands in many documents"


@pytest.fixture(scope="module")
def speak():
    """Made-up prose in two languages with different letters."""
    rng = random.Random(4)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(400)]
             for lang, letters in (("aa", "abcdefghi"), ("oo", "mnopqrstu"))}
    return lambda lang, n=60: " ".join(rng.choices(words[lang], k=n))


def write(spark, folder, docs, items=()):
    rows = [(i, text, lang, "web", len(text or ""), 1, 2, 3, 4, "x") for i, text, lang in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_decides(spark, speak, tmp_path):
    plain = [(i, speak("ao"[i % 2] * 2), "ao"[i % 2] * 2) for i in range(40)]
    question = speak("aa", 30)
    docs = [
        *plain, plain[1],  # one row twice
        (100, plain[0][1], "aa"), (101, plain[0][1].upper(), None),  # copies of document 0
        (102, speak("oo"), None), (None, speak("aa"), "aa"),  # without language, without id
        (103, None, "aa"), (104, "", "oo"), (105, "123 !?", None),  # no letters
        (106, f"{speak('aa', 20)} {question}", "aa"),  # mostly a benchmark item
        *((200 + i, f"{speak('oo')}\n{SHARED}", "oo") for i in range(6))]
    result = corpus_pipeline.run(spark, write(spark, tmp_path / "in", docs, [(1, question), (2, None), (None, "x")]))
    rows = result.collect()
    expected = [*range(40), 1, 102, *range(200, 206)]
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted(expected)
    assert len(rows) == len(expected) + 1
    assert {r.lang for r in rows if r.doc_id == 102} == {"oo"}
    assert [r.doc_id for r in rows if SHARED in r.text] == [205]
    assert all(r.pieces.ids for r in rows) and {(r._language, r._line_stats, r._overlap, r.component_id) for r in rows} == {(1, 2, 3, 4)}
    assert result.columns == [*(part.split()[0] for part in SCHEMA.split(", ")), "pieces"]


def test_only_wanted_languages_stay(spark, speak):
    docs = spark.createDataFrame([(i, speak("ao"[i % 2] * 2), "ao"[i % 2] * 2 if i < 30 else None) for i in range(40)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_recognised_languages(spark, docs, "", keep=["oo"]).collect()
    assert sorted(r.doc_id for r in kept) == list(range(1, 40, 2)) and {r.lang for r in kept} == {"oo"}


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "in", [])).collect() == []
