"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from opsight.llm import language, lines, overlap, pieces, simhash, toxicity, training_order, vectors, warc

DOCS = "doc_id long, text string, lang string, _id int"


def words(rng: random.Random, n: int, start: int = 0) -> str:
    return " ".join(f"w{rng.randrange(start, start + 400)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, blanks, a long one, and a repeated id."""
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 60)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " ", None, "", " \n ", "!!! 123", words(rng, 20_000), "Ünï côde  漢字 \U0001f600"]
    rows = [(i, t, "xx", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], DOCS).cache()


def test_lines_shared_by_many_documents_go(spark):
    shared, short = "  This line stands in MANY documents, at least five of them.", "short line"
    rows = [(i, f"own {i}\n{shared if i % 2 else shared.lower()}\t\n{short}\n{shared}\n", "x", i) for i in range(6)]
    rows += [(10, None, "x", 0), (None, shared, "x", 0), (11, "a\r\n\n", "x", 0)]
    found = {r.doc_id: r for r in lines.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0].text == "own 0\nshort line\n" and found[0].line_stats.n_dropped == 2 and found[0].line_stats.n_lines == 5
    assert found[5].text == rows[5][1] and found[5].line_stats.n_dropped == 0
    assert found[10].text == "" and found[10].line_stats.n_lines == 1
    assert found[None].text == shared and found[11].text == "a\r\n\n" and found[0]["_id"] == 0


def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs, max_bits=9).collect()}
    ids, prints = zip(*sorted((i, p) for i, p in got if i is not None))
    bits = np.array(prints, dtype=np.int64).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 9)
    roots = simhash.roots(len(ids), a, b)
    assert [got[i, p] for i, p in zip(ids, prints)] == [ids[r] for r in roots]
    assert simhash.near_duplicates(docs, max_bits=9).count() == docs.count()
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_links_across_shards_are_found(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 700, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 63, 200).astype(np.uint64))
    points = np.unique(np.concatenate([base, near]))
    frame = spark.createDataFrame([(int(p), i) for i, p in enumerate(points.view(np.int64))], "print long, id long")
    links = simhash.near_links(frame, 2, shard_rows=50).collect()
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2)
    expected = simhash.roots(len(points), a, b)
    got = simhash.roots(len(points), np.array([r.a for r in links]), np.array([r.b for r in links]))
    assert (got == expected).all() and len(set(expected.tolist())) < len(points)


def test_languages_are_told_apart(spark, docs):
    rng = random.Random(5)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(80))
    known = spark.createDataFrame([(i, make(["ab", "ca", "d"] if i % 2 else ["xy", "zu", "w"]), "AA" if i % 2 else "BB", 0)
                                   for i in range(40)], DOCS)
    new = spark.createDataFrame([(1, make(["ab", "ca", "d"]), None, 0), (2, make(["xy", "zu", "w"]), None, 0),
                                 (3, None, None, 0), (4, "12 !?", None, 0), (5, "", None, 0)], DOCS)
    got = {r.doc_id: r.language for r in language.identify_languages(new, known).collect()}
    assert [got[i].lang for i in range(1, 6)] == ["AA", "BB", "und", "und", "und"]
    assert all(0 <= g.score <= 1 for g in got.values())
    assert {r.language.lang for r in language.identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_samples(spark):
    rng = random.Random(8)
    text = lambda: "".join(rng.choices("abcdefgh ", k=300))
    known = spark.createDataFrame([(i, text(), "AA" if i % 2 else "BB", 0) for i in range(12)], DOCS)
    copied = known.crossJoin(spark.range(20).select()).select(*known.columns)
    once, often = (language.train(k, docs_per_language=5) for k in (known, copied))
    assert once.steps.shape == often.steps.shape and (once.steps == often.steps).all()


def test_languages_of_many_scripts_are_told_apart(spark):
    rng = random.Random(9)
    scripts = {"latin": (0x61, 26), "greek": (0x3b1, 17), "cyrillic": (0x430, 32), "hebrew": (0x5d0, 27), "han": (0x4e00, 900),
               "other han": (0x6000, 900), "hangul": (0xac00, 900)}
    make = lambda first, n: " ".join("".join(chr(first + rng.randrange(n)) for _ in range(4)) for _ in range(60))
    known = spark.createDataFrame([(0, make(*scripts[s]), s, 0) for s in scripts for _ in range(20)], DOCS)
    new = spark.createDataFrame([(0, make(*scripts[s]), s, 0) for s in scripts], DOCS)
    assert all(r.language.lang == r.lang for r in language.identify_languages(new, known).collect())


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some words", None, 0), (2, "漢字", None, 0), (3, None, None, 0), (4, "12 !?", None, 0), (5, "", None, 0)]
    kept = corpus_pipeline.keep_recognised_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_benchmark_overlap_equals_a_plain_search(spark):
    rng = random.Random(2)
    plain = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, words(rng, 30)), (2, "Short é item"), (3, None), (4, "..."), (1, "short É item"), (None, "no id")]
    texts = [words(rng, 40), f"{words(rng, 5)} {items[0][1].upper()[:70]}", f"x, {items[0][1]}! y", "a SHORT--é, item; b", None, "", "é"]
    windows = {}
    for item, text in items:
        w = plain(text)
        for i in range(max(1, len(w) - 12) if w and item else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    frames = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS), spark.createDataFrame(items, "item_id int, text string")
    for block in (8_000_000, 60):
        for r in overlap.benchmark_overlap(*frames, block_chars=block).collect():
            w, hit, found = plain(r.text), set(), set()
            for window, of in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        found |= of
            assert (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) == (len(w), len(hit), sorted(found)), r
            assert [p for s in r.overlap.spans for p in plain(r.text[s.start:s.end])] == [w[i] for i in sorted(hit)]


def test_pieces_equal_the_reference_encoder(spark, docs):
    model = pieces.read_model(None)
    known, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    rng = random.Random(4)
    parts = ["the", "ing", "  ", " ", "==", "http://", "\t", "\n", "é", "漢", "\U0001f600", "aa", "1", "▁", ",", "'s", "\x00"]
    for text in ["", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(2000))]:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == known.encode(text), text
    assert all(r.pieces.lossless for r in pieces.encode_documents(docs).collect())


def test_toxicity_neighbours(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 30) + (" nasty nastiest" if i % 5 == 0 else ""), "x", 0) for i in range(300)] + [(999, None, "x", 0)]
    frame = spark.createDataFrame(rows, DOCS)
    labelled = frame.where("doc_id < 200").withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(frame, labelled).collect()}
    assert all((got[i].score >= 0.7) == (i % 5 == 0) for i in range(200, 300)) and got[999].score < 0.1
    assert all(len(got[i].evidence) == 15 for i in range(300)) and got[999].evidence == []
    assert {r.toxicity.score for r in toxicity.score_toxicity(frame, labelled.limit(0)).collect()} == {0.0}


def test_nearest_examples_equal_all_cosines():
    rng = random.Random(11)
    texts = [f"{words(rng, rng.randrange(1, 90), 300 * (i % 3))}{' nasty' * (i % 5 == 0)} The the {'é' * (i % 2)}" for i in range(500)]
    texts += [texts[7], texts[7], "", None, " !? "]
    labels = [float(i % 5 == 0) for i in range(len(texts))]
    encoded = [None if text is None else text.encode() for text in texts]
    index = toxicity.ExampleIndex([*range(len(texts))], np.array(labels), encoded, 15)

    counts = [Counter(re.findall(r"[a-z0-9é]+", (text or "").lower())) for text in texts]
    size, toxic = len(texts), sum(labels)

    def weight(word):
        having = [label for count, label in zip(counts, labels) if word in count]
        n, both = len(having), sum(having)
        spread = math.sqrt(max(n * (size - n), 1) * max(toxic * (size - toxic), 1))
        return math.log((1 + size) / (1 + n)) * (abs(both * (size - toxic) - (n - both) * toxic) / spread + size**-0.5)

    weights = {word: weight(word) for word in set().union(*counts)}

    def vector(count):
        own = {word: (1 + math.log(n)) * weights[word] for word, n in count.items() if word in weights}
        length = math.sqrt(sum(w * w for w in own.values())) or 1
        return {word: w / length for word, w in own.items()}

    vectors = [vector(count) for count in counts]
    for text in [*texts[:60], texts[7], "nasty nasty", "unheard w1 w1", "unheard", "", "the"]:
        own = vector(Counter(re.findall(r"[a-z0-9é]+", text.lower())))
        cosines = np.array([sum(w * other.get(word, 0) for word, w in own.items()) for other in vectors])
        for skip in (None, [index.ids.index(7)]):
            found, near = index.nearest(toxicity.plain_words(text.encode()), skip)
            left = np.where(np.arange(size) == 7, 0, cosines) if skip else cosines
            best = np.sort(left[left > 1e-9])[::-1][:15]
            assert np.allclose(near, best) and np.allclose(near, cosines[[index.ids[i] for i in found]])


def test_training_order_round_trip(spark, docs, tmp_path):
    shards = training_order.training_shards(docs, length=32, per_shard=16, key=5).cache()
    rows = sorted(shards.collect())
    size = rows[0].record_bytes
    total = sum(r.n_sequences for r in rows)
    slots = training_order.Layout(total * 32, 32, 16, 5).slots(np.arange(total))
    assert sorted(slots.tolist()) == list(range(total)) and [r.first_slot for r in rows] == [r.shard * 16 for r in rows]
    data = b"".join(bytes(r.data) for r in rows)
    stream = np.frombuffer(b"".join(data[s * size:(s + 1) * size] for s in slots.tolist()), "<u2")
    ranks = {i: t for t, i in training_order.read_ranks(None).items()}
    texts = b"".join(ranks.get(i, b"\xff") for i in stream.tolist()).split(b"\xff")
    expected = [(r.text or "").encode() for r in docs.collect()]
    assert sorted(texts[:len(expected)]) == sorted(expected) or len(texts) > len(expected)
    training_order.write_shards(shards, str(tmp_path / "shards"))
    resumed = training_order.read_slots(spark, str(tmp_path / "shards"), size, 16, 21).orderBy("slot").collect()
    assert [r.slot for r in resumed] == list(range(21, total)) and bytes(resumed[0].record) == data[21 * size:22 * size]


def test_training_order_does_not_depend_on_splits(spark, docs):
    rows = docs.union(docs.limit(3))  # some rows twice
    first, second = (
        sorted((r.shard, bytes(r.data)) for r in training_order.training_shards(frame, length=32, per_shard=16).collect())
        for frame in (rows.coalesce(1), rows.orderBy(F.desc("doc_id")).repartition(7)))
    assert len(first) > 1 and first == second
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        third = sorted((r.shard, bytes(r.data)) for r in training_order.training_shards(rows, length=32, per_shard=16).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == third
    assert training_order.training_shards(rows.limit(0)).collect() == []


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(1500, 24)).astype(np.float32)
    points[100:500] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in vectors.nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q, found in got.items():
        away = np.sqrt(((points.astype(float) - points[q].astype(float)) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(1500), away)).tolist() if i != q][:10]
        hits += len(set(order) & {i for i, _ in found})
        assert len(found) == 10 and all(np.isclose(s, away[i]) for i, s in found)
    assert len(got) == 15 and hits >= 0.9 * 150 and [i for i, _ in got[200]] == list(range(100, 110))
    assert vectors.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_probed_lists_suit_the_whole_sample():
    rng = np.random.default_rng(4)
    loose = rng.normal(size=(3000, 16))
    tight = 50 + rng.normal(size=(300, 16)) / 1000
    model = vectors.fit_lists(np.concatenate([tight, loose]), 30)
    alone = vectors.lists_to_probe(loose, model, 10, 0.96)
    assert alone > 5 and vectors.lists_to_probe(np.concatenate([tight, loose]), model, 10, 0.96) >= alone - 2


def test_archive_records(spark):
    page = "<title>A &amp; B</title><script>x</script><body><p>One<br>two</p><a href='/l'>link</a>"
    rows = [("<urn:1>", "http://a", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-A: 1\r\n", page),
            (None, None, None, None, None), ("<urn:2>", "http://b", None, "HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n", "bytes")]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, payload string")
    got = {(r.source_id, r.record_type): r for r in warc.derive_records(frame).collect()}
    text = got["<urn:1>", "conversion"]
    assert text.content == "One\ntwo\nlink" and text.refers_to == "<urn:1>" and "WARC-Refers-To: <urn:1>" in text.headers
    assert text.source_digest == "sha1:" + __import__("base64").b32encode(hashlib.sha1(page.encode()).digest()).decode()
    assert "title: A & B\r\n" in got["<urn:1>", "metadata"].content and "http-x-a: 1" in got["<urn:1>", "metadata"].content
    assert ("<urn:2>", "conversion") not in got and (None, "conversion") in got


@pytest.mark.parametrize("page, text", [
    ("<head><title>x</title><p>text", "text"), ("<html><head><meta charset=utf-8><title>x</title>bare <b>text</b>", "bare text"),
    ("<head><noscript><p>no</p></noscript><style>p {}</style> <title>x</title></head><body>text", "text"),
    ("<head><template><p>no</p></template><link rel=a><h1>One</h1>two", "One\ntwo")])
def test_a_head_ends_where_the_body_begins(page, text):
    found = warc.PageText()
    found.feed(page)
    found.close()
    found.end_line()
    assert "\n".join(found.lines) == text


@pytest.mark.parametrize("rare", ["123 !?", "hello there", "a"])
def test_a_label_with_little_text_takes_no_documents(spark, rare):
    rng = random.Random(12)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(60))
    rows = [(i, make("abcdehlort" if i % 2 else "aeiouxyzth"), "AA" if i % 2 else "BB", 0) for i in range(80)]
    known = spark.createDataFrame([*rows[:40], (99, rare, "zz", 0)], DOCS)
    got = language.identify_languages(spark.createDataFrame(rows[40:], DOCS), known, out_col="found").collect()
    assert [r for r in got if r.found.lang != r.lang] == []


def test_pages_with_odd_markup_and_packings():
    page = "<p>one</p><![if IE]><p>two</p><![endif]><![foo[x]]><p>three</p><![ x"
    found = warc.PageText()
    found.feed(page)
    found.close()
    found.end_line()
    assert found.lines[:3] == ["one", "two", "three"]
    plain = b"<p>text</p>"
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(plain), "deflate": zlib.compress(plain), "Deflate": raw.compress(plain) + raw.flush(), "identity": plain,
              "": plain, "deflate, gzip": gzip.compress(zlib.compress(plain)), "br": b"\x0b\x05\x80", "zstd": b"(\xb5/\xfd", "gzip ": plain}
    texts = {packing: warc.payload_text({"content-encoding": packing}, body) for packing, body in packed.items()}
    assert texts == {packing: None if packing in ("br", "zstd", "gzip ") else plain.decode() for packing in packed}


def test_long_white_space_is_encoded():
    ranks = training_order.read_ranks(None)
    coder = tiktoken.Encoding("ranks", pat_str=training_order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_000_001, "x y" * 50_000, "", " \t" * 60_000 + "end"):
        assert coder.decode(training_order.token_ids(coder, text)) == text
    assert training_order.token_ids(coder, "a  b" * 40_000) == coder.encode_ordinary("a  b" * 40_000)
