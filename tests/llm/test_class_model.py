"""The class bigram model against likelihoods and probabilities worked out from the texts. All texts are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsight.llm import classlm, word_classes

DOCS = "doc_id long, text string, score string, _id int"


def tokens_of(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def make_texts(rng: random.Random) -> list[str]:
    """Nouns and verbs in turn, most of them rare."""
    word = lambda kind: f"{kind}{int(rng.paretovariate(0.7)) % 90}"
    return [" ".join(word("nv"[i % 2]) for i in range(rng.randrange(1, 40))) for _ in range(80)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = make_texts(random.Random(3))
    texts += [texts[0], texts[0], None, "", " \n ", "n1 n1 n1 N1", "Ünï côde  漢字 \U0001f600", "w " * 30_000]
    return spark.createDataFrame([*((i, t, "x", 1) for i, t in enumerate(texts)), (5, texts[5], "x", 1), (None, "no id", None, None)], DOCS).cache()


def plain_likelihood(texts: list[str | None], kind: dict[str, int]) -> float:
    """Log-likelihood of the class bigrams, but for a term that no class changes."""
    pairs, first, second = Counter(), Counter(), Counter()
    for text in texts:
        before = ""
        for word in tokens_of(text):
            pair = kind[before], kind[word]
            pairs[pair] += 1
            first[pair[0]] += 1
            second[pair[1]] += 1
            before = word
    return (sum(n * math.log(n) for n in pairs.values())
            - sum(n * math.log(n) for n in [*first.values(), *second.values()]))


def test_tokens_end_at_ascii_white_space_only():
    texts = [None, "", " \t\n", "a", " A\x0bb\x0c ", "\x1c\x85 \xa0c\u2003É", "x\r\ny\0z"]
    runs = [tokens for run in word_classes.token_runs(pa.array(texts * 2)) for tokens in run.to_pylist()]
    assert runs == [[w.encode() for w in tokens_of(t)] for t in texts * 2]
    assert not list(word_classes.token_runs(pa.array([], pa.string())))


def test_gains_equal_recomputed_likelihoods():
    rng = random.Random(4)
    texts = [*make_texts(rng)[:12], "n1 n1 n1", None]
    words = sorted({w for t in texts for w in tokens_of(t)})
    kind = {w: rng.randrange(4) for w in words}
    table, near = np.zeros((4, 4)), np.zeros((3, len(words), 4))
    for text in texts:
        before = ""
        for word in tokens_of(text):
            a, b = words.index(before), words.index(word)
            table[kind[before], kind[word]] += 1
            if a == b:
                near[2, a, 0] += 1
            else:
                near[1, a, kind[word]] += 1
                near[0, b, kind[before]] += 1
            before = word
    now = plain_likelihood(texts, kind)
    assert np.isclose(word_classes.likelihood(table), now)
    found = word_classes.gains(near[1], near[0], near[2, :, 0], np.array([kind[w] for w in words]), table)
    for i, word in enumerate(words):
        assert np.allclose(found[i], [plain_likelihood(texts, kind | {word: c}) - now for c in range(4)]), word


def test_rounds_raise_the_likelihood(spark, docs):
    texts = docs.select("text")
    plain = [r.text for r in texts.collect()]
    words = [w for w, _ in Counter(w for t in plain for w in tokens_of(t)).most_common()]
    vocabulary, results = word_classes.Vocabulary(texts, [w.encode() for w in words]), []
    for rounds in (0, 1, 4):
        label, table = word_classes.cluster_words(vocabulary, 5, first_words=12, rounds=rounds)
        results.append(plain_likelihood(plain, dict(zip(words, label.tolist()))))
        assert np.isclose(results[-1], word_classes.likelihood(table))
    assert results[0] < results[1] <= results[2]


def test_other_words_take_the_best_class(spark):
    """Compared with likelihoods of the texts cut to pairs with known classes."""
    rng = random.Random(5)
    texts = [f"{t} rare{i % 7} n1 v1 rare{i % 5} other{i % 3}" for i, t in enumerate(make_texts(rng)[:20])]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    words = sorted({w for t in texts for w in tokens_of(t) if "r" not in w})
    label = np.array([rng.randrange(4) for _ in words])
    kind = dict(zip(words, label.tolist()))
    pairs = Counter(p for t in texts for p in zip(["", *tokens_of(t)], tokens_of(t)))
    table = np.zeros((4, 4))
    for (a, b), n in pairs.items():
        if a in kind and b in kind:
            table[kind[a], kind[b]] += n
    found = word_classes.Vocabulary(frame, [w.encode() for w in words]).others(label, table).collect()
    assert {bytes(r.word).decode() for r in found} == {w for t in texts for w in tokens_of(t) if "r" in w}
    for r in found:
        word, results = bytes(r.word).decode(), []
        assert r.n == sum(n for (_, b), n in pairs.items() if b == word)
        for c in range(4):
            new, own = table.copy(), kind | {word: c}
            for (a, b), n in pairs.items():
                if word in (a, b) and a in own and b in own:
                    new[own[a], own[b]] += n
            results.append(word_classes.likelihood(new))
        assert np.isclose(results[r.kind], max(results))


@pytest.mark.parametrize("frequent", [20, 100_000])
def test_scores_equal_a_plain_model(spark, docs, frequent):
    """Whether a word is held by the executors or looked up by a join makes no difference."""
    texts = docs.where("doc_id < 60 or doc_id > 81").select("text")
    model, others = classlm.train(texts, classes=6, frequent=frequent)
    assert len(model.frequent) <= frequent + 1 and others.count() == max(0, model.words - len(model.frequent))
    seen = Counter(w for r in texts.collect() for w in tokens_of(r.text))
    known = {w.decode(): (seen[w.decode()], model.frequent_class[i]) for w, i in model.frequent.items()}
    known |= {bytes(r.word).decode(): (r.n, r.kind) for r in others.collect()}
    assert {w: n for w, (n, _) in known.items()} == seen
    size, total = len(seen), sum(seen.values())

    def probability(before: str, word: str) -> float:
        step = 10 ** model.step[known[before][1] if before in known else 6]
        if word not in known:
            return step[6]
        n, kind = known[word]
        return step[kind] * (n - model.discount) / sum(m for m, k in known.values() if k == kind)

    for before in ("", "n1", "unheard"):
        assert np.isclose(sum(probability(before, w) for w in [*known, "unheard"]), 1)
    text_of = {r.doc_id: r.text for r in docs.collect()}
    scored = classlm.score_texts(docs, model, others).collect()
    assert len(scored) == docs.count()
    for r in scored:
        own = tokens_of(text_of[r.doc_id])
        steps = Counter(zip(["", *own], own))
        assert (r.n_tokens, r.n_known, r.train_tokens, r["_id"]) == (len(own), sum(w in known for w in own), total, None if r.doc_id is None else 1)
        assert np.isclose(r.base_score, sum(n * math.log10((seen[w] + 1) / (total + size + 1)) for w, n in Counter(own).items()))
        assert np.isclose(r.score, sum(n * math.log10(probability(*pair)) for pair, n in steps.items()))


def test_no_training_text(spark, docs):
    model, others = classlm.train(docs.select("text").limit(0))
    scored = classlm.score_texts(docs, model, others)
    assert {r.score for r in scored.collect()} == {0.0} and scored.count() == docs.count()
    assert classlm.score_texts(docs.limit(0), model, others).count() == 0
