"""Differences between sources against a count of every term of every source. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from opsight.llm.divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, rank int, term string"
CAPITALS = {65 + i: 97 + i for i in range(26)}


def expected(rows, least_docs):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, having in docs.items():
        kept = [term for term, count in having.items() if count >= least_docs]
        sources = {s: counts for (l, s), counts in uses.items() if l == lang}

        def shares(counts):
            size = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (size + 2 * len(kept)) for term in kept}

        usual, own = shares(sum(sources.values(), Counter())), {s: shares(counts) for s, counts in sources.items()}
        for source, p in own.items():
            pairs = sorted((-sum(differ(p[t], q[t]) for t in kept), peer.encode()) for peer, q in own.items() if peer != source)
            terms = sorted((-differ(p[t], usual[t]), t.encode()) for t in kept if sources[source][t] and p[t] > usual[t])[:10]
            out += [(lang, source, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", terms))
                    for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("Ab", "été", "ß", "x") for b in "abcdefghij"]
    made = [(i, " ".join(rng.choices(words[:10 + i % 30], k=rng.randrange(40))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "é", "", None]), 1, "x") for i in range(300)]
    odd = [(1, "123 -- !", "en", "no terms", 1, "x"), (2, None, "en", "null", 1, "x"), (3, "rare words only", "xx", "a", 1, "x"),
           (4, None, "xx", "b", 1, "x"), (5, "alone", "yy", "a", 1, "x"), (6, "aba " * 50_000, "en", "long", 1, "x")]
    return made + odd + made[:3]


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 20, "slice_sources": 2}])
def test_differences_equal_a_full_count(spark, rows, sizes):
    found = source_divergence(spark.createDataFrame(rows, DOCS), least_docs=5, **sizes)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 5)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0
