"""Source divergence against a count of every term in plain Python. The texts
are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from spinlog.llm import source_divergence
from spinlog.llm.source_divergence import source_divergence as divergence

FOLD = {c: c + 32 for c in range(65, 91)}
SCHEMA = "text string, lang string, source string, value string, rank string, n int"


def by_hand(rows, min_documents, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        groups.add((lang, source))
        docs[lang].update(set(found))
        counts[lang, source].update(found)
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(c):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (size + 5 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(whole)
        pairs = []
        for other in sources:
            r = shares(counts[lang, other])
            pairs.append((other, sum(abs(p[t] - r[t]) for t in kept)))
        terms = [(t, p[t] - q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        order = lambda x: (-x[1], x[0].encode())
        out += [(lang, source, "pair", *x, i + 1) for i, x in enumerate(sorted((x for x in pairs if x[0] != source), key=order))]
        out += [(lang, source, "term", *x, i + 1) for i, x in enumerate(sorted(terms, key=order)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    words = ["The", "the", "Éa", "éa", "漢字", "don't", "x1y", "𝒳", *(chr(97 + i) * 2 for i in range(26))]
    text = lambda: " ".join(r.choices(words, weights=range(len(words), 0, -1), k=r.randint(0, 60)))
    out = [(text(), r.choice(["en", "fr"]), r.choice("abcde"), "v", "r", None) for _ in range(120)]
    odd = [(None, "en", "a"), ("", "en", "silent"), ("the the", None, None), ("lonely words", "xx", "one"), ("", "xx", "two"), ("word " * 30000, "fr", "a"), ("the aa", "en", "a"), ("the aa", "en", "a")]
    return out + [(*x, "v", "r", None) for x in odd]


@pytest.mark.parametrize("block", [4096, 4])
def test_equals_counting_by_hand(spark, rows, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    found = divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_documents=5, top_terms=7)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, 7)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_beyond_64_bits(spark):
    n, size = 10**14, 10**15
    row = spark.createDataFrame([(n, size, 7)], "n long, size long, terms long").select(source_divergence._share("n", "size")).first()
    assert row[0] == 10**9 * (n + 5) // (size + 35) + 1
