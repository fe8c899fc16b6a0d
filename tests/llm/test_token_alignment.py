"""Token alignment against comparing every two tokens. Texts are made up for
the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spinlog.llm import token_alignment
from spinlog.llm.token_alignment import align_tokenizers

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def prose(seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choices(["The", "tokenizer", "aligns", "unforgettable", "naïve", "2048", "Überraschung", "漢字", "—", "\n\n"], k=60))


TEXTS = [None, "", " ", "a", "x<|endoftext|>y </s>", "a\u2581b", "tab\t\r\n  end  ", "漢字かな🙂🙂", "=" * 5000, "é" * 3000, "no\x00thing", *map(prose, range(12)), prose(1), "word " * 20000]


def by_hand():
    a_file, b_file = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_file.encode_special_tokens = True
    from spinlog.llm.pretokens import byte_of_symbol

    symbol = byte_of_symbol()
    documents = []
    for text in TEXTS:
        a = a_file.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_file.encode(text) if text else []
        a_bytes = [bytes(symbol[c] for c in a_file.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_file.is_byte(i) else p.replace("\u2581", " ").encode() for i in b for p in [b_file.id_to_piece(i)]]
        if b"".join(a_bytes) != b" " + (text or "").encode() or b"".join(b_bytes) != b" " + (text or "").encode():
            a = b = []
        groups, i, j = [], 0, 0
        while i < len(a):
            x, y = [i], [j]
            size = len(a_bytes[i]) - len(b_bytes[j])
            while size:
                side, ids, sign = (y, b_bytes, -1) if size > 0 else (x, a_bytes, 1)
                side.append(side[-1] + 1)
                size += sign * len(ids[side[-1]])
            groups.append(([a[k] for k in x], [b[k] for k in y]))
            i, j = x[-1] + 1, y[-1] + 1
        documents.append((len(a), len(b), groups))
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for _, _, groups in documents]
    counts = Counter(pair for of in links for pair in of)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = {}
    for i, ((n_a, n_b, groups), of) in enumerate(zip(documents, links)):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(n for p, n in of.items() if counts[p] == highest[p[0]])
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        rows[i] = (n_a, n_b, len(groups), of.total(), best, sum(n * counts[p] for p, n in of.items()), digest)
    return rows, {(*p, n, n == highest[p[0]]) for p, n in counts.items()}


@pytest.mark.parametrize("merged", [512, 1])
def test_equals_comparing_all_tokens(spark, monkeypatch, merged):
    monkeypatch.setattr(token_alignment, "MERGED_RUNS", merged)
    documents = spark.createDataFrame([(i, t, "v", None) for i, t in enumerate(TEXTS)], "doc_id long, text string, id string, n_a int").repartition(3)
    found = align_tokenizers(documents, BYTE_LEVEL, PIECES)
    rows, pairs = by_hand()
    assert {r.doc_id: tuple(r)[1:] for r in found.documents.collect()} == rows
    assert set(map(tuple, found.pairs.collect())) == pairs


def test_no_documents_and_no_tokens(spark):
    schema = "doc_id string, text string"
    assert align_tokenizers(spark.createDataFrame([], schema), BYTE_LEVEL, PIECES).documents.count() == 0
    assert align_tokenizers(spark.createDataFrame([("x", None), ("x", None)], schema), BYTE_LEVEL, PIECES).documents.collect() == [("x", *[0] * 6, "")] * 2


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    tokens = lambda end: token_alignment._Tokens.of([b"", b"x", b"xx", b"xxx"], end)
    a, b = [[2] * 40 + [1], [3], []], [[1] + [2] * 40, [1, 2], []]
    listed = token_alignment.align(a, b, tokens("|"), tokens(";"))
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 1)
    counted = token_alignment.align(a, b, tokens("|"), tokens(";"))
    assert listed.n_links.tolist() == [41 * 41, 2, 0]
    assert all((x == y).all() for x, y in ((listed.links, counted.links), (listed.times, counted.times)))
