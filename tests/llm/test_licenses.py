"""License search against a search of every word position. Texts are made up
for the tests."""

from __future__ import annotations

import random
import re

import pytest

from spinlog.llm import jobs
from spinlog.llm.licenses import NAMES, NOTICES, WORD, find_licenses

NOTICE = dict(reversed(NOTICES))["bsd"]
LONG = "word " * 30000
TEXTS = [
    None,
    "",
    " .,- ",
    "license",
    "MIT License",
    "the mit-license, CC BY and cc by\ncc_by cc  by",
    "GNU General Public; License",
    "gnu general public gnu general public license",
    "mıt license MİT LICENSE éapache license",
    f"{LONG} Apache License, {LONG} apache.license",
    f"{LONG} {NOTICE} {LONG}",
    NOTICE.replace("source and binary", "source, object and even binary").replace("are permitted", "is allowed"),
    " ".join(random.Random(1).sample(NOTICE.split(), len(NOTICE.split()))),
    "mit license " * 2000,
    "this is the first pair of a notice",
]


def by_hand(text):
    words = re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = []
    for label, name in NAMES:
        name = name.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(name)] == name]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("licenses"))
    schema = "doc_id long, text string, label string, pair int, id string"
    rows = [(i, t, "v", None, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{path}/none/documents.parquet")
    return path


def test_names_stand_where_a_plain_search_finds_them(spark, folder):
    rows = {r.doc_id: r for r in jobs.document_licenses(spark, folder).collect()}
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == {i: by_hand(t) for i, t in enumerate(TEXTS)}
    assert [rows[i].labels for i in (10, 11, 12)] == ["bsd", "bsd", ""]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[10].score == 1 > rows[11].score > 0 == rows[0].score
    assert jobs.document_licenses(spark, f"{folder}/none").count() == 0


def test_repeated_rows_and_ids(spark):
    rows = [(1, "mit license"), (1, "mit license"), (1, "cc by x"), (None, "cc by"), (2, None)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.licenses)) for r in found) == [(0, 2, 1), (1, 2, 1), (1, 3, 1), (2, 0, 0)]


def test_texts_of_many_passages(spark):
    text = " ".join(f"w{i}" for i in range(200))
    found = find_licenses(spark.createDataFrame([(1, f"a b {text} c")], "doc_id long, text string"), notices=[("own", text)]).first()
    assert [(x.start, x.end) for x in found.licenses] == [(2, 62), (61, 121), (120, 180), (179, 202)]
