"""Corpus operators against brute force and round trips, on small rows with odd
cases. Texts, labels and secrets here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

import corpus_pipeline
from spinlog.llm import decontamination, html_text, line_dedup, near_duplicates, packing, quality_rules, quality_votes, secrets, token_counts, toxicity
from spinlog.llm.columns import text_slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
GAP = re.compile("[\x20\x09-\x0d]+")


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = prose(1, 300)
TEXTS = [None, "", " \n ", "one", "one two three", "ONE two\tthree", BASE, BASE, edited(BASE, [10]), edited(BASE, [200]), edited(BASE, range(0, 300, 9)), prose(2, 5000), "a  b   c\n\n\nd ", "x<|endoftext|>y", "漢字 ½ \x85 ’s", *(prose(s, 40 * s) for s in range(3, 12))]
SCHEMA = "doc_id long, text string, value string, score string, n int"


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "v", "s", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_token_counts_equal_the_tokenizer(documents, nothing, ids):
    rows = token_counts.token_counts(documents, TOKENIZER, limit=100).collect()
    assert {r.doc_id: (r.n_tokens, r.n_bytes, r.over_limit) for r in rows} == {i: (len(x), len((TEXTS[i] or "").encode()), len(x) > 100) for i, x in enumerate(ids)}
    assert token_counts.token_counts(nothing, TOKENIZER).count() == 0


def test_packing_is_a_round_trip(documents, nothing, ids):
    rows = packing.pack_documents(documents, TOKENIZER, capacity=64).collect()
    for i, tokens in enumerate([*x, 0] for x in ids):
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(tokens))
            at += r.length
            assert zlib.crc32(np.array(tokens[r.start : at], "<u4").tobytes()) == r.ids_crc32
        assert at == len(tokens)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(ends) == -(-sum(ends.values()) // 64) and max(ends.values()) == 64
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = [w for w in GAP.split((text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(documents, nothing):
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert group[9] == group[8] == 6 and group[10] == 10
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_sketches_miss_one_link_in_fifty_million(similarity):
    size = near_duplicates.SKETCH
    least = near_duplicates._least_overlap(similarity) * size
    missed = sum(math.comb(size, k) * similarity**k * (1 - similarity) ** (size - k) for k in range(size) if k < least)
    assert 0 < missed <= 1 / 50_000_000


def test_corpus_keeps_one_of_texts_that_are_80_percent_alike(spark):
    texts = [BASE, edited(BASE, range(20, 300, 60)), edited(BASE, range(5, 300, 30))]
    alike = [len(shingles(BASE) & shingles(t)) / len(shingles(BASE) | shingles(t)) for t in texts]
    assert 0.8 < alike[1] < 0.85 and alike[2] < 0.8
    documents = spark.createDataFrame([(0, texts[0]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, documents, "").collect()) == [0, 2]


def test_benchmark_items_are_found_with_edits_and_layout_changes(spark, nothing):
    item = prose(50, 40)
    texts = [f"{prose(51, 90)}\n{item.upper()} {prose(52, 90)}", f"{prose(53, 30)} {item.replace(' ', '  ', 5).replace('a', '', 2)}", prose(54, 900), None, "", item[: len(item) // 2]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id int, text string")
    rows = decontamination.benchmark_matches(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 7), (1, 7)}
    exact = next(r for r in rows if r.doc_id == 0)
    assert exact.edits == 0 and texts[0][exact.start : exact.end] == item.upper()
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == 0


def test_lines_of_earlier_documents_go(spark, nothing):
    line, other = prose(60, 12), prose(61, 12)
    texts = [f"{line}\nshort\n{line}", f"short\n{line[:20]}x{line[20:]}\n{other}", None, "", f"{other[:-1]}\n\nown"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, line int")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: f"{line}\nshort", 1: other, 2: None, 3: "", 4: "\nown"}
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_short_lines_of_earlier_documents_go_if_equal(spark):
    texts = ["All rights reserved.\n\none\none\n \ntwo", "own\n\nAll rights reserved.\n \nAll rights reserved", "two\n\n\nTwo"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.dropped_lines) for r in rows} == {0: ("All rights reserved.\n\none\n \ntwo", 1), 1: ("own\n\n ", 2), 2: ("\n\nTwo", 1)}


def test_long_lines_with_changed_words_and_edits_in_any_script_go(spark):
    line, chinese = prose(62, 100), "".join(chr(0x4E00 + 7 * i) for i in range(40))
    texts = [f"{line}\n{chinese}", f"{edited(line, [30, 70])}\nown", f"{chinese[:9]}ab{chinese[11:]}\nmine", edited(line, range(0, 100, 4))]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "own", 2: "mine", 3: texts[3]}


def test_every_line_within_its_edits_is_found(spark):
    """Against all pairs, on lines of 15 to 45 characters and on long ones of many words."""
    r, lines = random.Random(12), []
    for i in range(60):
        line = prose(300 + i, 60)[: 15 + i // 2]
        cut = r.sample(range(1, len(line) - 1), 2)
        lines += [line, line[: cut[0]] + "#" + line[cut[0] + 1 :], "".join(c for j, c in enumerate(line) if j not in cut)]
    for i in range(5):
        words = prose(400 + i, 31).split(" ")
        lines += [" ".join(words), " ".join(words[:7]) + "".join(words[7:9]) + " " + " ".join(words[9:20]) + "".join(words[20:22]) + " " + " ".join(words[22:])]
    batch = pa.record_batch({"id": list(range(len(lines))), "line_text": lines})
    keys = {}
    for texts in text_slices(batch.column(1)):
        for value, line in zip(*(x.tolist() for x in line_dedup.line_keys(texts, 2)), strict=True):
            keys.setdefault(line + texts.first_row, set()).add(value)
    pairs = [(i, j, max(len(lines[i]), len(lines[j])) // 20) for i in range(len(lines)) for j in range(i) if abs(len(lines[i]) - len(lines[j])) <= 2]
    close = [(i, j) for i, j, most in pairs if distance(lines[i], lines[j]) <= min(2, most)]
    assert len(close) > 60 and all(line_dedup.same_line(lines[i], lines[j]) and keys[i] & keys[j] for i, j in close)
    assert min(len(lines[i]) for i, _ in close) < 25
    short = "Read the licence before use"
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(0, short), (1, f"own\n{short}.")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: short, 1: "own"}


def test_marks_keep_every_line_that_shares_a_key(spark):
    r = random.Random(13)
    ids = [r.randrange(-(1 << 63), 1 << 63) for _ in range(400)] + [0, -1, 63, 64]
    marks = line_dedup._marks(spark.createDataFrame([(i,) for i in ids[::2]], "id long"))
    kept = next(line_dedup._marked(type("Broadcast", (), {"value": marks}))(iter([pa.record_batch({"id": ids})])))
    assert set(ids[::2]) <= set(kept.column(0).to_pylist()) and kept.num_rows < 210


def test_lines_with_other_numbers_are_other_lines(spark):
    texts = [f"{prose(63, 9)} on day {day}" for day in (1, 2, 12)]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_shared_keys_equal_comparing_all_lines(spark, monkeypatch):
    """Lines over several chunks and buckets, with a value that many of them have."""
    monkeypatch.setattr(line_dedup, "CHUNK_KEYS", 50)
    lines = [f"{prose(70 + i % 5, 3)} {prose(70, 5)} {prose(80 + i, 3)}" for i in range(60)] + [prose(200 + i % 3, 60) for i in range(5)]
    batches = [pa.record_batch({"id": [i], "line_text": [line]}) for i, line in enumerate(lines)]
    packed = pa.Table.from_batches(line_dedup._packed_keys(2, 3)(iter(batches)))
    found = set()
    for bucket in range(3):
        rows = line_dedup._shared_keys(packed.filter(pa.compute.equal(packed.column("bucket"), bucket)))
        found |= set(zip(*rows.to_pydict().values(), strict=True))
    owners = {}
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            for key in line_dedup.line_keys(texts, 2)[0].tolist():
                owners.setdefault(key, set()).add(batch.column(0)[0].as_py())
    assert found == {(key, i) for key, ids in owners.items() if len(ids) > 1 for i in ids} and len(found) > 60


def test_measures_never_rule_out_the_same_line(spark):
    r = random.Random(8)
    base = [prose(i, n) for i, n in enumerate([8, 12, 40, 90, 350])]
    pairs = [(b, edited(b, r.sample(range(b.count(" ")), k % (b.count(" ") // 10 + 2)))) for b in base for k in range(12)]
    pairs += [(b, b[:i] + r.choice(["", "x", "漢y"]) + b[i + r.randrange(2) :]) for b in base[:2] for i in range(3, 40, 5)]
    batch = pa.record_batch({"id": list(range(2 * len(pairs))), "line_text": [t for pair in pairs for t in pair]})
    measures = [n for rows in line_dedup._measures(iter([batch])) for n in rows.column("n").to_pylist()]
    kind = "struct<many: boolean, size: long, odd: array<long>>"
    rows = spark.createDataFrame([(*measures[2 * i : 2 * i + 2], *pair) for i, pair in enumerate(pairs)], f"a {kind}, b {kind}, ta string, tb string")
    same = [(line_dedup.same_line(x.ta, x.tb), x.fits) for x in rows.select("ta", "tb", line_dedup._fits(rows.a, rows.b, 2).alias("fits")).collect()]
    assert all(fits for linked, fits in same if linked) and 20 < sum(linked for linked, _ in same) < len(same)


def test_number_hashes_tell_numbers_apart():
    lines = ["a 12 b 3", "c12d3", "a 1 b 23", "a 3 b 12", "123", "none", "12", "3", "x 12, 3"]
    texts = next(text_slices(pa.array(lines)))
    hashes = line_dedup.number_hashes(texts).tolist()
    for i, a in enumerate(lines):
        for j, b in enumerate(lines):
            assert (hashes[i] == hashes[j]) == (re.findall("[0-9]+", a) == re.findall("[0-9]+", b))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_edit_distance_equals_the_full_table():
    r = random.Random(5)
    for _ in range(4000):
        a, b = ("".join(r.choice("ab") for _ in range(r.randrange(12))) for _ in range(2))
        most = r.randrange(6)
        assert line_dedup.edits_within(a, b, most) == (distance(a, b) <= most)


def test_text_statistics_equal_plain_python(documents):
    for r in quality_rules.text_statistics(documents).collect():
        text = TEXTS[r.doc_id] or ""
        words = [w for w in GAP.split(text) if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)} if len(words) < 500 else set()
        lines = [x for x in text.split("\n") if GAP.sub("", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def labelled(spark, poor: str):
    texts = [prose(s, 80) if s % 3 else poor.format(prose(s, 80)) for s in range(100, 190)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(s % 3 != 0), int(s % 3 == 0)) for i, s in enumerate(range(100, 190))], "doc_id long, quality int, toxic int")
    return documents, labels


def test_quality_is_learned_by_rules_and_by_votes(spark):
    documents, labels = labelled(spark, "{0} %%% $$$ ### %%% | | | *** &&& ### $$$ %%% *** | | ### $$$")
    train, test = labels.where("doc_id < 60"), {r.doc_id: r.quality for r in labels.where("doc_id >= 60").collect()}
    judged = {r.doc_id: r.kept for r in quality_rules.apply_rules(documents, quality_rules.fit_rules(documents, train)).collect()}
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(documents, quality_votes.fit_quality_space(documents, train)).collect()}
    assert all(judged[i] == bool(q) and (scores[i] >= 0.5) == bool(q) for i, q in test.items())
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 92
    assert {r.score for r in quality_votes.score_quality(documents, quality_votes.fit_quality_space(documents, labels.limit(0))).collect()} == {0.5}


def test_toxicity_is_learned_and_sees_through_disguise(spark):
    documents, labels = labelled(spark, "{0} zorgling and more zorgling")  # a made-up slur
    lexicon = toxicity.fit_lexicon(documents, labels)
    assert toxicity.toxicity(f"{prose(1, 50)} z0rgl1ng", lexicon) > 0.3 > toxicity.toxicity(prose(1, 50), lexicon)
    assert toxicity.toxicity("zоrgling", lexicon) > 0.3  # with a Cyrillic letter
    spared = lexicon._replace(exceptions=(" no zorgling ",))
    assert toxicity.toxicity("no zorgling here", spared) < 0.3
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(documents, lexicon).collect())


def test_secret_patterns_and_assignments():
    kinds = lambda text: [(s["kind"], text[s["start"] : s["end"]]) for s in secrets.find_secrets(text)]
    assert kinds('token = "0123456789abcdef"')[:2] == [("assign", 'token = "0123456789abcdef'), ("hex", "0123456789abcdef")]
    assert kinds("secret: token: abcdefghijklmnop") == []
    assert kinds("AKIAABCDEFGHIJKLMN AKIASHORT") == [("access", "AKIAABCDEFGHIJKLMN")]
    assert kinds('base = "q8Zk3LmP0xTr"\ndb_pwd = base + "Yv7"') == [("literal", "q8Zk3LmP0xTr"), ("literal", "Yv7")]
    assert kinds('title = "q8Zk3LmP0xTr"; password = "changeme"') == []
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_main_text_of_pages(spark):
    page = "<html><nav><li>menu</nav><div>{0}</div><article><h1>Title &amp; more</h1><p>One<br>two<p>three <b>four</b><div class='comments'>nice</div></article><footer>end"
    assert html_text.main_text(page) == "Title & more\nOne two\nthree four"
    plain = "<div>Site of things</div><div><p>Story {0}</p></div><script>x='</p>'</script>"
    rows = [(i, "http://a.example/x", plain.format(i)) for i in range(12)] + [(20, None, None), (21, "http://b.example/", plain.format("alone")), (22, "", "<p")]
    texts = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {i: f"Story {i}" for i in range(12)} | {20: "", 21: "Site of things\nStory alone", 22: "<p"}


@pytest.mark.parametrize("wrapper", ["<form id='page'>{}</form>", "<div class='layout has-sidebar'>{}</div>", "<main><div class='has-sidebar'>{}</div></main>", "<form><div class='has-sidebar'>{}</div></form>"])
def test_main_text_inside_a_marked_wrapper(wrapper):
    page = "<nav>menu</nav><article><p>Story</p><div class='comments'><article>nice</article></div></article><aside>more</aside>"
    assert html_text.main_text(wrapper.format(page)) == html_text.main_text(page) == "Story"


def test_main_text_without_main_element():
    assert html_text.main_text("<div class='content with-sidebar'><p>Story</p></div>") == "Story"
    assert html_text.main_text("<header>Site name</header><div>Story</div><div class='comments'><article>A long comment</article></div>") == "Story"
    assert html_text.main_text("<article>Teaser</article><div class='layout has-sidebar'><article>A longer story</article></div>") == "Teaser\nA longer story"
    assert html_text.main_text("<article><header><h1>Title</h1></header>Story</article>") == "Title\nStory"
    assert html_text.main_text("<nav>menu</nav>") == ""


def test_broken_markup_takes_linear_time():
    def seconds(n: int) -> float:
        start = time.perf_counter()
        assert html_text.main_text("<i><div>" + "<b>" * n + "x" + "</i>" * n + "<div>" * n) == "x"
        return time.perf_counter() - start

    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_page_text_keeps_other_columns_and_odd_rows(spark):
    rows = [(1, "http://a.example/", "<p>One", 7, "x"), (1, "http://a.example/", "<p>One", 7, "x"), (None, None, "<p>Two", 8, None), (3, "", "", None, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int, subtree string")
    texts = html_text.extract_text(pages)
    assert texts.columns == ["page_id", "url", "subtree", "text", "n_chars"]
    assert sorted(map(str, texts.select("page_id", "subtree", "text", "n_chars").collect())) == sorted(
        map(str, [Row(page_id=i, subtree=s, text=t, n_chars=len(t)) for i, s, t in [(1, "x", "One"), (1, "x", "One"), (None, None, "Two"), (3, "y", "")]])
    )
    assert html_text.extract_text(pages.where("false")).count() == 0
