"""Lines that repeat across documents, exactly or nearly."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.llm.columns import SpanHasher, Texts, Words, list_column, mix, span_hashes, split_words, text_slices
from spinlog.llm.components import linked_groups
from spinlog.session import job_dir

#: One character in so many may differ, up to the edits asked for.
CHARACTERS_AN_EDIT = 20
#: From so many words on, one word in ten may differ, up to 31.
MANY_WORDS, WORDS_AN_EDIT = 30, 10
_OTHER_STEP = 0xC2B2AE3D27D4EB4F
_SEEN = 1 << 20
MARKS = 1 << 24
#: Keys that a task compares at once, and about how many it then gathers of a bucket.
CHUNK_KEYS, BUCKET_KEYS = 1 << 20, 1 << 19
_NUMBER, _WORD = re.compile("[0-9]+"), re.compile("[^ \t\n\v\f\r]+")


def split_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and number in its text of every line."""
    bounds = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
    parts = [np.concatenate([[a], a + np.flatnonzero(texts.data[a:b] == 10) + 1]) for a, b in bounds]
    starts, rows = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, texts.offsets[rows + 1], np.append(starts[1:], 0) - 1)
    first = np.searchsorted(rows, np.arange(len(texts.offsets) - 1))
    return starts, ends, rows, np.arange(len(rows)) - first[rows]


def edits_within(a: Sequence[str], b: Sequence[str], most: int) -> bool:
    """Whether ``a`` turns into ``b`` in at most ``most`` (up to 31) edits, of
    characters in texts or of words in lists.

    Bit-parallel, one column per element of the shorter one: a 64-bit word
    holds the differences between the cells of a diagonal band, in which every
    path of so few edits lies."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + 63 - most
    word = (1 << 64) - 1
    up, down, cost, corner = word ^ (1 << 63 - most) - 1, 0, most, 1 << 62
    for j, c in enumerate(b):
        same = places.get(c, 0) >> j & word
        diagonal = ((same & up) + up ^ up | same | down) & word
        right, left = (down | ~(diagonal | up)) & word, diagonal & up
        if j < len(a) - most:
            cost += not diagonal >> 63
            if cost > 2 * most + 1:
                return False
        else:
            cost += bool(right & corner) - bool(left & corner)
            corner >>= 1
        up, down = (left | ~(diagonal >> 1 | right)) & word, diagonal >> 1 & right
    return cost <= most


def _characters(texts: Texts) -> np.ndarray:
    """Where each character starts, and the end of the last."""
    return np.append(np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data))


def segment_keys(hashes: SpanHasher, places: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Values that two lines within ``edits`` share at least one of, and the line
    of each.

    A line of a given length is cut into ``edits + 1`` segments, of which one
    survives any so many edits. A longer line looks for it among its own
    substrings, near the segment's place: left of the segment there is room for
    as many edits as segments, and likewise to its right. ``starts`` and ``ends``
    count characters, which lie at ``places``."""
    keys, lines, size = [], [], ends - starts
    every = np.arange(len(starts))
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(edits + 1):
            first, last = length * i // (edits + 1), length * (i + 1) // (edits + 1)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                at = starts + first + shift
                ok = (length > edits) & (at >= starts) & (at + last - first <= ends)
                found = hashes(places[at[ok]], places[(at + last - first)[ok]])
                keys.append(mix(found + (length[ok] * (edits + 1) + i).astype(np.uint64) * np.uint64(_OTHER_STEP)))
                lines.append(every[ok])
    return np.concatenate(keys).view(np.int64), np.concatenate(lines)


def run_keys(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments that these words themselves mark out, and the text of
    each: a segment ends after about every sixth word, always after the same ones. A
    changed word spoils two segments at most, wherever it moves the rest of the line
    to. Segments of one or two words are too common to be of use."""
    starts, ends, rows = words
    if not len(starts):
        return np.zeros(0, np.int64), rows
    hashes = SpanHasher(texts)
    last = np.flatnonzero((hashes(starts, ends) % np.uint64(6) == 0) | np.append(rows[1:] != rows[:-1], True))
    first = np.append(0, last[:-1] + 1)
    wide = last - first >= 2
    first, last = first[wide], last[wide]
    return mix(hashes(starts[first], ends[last]) + np.uint64(1)).view(np.int64), rows[first]


def line_keys(texts: Texts, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Values by which lines find those that may be the same, and the line of each.
    They depend on the numbers in a line too, since others can't be the same."""
    words = split_words(texts)
    many = np.bincount(words.rows, minlength=len(texts.offsets) - 1) >= MANY_WORDS
    found = [run_keys(texts, Words(*(x[many[words.rows]] for x in words)))]
    places, hashes = _characters(texts), SpanHasher(texts)
    bounds = np.searchsorted(places, texts.offsets)
    size = np.diff(bounds)
    for most in range(1, edits + 1):
        # The longer line of a pair decides how many edits it may have.
        chosen = (size + most >= most * CHARACTERS_AN_EDIT) & ((size < (most + 1) * CHARACTERS_AN_EDIT) | (most == edits))
        chosen = np.flatnonzero(chosen)
        values, line = segment_keys(hashes, places, bounds[chosen], bounds[chosen + 1], most)
        found.append((values, chosen[line]))
    values, line = (np.concatenate(x) for x in zip(*found, strict=True))
    return mix(values.view(np.uint64) + number_hashes(texts)[line]).view(np.int64), line


def number_hashes(texts: Texts) -> np.ndarray:
    """A hash of the numbers in each text, in their order."""
    at = np.flatnonzero((texts.data >= 48) & (texts.data < 58))
    first = np.append(True, np.diff(at) > 1)[: len(at)]
    bounds = np.searchsorted(at, texts.offsets)
    place = np.arange(len(at)) - np.repeat(bounds[:-1], np.diff(bounds))
    # Texts lie side by side, so a text's first digit always begins a number.
    first[place == 0] = True
    sums = np.zeros(len(at) + 1, np.uint64)
    np.cumsum(mix((place * 512 + first * 256 + texts.data[at]).astype(np.uint64) + np.uint64(_OTHER_STEP)), out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _parities(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows 256 bits: whether an odd number of its hashes fall on each."""
    places = rows * 256 + (hashes & np.uint64(255)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=n * 256) & 1).astype(np.uint8)).view(np.int64).reshape(n, 4)


def line_measures(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each line has many words; its words, or else its characters; and the
    parities of its words, or else of its pairs of adjacent characters. A changed
    word changes two bits at most, a changed character four."""
    n, words, places = len(texts.offsets) - 1, split_words(texts), _characters(texts)
    count = np.bincount(words.rows, minlength=n)
    many = count >= MANY_WORDS
    bounds = np.searchsorted(places, texts.offsets)
    codes = span_hashes(texts, places[:-1], places[1:])
    inside = np.ones(max(len(codes) - 1, 0), bool)
    inside[bounds[1:-1][bounds[1:-1] <= len(inside)] - 1] = False
    pairs, owner = mix(codes[:-1] * np.uint64(_OTHER_STEP) + codes[1:]), np.repeat(np.arange(n), np.diff(bounds))[:-1]
    inside &= ~many[owner]
    odd = np.where(many[:, None], _parities(span_hashes(texts, words.starts, words.ends), words.rows, n), _parities(pairs[inside], owner[inside], n))
    return many, np.where(many, count, np.diff(bounds)), odd.ravel()


def _lines(texts: Texts, least: int = 0) -> tuple[np.ndarray, ...]:
    """Lines with a word in them and at least so many characters: start, end, text,
    number and two hashes."""
    lines, words = split_lines(texts), split_words(texts).starts
    starts, ends = lines[:2]
    keep = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    if least:
        places = _characters(texts)
        keep &= np.searchsorted(places, ends) - np.searchsorted(places, starts) >= least
    starts, ends, rows, numbers = (x[keep] for x in lines)
    return starts, ends, rows, numbers, span_hashes(texts, starts, ends).view(np.int64), span_hashes(texts, starts, ends, step=_OTHER_STEP).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            _, _, rows, numbers, h, g = _lines(texts)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + texts.first_row)), pa.array(numbers, pa.int32()), pa.array(h), pa.array(g)], names=["doc", "line", "h", "g"])


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that may be the same as others without being equal, each once a task
    as far as memory goes."""
    seen: set[int] = set()
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            starts, ends, _, _, h, _ = _lines(texts, CHARACTERS_AN_EDIT - 1)
            _, once = np.unique(h, return_index=True)
            new = np.array([i for i in once.tolist() if int(h[i]) not in seen], np.int64)
            seen = (seen if len(seen) < _SEEN else set()) | set(h[new].tolist())
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(h[new]), pa.array([data[a:b].decode() for a, b in zip(starts[new], ends[new], strict=True)], pa.string())], names=["id", "line_text"])


def _sorted_pairs(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs by value, and whether each has the value of the one before."""
    order = np.lexsort((ids, values))
    values, ids = values[order], ids[order]
    again = np.append(False, values[1:] == values[:-1]) if len(values) else np.zeros(0, bool)
    new = ~again | np.append(True, ids[1:] != ids[:-1])[: len(ids)]
    return values[new], ids[new], again[new]


#: What packed keys are: the only line of a chunk with a value, the first of several,
#: or one of several.
_SINGLE, _FIRST, _SHARED = range(3)


def _packed_keys(edits: int, buckets: int):
    """Every line's keys as packed pairs of value and line.

    Lines that share a value within a chunk are found right here. Only one of them
    is sent to the value's bucket, so a value of very many lines doesn't fill it; the
    pairs themselves are spread by line."""

    def pack(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        values, ids, again = _sorted_pairs(*(np.concatenate(c) for c in zip(*found, strict=True)))
        more = np.append(again[1:], False)
        parts = [(_SINGLE, ~again & ~more, values), (_FIRST, ~again & more, values), (_SHARED, again | more, ids)]
        rows = []
        for kind, chosen, spread in parts:
            bucket = (mix(spread[chosen].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            pairs, bounds = np.stack([values[chosen], ids[chosen]], axis=1)[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows += [(b, kind, pairs[bounds[b] : bounds[b + 1]].tobytes()) for b in np.flatnonzero(np.diff(bounds)).tolist()]
        return pa.RecordBatch.from_pylist([dict(zip(_PACKED.names, row, strict=True)) for row in rows], _PACKED)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in text_slices(batch.column(1), slice_rows=1 << 14):
                values, line = line_keys(texts, edits)
                found.append((values, ids[line + texts.first_row]))
                size += len(values)
                if size >= CHUNK_KEYS:
                    yield pack(found)
                    found, size = [], 0
        if size:
            yield pack(found)

    return keys


_PACKED = pa.schema([("bucket", pa.int64()), ("kind", pa.int32()), ("pairs", pa.binary())])


def _shared_keys(packed: pa.Table) -> pa.Table:
    """Pairs of value and line where other lines have the value too. Some may come
    twice."""

    def pairs(kind: int) -> np.ndarray:
        chosen = packed.filter(pa.compute.equal(packed.column("kind"), kind)).column("pairs")
        return np.frombuffer(b"".join(chosen.to_pylist()), np.int64).reshape(-1, 2)

    single, first, shared = (pairs(kind) for kind in (_SINGLE, _FIRST, _SHARED))
    values, ids, again = _sorted_pairs(*np.concatenate([single, first]).T)
    keep = again | np.append(again[1:], False)[: len(again)] | np.isin(values, first[:, 0])
    return pa.table({"value": np.concatenate([values[keep], shared[:, 0]]), "id": np.concatenate([ids[keep], shared[:, 1]])})


def _marks(shared: DataFrame) -> np.ndarray:
    """A bit for every remainder that an ``id`` has, in a table of at most 2 MB."""
    marks, place = np.zeros(MARKS // 64, np.int64), F.col("id").bitwiseAND(MARKS - 1)
    words = shared.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS INT))")).alias("bits"))
    for row in words.toLocalIterator():
        marks[row.word] = row.bits
    return marks


def _marked(marks: object):
    """Lines whose id may be among the marked ones. The texts of all others needn't move."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield batch.filter(pa.array(marks.value[(ids & MARKS - 1) >> 6] >> (ids & 63) & 1 == 1))

    return marked


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1), slice_rows=1 << 14):
            many, size, odd = line_measures(texts)
            part = batch.slice(texts.first_row, len(size))
            n = pa.StructArray.from_arrays([pa.array(many), pa.array(size), list_column(odd, np.full(len(size), 4), pa.int64())], names=["many", "size", "odd"])
            yield pa.RecordBatch.from_arrays([*part.columns, n], names=["id", "line_text", "n"])


def _fits(a: Column, b: Column, edits: int) -> Column:
    """Whether two lines found by one value can be the same, by these measures. Those
    of a line of many words and one of few don't compare. An edited character changes
    two words into one at most, or one into two."""
    longest = F.greatest(a["size"], b["size"])
    words = F.greatest(F.lit(edits), F.least(F.lit(31), F.floor(longest / WORDS_AN_EDIT)))
    characters = F.least(F.lit(edits), F.floor(longest / CHARACTERS_AN_EDIT))
    apart = sum(F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(4))
    close = (F.abs(a["size"] - b["size"]) <= F.when(a["many"], words).otherwise(characters)) & (apart <= F.when(a["many"], F.greatest(2 * words, F.lit(3 * edits))).otherwise(4 * characters))
    return (a["many"] != b["many"]) | close


def _close(a: Sequence[str], b: Sequence[str], most: int) -> bool:
    """``edits_within`` for what lies between the common start and end."""
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    a, b = a[: len(a) - end], b[: len(b) - end]
    return max(len(a), len(b)) <= most or edits_within(a, b, most)


def same_line(a: str, b: str, edits: int = 2) -> bool:
    """Whether two lines are the same but for a few edits, none of them in a number."""
    if _NUMBER.findall(a) != _NUMBER.findall(b):
        return False
    words = _WORD.findall(a), _WORD.findall(b)
    longest = max(map(len, words))
    if longest >= MANY_WORDS and _close(*words, min(31, longest // WORDS_AN_EDIT)):
        return True
    return _close(a, b, min(edits, max(len(a), len(b)) // CHARACTERS_AN_EDIT))


def _close_pairs(edits: int):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [same_line(a, b, edits) for a, b in zip(batch.column("ta").to_pylist(), batch.column("tb").to_pylist(), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return close


def drop_repeated_lines(documents: DataFrame, edits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes lines that an earlier document has too, and adds ``dropped_lines``.

    Lines of any length are the same if they are equal or one character in twenty of
    the longer one is edited, up to ``edits``, directly or through others. An edit
    adds, drops or replaces one character. Lines of 30 words or more that share a run
    of words may differ in one word in ten, up to 31 words. Lines with different
    numbers are different lines. The document with the smallest id keeps its line;
    inside one document, only equal lines count and the first stays. Blank lines
    stay: they set paragraphs apart.

    Documents keep their other columns, and stay even if no line is left. Null
    texts stay null. Ids must be unique; a document without id keeps all lines
    that it doesn't repeat itself.
    """
    spark = documents.sparkSession
    id_type = documents.schema[doc_id].dataType
    texts = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    folder = job_dir(spark, "line-dedup")
    path, long_path, compared_path = (os.path.join(folder, name) for name in ("lines", "long-lines", "compared"))
    schema = T.StructType([T.StructField("doc", id_type), *(T.StructField(n, t) for n, t in [("line", T.IntegerType()), ("h", T.LongType()), ("g", T.LongType())])])
    texts.mapInArrow(_occurrences, schema).write.parquet(path)
    lines = spark.read.parquet(path)
    texts.mapInArrow(_line_texts, "id long, line_text string").write.option("compression", "zstd").parquet(long_path)
    long_lines = spark.read.parquet(long_path)
    firsts = lines.groupBy("h", "g").agg(F.min("doc").alias("first"))

    buckets = 1 + 12 * long_lines.count() // BUCKET_KEYS
    packed = long_lines.mapInArrow(_packed_keys(edits, buckets), "bucket long, kind int, pairs binary")
    shared = packed.groupBy("bucket").applyInArrow(_shared_keys, "value long, id long").checkpoint()
    likely = long_lines.mapInArrow(_marked(spark.sparkContext.broadcast(_marks(shared))), long_lines.schema)
    measured = likely.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    measured.mapInArrow(_measures, "id long, line_text string, n struct<many: boolean, size: long, odd: array<long>>").write.option("compression", "zstd").parquet(compared_path)
    measured = spark.read.parquet(compared_path)

    def confirm(pairs: DataFrame) -> DataFrame:
        sides = [measured.select(F.col("id").alias(s), F.col("line_text").alias(f"t{s}")) for s in "ab"]
        return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_close_pairs(edits), "a long, b long").checkpoint()

    groups = linked_groups(shared, confirm, partial(_fits, edits=edits), measured.select("id", "n"))

    classed = firsts.join(groups, firsts.h == groups.id, "left")
    classes = classed.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("class_first"))
    owners = classed.join(classes, "component", "left").select("h", "g", F.coalesce("class_first", "first").alias("owner"))
    repeated = lines.join(owners, ["h", "g"]).where("doc > owner").groupBy("doc").agg(F.collect_set("line").alias("__dropped"))

    kept = [f for f in documents.schema if f.name != "dropped_lines"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, counts = [], []
            for value, numbers in zip(batch.column(text), batch.column("__dropped"), strict=True):
                value, dropped, seen, left = value.as_py(), set(numbers.as_py() or ()), set(), []
                parts = [] if value is None else value.split("\n")
                for i, line in enumerate(parts):
                    if not line.strip(" \t\v\f\r") or (i not in dropped and line not in seen):
                        left.append(line)
                    seen.add(line)
                out.append(None if value is None else "\n".join(left))
                counts.append(len(parts) - len(left))
            columns = [pa.array(out, pa.string()) if f.name == text else batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())], names=[*(f.name for f in kept), "dropped_lines"])

    joined = documents.select(*(F.col(f"`{f.name}`") for f in kept)).join(repeated.withColumnRenamed("doc", "__doc"), F.col(doc_id) == F.col("__doc"), "left")
    return joined.drop("__doc").mapInArrow(remove, T.StructType([*kept, T.StructField("dropped_lines", T.IntegerType())]))
