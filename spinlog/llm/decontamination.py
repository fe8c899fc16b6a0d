"""Benchmark passages in documents, found by shared character q-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.columns import Texts, span_hashes, text_slices

Q = 12
BLOCK_CHARS = 4_000_000
_BITS = 20


class Items(NamedTuple):
    """Benchmark items as letters and digits, and their q-grams by hash."""

    ids: np.ndarray
    letters: list[np.ndarray]
    edits: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


class Match(NamedTuple):
    """An item in a text; ``start`` and ``end`` are code points."""

    row: int
    item: int
    start: int
    end: int
    edits: int


def _folding() -> np.ndarray:
    """Letters and digits by themselves, A-Z as a-z, and 0 for all that layout
    and punctuation may change."""
    table = np.zeros(256, np.uint8)
    table[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
    table[65:91] = np.arange(97, 123)
    return table


_FOLDING = _folding()


def _letters(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The texts' letters and digits, and where each stood."""
    folded = _FOLDING[texts.data]
    at = np.flatnonzero(folded)
    return Texts(texts.first_row, folded[at], np.searchsorted(at, texts.offsets)), at


def _qgrams(texts: Texts) -> np.ndarray:
    starts = np.arange(max(0, len(texts.data) - Q + 1))
    return span_hashes(texts, starts, starts + Q)


def index_items(ids: list[object], texts: list[str | None], edit_rate: float) -> Items:
    """Index items by q-gram. The edit budget is ``edit_rate`` of the length, and
    at most what still guarantees one shared q-gram. Items with fewer than ``Q``
    letters and digits are too short to tell and are left out."""
    letters = [_letters(t)[0].data for text in texts for t in text_slices(pa.array([text or ""]))]
    ids, letters = map(list, zip(*((i, x) for i, x in zip(ids, letters, strict=True) if len(x) >= Q), strict=True)) if any(len(x) >= Q for x in letters) else ([], [])
    size = np.array([len(x) for x in letters], np.int64)
    grams = [_qgrams(Texts(0, x, np.array([0, len(x)]))) for x in letters]
    hashes = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(1 << _BITS, bool)
    seen[hashes >> np.uint64(64 - _BITS)] = True
    item = np.repeat(np.arange(len(letters)), size - Q + 1)
    place = np.concatenate([*(np.arange(n - Q + 1) for n in size), np.zeros(0, np.int64)])
    return Items(np.array(ids, object), letters, np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q), hashes[order], item[order], place[order], seen)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and a stretch of ``text`` whose alignment
    stays on the diagonals ``first`` to ``first + width - 1``, and where the
    stretch ends. Both of its ends are free."""
    far = len(item) + 1
    diagonals = np.arange(width)
    padded = np.zeros(len(item) + width, np.uint8)
    a, b = max(0, first), min(len(text), first + len(padded))
    padded[a - first : b - first] = text[a:b]
    cost = np.zeros(width, np.int64)
    for j, letter in enumerate(item):
        step = cost + (padded[j : j + width] != letter)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum(np.minimum.accumulate(step - diagonals) + diagonals, far)
    best = int(np.argmin(cost))
    return int(cost[best]), first + best + len(item)


def find_items(texts: Texts, items: Items) -> list[Match]:
    """Items that occur in the texts within their edit budget.

    An occurrence with ``e`` edits keeps all but ``Q * e`` of the item's q-grams,
    and they lie on ``e + 1`` neighbouring diagonals. So q-grams in common are
    counted in overlapping bands of diagonals, and only bands with enough are
    aligned."""
    letters, at = _letters(texts)
    hashes = _qgrams(letters)
    where = np.flatnonzero(items.seen[hashes >> np.uint64(64 - _BITS)])
    low, high = (np.searchsorted(items.hashes, hashes[where], side) for side in ("left", "right"))
    n = high - low
    where, low, n = where[n > 0], low[n > 0], n[n > 0]
    if not len(where):
        return []
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    where = np.repeat(where, n)
    rows = np.searchsorted(letters.offsets, where, "right") - 1
    inside = where + Q <= letters.offsets[rows + 1]
    item, diagonal = items.item[entry][inside], (where - letters.offsets[rows] - items.place[entry])[inside]
    width = items.edits[item] + 1
    band = diagonal // width
    keys = np.stack([np.tile(rows[inside], 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
    shared = np.diff(np.append(new, keys.shape[1]))
    out: list[Match] = []
    last = (-1, -1, -1)
    for (row, i, band), count in zip(keys[:, new].T.tolist(), shared.tolist(), strict=True):
        size, budget = len(items.letters[i]), int(items.edits[i])
        if count < size - Q + 1 - Q * budget or last == (row, i, band - 1):
            continue
        a, b = letters.offsets[row], letters.offsets[row + 1]
        edits, end = align(items.letters[i], letters.data[a:b], band * (budget + 1), 2 * (budget + 1))
        if edits <= budget:
            last = (row, i, band)
            bounds = at[a + max(0, end - size)], at[min(a + end, b) - 1] + 1
            start, end = (int(np.count_nonzero((texts.data[texts.offsets[row] : x] & 0xC0) != 0x80)) for x in bounds)
            out.append(Match(row, i, start, end, edits))
    return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, edit_rate: float) -> Iterator[Items]:
    """The benchmark's items in blocks of about ``BLOCK_CHARS``, each small enough
    to send to every executor."""
    chars = benchmark.agg(F.sum(F.char_length(text))).first()[0] or 0
    n = math.ceil(chars / BLOCK_CHARS)
    for block in range(n):
        rows = benchmark.where(F.pmod(F.xxhash64(item_id, text), F.lit(n)) == block).select(F.col(item_id).cast("string"), text).collect()
        yield index_items([r[0] for r in rows], [r[1] for r in rows], edit_rate)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """One row for each benchmark item in a document: ``doc_id``, ``item_id``,
    ``start`` and ``end`` in the text (exact up to the number of edits) and
    ``edits``.

    The whole text is searched for whole items. Case, white space and punctuation
    don't count, and up to ``edit_rate`` of an item's letters may differ. The
    benchmark is searched for in blocks of bounded size, so documents are read
    once per block and never moved.

    Null and empty texts and items match nothing, nor do items of fewer than 12
    letters. Equal items are reported each.
    """
    sc = documents.sparkSession.sparkContext
    types = dict(documents.dtypes)[doc_id], dict(benchmark.dtypes)[item_id]

    def search(items: object):
        def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [m._replace(row=m.row + t.first_row) for t in text_slices(batch.column(1)) for m in find_items(t, items.value)]
                rows, numbers, *rest = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array([items.value.ids[i] for i in numbers], pa.string()), *(pa.array(x, pa.int64()) for x in rest)], names=["doc_id", "item_id", "start", "end", "edits"])

        return matches

    schema = f"doc_id {types[0]}, item_id string, start long, end long, edits long"
    texts = documents.select(doc_id, text)
    found = [texts.mapInArrow(search(sc.broadcast(items)), schema) for items in _blocks(benchmark, item_id, text, edit_rate)]
    rows = reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)
    return rows.withColumn("item_id", F.col("item_id").cast(types[1]))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Rows
    are dropped where they are read, without a join."""

    def clean(items: object):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for texts in text_slices(batch.column(batch.schema.get_field_index(text))):
                    keep[[texts.first_row + m.row for m in find_items(texts, items.value)]] = False
                yield batch.filter(pa.array(keep))

        return kept

    sc = documents.sparkSession.sparkContext
    for items in _blocks(benchmark, item_id, text, edit_rate):
        documents = documents.mapInArrow(clean(sc.broadcast(items)), documents.schema)
    return documents
