"""Text columns as byte arrays, and words and hashes of whole batches at once.

Functions here run inside Spark tasks. They read the buffers of Arrow string
columns directly, so a batch of texts costs a few passes of numpy instead of
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15 | 1


class Texts(NamedTuple):
    """Adjacent UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of ``Texts``: byte positions, and the text each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = 1024) -> Iterator[Texts]:
    """A string column in slices of at most ``slice_bytes`` and ``slice_rows``,
    which bounds the memory of what is computed from them. Null texts count as
    empty. A longer text is a slice by itself, whole."""
    if column.null_count:
        column = pc.fill_null(column, "")
    n = len(column)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=width)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, i + slice_rows, max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes, "right")) - 1))
        yield Texts(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


@cache
def _white() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def split_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than space, tab, \\n, \\v, \\f and \\r.

    These bytes never occur inside a multi-byte character, so byte runs are
    character runs."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    inside = ~_white()[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    return Words(first, np.flatnonzero(ends) + 1, np.searchsorted(texts.offsets, first, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half the output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """A 64-bit hash of byte spans of ``texts``, equal for equal bytes wherever they
    lie. ``fold_case`` makes A-Z equal to a-z. Another odd ``step`` gives another
    hash."""

    def __init__(self, texts: Texts, fold_case: bool = False, step: int = _STEP) -> None:
        size = 1 << max(SLICE_BYTES.bit_length(), int(len(texts.data)).bit_length())
        self.sums = np.zeros(len(texts.data) + 1, np.uint64)
        np.cumsum(_byte_codes(fold_case)[texts.data] * _powers(step, size)[: len(texts.data)], out=self.sums[1:])
        self.back = _powers(pow(step, -1, 1 << 64), size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def span_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False, step: int = _STEP) -> np.ndarray:
    """The hashes of one set of spans."""
    return SpanHasher(texts, fold_case, step)(starts, ends) if len(starts) else np.zeros(0, np.uint64)


def list_column(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Arrow lists from concatenated values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
