"""Which tokens of two tokenizers stand for the same text.

A vocabulary can be replaced, or a model taught by another one, if each token
has partners in the other vocabulary. Both tokenizers cut the same bytes; where
their cuts meet, groups of tokens begin and end, and all tokens of a group are
linked. How many documents link two tokens says how much the pair is worth.

The links of all documents exceed any memory, so they are counted externally:

1. Tasks align blocks of documents. A block's pair-document records are sorted
   by the first tokenizer's id, partitioned by it, and kept as compressed runs.
2. Runs of a partition are merged by a heap, which meets equal pairs together
   and counts them; sums over merges and the highest count of each id follow.
3. The runs are read once more beside these counts, and each gives its
   documents their share.

A merge takes a bounded number of runs, so a pair that all documents hold is
spread over tasks like any other.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.llm.pretokens import Encoder, byte_of_symbol, read_tokenizer
from spinlog.session import job_dir

#: Ids of both vocabularies have at most 20 bits, places in a block 16.
ID_BITS, PLACE_BITS = 20, 16
BLOCK_BYTES = 2 << 20
PARTITIONS = 64
#: Runs that one merge takes, each of at most a partition's share of a block.
MERGED_RUNS = 512
#: Groups with more links are counted by distinct ids instead of token by token.
LISTED_LINKS = 256


class _Tokens(NamedTuple):
    """What each id stands for, its length, and its decimal text with the sign
    that follows inside and at the end of a group."""

    pieces: list[bytes]
    sizes: np.ndarray
    written: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes], end: str) -> _Tokens:
        written = np.array([[f"{i}{sign}" for i in range(len(pieces))] for sign in (",", end)], object)
        return cls(pieces, np.array([len(p) for p in pieces]), written)


class _Tokenizers:
    """Both tokenizers, which read special strings in a text as plain text."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        self._byte_level = Encoder(byte_level_json, specials=False)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbol = byte_of_symbol()
        self.a = _Tokens.of([bytes(symbol[c] for c in t) if set(t) <= symbol.keys() else t.encode() for t in self._byte_level.vocabulary()], "|")
        self.b = _Tokens.of([self._piece_bytes(i) for i in range(self._pieces.get_piece_size())], ";")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of each text; none where the tokens do not spell the text."""
        for text, b in zip(texts, self._pieces.encode(texts, num_threads=1)):
            a, whole = self._byte_level.ids(" " + text), b" " + text.encode()
            spelled = text and all(b"".join(map(t.pieces.__getitem__, ids)) == whole for t, ids in ((self.a, a), (self.b, b)))
            yield (a, b) if spelled else ([], [])


@lru_cache(maxsize=1)
def _worker_tokenizers(byte_level_json: str, piece_model: bytes) -> _Tokenizers:
    """One pair of tokenizers per Python worker, kept between tasks."""
    return _Tokenizers(byte_level_json, piece_model)


class Aligned(NamedTuple):
    """The groups of a block of documents. ``links`` are distinct triples of two
    ids and a document's place, as one sorted number each; ``times`` says how
    often the document has the link."""

    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    links: np.ndarray
    times: np.ndarray


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of adjacent parts, some of them empty."""
    ends = np.cumsum(lengths)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - lengths]


def align(a_of: list[list[int]], b_of: list[list[int]], a_tokens: _Tokens, b_tokens: _Tokens) -> Aligned:
    """Aligns a block at once: both sides of a document have equal length in
    bytes, so cuts meet at every document's end."""
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a_of, b_of))
    a, b = (np.fromiter(itertools.chain.from_iterable(side), np.int64, n.sum()) for side, n in ((a_of, n_a), (b_of, n_b)))
    ends_a, ends_b = np.cumsum(a_tokens.sizes[a]), np.cumsum(b_tokens.sizes[b])
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    in_a, in_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
    next_a, next_b = np.cumsum(in_a), np.cumsum(in_b)
    place = np.repeat(np.arange(len(a_of)), n_a)
    n_groups = np.bincount(place[next_a - 1], minlength=len(a_of))

    # Texts of the groups: tokens of both sides in the order they are written.
    parts = np.empty(len(a) + len(b), object)
    at_a, at_b = np.arange(len(a)), np.arange(len(b))
    parts[at_a + (next_b - in_b)[group_a]] = a_tokens.written[(at_a + 1 == next_a[group_a]).astype(int), a]
    parts[at_b + next_a[group_b]] = b_tokens.written[(at_b + 1 == next_b[group_b]).astype(int), b]
    ends = np.cumsum(n_a + n_b)
    groups = ["".join(parts[i:j])[:-1] for i, j in zip(ends - n_a - n_b, ends)]

    triple = lambda x, y, p: ((x << ID_BITS) | y) << PLACE_BITS | p
    listed = in_a * in_b <= LISTED_LINKS
    partners = np.where(listed, in_b, 0)[group_a]
    nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    other = b[nth + np.repeat((next_b - in_b)[group_a], partners)]
    found, times = np.unique(triple(np.repeat(a, partners), other, np.repeat(place, partners)), return_counts=True)
    if not listed.all():
        many, often = [found], [times]
        for g in np.flatnonzero(~listed):
            (x, n_x), (y, n_y) = (np.unique(ids[end - n : end], return_counts=True) for ids, end, n in ((a, next_a[g], in_a[g]), (b, next_b[g], in_b[g])))
            many.append(triple(x[:, None], y, place[next_a[g] - 1]).ravel())
            often.append(np.outer(n_x, n_y).ravel())
        found, row = np.unique(np.concatenate(many), return_inverse=True)
        times = np.zeros(len(found), np.int64)
        np.add.at(times, row, np.concatenate(often))
    return Aligned(n_groups, _sums(in_a * in_b, n_groups), groups, found, times)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def _runs(links: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Runs of a block: partition, distinct pairs, the pairs with their number of
    documents, and those documents' places and times."""
    partition = (links >> (ID_BITS + PLACE_BITS)) % PARTITIONS
    order = np.argsort(partition, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(partition[order])) + 1):
        if len(rows):
            pairs, documents = np.unique(links[rows] >> PLACE_BITS, return_counts=True)
            places = (links[rows] & ((1 << PLACE_BITS) - 1)).astype(np.uint16)
            yield int(partition[rows[0]]), len(pairs), _packed(np.diff(pairs, prepend=0), documents.astype(np.uint16)), _packed(times[rows], places)


def _read_pairs(n: int, run: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(run)
    return np.cumsum(np.frombuffer(data, np.int64, n)), np.frombuffer(data, np.uint16, offset=8 * n).astype(np.int64)


def _read_places(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = zstandard.decompress(run)
    n = len(data) // 10
    return np.frombuffer(data, np.int64, n), np.frombuffer(data, np.uint16, offset=8 * n)


_RUN = "array<struct<part: int, n: int, pairs: binary, places: binary>>"
_DOCUMENTS = "array<struct<id: {id}, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"


def _align_blocks(batches: Iterator[pa.RecordBatch], models: object, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizers = _worker_tokenizers(*models.value)
    numbers = itertools.count(TaskContext.get().partitionId() << 32)
    rows = ((i, t or "") for batch in batches for i, t in zip(*(c.to_pylist() for c in batch.columns)))
    held, size = [], 0

    def block() -> pa.RecordBatch:
        ids, texts = zip(*held)
        a, b = map(list, zip(*tokenizers.encode(list(texts))))
        aligned = align(a, b, tokenizers.a, tokenizers.b)
        digests = [sha256(g.encode()).hexdigest() if g else "" for g in aligned.groups]
        columns = ids, map(len, a), map(len, b), aligned.n_groups.tolist(), aligned.n_links.tolist(), digests
        documents = [dict(zip(("id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), row)) for row in zip(*columns)]
        runs = [dict(zip(("part", "n", "pairs", "places"), run)) for run in _runs(aligned.links, aligned.times)]
        return pa.RecordBatch.from_pylist([{"block": next(numbers), "documents": documents, "runs": runs}], schema)

    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= BLOCK_BYTES or len(held) >> PLACE_BITS:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def _count_pairs(runs: pa.Table) -> pa.Table:
    """Merges runs by a heap; equal pairs meet and their documents add up."""
    read = (zip(*(c.tolist() for c in _read_pairs(n, run))) for n, run in zip(runs.column("n").to_pylist(), runs.column("pairs").to_pylist()))
    pairs, documents = [], []
    for pair, same in itertools.groupby(heapq.merge(*read), key=lambda x: x[0]):
        pairs.append(pair)
        documents.append(sum(n for _, n in same))
    return pa.table({"pair": pa.array(pairs, pa.int64()), "documents": pa.array(documents, pa.int64())})


def _document_shares(runs: pa.Table, counted: pa.Table) -> pa.Table:
    """What each run's pairs add to its documents: links whose count is their
    first id's highest, and counts over all links."""
    counted = counted.sort_by("pair")
    known, documents, best = (counted.column(c).to_numpy() for c in ("pair", "documents", "best"))
    n_best, count_sum = [], []
    for n, length, pairs, places in zip(*(runs.column(c).to_pylist() for c in ("n", "length", "pairs", "places"))):
        pair, holders = _read_pairs(n, pairs)
        times, place = _read_places(places)
        row = np.repeat(np.searchsorted(known, pair), holders)
        for out, worth in ((n_best, best), (count_sum, documents)):
            share = np.zeros(length, np.int64)
            np.add.at(share, place, times * worth[row])
            out.append(share)
    long_lists = pa.list_(pa.int64())
    return pa.table({"block": runs.column("block"), "n_best": pa.array(n_best, long_lists), "count_sum": pa.array(count_sum, long_lists)})


class Alignment(NamedTuple):
    """``pairs``: linked ids ``a`` and ``b``, the number of ``documents`` that
    hold the link, and whether it is the ``best`` of ``a``. ``documents``: one
    row for each document."""

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(documents: DataFrame, byte_level_path: str, piece_path: str, id: str = "doc_id", text: str = "text") -> Alignment:
    """Aligns a byte-level BPE tokenizer (a ``tokenizers`` JSON file, given a
    space before the text) with a sentencepiece model, which adds that space.

    Each document has its ``id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (token pairs inside groups), ``n_best`` (links whose pair has the
    highest count of its first id, ties included), ``count_sum`` (pair counts over
    all links) and ``groups_sha256``, a digest of the groups as
    ``a1,a2|b1;a3|b2,b3`` to compare runs by.

    Null and empty texts, and those that a tokenizer does not spell byte by byte,
    have no tokens: zeros and an empty digest. Repeated rows are documents of
    their own. Other columns are left out, and an empty table gives an empty
    result. A text is aligned whole and must fit a task's memory.
    """
    spark = documents.sparkSession
    with open(piece_path, "rb") as f:
        models = spark.sparkContext.broadcast((read_tokenizer(byte_level_path), f.read()))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    schema = f"block long, documents {_DOCUMENTS.format(id=texts.schema['id'].dataType.simpleString())}, runs {_RUN}"
    arrow = spark.createDataFrame([], schema).toArrow().schema
    path = os.path.join(job_dir(spark, "token-alignment"), "blocks")
    texts.mapInArrow(lambda batches: _align_blocks(batches, models, arrow), schema).write.parquet(path)
    blocks = spark.read.parquet(path)

    merges = max(1, -(-blocks.count() // MERGED_RUNS))
    runs = blocks.select("block", F.size("documents").alias("length"), F.pmod(F.hash("block"), F.lit(merges)).alias("merge"), F.inline("runs"))
    partial = runs.select("part", "merge", "n", "pairs").groupBy("part", "merge").applyInArrow(_count_pairs, "pair long, documents long")
    counts = partial.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", ID_BITS))
    # An id has no more partners than the other vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy("a"))
    counts = counts.withColumn("best", (F.col("documents") == highest).cast("long")).checkpoint()

    part = (F.col("a") % PARTITIONS).cast("int").alias("of")
    beside = counts.select(part, F.explode(F.sequence(F.lit(0), F.lit(merges - 1))).alias("in"), "pair", "documents", "best")
    shares = (
        runs.groupBy("part", "merge").cogroup(beside.groupBy("of", "in")).applyInArrow(_document_shares, "block long, n_best array<long>, count_sum array<long>")
    )
    return Alignment(
        counts.select("a", F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "documents", F.col("best").cast("boolean").alias("best")),
        _with_shares(blocks.select("block", "documents"), shares, texts.schema["id"].dataType.simpleString()).withColumnRenamed("id", id),
    )


def _with_shares(blocks: DataFrame, shares: DataFrame, id_type: str) -> DataFrame:
    """Adds up a block's shares and gives them to its documents."""

    def add(block: pa.Table, parts: pa.Table) -> pa.Table:
        documents = block.column("documents").combine_chunks().flatten()
        out = dict(zip((f.name for f in documents.type), documents.flatten()))
        for name in ("n_best", "count_sum"):
            lists = parts.column(name).combine_chunks()
            values = np.zeros(len(documents), np.int64) if not len(lists) else lists.flatten().to_numpy().reshape(len(lists), -1).sum(axis=0)
            out[name] = pa.array(values, pa.int64())
        order = ("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
        return pa.table({name: out[name] for name in order})

    schema = f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.groupBy("block").cogroup(shares.groupBy("block")).applyInArrow(add, schema)
