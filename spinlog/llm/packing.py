"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.llm.pretokens import read_tokenizer, worker_ids
from spinlog.session import job_dir

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Placement(NamedTuple):
    """Where consecutive tails of one length go: of the tails ``first`` to
    ``first + count - 1``, the part ``[start, start + length)`` lies at
    ``offset`` in the windows from ``window`` on, one tail a window."""

    tail: int
    first: int
    count: int
    start: int
    length: int
    window: int
    offset: int


class _Pools:
    """Remaining pieces by length, each pool a queue of runs of equal pieces."""

    def __init__(self, tails: dict[int, int]) -> None:
        self.runs = defaultdict(deque)
        self.left = defaultdict(int)
        for length, n in tails.items():
            if n:
                self.put(length, (length, 0, n, 0))

    def put(self, length: int, run: tuple[int, int, int, int]) -> None:
        self.runs[length].append(run)
        self.left[length] += run[2]

    def take(self, length: int, n: int) -> list[tuple[int, int, int, int]]:
        out, queue = [], self.runs[length]
        self.left[length] -= n
        while n:
            tail, first, count, start = queue.popleft()
            used = min(n, count)
            out.append((tail, first, used, start))
            if used < count:
                queue.appendleft((tail, first + used, count - used, start))
            n -= used
        if not self.left[length]:
            del self.left[length]
        return out


def _closest_fill(left: dict[int, int], capacity: int) -> list[int]:
    """Lengths from the multiset ``left`` whose sum comes closest to
    ``capacity`` from below: bit ``s`` of a Python integer says that the lengths
    so far can make the sum ``s``."""
    room = (1 << capacity + 1) - 1
    reach, steps = 1, []
    for length in sorted((k for k in left if k <= capacity), reverse=True):
        n, chunk = min(left[length], capacity // length), 1
        while n:
            used = min(chunk, n)
            steps.append((length, used, reach))
            reach |= reach << length * used & room
            n, chunk = n - used, chunk * 2
        if reach >> capacity & 1:
            break
    total, out = reach.bit_length() - 1, []
    for length, used, before in reversed(steps):
        if not before >> total & 1:
            out += [length] * used
            total -= length * used
    return out


def plan_windows(tails: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Fill windows of ``capacity`` from ``tails`` (pieces by length, all shorter
    than a window), and return the placements and the number of windows.

    Each window takes the longest piece left and the multiset of others that
    leaves the least slack. A window that whole pieces can't fill takes the
    front of one more piece; its rest goes back to the pool. The same filling
    repeats as often as its lengths last, so the work depends on the number of
    different lengths, not of pieces, and only the last window has slack."""
    pools, placements, window = _Pools(tails), [], 0
    while pools.left:
        longest = max(pools.left)
        others = dict(pools.left)
        others[longest] -= 1
        lengths = [longest, *_closest_fill({k: v for k, v in others.items() if v}, capacity - longest)]
        slack = capacity - sum(lengths)
        need = {k: lengths.count(k) for k in lengths}
        cut = next((k for k in sorted(pools.left, reverse=True) if k > slack and pools.left[k] > need.get(k, 0)), None) if slack else None
        if cut:
            need[cut] = need.get(cut, 0) + 1
        repeats = min(pools.left[k] // n for k, n in need.items())
        offset = 0
        for length, keep in [*((k, k) for k in lengths), *([(cut, slack)] if cut else [])]:
            at = window
            for tail, first, count, start in pools.take(length, repeats):
                placements.append(Placement(tail, first, count, start, keep, at, offset))
                if keep < length:
                    pools.put(length - keep, (tail, first, count, start + keep))
                at += count
            offset += keep
        window += repeats
    return placements, window


def _encode(model: object, capacity: int, end_id: int):
    """Ids of each document and its numbers among the partition's full windows
    and among its tails of equal length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = worker_ids(model.value), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            out = defaultdict(list)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                ids = b"".join([*(table.parts(text) if text else ()), end])
                full, tail = divmod(len(ids) // 4, capacity)
                cut, view = full * capacity * 4, memoryview(ids)
                out["doc_id"].append(doc_id)
                out["doc_tokens"].append(len(ids) // 4)
                out["task"].append(task)
                out["full_rank"].append(int(seen[capacity]))
                out["full_crc"].append([zlib.crc32(view[i : i + capacity * 4]) for i in range(0, cut, capacity * 4)])
                out["tail"].append(tail)
                out["tail_rank"].append(int(seen[tail]))
                out["tail_ids"].append(ids[cut:])
                seen[capacity] += full
                seen[tail] += 1
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in _ENCODED], names=[n for n, _ in _ENCODED])

    return encode


_ENCODED = [("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("task", pa.int32()), ("full_rank", pa.int64()), ("full_crc", pa.list_(pa.int64())), ("tail", pa.int32()), ("tail_rank", pa.int64()), ("tail_ids", pa.binary())]
_ENCODED_SCHEMA = "doc_id long, doc_tokens long, task int, full_rank long, full_crc array<long>, tail int, tail_rank long, tail_ids binary"


def _place(plan: object, capacity: int, windows: int):
    """Every piece of each encoded document, with its window and offset."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tail = {k: np.array(v, np.int64) for k, v in plan.value.items()}
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                doc_id, n = r["doc_id"], r["doc_tokens"]
                first = windows + r["full_rank"] + (r["full_before"] or 0)
                rows += [(doc_id, i * capacity, capacity, crc, n, first + i, 0) for i, crc in enumerate(r["full_crc"])]
                if r["tail"]:
                    rank, base = r["tail_rank"] + r["tail_before"], n - r["tail"]
                    p = by_tail[r["tail"]]
                    for _, f, _, start, length, window, offset in p[(p[:, 1] <= rank) & (rank < p[:, 1] + p[:, 2])].tolist():
                        crc = zlib.crc32(r["tail_ids"][start * 4 : (start + length) * 4])
                        rows.append((doc_id, base + start, length, crc, n, window + rank - f, offset))
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return place


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packs all documents into sequences of ``capacity`` tokens and returns one
    row per piece: its document, start and length there, CRC-32 of its ids, the
    document's tokens, and the sequence and offset it lies at.

    A document is its token ids followed by ``end_id``. It fills whole sequences
    of its own as long as it can. The tails that remain are counted by length,
    and the driver plans on these counts (at most ``capacity`` numbers) which
    lengths share a window. Every tail then finds its place from its rank among
    tails of the same length. No document is moved for this, so many equal
    lengths cost no more than many different ones.

    The encoded tails are written once below ``spark.checkpoint.dir``, so ranks
    stay the same if an executor is lost. A null or empty text is its end token
    alone. Rows with equal ids are packed each. An empty table gives no rows.
    """
    spark = documents.sparkSession
    model = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    path = os.path.join(job_dir(spark, "packing"), "encoded")
    encoded = documents.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(_encode(model, capacity, end_id), _ENCODED_SCHEMA)
    encoded.write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)

    full = encoded.groupBy("task").agg(F.sum(F.size("full_crc")).alias("n")).select("task", F.lit(capacity).alias("length"), "n")
    counts = encoded.where("tail > 0").groupBy("task", F.col("tail").alias("length")).agg(F.count("*").alias("n")).union(full)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))

    tails = {r.length: r.n for r in counts.where(F.col("length") < capacity).groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements, windows = plan_windows(tails, capacity)
    by_tail = defaultdict(list)
    for p in placements:
        by_tail[p.tail].append(tuple(p))
    plan = spark.sparkContext.broadcast(dict(by_tail))

    # One row a task, with at most ``capacity`` entries, so the ids move once.
    by_task = ranks.groupBy("task").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")).hint("shuffle_hash")
    columns = [name for name, _ in _ENCODED if name != "task"]
    placed = encoded.join(by_task, "task").select(*columns, F.try_element_at("before", "tail").alias("tail_before"), F.try_element_at("before", F.lit(capacity)).alias("full_before"))
    return placed.mapInArrow(_place(plan, capacity, windows), PIECE_SCHEMA)
