"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.llm.columns import Texts, list_column, mix, span_hashes, split_words, text_slices
from spinlog.llm.components import linked_groups, members
from spinlog.session import job_dir

SHINGLE = 5
SKETCH = 64
#: Sets of up to so many shingles are kept whole beside their sketch.
WHOLE = 256
_BUCKETS = 1 << 18
#: 64-bit words that hold, for each bit, whether an odd number of a set's hashes
#: fall on it.
PARITY_WORDS = 4
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: Texts, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of so many (up to
    five) words. A shorter text is one shingle; a text without words has none. A-Z equals a-z."""
    words = split_words(texts)
    hashes, n = span_hashes(texts, words.starts, words.ends, fold_case=True), len(texts.offsets) - 1
    bounds = np.searchsorted(words.rows, np.arange(n + 1))
    padded = np.concatenate([hashes, np.zeros(shingle, np.uint64)])
    left = bounds[words.rows + 1] - np.arange(len(hashes))
    joined = np.zeros(len(hashes), np.uint64)
    for i, place in enumerate(_PLACES[:shingle]):
        joined += np.where(left > i, padded[i : i + len(hashes)] * place, np.uint64(0))
    joined = mix(joined + np.minimum(left, shingle).astype(np.uint64)).view(np.int64)
    size = np.diff(bounds)
    ends = bounds[:-1] + np.where(size >= shingle, size - shingle + 1, np.minimum(size, 1))
    return [np.unique(joined[a:b]) for a, b in zip(bounds[:-1], ends, strict=True)]


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """The parity words of each set, one after another."""
    bits = PARITY_WORDS * 64
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    odd = np.bincount(owner * bits + (np.concatenate(sets) & bits - 1), minlength=len(sets) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Set size, two fingerprints and the parities of the whole set, and its
    smallest hashes: all of a small set, else the sketch."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts, shingle)
            prints = [mix(s.view(np.uint64) * place).sum(dtype=np.uint64) for place in _PLACES[:2] for s in sets]
            prints = np.array(prints, np.uint64).view(np.int64)
            kept = [s if len(s) <= WHOLE else s[:SKETCH] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first_row, len(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[: len(sets)]), pa.array(prints[len(sets) :]), list_column(_parities(sets), np.full(len(sets), PARITY_WORDS), pa.int64()), list_column(np.concatenate(kept), np.array([len(s) for s in kept]), pa.int64())],
                names=["id", "n", "f1", "f2", "odd", "found"],
            )


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            sets = shingle_sets(texts, shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(sets)), list_column(np.concatenate(sets), np.array([len(s) for s in sets]), pa.int64())], names=["id", "shingles"])


def _least_overlap(similarity: float) -> float:
    """Share of a union sketch that two sets of this similarity have in common, but
    for one link in fifty million: the exact binomial tail."""
    missed = 0.0
    for common in range(SKETCH):
        missed += math.comb(SKETCH, common) * similarity**common * (1 - similarity) ** (SKETCH - common)
        if missed > 2e-8:
            return common / SKETCH
    return 1.0


def _probes(frequency: object, share: float, percent: int):
    """The rarest values of each set, as many as two linked sets can't both miss.
    Rarity is a value's bucket count, so that values of passages that many texts
    share are looked up last.

    A small set is known whole, so a link's overlap has a firm lower bound.
    ``rest`` counts the values from this one on; two sets with no rarer value in
    common can't overlap by more. Larger sets, and those that may be linked with
    larger ones, are looked up by their sketches, with the whole set as ``rest``."""

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequency.value

        def rarest(values: np.ndarray, common: int) -> np.ndarray:
            order = np.lexsort((values, counts[values & (_BUCKETS - 1)]))
            return values[order[: len(values) - common + 1]]

        for batch in batches:
            out, rests = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            rows = []
            for row, (n, found) in enumerate(zip(batch.column("n").to_pylist(), batch.column("found"), strict=True)):
                values, sketched = np.asarray(found.values), np.zeros(0, np.int64)
                if 100 * n > percent * WHOLE:
                    sketched = rarest(values[:SKETCH], math.ceil(share * min(n, SKETCH)))
                exact = rarest(values, -(-percent * n // 100)) if n <= WHOLE else sketched[:0]
                alone = ~np.isin(exact, sketched)
                out += [sketched, exact[alone]]
                rests += [np.full(len(sketched), n), n - np.flatnonzero(alone)]
                rows += [row] * (len(out[-1]) + len(sketched))
            rows = pa.array(rows, pa.int64())
            size = pa.StructArray.from_arrays([batch.column("n").take(rows), pa.array(np.concatenate(rests)), batch.column("odd").take(rows)], names=["n", "rest", "odd"])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), size, pa.array(np.concatenate(out))], names=["id", "n", "value"])

    return probes


def _common(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b))


def _may_overlap(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets found by one value can be linked, by firm bounds: what they
    have in common at most, and in how many values they differ at least. Each bit
    in which their parities differ takes a value that only one of them has."""
    apart = sum(F.bit_count(a["odd"][i].bitwiseXOR(b["odd"][i])) for i in range(PARITY_WORDS))
    both = a["n"] + b["n"]
    return ((100 + percent) * F.least(a["rest"], b["rest"]) >= percent * both) & ((100 + percent) * apart <= (100 - percent) * both)


class _Linker:
    """Confirms candidate pairs on full sets. Large sets are compared by their
    sketches first."""

    def __init__(self, documents: DataFrame, sketches: DataFrame, percent: int, shingle: int) -> None:
        self.documents, self.sketches, self.percent = documents, sketches.select("id", F.struct("n", "found").alias("sketch")), percent
        self.share, self.sets = _least_overlap(percent / 100), partial(_sets, shingle=shingle)

    def _with(self, pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
        first, second = (values.select(F.col("id").alias(side), F.col(name).alias(f"{name}_{side}")) for side in ("a", "b"))
        return pairs.join(first, "a").join(second, "b")

    def _overlap(self, common: Column, a: Column, b: Column) -> Column:
        return 100 * common >= self.percent * (a + b - common)

    def links(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        both = self._with(pairs, self.sketches.join(members(pairs), "id", "left_semi"), "sketch")
        a, b = F.col("sketch_a"), F.col("sketch_b")
        whole = (a["n"] <= WHOLE) & (b["n"] <= WHOLE)
        linked = self._overlap(F.size(F.array_intersect(a["found"], b["found"])), a["n"], b["n"])
        first, second = (F.slice(s["found"], 1, SKETCH) for s in (a, b))
        union = F.slice(F.array_sort(F.array_union(first, second)), 1, SKETCH)
        close = F.size(F.array_intersect(F.array_intersect(union, first), second)) >= self.share * F.size(union)
        likely = both.where(F.when(whole, linked).otherwise(close)).select("a", "b", whole.alias("whole")).checkpoint()
        large = likely.where("NOT whole").select("a", "b")
        sets = self.documents.join(members(large), "id", "left_semi").select("id", "text").mapInArrow(self.sets, "id long, shingles array<long>")
        full = self._with(large, sets, "shingles").where(self._overlap(_common("shingles_a", "shingles_b"), F.size("shingles_a"), F.size("shingles_b")))
        return likely.where("whole").select("a", "b").union(full.select("a", "b")).checkpoint()


def near_duplicates(documents: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Groups documents whose sets of ``shingle``-word shingles overlap by ``percent``
    or more of their union, directly or through others. Returns per document
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group)
    and ``kept`` (whether that is the document itself).

    Equal sets are one text from the start. Each text is looked up by the rarest
    values of its sketch, or of its whole set if that is small, and every link is
    confirmed on the full sets.

    A text without words is in no group; a null id has a null group and is kept.
    Rows of the same id are one document.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    path = os.path.join(job_dir(spark, "near-duplicates"), "sketches")
    texts.mapInArrow(partial(_sketches, shingle=shingle), "id long, n long, f1 long, f2 long, odd array<long>, found array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)

    same = ["n", "f1", "f2"]
    firsts = sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    copies = sketches.where("n > 0").select("id", *same).join(firsts, same).select("id", "first").checkpoint()
    distinct = sketches.join(copies.where("id = first").select("id"), "id", "left_semi")

    counts = np.zeros(_BUCKETS, np.int64)
    for r in distinct.select(F.explode("found").alias("v")).groupBy(F.col("v").bitwiseAND(_BUCKETS - 1).alias("bucket")).count().toLocalIterator():
        counts[r.bucket] = r["count"]
    linker = _Linker(texts, distinct, percent, shingle)
    probes = distinct.select("id", "n", "odd", "found").mapInArrow(_probes(spark.sparkContext.broadcast(counts), linker.share, percent), "id long, n struct<n: long, rest: long, odd: array<long>>, value long")
    groups = linked_groups(probes, linker.links, partial(_may_overlap, percent=percent))
    found = copies.join(groups.select(F.col("id").alias("first"), "component"), "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    out = sketches.select("id", F.col("n").alias("n_shingles")).join(found.distinct(), "id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
