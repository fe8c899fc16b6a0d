"""Quality scores by nearest-neighbour voting in a latent space of text surface."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.llm.columns import Texts, span_hashes, split_words, text_slices

#: Character classes; every byte not listed (all other scripts too) is a letter.
_CLASSES = [b" \t\x0b\x0c\r", b"\n", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"'\"()[]{}-", b"|", b"#*$%&<>~^=+_/\\@`"]
_N = len(_CLASSES) + 1
TERMS = _N**3 + 2


class Space(NamedTuple):
    """A latent space fitted on labelled texts, and their vectors there."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _class_of_byte() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, members in enumerate(_CLASSES, 1):
        table[list(members)] = i
    return table


_CLASS_OF_BYTE = _class_of_byte()


def surface_terms(texts: Texts) -> np.ndarray:
    """Term counts of each text: triples of successive character-class runs, all
    words, and words equal to the word before."""
    n = len(texts.offsets) - 1
    out = np.zeros((n, TERMS), np.float32)
    if not len(texts.data):
        return out
    classes = _CLASS_OF_BYTE[texts.data]
    new = np.ones(len(classes), bool)
    new[1:] = classes[1:] != classes[:-1]
    new[texts.offsets[:-1][texts.offsets[:-1] < len(new)]] = True
    at = np.flatnonzero(new)
    runs, rows = classes[at], np.searchsorted(texts.offsets, at, "right") - 1
    same = rows[2:] == rows[:-2]
    codes = (runs[:-2] * _N + runs[1:-1]) * _N + runs[2:]
    np.add.at(out.reshape(-1), (rows[2:] * TERMS + codes)[same], 1)
    words = split_words(texts)
    hashes = span_hashes(texts, words.starts, words.ends)
    again = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    out[:, -2] = np.bincount(words.rows, minlength=n)
    out[:, -1] = np.bincount(words.rows[1:][again], minlength=n)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit_space(counts: np.ndarray, labels: np.ndarray, dimensions: int = 48) -> Space:
    """Latent semantic analysis: inverse document frequencies, then the leading
    singular vectors of the weighted counts."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    weighted = _unit(np.log1p(counts) * weights)
    values, vectors = np.linalg.eigh(weighted.T @ weighted)
    axes = vectors[:, np.argsort(values)[::-1][:dimensions]].astype(np.float32)
    return Space(weights.astype(np.float32), axes, _unit(weighted @ axes).astype(np.float32), labels.astype(np.float32))


def vote(counts: np.ndarray, space: Space, neighbours: int = 15) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, weighted by cosine.

    Cosines to all labelled vectors are exact, one block of texts at a time. A
    text without terms gets the share over all labels."""
    latent = _unit(_unit(np.log1p(counts) * space.weights) @ space.axes)
    cosines = latent @ space.vectors.T
    k = min(neighbours, cosines.shape[1])
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** 8
    total = weight.sum(1)
    return np.where(total > 0, (weight * space.labels[nearest]).sum(1) / np.maximum(total, 1e-12), space.labels.mean())


def fit_quality_space(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000) -> Space | None:
    """Fit on up to ``sample_rows`` labelled documents, chosen by a hash of their
    id. Null labels are left out; None if no labelled document is found."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                counts = surface_terms(texts)
                labels = batch.column(1).slice(texts.first_row, len(counts))
                yield pa.RecordBatch.from_arrays([labels, pa.array([c.tobytes() for c in counts], pa.binary())], names=["label", "terms"])

    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = texts.mapInArrow(terms, "label int, terms binary").collect()
    if not rows:
        return None
    return fit_space(np.array([np.frombuffer(r.terms, np.float32) for r in rows]), np.array([r.label for r in rows]))


def score_quality(documents: DataFrame, space: Space | None, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, 0 to 1, to each document: higher where nearby labelled
    texts have label 1.

    The whole text counts, and nothing but the text. Null and empty texts, and
    all texts if nothing was labelled, get the share of label 1 (0.5 without
    labels). A column of the same name is replaced; others stay."""
    if space is None:
        return documents.withColumn(score, F.lit(0.5))
    model = documents.sparkSession.sparkContext.broadcast(space)
    schema = T.StructType([*(f for f in documents.schema if f.name != score), T.StructField(score, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            votes = [vote(surface_terms(texts), model.value) for texts in text_slices(column)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != score]
            values = pa.array(np.concatenate(votes) if votes else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), values], names=[*(batch.schema.names[i] for i in kept), score])

    return documents.mapInArrow(scored, schema)
