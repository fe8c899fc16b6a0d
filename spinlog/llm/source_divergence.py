"""How much the word use of a language's sources differs, and by which words.

A source that writes unlike the others (templates, machine output, another
topic) stands out by its distance to each of them, and its typical words say
why. All shares are whole numbers in billionths, so results are exact and do not
depend on how Spark deals the rows.

Most words of a large vocabulary occur equally often in a source: never, once
or twice. So the vocabulary is ordered by its counts in all sources, each
source's counts become runs of equal values, and two sources are compared run by
run instead of word by word.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Distinct terms a task holds before it passes their counts on.
HELD_TERMS = 1 << 20
UNIT = 1_000_000_000
PRIOR = 5
#: Distinct count patterns that are compared at once; a power of two.
BLOCK = 4096


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each source's terms, summed over a task's
    texts. Terms are cut from UTF-8 bytes: every byte of a non-ASCII character
    belongs to a term, and lower case of bytes changes A-Z only."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), n in occurrences.items():
            of = documents[lang, source]
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [of[t] for t in n]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))], ["lang", "source", "term", "n", "documents"])
        occurrences.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = TERM.findall(text.lower())
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def vocabulary(texts: DataFrame, min_documents: int) -> DataFrame:
    """Terms in at least ``min_documents`` documents of a language, from ``lang``,
    ``source`` and ``text``: ``lang``, ``term``, ``total`` and ``counts``, the
    occurrences in each source that has any, ordered by source."""
    counted = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
    by_source = counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")
    )
    return by_term.where(F.col("documents") >= min_documents).drop("documents")


def source_sizes(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """One row for each ``lang`` and ``source``, even without terms: ``size`` and
    ``lang_size``, the term occurrences of the source and of the language, and
    ``terms``, the size of the language's vocabulary."""
    by_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    by_source = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    return texts.select("lang", "source").distinct().join(by_lang, "lang", "left").join(by_source, ["lang", "source"], "left").fillna(0)


def _share(n: str, size: str) -> Column:
    """A smoothed share in billionths. Decimals, since the product exceeds 64 bits."""
    return F.expr(f"(cast({n} + {PRIOR} AS decimal(20, 0)) * {UNIT}BD) div ({size} + {PRIOR} * terms) + 1")


def _runs(counts: np.ndarray, ends: np.ndarray, size: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal counts ends, and the share of a term in it."""
    last = np.append(counts[1:] != counts[:-1], True)
    shares = [UNIT * (n + PRIOR) // (size + PRIOR * terms) + 1 for n in counts[last].tolist()]
    return ends[last], np.array(shares, np.int64)


def _block_distances(patterns: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of every two sources over the terms of one block."""
    patterns = patterns.sort_by("position")
    names, sizes, terms = (sources.column(c).to_pylist() for c in ("source", "size", "terms"))
    row_of = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), patterns.num_rows), np.int64)
    for at, pattern in enumerate(patterns.column("counts").to_pylist()):
        for entry in pattern:
            counts[row_of[entry["source"]], at] = entry["n"]
    ends = np.cumsum(patterns.column("length").to_numpy())
    found = []
    if len(ends):
        runs = [_runs(*column) for column in zip(counts, itertools.repeat(ends), sizes, terms)]
        for (a, (ends_a, shares_a)), (b, (ends_b, shares_b)) in itertools.combinations(zip(names, runs), 2):
            cuts = np.union1d(ends_a, ends_b)
            apart = np.abs(shares_a[np.searchsorted(ends_a, cuts)] - shares_b[np.searchsorted(ends_b, cuts)])
            found.append((a, b, int(apart @ np.diff(cuts, prepend=0))))
    else:
        found = [(a, b, 0) for a, b in itertools.combinations(names, 2)]
    one, other, value = zip(*found) if found else ((), (), ())
    lang = sources.column("of").to_pylist()[:1] * len(found)
    return pa.table({"lang": pa.array(lang, pa.string()), "one": pa.array(one, pa.string()), "other": pa.array(other, pa.string()), "value": pa.array(value, pa.int64())})


def source_distances(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and
    ``value``, the sum over the vocabulary of how far the two shares lie apart."""
    patterns = terms.groupBy("lang", "counts").agg(F.count("*").alias("length"))
    ordered = patterns.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts").withColumn("position", F.monotonically_increasing_id())
    # Written once: positions must be the same for all that reads them.
    blocks = ordered.withColumn("block", F.floor(F.col("position") / BLOCK)).checkpoint()
    # A block without terms gives every two sources a row, also where a language has no vocabulary.
    places = blocks.select("lang", "block").union(sizes.select("lang", F.lit(-1).cast("long"))).distinct().toDF("lang", "place")
    members = sizes.join(places, "lang").select(F.col("lang").alias("of"), "place", "source", "size", "terms")
    found = (
        blocks.groupBy("lang", "block")
        .cogroup(members.groupBy("of", "place"))
        .applyInArrow(_block_distances, "lang string, one string, other string, value long")
    )
    total = found.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    way = lambda source, item: F.struct(F.col(source).alias("source"), F.col(item).alias("item"), "value")
    return total.select("lang", F.inline(F.array(way("one", "other"), way("other", "one"))))


def typical_terms(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term that the source uses more than its
    language does) and ``value``, by how much its share is higher."""
    used = terms.select("lang", F.col("term").alias("item"), "total", F.inline("counts")).join(sizes, ["lang", "source"])
    above = used.withColumn("value", _share("n", "size") - _share("total", "lang_size"))
    return above.where(F.col("value") > 0).select("lang", "source", "item", "value")


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compares the sources of each language by their use of its common terms.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z in lower case;
    a language's vocabulary is those in at least ``min_documents`` of its
    documents. A term's share in a source is smoothed by 5 occurrences and
    counted in billionths.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``,
    largest value first, equal values by item. Part ``pair`` has the distance to
    every other source of the language, part ``term`` the ``top_terms`` terms
    whose share is furthest above the language's.

    Null texts, languages and sources count as empty strings. Sources without
    terms are compared too; a language without vocabulary has distances of 0.
    A repeated row is another document. Other columns are ignored, and an empty
    table gives an empty result. A text's words must fit a task's memory.
    """
    of = lambda column, name: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
    texts = documents.select(of(lang, "lang"), of(source, "source"), of(text, "text"))
    terms = vocabulary(texts, min_documents).checkpoint()
    sizes = source_sizes(texts, terms).checkpoint()
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_distances(terms, sizes).withColumn("rank", order)
    typical = typical_terms(terms, sizes).withColumn("rank", order).where(F.col("rank") <= top_terms)
    part = lambda rows, name: rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").union(part(typical, "term"))
