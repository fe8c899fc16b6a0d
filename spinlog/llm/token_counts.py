"""Token counts of documents without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.pretokens import CACHED_CHARS, WordTable, read_tokenizer, worker_encoder

FREQUENT_WORDS = 50_000


@lru_cache(maxsize=2)
def _worker_table(tokenizer_json: str, run: int) -> WordTable:
    """One table per Python worker and call; the caller fills in what it knows."""
    return WordTable(worker_encoder(tokenizer_json), len)


def _frequent_words(documents: DataFrame, text: str, model: object, rows: int) -> dict[str, int]:
    """The most frequent words of ``rows`` texts, with their token counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value)
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update((encoder.words(value) or [])[1:])
        words = [w for w, _ in seen.most_common(FREQUENT_WORDS) if 0 < len(w) <= CACHED_CHARS and not (w[0].isspace() or w[-1].isspace())]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([len(encoder.ids(" " + w)) for w in words], pa.int32())})

    sample = documents.select(text).where(F.col(text).isNotNull()).limit(rows)
    return {r.word: r.n for r in sample.mapInArrow(count, "word string, n int").collect()}


def token_counts(documents: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 1024, table_rows: int = 2000) -> DataFrame:
    """Adds ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) to each document. Other columns stay as they are, except
    any with these three names, which are replaced.

    Counts equal the tokenizer's own for the whole text. A broadcast table holds
    the token counts of up to 50,000 frequent words, taken from ``table_rows``
    texts; each worker encodes what the table lacks once and keeps it. The table
    only saves time: no count depends on what is in it.

    Null and empty texts have 0 bytes and 0 tokens. An empty table gives an
    empty result. Repeated rows are counted each.
    """
    sc = documents.sparkSession.sparkContext
    model = sc.broadcast(read_tokenizer(tokenizer_path))
    known = sc.broadcast(_frequent_words(documents, text, model, table_rows))
    run = id(known)

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        table = _worker_table(model.value, run)
        if not table:
            table.update(known.value)
        return texts.map(lambda t: sum(table.parts(t)) if t else 0).astype("int64")

    counted = {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": n_tokens(F.col(text))}
    return documents.withColumns(counted).withColumn("over_limit", F.col("n_tokens") > limit)
