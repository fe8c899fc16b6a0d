"""Corpus jobs over a folder of ``documents``, ``labels``, ``pages`` and
``benchmark`` tables. Each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import decontamination, html_text, licenses, line_dedup, near_duplicates, packing, quality_rules, quality_votes, secrets, source_divergence, token_alignment, token_counts, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 1,024-token window."""
    counted = token_counts.token_counts(_table(spark, data_dir, "documents"), _tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern
    spans to compare runs by, and all spans."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS),
        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document by rules learned from ``labels``."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(documents, _table(spark, data_dir, "labels"))
    judged = quality_rules.apply_rules(documents, rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def _fold(column: str, folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. One fold in three is held out of
    learning, to measure the scores on."""
    documents, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 3) == 1
    space = quality_votes.fit_quality_space(documents, labels.where(~held_out))
    scored = quality_votes.score_quality(documents, space)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document. One fold in four is held out of
    learning, to measure the scores on."""
    documents, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 4) == 2
    lexicon = toxicity.fit_lexicon(documents, labels.where(~held_out))
    scored = toxicity.score_toxicity(documents, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, and where."""
    return decontamination.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has too."""
    documents = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return documents.select("doc_id", "text", "dropped_lines")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and
    the 50 most typical words of each."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document, with a summary of where the
    names stand."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    named = F.filter("licenses", lambda x: x["named"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    starts = F.transform(named, lambda x: x["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in
    every document."""
    documents = _table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(documents, _tokenizer(), _tokenizer("piece_bpe_32k.model")).documents
