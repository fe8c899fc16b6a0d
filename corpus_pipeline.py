"""From raw documents to packed training sequences.

Each stage takes what the one before kept. ``run`` writes every stage's output
as Parquet below ``spark.checkpoint.dir`` and reads it back, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm.decontamination import without_benchmark
from spinlog.llm.line_dedup import drop_repeated_lines
from spinlog.llm.near_duplicates import near_duplicates
from spinlog.llm.packing import pack_documents
from spinlog.llm.quality_votes import fit_quality_space, score_quality
from spinlog.session import job_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose nearest labelled texts are mostly of good quality."""
    space = fit_quality_space(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, space, score="__quality").where("__quality >= 0.5").drop("__quality")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of earlier documents. Those of which no word is
    left go; ``n_chars`` follows the text."""
    left = drop_repeated_lines(docs).where("dropped_lines = 0 OR text RLIKE '\\\\S'")
    return left.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).drop("dropped_lines")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, 80 percent alike or more."""
    return docs.join(near_duplicates(docs, percent=80).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_quality),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
