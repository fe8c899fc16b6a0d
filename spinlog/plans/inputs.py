"""Locating and opening the input tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators.staging import STAGED_COLUMNS, derive_time_parts, stage_listen_rows, stage_listens
from spinlog.operators.star import Star, fact_listening_events, star_from_staged
from spinlog.session import use_utc
from spinlog.sources.listens import scan_listens


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def raw_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_listens(spark, table_path(data_dir, "listens"))


def new_raw_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_listens(spark, table_path(data_dir, "new_listens"))


def staged_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_listens(raw_listens(spark, data_dir))


def listen_star(spark: SparkSession, data_dir: str) -> Star:
    """The star derived lazily from the folder's raw listens. Only the fact needs
    numbered copies; the dimensions come from the rows before that."""
    return replace(report_star(spark, data_dir), fact_listening_events=fact_listening_events(staged_listens(spark, data_dir)))


def report_star(spark: SparkSession, data_dir: str, read: Callable[[SparkSession, str], DataFrame] = raw_listens) -> Star:
    """The same star for readers that don't look at ``listen_id``, which is NULL
    here. Without it no copies need numbering, so raw listens aren't shuffled.
    ``read`` chooses the delivery."""
    rows = derive_time_parts(stage_listen_rows(read(spark, data_dir)))
    return star_from_staged(rows.withColumn("listen_id", F.lit(None).cast("string")).select(*STAGED_COLUMNS))
