"""Scans of raw listen deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.schemas import RAW_LISTEN_COLUMNS, RAW_LISTEN_SCHEMA


def scan_listens(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read raw listens with the declared 12-column schema.

    Only the declared columns are read, so Parquet prunes any others.
    """
    reader = spark.read.schema(RAW_LISTEN_SCHEMA).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path).select(*RAW_LISTEN_COLUMNS)
