"""Streaming sinks with exactly-once results across retries and restarts.

Append sinks use Spark's file sink, whose commit log makes each micro-batch
land once.  ``foreachBatch`` sinks write every batch to its own folder named
by the batch id and replace that folder on a retry, so a replayed batch
overwrites instead of repeating rows.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery


def append_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows (or rows) to a Parquet table, with a checkpoint."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_folder(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id:010d}")


def for_each_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the rows of one micro-batch (idempotent on a retried batch)."""
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or no rows when nothing has been written there yet."""
    cols = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).parquet(path).select(*cols)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """All batch folders of a ``foreachBatch`` table, without the batch column."""
    return read_or_empty(spark, os.path.join(table, "batch=*"), schema)
