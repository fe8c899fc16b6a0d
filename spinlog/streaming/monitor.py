"""The live side as one job: tables that a dashboard reads while messages arrive.

The topic is read once, into a table of raw messages. Cleaned and quarantined
messages follow from that table, and the metrics from those. Every table is
written by a stream of its own with its own checkpoint, and Spark's file sink
makes each row appear once, so the job can be stopped at any point and started
again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spinlog.schemas import TOPIC_MESSAGE_SCHEMA
from spinlog.streaming import jobs, sinks
from spinlog.streaming.parse import classify_messages

METRICS = {
    "top_songs": (jobs.top_songs_job, jobs.TOP_SONGS_SCHEMA),
    "top_artists": (jobs.top_artists_job, jobs.TOP_ARTISTS_SCHEMA),
    "events_per_minute": (jobs.events_per_minute_job, jobs.EVENT_COUNT_SCHEMA),
    "peak_listening": (jobs.hourly_listens_job, jobs.HOURLY_SCHEMA),
    "trending_releases": (jobs.trending_releases_job, jobs.TRENDING_RELEASES_SCHEMA),
}


class StreamMonitor:
    """Nine tables below ``root``, kept current from a stream of topic messages."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.metrics = {name: (make(os.path.join(root, name)), schema) for name, (make, schema) in METRICS.items()}
        self.root = root

    def _path(self, table: str) -> str:
        return os.path.join(self.root, table, "rows")

    def _append(self, rows: DataFrame, table: str, available_now: bool) -> StreamingQuery:
        return sinks.append_to_table(rows, self._path(table), os.path.join(self.root, table, "_checkpoint"), available_now)

    def _follow(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self._path(table))

    def _stages(self, messages: DataFrame, available_now: bool) -> list[list[Callable[[], StreamingQuery]]]:
        """What can run at the same time, each stage reading what the one before wrote."""

        def split(table: str, usable: bool, schema: T.StructType) -> StreamingQuery:
            classified = classify_messages(self._follow("raw_messages", TOPIC_MESSAGE_SCHEMA))
            return self._append(classified.where(F.col("reason").isNull() == usable).select(*schema.names), table, available_now)

        clean = lambda: self._follow("clean_listens", jobs.CLEAN_SCHEMA)
        return [
            [lambda: self._append(messages, "raw_messages", available_now)],
            [lambda: split("clean_listens", True, jobs.CLEAN_SCHEMA), lambda: split("quarantine", False, jobs.QUARANTINE_SCHEMA)],
            [
                lambda: jobs.start_invalid_totals(self._follow("quarantine", jobs.QUARANTINE_SCHEMA), os.path.join(self.root, "invalid_events"), available_now),
                *(lambda job=job: job.start(clean(), available_now) for job, _ in self.metrics.values()),
            ],
        ]

    def catch_up(self, messages: DataFrame) -> None:
        """Take in everything that has arrived, then stop."""
        for stage in self._stages(messages, available_now=True):
            for query in [start() for start in stage]:
                query.awaitTermination()

    def start(self, messages: DataFrame) -> list[StreamingQuery]:
        """Keep all tables current until ``stop``. What had arrived before is taken
        in first, so that every table exists when its readers start."""
        self.catch_up(messages)
        return [start() for stage in self._stages(messages, available_now=False) for start in stage]

    @staticmethod
    def stop(queries: list[StreamingQuery]) -> None:
        """Stop in the order of the data, after each stream took in what it has."""
        for query in queries:
            query.processAllAvailable()
            query.stop()

    def close(self) -> None:
        """The topic has ended: add the windows that are still open."""
        for job, schema in self.metrics.values():
            job.close_windows(self.table("clean_listens"), schema)

    def table(self, name: str) -> DataFrame:
        """The present rows of a table."""
        if name in self.metrics:
            job, schema = self.metrics[name]
            return job.result(self.spark, schema)
        if name == "invalid_events":
            return jobs.read_invalid_totals(self.spark, os.path.join(self.root, name))
        return self.spark.read.parquet(self._path(name))

    def total_rows(self) -> DataFrame:
        """``table_name`` and ``total_rows`` of each of the nine tables."""
        names = ["raw_messages", "clean_listens", "quarantine", "invalid_events", *self.metrics]
        counts = [self.table(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("total_rows")) for name in names]
        out = counts[0]
        for count in counts[1:]:
            out = out.union(count)
        return out
