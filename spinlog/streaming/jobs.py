"""Streaming jobs over the listen topic.

Each job reads message files landing under a folder (or any streaming
DataFrame of topic messages), keeps its progress in a checkpoint and writes
its result table under an output folder.  ``run`` processes everything that
has arrived and stops; running it again later resumes from the checkpoint
without losing or repeating a window.  ``close`` is for a topic that has
ended: windows that the watermark never passed are still open in the state,
and since none of their messages can have been dropped as late, their full
counts are appended from a batch read of the topic.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spinlog.streaming import sinks
from spinlog.streaming import windows as W
from spinlog.streaming.parse import classify_messages, parse_listens, timed_listens

SONG_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("total_listens", T.LongType()),
    ]
)


def _ranked_schema(keys: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("rank", T.IntegerType()),
            *[T.StructField(k, T.StringType()) for k in keys],
            T.StructField("total_listens", T.LongType()),
        ]
    )


@dataclass
class WindowedJob:
    """A windowed metric of the stream, written to ``out`` with a checkpoint.

    ``metric`` turns timed listens into window rows (streaming or batch);
    with ``rank_keys`` the rows of every closed window are ranked by
    ``total_listens`` and the top ``n`` kept, otherwise the window rows are
    appended as they close.
    """

    metric: Callable[..., DataFrame]
    out: str
    rank_keys: list[str] | None = None
    n: int = 10
    window_size: str = "5 minutes"

    @property
    def stream_table(self) -> str:
        return os.path.join(self.out, "stream")

    @property
    def closed_table(self) -> str:
        return os.path.join(self.out, "closed")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.out, "_checkpoint")

    def _rank(self, counts: DataFrame) -> DataFrame:
        return W.rank_within_windows(counts, "total_listens", self.rank_keys, self.n)

    def start(self, timed: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the metric over a stream of valid, timed listens."""
        counts = self.metric(timed)
        if not self.rank_keys:
            return sinks.append_to_table(counts, self.stream_table, self.checkpoint, available_now)

        def handle(batch: DataFrame, batch_id: int) -> None:
            sinks.write_batch(self._rank(batch), self.stream_table, batch_id)

        return sinks.for_each_batch(counts, handle, self.checkpoint, available_now=available_now)

    def run(self, messages: DataFrame) -> None:
        """Process every message that has arrived, then stop."""
        self.start(timed_listens(parse_listens(messages))).awaitTermination()

    def _stream_rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        if self.rank_keys:
            return sinks.read_batches(spark, self.stream_table, schema)
        return sinks.read_or_empty(spark, self.stream_table, schema)

    def close(self, all_messages: DataFrame, schema: T.StructType) -> None:
        """Append the windows still open when the topic ended."""
        self.close_windows(timed_listens(parse_listens(all_messages)), schema)

    def close_windows(self, timed: DataFrame, schema: T.StructType) -> None:
        """Append the windows of all ``timed`` listens that are still open.

        A window still open ends after every emitted window, so only listens
        from one window length before the last emitted end are aggregated.
        """
        emitted_rows = self._stream_rows(timed.sparkSession, schema)
        emitted = emitted_rows.select("window_start").distinct()
        last_end = emitted_rows.agg(F.max("window_end").alias("e")).first().e
        if last_end is not None:
            timed = timed.filter(F.col("listened_at") >= F.lit(last_end) - F.expr(f"INTERVAL {self.window_size}"))
        full = self.metric(timed, delay=None)
        rest = full.join(emitted, "window_start", "left_anti")
        if self.rank_keys:
            rest = self._rank(rest)
        rest.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(self.closed_table)

    def result(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        rows = self._stream_rows(spark, schema).unionByName(sinks.read_or_empty(spark, self.closed_table, schema))
        return rows.select(*[f.name for f in schema.fields])


INVALID_TOTALS_SCHEMA = T.StructType(
    [T.StructField("reason", T.StringType()), T.StructField("invalid_events", T.LongType())]
)


def start_invalid_totals(unusable: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Running totals of unusable messages by ``reason``, kept across restarts.

    A complete-mode aggregation over at most seven reasons; each batch
    replaces the totals table with the new totals.
    """
    totals = unusable.groupBy("reason").agg(F.count(F.lit(1)).alias("invalid_events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "totals"))

    return sinks.for_each_batch(totals, handle, os.path.join(out, "_checkpoint"), output_mode="complete", available_now=available_now)


def run_invalid_totals(messages: DataFrame, out: str) -> None:
    """Total the unusable messages that have arrived, then stop."""
    start_invalid_totals(classify_messages(messages).filter(F.col("reason").isNotNull()), out).awaitTermination()


def read_invalid_totals(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_or_empty(spark, os.path.join(out, "totals"), INVALID_TOTALS_SCHEMA)


CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("release_name", T.StringType()),
        T.StructField("recording_msid", T.StringType()),
        T.StructField("listened_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def run_clean_listens(messages: DataFrame, out: str) -> None:
    """Split every message into cleaned listens or the quarantine, per batch.

    No watermark: late listens are kept.  Each batch is written to its own
    folder in both tables, so a retried batch replaces its rows.
    """
    classified = classify_messages(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean = batch.filter(F.col("reason").isNull()).select(*[f.name for f in CLEAN_SCHEMA.fields])
            bad = batch.filter(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINE_SCHEMA.fields])
            sinks.write_batch(clean, os.path.join(out, "clean"), batch_id)
            sinks.write_batch(bad, os.path.join(out, "quarantine"), batch_id)
        finally:
            batch.unpersist()

    sinks.for_each_batch(classified, handle, os.path.join(out, "_checkpoint")).awaitTermination()


def read_clean_listens(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(out, "clean"), CLEAN_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(out, "quarantine"), QUARANTINE_SCHEMA)


def song_counts_job(out: str) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.song_counts(t, delay=delay), out)


def top_songs_job(out: str, n: int = 10) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.song_counts(t, delay=delay), out, ["track_name", "artist_name"], n)


def top_artists_job(out: str, n: int = 10) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.artist_counts(t, delay=delay), out, ["artist_name"], n, "1 hour")


def trending_releases_job(out: str, n: int = 10) -> WindowedJob:
    return WindowedJob(
        lambda t, delay=W.WATERMARK_DELAY: W.known_release_counts(t, delay=delay),
        out,
        ["release_name", "artist_name"],
        n,
        "1 hour",
    )


def events_per_minute_job(out: str) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.event_counts(t, "1 minute", delay=delay), out, window_size="1 minute")


def traffic_job(out: str) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.event_counts(t, "5 minutes", delay=delay, name="total_listens"), out)


def hourly_listens_job(out: str) -> WindowedJob:
    return WindowedJob(
        lambda t, delay=W.WATERMARK_DELAY: W.event_counts(t, "1 hour", delay=delay, name="total_listens"),
        out,
        window_size="1 hour",
    )


def release_completeness_job(out: str) -> WindowedJob:
    return WindowedJob(lambda t, delay=W.WATERMARK_DELAY: W.release_completeness(t, delay=delay), out, window_size="1 hour")


EVENT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_events", T.LongType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_listens", T.LongType()),
    ]
)
COMPLETENESS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("missing_release_events", T.LongType()),
        T.StructField("known_release_events", T.LongType()),
        T.StructField("missing_release_percentage", T.DoubleType()),
    ]
)
TOP_SONGS_SCHEMA = _ranked_schema(["track_name", "artist_name"])
TOP_ARTISTS_SCHEMA = _ranked_schema(["artist_name"])
TRENDING_RELEASES_SCHEMA = _ranked_schema(["release_name", "artist_name"])
