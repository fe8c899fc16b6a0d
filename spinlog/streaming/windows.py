"""Event-time windowed metrics of the listen stream.

Every metric reads valid, timed listens, bounds lateness with a watermark on
``listened_at`` and aggregates by ``window``; in append mode each window is
emitted once, when the watermark passes its end.  The same functions run on a
batch DataFrame (the watermark is then ignored), which gives the full counts
used to close the last windows when a finite topic ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.calendar import percent
from spinlog.functions.text import is_missing_or_blank

WATERMARK_DELAY = "10 minutes"


def _watermarked(timed: DataFrame, delay: str | None) -> DataFrame:
    return timed.withWatermark("listened_at", delay) if delay else timed


def _windowed(timed: DataFrame, size: str, slide: str | None, delay: str | None, keys: list[str], aggs: list[Column]) -> DataFrame:
    w = F.window("listened_at", size, slide) if slide else F.window("listened_at", size)
    grouped = _watermarked(timed, delay).groupBy(w.alias("window"), *keys).agg(*aggs)
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, *[a for a in grouped.columns if a not in ("window", *keys)]
    )


def song_counts(timed: DataFrame, size: str = "5 minutes", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Listens per tumbling window, track and artist (names as sent)."""
    return _windowed(timed, size, None, delay, ["track_name", "artist_name"], [F.count(F.lit(1)).alias("total_listens")])


def artist_counts(timed: DataFrame, size: str = "1 hour", slide: str = "5 minutes", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Listens per sliding window and artist; each listen counts in size/slide windows."""
    return _windowed(timed, size, slide, delay, ["artist_name"], [F.count(F.lit(1)).alias("total_listens")])


def event_counts(timed: DataFrame, size: str = "1 minute", delay: str | None = WATERMARK_DELAY, name: str = "total_events") -> DataFrame:
    """Listens per tumbling window."""
    return _windowed(timed, size, None, delay, [], [F.count(F.lit(1)).alias(name)])


def known_release_counts(timed: DataFrame, size: str = "1 hour", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Listens naming a release, per tumbling window, release and artist."""
    named = timed.filter(~is_missing_or_blank("release_name"))
    return _windowed(named, size, None, delay, ["release_name", "artist_name"], [F.count(F.lit(1)).alias("total_listens")])


def release_completeness(timed: DataFrame, size: str = "1 hour", delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Per tumbling window: listens, those lacking a release name, and the share."""
    counts = _windowed(
        timed,
        size,
        None,
        delay,
        [],
        [
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(is_missing_or_blank("release_name")).cast("long").alias("missing_release_events"),
        ],
    )
    return counts.select(
        "window_start",
        "window_end",
        "total_events",
        "missing_release_events",
        (F.col("total_events") - F.col("missing_release_events")).alias("known_release_events"),
        percent("missing_release_events", "total_events").alias("missing_release_percentage"),
    )


def rank_within_windows(counts: DataFrame, measure: str, ties: list[str], n: int) -> DataFrame:
    """Top ``n`` rows of every window by ``measure``, ties by ``ties`` ascending.

    For a batch of closed windows (inside ``foreachBatch``); a window's rows
    are its distinct keys, and the top-n filter is applied per task before the
    shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in ties])
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), *ties, measure)


def peak_windows(counts: DataFrame, measure: str = "total_listens") -> DataFrame:
    """The window or windows with the largest count (all ties)."""
    top = counts.agg(F.max(measure).alias("_top"))
    return counts.join(F.broadcast(top), F.col(measure) == F.col("_top"), "inner").drop("_top").orderBy("window_start")
