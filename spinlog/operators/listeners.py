"""How listeners stay, and what they played each year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.text import is_missing_or_blank


def known_times(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Listens whose time is known: none of 1970-01-01, which stands for an unset
    clock, and none later than ``as_of``, by default now."""
    latest = F.current_timestamp() if as_of is None else F.lit(as_of)
    return staged.where((F.to_date("listened_at") != F.lit(dt.date(1970, 1, 1))) & (F.col("listened_at") <= latest))


def listener_retention(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """For listeners who started in the same month, how many listened in each month
    since, and their share. Months in which none of them did have no row."""
    month = F.trunc(F.to_date("listened_at"), "month")
    active = known_times(staged, as_of).select("user_name", month.alias("month")).distinct()
    # A listener has at most one row a month here.
    started = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_name")))
    months = lambda c: F.year(c) * 12 + F.month(c)
    since = (months("month") - months("cohort_month")).cast("long")
    counted = started.groupBy("cohort_month", since.alias("months_since_start")).agg(F.count(F.lit(1)).alias("active_listeners"))
    # All of a cohort are active in its first month.
    listeners = F.max("active_listeners").over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_since_start", listeners.alias("cohort_listeners"), "active_listeners", (F.col("active_listeners") / listeners).alias("retention"))


def listener_year_review(staged: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each listener's year: listens, days, artists, new artists, and the artist,
    track and release played most, ties going to the first by name.

    Days, artists, tracks and releases are counted in one pass, and these counts are
    all that is gathered by listener."""
    row = lambda kind, name, artist=None: F.struct(F.lit(kind).alias("kind"), name.cast("string").alias("name"), (F.lit(None).cast("string") if artist is None else artist).alias("artist"))
    artist, release = F.col("artist_name"), F.col("release_name")
    kinds = F.array(row("day", F.to_date("listened_at")), row("artist", artist), row("track", F.col("track_name"), artist), F.when(~is_missing_or_blank("release_name"), row("release", release, artist)))
    counted = (
        known_times(staged, as_of)
        .select("user_name", F.year("listened_at").cast("long").alias("year"), F.explode(kinds).alias("x"))
        .where("x IS NOT NULL")
        .groupBy("user_name", "year", "x.kind", "x.name", "x.artist")
        .agg(F.count(F.lit(1)).alias("listens"))
    )
    counted = counted.withColumn("first_year", F.min("year").over(Window.partitionBy("user_name", "kind", "name", "artist")))
    of = lambda kind, value: F.when(F.col("kind") == kind, value)
    most = lambda kind: F.min(of(kind, F.struct((-F.col("listens")).alias("order"), "name", "artist"))).alias(f"_{kind}")
    count = lambda kind, condition: F.count(F.when((F.col("kind") == kind) & condition, 1))
    years = counted.groupBy("user_name", "year").agg(
        F.sum(of("day", F.col("listens"))).alias("total_listens"),
        count("day", F.lit(True)).alias("active_days"),
        count("artist", F.lit(True)).alias("total_artists"),
        count("artist", F.col("first_year") == F.col("year")).alias("new_artists"),
        *(most(kind) for kind in ("artist", "track", "release")),
    )
    return years.select(
        "user_name", "year", "total_listens", "active_days", "total_artists", "new_artists",
        F.col("_artist.name").alias("top_artist_name"),
        F.col("_track.name").alias("top_track_name"), F.col("_track.artist").alias("top_track_artist_name"),
        F.col("_release.name").alias("top_release_name"), F.col("_release.artist").alias("top_release_artist_name"),
    )
