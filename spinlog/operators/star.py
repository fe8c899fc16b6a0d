"""The listening star schema: six dimensions and one fact table.

All keys are recomputed from staged rows, never looked up, so every table
derives from staged listens independently.  Dimensions that keep one row per
key choose it with an ordered minimum (an aggregate, combined map-side), not a
window, so a hot key costs no more than a cold one.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.functions.calendar import is_weekend, month_name, time_period, weekday_name
from spinlog.functions.keys import date_key, hash_key, time_key

STAR_TABLES = [
    "dim_user",
    "dim_artist",
    "dim_track",
    "dim_album",
    "dim_date",
    "dim_time",
    "fact_listening_events",
]

FACT_COLUMNS = [
    "listen_id",
    "user_id",
    "track_id",
    "artist_id",
    "album_id",
    "date_id",
    "time_id",
    "listened_at",
    "listen_count",
]


def first_by(df: DataFrame, key: str, order: list[str], nulls_last: bool = True) -> DataFrame:
    """Keep one whole row per key: the first by ``order`` ascending.

    Strings compare by code point.  Implemented as ``min`` of a struct whose
    fields put a NULL flag before each column, so NULLs sort last.
    """
    # Distinct value tuples first: a hash aggregate that collapses repeats
    # map-side, so the ordered minimum below only sees distinct tuples.
    df = df.select(key, *order).distinct()
    parts: list[Column] = []
    for i, c in enumerate(order):
        parts.append((F.col(c).isNull() if nulls_last else F.col(c).isNotNull()).alias(f"_null{i}"))
        parts.append(F.col(c).alias(c))
    picked = df.groupBy(key).agg(F.min(F.struct(*parts)).alias("_first"))
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in order])


def user_key() -> Column:
    return hash_key("user_name")


def track_key() -> Column:
    return hash_key("track_name", "recording_msid")


def artist_key() -> Column:
    return hash_key("artist_name", F.coalesce(F.col("artist_mbids"), F.lit("")))


def album_key() -> Column:
    return hash_key(F.coalesce(F.col("release_name"), F.lit("")), F.coalesce(F.col("artist_name"), F.lit("")))


def dim_user(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL user name; names compare exactly."""
    users = staged.select("user_name").filter(F.col("user_name").isNotNull()).distinct()
    return users.select(user_key().alias("user_id"), "user_name")


def dim_artist(staged: DataFrame) -> DataFrame:
    """One row per (artist name, catalogue-id string); NULL and '' ids share a key."""
    keyed = staged.select(artist_key().alias("artist_id"), "artist_name", "artist_mbids")
    return first_by(keyed, "artist_id", ["artist_name", "artist_mbids"])


def dim_track(staged: DataFrame) -> DataFrame:
    """One row per (track name, recording id); the other columns come from the
    first staged row of the key."""
    keyed = staged.select(
        track_key().alias("track_id"),
        "track_name",
        "recording_msid",
        "recording_mbid",
        "artist_name",
        "release_name",
    )
    return first_by(
        keyed, "track_id", ["track_name", "recording_msid", "recording_mbid", "artist_name", "release_name"]
    )


def dim_album(staged: DataFrame) -> DataFrame:
    """One row per non-NULL (release name, artist); blank names are kept.

    Listens with a NULL release hash like an empty one in the fact, so their
    album key resolves only if the artist also has a listen with release ''.
    """
    keyed = staged.filter(F.col("release_name").isNotNull()).select(
        album_key().alias("album_id"), "release_name", "artist_name"
    )
    return first_by(keyed, "album_id", ["release_name", "artist_name"])


def date_attributes(d: Column) -> list[Column]:
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.month(d).cast("long").alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).cast("long").alias("quarter"),
        F.year(d).cast("long").alias("year"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per date on which a listen happened (not a dense calendar)."""
    dates = staged.select("listen_date").filter(F.col("listen_date").isNotNull()).distinct()
    return dates.select(*date_attributes(F.col("listen_date")))


def dim_time(staged: DataFrame) -> DataFrame:
    """One row per observed minute of the day (at most 1,440)."""
    minutes = (
        staged.select(F.col("listen_hour").alias("hour"), F.col("listen_minute").alias("minute"))
        .filter(F.col("hour").isNotNull() & F.col("minute").isNotNull())
        .distinct()
    )
    return minutes.select(
        time_key("hour", "minute").alias("time_id"), "hour", "minute", time_period("hour").alias("time_period")
    )


def fact_listening_events(staged: DataFrame) -> DataFrame:
    """One row per staged listen with its six keys, time and a count of 1."""
    return staged.select(
        "listen_id",
        user_key().alias("user_id"),
        track_key().alias("track_id"),
        artist_key().alias("artist_id"),
        album_key().alias("album_id"),
        date_key("listen_date").alias("date_id"),
        time_key("listen_hour", "listen_minute").alias("time_id"),
        "listened_at",
        F.lit(1).cast("long").alias("listen_count"),
    )


@dataclass(frozen=True)
class Star:
    """The fact table and its six dimensions."""

    dim_user: DataFrame
    dim_artist: DataFrame
    dim_track: DataFrame
    dim_album: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    fact_listening_events: DataFrame

    @property
    def fact(self) -> DataFrame:
        return self.fact_listening_events

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def register_views(self) -> "Star":
        """Publish the seven tables as temporary views of the same names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self


def star_from_staged(staged: DataFrame) -> Star:
    """Lazily derive all seven star tables from staged listens."""
    return Star(
        dim_user=dim_user(staged),
        dim_artist=dim_artist(staged),
        dim_track=dim_track(staged),
        dim_album=dim_album(staged),
        dim_date=dim_date(staged),
        dim_time=dim_time(staged),
        fact_listening_events=fact_listening_events(staged),
    )


def read_star(spark: SparkSession, root: str) -> Star:
    """Open a star written under ``root`` (one Parquet folder per table)."""
    return Star(**{name: spark.read.parquet(os.path.join(root, name)) for name in STAR_TABLES})


def catalogue_item() -> Column:
    """A fact row's track, artist and release keys as one value, which may hold NULLs."""
    return F.struct("track_id", "artist_id", "album_id")


def catalogue(star: Star) -> DataFrame:
    """Every ``item`` of the fact with the attributes of its track, artist and release.

    Ids come from the dimension side.  Many listens share an item, so joining
    items to the three dimensions moves far fewer rows than joining listens."""
    i = star.fact.select(catalogue_item().alias("item")).distinct().alias("i")
    joined = (
        i.join(star.dim_track.alias("t"), F.col("i.item.track_id") == F.col("t.track_id"), "left")
        .join(star.dim_artist.alias("a"), F.col("i.item.artist_id") == F.col("a.artist_id"), "left")
        .join(star.dim_album.alias("al"), F.col("i.item.album_id") == F.col("al.album_id"), "left")
    )
    return joined.select(
        "i.item",
        "t.track_id",
        "t.track_name",
        F.col("t.artist_name").alias("track_artist_name"),
        "a.artist_id",
        "a.artist_name",
        "al.album_id",
        "al.release_name",
    )


def join_dimensions(rows: DataFrame, star: Star) -> DataFrame:
    """Left-join ``rows`` (``user_id``, ``item``, ``date_id`` and ``time_id``, as
    ``f``) to the listeners ``u``, the catalogue ``c``, the dates ``d`` and the
    times ``tm``.

    The small time-of-day dimension (at most 1,440 rows) is broadcast; the others
    grow with the data and are left to the adaptive planner."""
    return (
        rows.alias("f")
        .join(star.dim_user.alias("u"), F.col("f.user_id") == F.col("u.user_id"), "left")
        .join(star.dim_date.alias("d"), F.col("f.date_id") == F.col("d.date_id"), "left")
        .join(F.broadcast(star.dim_time).alias("tm"), F.col("f.time_id") == F.col("tm.time_id"), "left")
        .join(catalogue(star).alias("c"), F.col("f.item") == F.col("c.item"), "left")
    )


def star_wide_listens(star: Star) -> DataFrame:
    """Every fact row left-joined to all six dimensions.

    Ids are taken from the dimension side, so a key without a dimension row
    (chiefly album keys of NULL releases) shows as NULL with its attributes.
    The track dimension's artist is ``track_artist_name``.
    """
    joined = join_dimensions(star.fact.withColumn("item", catalogue_item()), star)
    return joined.select(
        F.col("f.listen_id").alias("listen_id"),
        F.col("f.listened_at").alias("listened_at"),
        F.col("f.listen_count").alias("listen_count"),
        F.col("u.user_name").alias("user_name"),
        F.col("c.track_id").alias("track_id"),
        F.col("c.track_name").alias("track_name"),
        F.col("c.track_artist_name").alias("track_artist_name"),
        F.col("c.artist_id").alias("artist_id"),
        F.col("c.artist_name").alias("artist_name"),
        F.col("c.album_id").alias("album_id"),
        F.col("c.release_name").alias("release_name"),
        F.col("d.date_id").alias("date_id"),
        F.col("d.full_date").alias("full_date"),
        F.col("d.day_of_week").alias("day_of_week"),
        F.col("d.is_weekend").alias("is_weekend"),
        F.col("d.month").alias("month"),
        F.col("d.year").alias("year"),
        F.col("tm.time_id").alias("time_id"),
        F.col("tm.hour").alias("hour"),
        F.col("tm.time_period").alias("time_period"),
    )


def orphan_rows(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-NULL ``key`` has no row in ``dim``."""
    return fact.filter(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")


def album_orphans(star: Star) -> DataFrame:
    """Fact rows whose release key has no release-dimension row."""
    return orphan_rows(star.fact.select("listen_id", "album_id"), star.dim_album, "album_id").select(
        "listen_id", "album_id"
    )


def query_star(star: Star, sql: str) -> DataFrame:
    """Run SQL over the star's seven tables, published as views of their names."""
    star.register_views()
    return star.fact.sparkSession.sql(sql)


def table_row_counts(star: Star, staged: DataFrame | None = None) -> DataFrame:
    """``total_rows, table_name`` for the seven star tables (and staging, if given)."""
    tables = ({"staged_listens": staged} if staged is not None else {}) | star.tables()
    parts = [
        df.agg(F.count(F.lit(1)).alias("total_rows")).select("total_rows", F.lit(name).alias("table_name"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
