"""Business reports over the star: headline figures, rankings and trends.

Every report counts fact rows.  Rankings first count the fact by its foreign
key (a partial aggregate, so a hot listener or recording is combined on the
map side), join that much smaller result to the dimension and only then sum
by the dimension's names.  Ties are broken by the name columns ascending, so
every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.functions.calendar import percent
from spinlog.functions.text import is_missing_or_blank
from spinlog.operators.star import Star


def top_k(df: DataFrame, measure: str, ties: list[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties by ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in ties]).limit(n)


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, for previews; sort first where the choice must be fixed."""
    return df.limit(n)


def counts_by_key(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows per foreign-key value (NULL keys are dropped)."""
    return fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def listens_by(fact: DataFrame, key: str, dim: DataFrame, names: list[str], broadcast_dim: bool = False) -> DataFrame:
    """Total listens per dimension attribute set, via the dimension on ``key``.

    Fact rows whose key has no dimension row do not count.
    """
    d = F.broadcast(dim) if broadcast_dim else dim
    joined = counts_by_key(fact, key).join(d.select(key, *names), key, "inner")
    return joined.groupBy(*names).agg(F.sum("_n").cast("long").alias("total_listens"))


def summary_kpis(star: Star) -> DataFrame:
    """Total listens and exact distinct user, track, artist and release keys.

    ``total_known_releases`` counts album keys, which include the keys of
    listens with a NULL or blank release.
    """
    f = star.fact
    return f.agg(
        F.count(F.lit(1)).alias("total_listens"),
        F.countDistinct("user_id").alias("total_users"),
        F.countDistinct("track_id").alias("total_tracks"),
        F.countDistinct("artist_id").alias("total_artists"),
        F.countDistinct("album_id").alias("total_known_releases"),
    )


def approx_summary_kpis(star: Star, rsd: float = 0.01) -> DataFrame:
    """Exact listen total and HyperLogLog++ estimates of the distinct counts.

    One pass with fixed-size sketches merged across tasks, so the cost does
    not grow with the number of distinct keys, and the result does not depend
    on partitioning.  ``rsd`` is the relative standard deviation.
    """
    f = star.fact
    return f.agg(
        F.count(F.lit(1)).alias("total_listens"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("total_users"),
        F.approx_count_distinct("track_id", rsd).cast("long").alias("total_tracks"),
        F.approx_count_distinct("artist_id", rsd).cast("long").alias("total_artists"),
        F.approx_count_distinct("album_id", rsd).cast("long").alias("total_known_releases"),
    )


def release_completeness(dim_album: DataFrame, total_name: str = "total_dim_album_rows") -> DataFrame:
    """Blank against real release names over release-dimension rows.

    NULL releases never reach the dimension, so they are not counted here.
    """
    missing = F.count_if(is_missing_or_blank("release_name")).cast("long")
    agg = dim_album.agg(F.count(F.lit(1)).alias(total_name), missing.alias("missing_release_rows"))
    return agg.select(
        total_name,
        "missing_release_rows",
        (F.col(total_name) - F.col("missing_release_rows")).alias("known_release_rows"),
        percent("missing_release_rows", total_name).alias("missing_release_percentage"),
    )


def top_artists(star: Star, n: int = 10) -> DataFrame:
    """Most listened artists by name, merging ids that share a name."""
    counts = listens_by(star.fact, "artist_id", star.dim_artist, ["artist_name"])
    return top_k(counts, "total_listens", ["artist_name"], n)


def top_songs(star: Star, n: int = 10) -> DataFrame:
    """Most listened (track name, credited artist) pairs from the track dimension."""
    counts = listens_by(star.fact, "track_id", star.dim_track, ["track_name", "artist_name"])
    return top_k(counts, "total_listens", ["track_name", "artist_name"], n)


def top_users(star: Star, n: int = 10) -> DataFrame:
    """Listeners with the most listens; automated accounts included."""
    counts = listens_by(star.fact, "user_id", star.dim_user, ["user_name"])
    return top_k(counts, "total_listens", ["user_name"], n)


def _release_counts(star: Star, known_only: bool) -> DataFrame:
    dim = star.dim_album.filter(
        ~is_missing_or_blank("release_name") if known_only else F.col("release_name").isNotNull()
    )
    return listens_by(star.fact, "album_id", dim, ["release_name", "artist_name"])


def top_known_releases(star: Star, n: int = 10) -> DataFrame:
    """Most listened releases with a real (non-blank) name, over all time.

    Names stay untrimmed, so 'X' and 'X ' rank separately.
    """
    return top_k(_release_counts(star, True), "total_listens", ["release_name", "artist_name"], n)


def top_releases(star: Star, n: int = 10) -> DataFrame:
    """Release ranking that keeps blank names, so '' or ' ' can rank."""
    return top_k(_release_counts(star, False), "total_listens", ["release_name", "artist_name"], n)


def listens_by_time_period(star: Star) -> DataFrame:
    """Listens per part of the day, largest first."""
    counts = listens_by(star.fact, "time_id", star.dim_time, ["time_period"], broadcast_dim=True)
    return counts.orderBy(F.col("total_listens").desc(), F.col("time_period").asc())


def listens_by_hour(star: Star) -> DataFrame:
    """Listens per observed hour of the day, in hour order."""
    counts = listens_by(star.fact, "time_id", star.dim_time, ["hour"], broadcast_dim=True)
    return counts.orderBy("hour")


def monthly_trend(star: Star) -> DataFrame:
    """Listens per calendar month, in calendar order, without gap filling."""
    counts = listens_by(star.fact, "date_id", star.dim_date, ["year", "month"])
    return counts.orderBy("year", "month")


def latest_months(trend: DataFrame, n: int = 24) -> DataFrame:
    """The last ``n`` months that have listens, ascending, with month labels."""
    last = trend.orderBy(F.col("year").desc(), F.col("month").desc()).limit(n)
    return last.withColumns(
        {
            "year_month_date": F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)),
            "year_month": F.format_string("%04d-%02d", F.col("year"), F.col("month")),
        }
    ).orderBy("year", "month")


def display_labels(report: DataFrame, name_col: str, label_col: str, order: list[str]) -> DataFrame:
    """Add '<name> - <artist>' with 'Unknown' for a NULL artist; keep the order."""
    label = F.concat(F.col(name_col), F.lit(" - "), F.coalesce(F.col("artist_name"), F.lit("Unknown")))
    return report.withColumn(label_col, label).orderBy(
        F.col("total_listens").desc(), *[F.col(c).asc_nulls_last() for c in order]
    )


def top_song_labels(star: Star, n: int = 10) -> DataFrame:
    return display_labels(top_songs(star, n), "track_name", "song_label", ["track_name", "artist_name"])


def top_release_labels(star: Star, n: int = 10) -> DataFrame:
    return display_labels(
        top_known_releases(star, n), "release_name", "release_label", ["release_name", "artist_name"]
    )
