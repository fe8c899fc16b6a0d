"""Dashboard and business-report queries over a folder's raw listens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators import reports as R
from spinlog.plans.inputs import report_star
from spinlog.plans.star_sql import trim_sql, with_star


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.summary_kpis(report_star(spark, data_dir))


SUMMARY_KPIS_SQL = with_star(
    "SELECT CAST(count(*) AS BIGINT) AS total_listens, CAST(count(DISTINCT user_id) AS BIGINT) AS total_users, "
    "CAST(count(DISTINCT track_id) AS BIGINT) AS total_tracks, CAST(count(DISTINCT artist_id) AS BIGINT) AS total_artists, "
    "CAST(count(DISTINCT album_id) AS BIGINT) AS total_known_releases FROM fact_listening_events"
)


def approx_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_summary_kpis(report_star(spark, data_dir))


def release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.release_completeness(report_star(spark, data_dir).dim_album)


_MISSING = f"(release_name IS NULL OR {trim_sql('release_name')} = '')"
RELEASE_COMPLETENESS_SQL = with_star(
    f"""SELECT total_dim_album_rows, missing_release_rows, total_dim_album_rows - missing_release_rows AS known_release_rows,
       CASE WHEN total_dim_album_rows = 0 THEN 0.0
            ELSE round(100.0 * missing_release_rows / total_dim_album_rows, 2) END AS missing_release_percentage
FROM (SELECT CAST(count(*) AS BIGINT) AS total_dim_album_rows,
             CAST(count(*) FILTER (WHERE {_MISSING}) AS BIGINT) AS missing_release_rows FROM dim_album) x"""
)


def ranking_select(join: str, names: str, where: str = "", n: int = 10) -> str:
    order = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in names.split(","))
    return (
        f"SELECT {names}, CAST(count(*) AS BIGINT) AS total_listens FROM fact_listening_events f {join} {where} "
        f"GROUP BY {names} ORDER BY total_listens DESC, {order} LIMIT {n}"
    )


def _ranking_sql(join: str, names: str, where: str = "", n: int = 10) -> str:
    return with_star(ranking_select(join, names, where, n))


RANKING_PARTS = {
    "top_artists": ("JOIN dim_artist a ON f.artist_id = a.artist_id", "a.artist_name", ""),
    "top_songs": ("JOIN dim_track t ON f.track_id = t.track_id", "t.track_name, t.artist_name", ""),
    "top_users": ("JOIN dim_user u ON f.user_id = u.user_id", "u.user_name", ""),
    "top_known_releases": (
        "JOIN dim_album al ON f.album_id = al.album_id",
        "al.release_name, al.artist_name",
        f"WHERE al.release_name IS NOT NULL AND {trim_sql('al.release_name')} <> ''",
    ),
}


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_artists(report_star(spark, data_dir))


TOP_ARTISTS_SQL = _ranking_sql("JOIN dim_artist a ON f.artist_id = a.artist_id", "a.artist_name")


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_songs(report_star(spark, data_dir))


TOP_SONGS_SQL = _ranking_sql("JOIN dim_track t ON f.track_id = t.track_id", "t.track_name, t.artist_name")


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_users(report_star(spark, data_dir))


TOP_USERS_SQL = _ranking_sql("JOIN dim_user u ON f.user_id = u.user_id", "u.user_name")


def top_known_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_known_releases(report_star(spark, data_dir))


TOP_KNOWN_RELEASES_SQL = _ranking_sql(
    "JOIN dim_album al ON f.album_id = al.album_id",
    "al.release_name, al.artist_name",
    f"WHERE al.release_name IS NOT NULL AND {trim_sql('al.release_name')} <> ''",
)


def top_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_releases(report_star(spark, data_dir))


TOP_RELEASES_SQL = _ranking_sql(
    "JOIN dim_album al ON f.album_id = al.album_id", "al.release_name, al.artist_name", "WHERE al.release_name IS NOT NULL"
)


def listens_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listens_by_time_period(report_star(spark, data_dir))


LISTENS_BY_TIME_PERIOD_SQL = with_star(
    "SELECT tm.time_period, CAST(count(*) AS BIGINT) AS total_listens FROM fact_listening_events f "
    "JOIN dim_time tm ON f.time_id = tm.time_id GROUP BY tm.time_period ORDER BY total_listens DESC, time_period"
)


def listens_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.listens_by_hour(report_star(spark, data_dir))


LISTENS_BY_HOUR_SQL = with_star(
    "SELECT tm.hour, CAST(count(*) AS BIGINT) AS total_listens FROM fact_listening_events f "
    "JOIN dim_time tm ON f.time_id = tm.time_id GROUP BY tm.hour ORDER BY tm.hour"
)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_trend(report_star(spark, data_dir))


MONTHLY_TREND_SELECT = (
    "SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS total_listens FROM fact_listening_events f "
    "JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.year, d.month"
)
MONTHLY_TREND_SQL = with_star(MONTHLY_TREND_SELECT + " ORDER BY year, month")


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_months(R.monthly_trend(report_star(spark, data_dir)))


LATEST_MONTHS_SQL = with_star(
    f"""SELECT year, month, total_listens, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS year_month_date,
       printf('%04d-%02d', year, month) AS year_month
FROM ({MONTHLY_TREND_SELECT} ORDER BY year DESC, month DESC LIMIT 24) m ORDER BY year, month"""
)


def top_song_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_song_labels(report_star(spark, data_dir))


def top_release_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_release_labels(report_star(spark, data_dir))


def _labelled(sql: str, name: str, label: str) -> str:
    body = sql[len("WITH "):]
    ctes, select = body.rsplit("\nSELECT", 1)
    return (
        f"WITH {ctes},\nranked AS (SELECT{select})\n"
        f"SELECT *, {name} || ' - ' || coalesce(artist_name, 'Unknown') AS {label} FROM ranked "
        f"ORDER BY total_listens DESC, {name} NULLS LAST, artist_name NULLS LAST"
    )


TOP_SONG_LABELS_SQL = _labelled(TOP_SONGS_SQL, "track_name", "song_label")
TOP_RELEASE_LABELS_SQL = _labelled(TOP_KNOWN_RELEASES_SQL, "release_name", "release_label")
