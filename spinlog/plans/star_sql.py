"""DuckDB SQL that states what the star jobs return, used to test them.

The text reads a view named ``listens`` (and ``new_listens`` where noted) and
rebuilds staging and the star in plain SQL, so the Spark jobs can be compared
with an independent formulation.  Only tests run it.
"""

from __future__ import annotations

# Unicode White_Space as an RE2 character class.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


def staged_cte(source: str = "listens", more: str = "") -> str:
    """CTEs ``valid`` and ``staged`` over the raw view ``source``; ``more`` adds
    columns, such as ``n``, the number of a copy."""
    # listened_at is turned into a plain UTC timestamp once, in ``valid``.
    utc = "listened_at"
    ts = f"strftime({utc}, '%Y-%m-%d %H:%M:%S.%f')"
    ts_text = (
        f"(CASE WHEN {ts} LIKE '%.000000' THEN left({ts}, 19) "
        f"WHEN {ts} LIKE '%000' THEN left({ts}, 23) ELSE {ts} END || '+00')"
    )
    return f"""
valid AS (
  SELECT timezone('UTC', listened_at) AS listened_at, user_name, artist_msid, {trim_sql('artist_name')} AS artist_name, artist_mbids,
         release_msid, release_name, release_mbid, recording_msid, recording_mbid,
         {trim_sql('track_name')} AS track_name, tags
  FROM {source}
  WHERE listened_at IS NOT NULL AND user_name IS NOT NULL AND track_name IS NOT NULL
    AND artist_name IS NOT NULL AND recording_msid IS NOT NULL
    AND {trim_sql('track_name')} <> '' AND {trim_sql('artist_name')} <> ''
),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY listened_at, user_name, recording_msid, track_name, artist_name
    ORDER BY artist_msid NULLS LAST, artist_mbids NULLS LAST, release_msid NULLS LAST,
             release_name NULLS LAST, release_mbid NULLS LAST, recording_mbid NULLS LAST, tags NULLS LAST) AS n
  FROM valid
),
staged AS (
  SELECT md5({ts_text} || '|' || user_name || '|' || recording_msid || '|' || track_name || '|' || artist_name
             || '|' || CAST(n AS VARCHAR)) AS listen_id,
         listened_at, user_name, artist_msid, artist_name, artist_mbids, release_msid, release_name,
         release_mbid, recording_msid, recording_mbid, track_name, tags,
         CAST({utc} AS DATE) AS listen_date,
         CAST(hour({utc}) AS BIGINT) AS listen_hour,
         CAST(minute({utc}) AS BIGINT) AS listen_minute{more and ', ' + more}
  FROM numbered
)"""


def star_ctes(source: str = "listens") -> str:
    """CTEs for staging plus the six dimensions and the fact."""
    return staged_cte(source) + """,
dim_user AS (
  SELECT md5(user_name) AS user_id, user_name FROM (SELECT DISTINCT user_name FROM staged) u
),
dim_artist AS (
  SELECT artist_id, artist_name, artist_mbids FROM (
    SELECT md5(artist_name || '|' || coalesce(artist_mbids, '')) AS artist_id, artist_name, artist_mbids,
           row_number() OVER (PARTITION BY md5(artist_name || '|' || coalesce(artist_mbids, ''))
                              ORDER BY artist_name NULLS LAST, artist_mbids NULLS LAST) AS rn
    FROM staged) a WHERE rn = 1
),
dim_track AS (
  SELECT track_id, track_name, recording_msid, recording_mbid, artist_name, release_name FROM (
    SELECT md5(track_name || '|' || recording_msid) AS track_id, track_name, recording_msid, recording_mbid,
           artist_name, release_name,
           row_number() OVER (PARTITION BY md5(track_name || '|' || recording_msid)
                              ORDER BY track_name NULLS LAST, recording_msid NULLS LAST, recording_mbid NULLS LAST,
                                       artist_name NULLS LAST, release_name NULLS LAST) AS rn
    FROM staged) t WHERE rn = 1
),
dim_album AS (
  SELECT album_id, release_name, artist_name FROM (
    SELECT md5(release_name || '|' || artist_name) AS album_id, release_name, artist_name,
           row_number() OVER (PARTITION BY md5(release_name || '|' || artist_name)
                              ORDER BY release_name, artist_name) AS rn
    FROM staged WHERE release_name IS NOT NULL) al WHERE rn = 1
),
dim_date AS (
  SELECT CAST(strftime(listen_date, '%Y%m%d') AS BIGINT) AS date_id, listen_date AS full_date,
         CAST(day(listen_date) AS BIGINT) AS day, CAST(month(listen_date) AS BIGINT) AS month,
         strftime(listen_date, '%B') AS month_name, CAST(quarter(listen_date) AS BIGINT) AS quarter,
         CAST(year(listen_date) AS BIGINT) AS year, strftime(listen_date, '%A') AS day_of_week,
         dayofweek(listen_date) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT listen_date FROM staged) d
),
dim_time AS (
  SELECT listen_hour * 100 + listen_minute AS time_id, listen_hour AS hour, listen_minute AS minute,
         CASE WHEN listen_hour BETWEEN 5 AND 11 THEN 'Morning'
              WHEN listen_hour BETWEEN 12 AND 16 THEN 'Afternoon'
              WHEN listen_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS time_period
  FROM (SELECT DISTINCT listen_hour, listen_minute FROM staged) t
),
fact_listening_events AS (
  SELECT listen_id, md5(user_name) AS user_id, md5(track_name || '|' || recording_msid) AS track_id,
         md5(artist_name || '|' || coalesce(artist_mbids, '')) AS artist_id,
         md5(coalesce(release_name, '') || '|' || coalesce(artist_name, '')) AS album_id,
         CAST(strftime(listen_date, '%Y%m%d') AS BIGINT) AS date_id,
         listen_hour * 100 + listen_minute AS time_id, listened_at, CAST(1 AS BIGINT) AS listen_count
  FROM staged
)"""


def with_star(select: str, source: str = "listens") -> str:
    return "WITH " + star_ctes(source) + "\n" + select


def with_staged(select: str, source: str = "listens", more: str = "") -> str:
    return "WITH " + staged_cte(source, more) + "\n" + select


# The denormalized listens: every fact row with its six dimensions.
STAR_WIDE_SELECT_BODY = """
  SELECT f.listen_id, f.listened_at, f.listen_count, u.user_name, t.track_id, t.track_name,
         t.artist_name AS track_artist_name, a.artist_id, a.artist_name, al.album_id, al.release_name,
         d.date_id, d.full_date, d.day_of_week, d.is_weekend, d.month, d.year, tm.time_id, tm.hour, tm.time_period
  FROM fact_listening_events f
  LEFT JOIN dim_user u ON f.user_id = u.user_id
  LEFT JOIN dim_track t ON f.track_id = t.track_id
  LEFT JOIN dim_artist a ON f.artist_id = a.artist_id
  LEFT JOIN dim_album al ON f.album_id = al.album_id
  LEFT JOIN dim_date d ON f.date_id = d.date_id
  LEFT JOIN dim_time tm ON f.time_id = tm.time_id
"""

# The same as a further CTE named ``wide`` (to follow star_ctes).
STAR_WIDE_SELECT_CTE = f""",
wide AS ({STAR_WIDE_SELECT_BODY})
"""
