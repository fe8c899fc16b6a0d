"""Quality-check queries over a folder's raw listens.

The future-time checks compare with the run's start unless an ``as_of`` is
given; listens centuries ahead fail them by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.operators import quality as Q
from spinlog.operators import reports as R
from spinlog.operators.star import Star
from spinlog.plans.inputs import listen_star, report_star, staged_listens
from spinlog.plans.refresh import read_staged, write_star
from spinlog.plans.star_sql import trim_sql, with_star
from spinlog.session import job_dir


def stored_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Star]:
    """Staged listens and their star, written once for the many checks of a run."""
    target = job_dir(spark, "quality")
    star = write_star(staged_listens(spark, data_dir), target)
    return read_staged(spark, target), star


def staging_quality_suite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Q.staging_quality_suite(staged_listens(spark, data_dir), as_of)


def star_quality_suite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Q.star_quality_suite(stored_star(spark, data_dir)[1], as_of)


def scheduled_quality_suite(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Q.scheduled_quality_suite(stored_star(spark, data_dir)[1], as_of)


def schema_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.schema_test_suite(*stored_star(spark, data_dir))


def failed_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Q.failed_checks(star_quality_suite(spark, data_dir, as_of))


def check_status_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return Q.check_status_summary(star_quality_suite(spark, data_dir, as_of))


def quality_run_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    star = stored_star(spark, data_dir)[1]
    return Q.quality_run_summary(Q.scheduled_quality_suite(star, as_of), R.release_completeness(star.dim_album))


def duplicate_listen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_report(listen_star(spark, data_dir).fact, "listen_id")


def duplicate_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_report(report_star(spark, data_dir).dim_track, "track_id")


def _check(name: str, count_sql: str, order: int) -> str:
    return (
        f"SELECT {order} AS o, '{name}' AS check_name, CAST(({count_sql}) AS BIGINT) AS invalid_rows"
    )


def _unique(table: str, col: str) -> str:
    return f"SELECT count(*) FROM (SELECT {col} FROM {table} GROUP BY {col} HAVING count(*) > 1) d"


def _orphans(col: str, dim: str) -> str:
    return (
        f"SELECT count(*) FROM fact_listening_events f WHERE f.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col})"
    )


def _star_checks_sql() -> str:
    parts = []
    i = 0
    for t, c in [*Q.DIMENSION_KEYS, ("fact_listening_events", "listen_id")]:
        parts.append(_check(f"{t}.{c} is not null", f"SELECT count(*) FROM {t} WHERE {c} IS NULL", i))
        parts.append(_check(f"{t}.{c} is unique", _unique(t, c), i + 1))
        i += 2
    fk_null = " OR ".join(f"{k} IS NULL" for k in Q.FACT_REQUIRED_KEYS)
    parts.append(_check("fact foreign keys are not null", f"SELECT count(*) FROM fact_listening_events WHERE {fk_null}", i))
    i += 1
    for (dim, col) in Q.DIMENSION_KEYS:
        suffix = " when not null" if col == "album_id" else ""
        parts.append(_check(f"fact.{col} exists in {dim}{suffix}", _orphans(col, dim), i))
        i += 1
    parts.append(_check("listen_count equals 1", "SELECT count(*) FROM fact_listening_events WHERE listen_count IS DISTINCT FROM 1", i))
    parts.append(_check("listened_at is not in the future", "SELECT count(*) FROM fact_listening_events WHERE listened_at > timezone('UTC', now())", i + 1))
    parts.append(_check("dim_track.track_name is not blank", f"SELECT count(*) FROM dim_track WHERE track_name IS NULL OR {trim_sql('track_name')} = ''", i + 2))
    parts.append(_check("dim_artist.artist_name is not blank", f"SELECT count(*) FROM dim_artist WHERE artist_name IS NULL OR {trim_sql('artist_name')} = ''", i + 3))
    return "\nUNION ALL\n".join(parts)


STAR_QUALITY_SUITE_SQL = with_star(
    "SELECT check_name, invalid_rows, CASE WHEN invalid_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (\n"
    + _star_checks_sql()
    + "\n) c ORDER BY o"
)

CHECK_STATUS_SUMMARY_SQL = with_star(
    "SELECT status, CAST(count(*) AS BIGINT) AS number_of_checks FROM (SELECT CASE WHEN invalid_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (\n"
    + _star_checks_sql()
    + "\n) c) s GROUP BY status ORDER BY status"
)

FAILED_CHECKS_SQL = with_star(
    "SELECT check_name, invalid_rows, 'FAIL' AS status FROM (\n" + _star_checks_sql() + "\n) c WHERE invalid_rows > 0 ORDER BY o"
)

DUPLICATE_LISTEN_IDS_SQL = with_star(
    "SELECT listen_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM fact_listening_events GROUP BY listen_id "
    "HAVING count(*) > 1 ORDER BY duplicate_count DESC, listen_id LIMIT 20"
)

DUPLICATE_TRACK_IDS_SQL = with_star(
    "SELECT track_id, CAST(count(*) AS BIGINT) AS duplicate_count FROM dim_track GROUP BY track_id "
    "HAVING count(*) > 1 ORDER BY duplicate_count DESC, track_id LIMIT 20"
)


def _scheduled_checks_sql() -> str:
    parts = []
    i = 0
    for t, c in Q.DIMENSION_KEYS[:4]:
        parts.append(_check(f"{t}.{c} not null", f"SELECT count(*) FROM {t} WHERE {c} IS NULL", i))
        parts.append(_check(f"{t}.{c} unique", _unique(t, c), i + 1))
        i += 2
    parts.append(_check("dim_date.date_id unique", _unique("dim_date", "date_id"), i))
    parts.append(_check("dim_time.time_id unique", _unique("dim_time", "time_id"), i + 1))
    parts.append(_check("fact.listen_id not null", "SELECT count(*) FROM fact_listening_events WHERE listen_id IS NULL", i + 2))
    parts.append(_check("fact.listen_id unique", _unique("fact_listening_events", "listen_id"), i + 3))
    fk_null = " OR ".join(f"{k} IS NULL" for k in Q.FACT_REQUIRED_KEYS)
    parts.append(_check("fact foreign keys not null", f"SELECT count(*) FROM fact_listening_events WHERE {fk_null}", i + 4))
    i += 5
    for (dim, col) in Q.DIMENSION_KEYS:
        suffix = " when populated" if col == "album_id" else ""
        parts.append(_check(f"fact.{col} maps to {dim}{suffix}", _orphans(col, dim), i))
        i += 1
    parts.append(_check("listen_count equals 1", "SELECT count(*) FROM fact_listening_events WHERE listen_count IS DISTINCT FROM 1", i))
    parts.append(_check("listened_at not in future", "SELECT count(*) FROM fact_listening_events WHERE listened_at > timezone('UTC', now())", i + 1))
    parts.append(_check("dim_track.track_name not blank", f"SELECT count(*) FROM dim_track WHERE track_name IS NULL OR {trim_sql('track_name')} = ''", i + 2))
    parts.append(_check("dim_artist.artist_name not blank", f"SELECT count(*) FROM dim_artist WHERE artist_name IS NULL OR {trim_sql('artist_name')} = ''", i + 3))
    return "\nUNION ALL\n".join(parts)


_INFO_ROW = (
    "SELECT 100 AS o, 'dim_album.release_name metadata completeness' AS check_name, "
    f"CAST(count(*) FILTER (WHERE release_name IS NULL OR {trim_sql('release_name')} = '') AS BIGINT) AS invalid_rows FROM dim_album"
)
_SCHEDULED_SELECT = (
    "SELECT check_name, invalid_rows, CASE WHEN o = 100 THEN 'INFO' WHEN invalid_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status, "
    "CASE WHEN o = 100 THEN 'INFO' ELSE 'ERROR' END AS severity FROM (\n"
    + _scheduled_checks_sql()
    + "\nUNION ALL\n"
    + _INFO_ROW
    + "\n) c"
)
SCHEDULED_QUALITY_SUITE_SQL = with_star(_SCHEDULED_SELECT + " ORDER BY o")

QUALITY_RUN_SUMMARY_SQL = with_star(
    f""",
sched AS ({_SCHEDULED_SELECT}),
comp AS (SELECT count(*) AS total, count(*) FILTER (WHERE release_name IS NULL OR {trim_sql('release_name')} = '') AS missing FROM dim_album)
SELECT CAST((SELECT count(*) FROM sched WHERE status = 'PASS') AS BIGINT) AS passed_checks,
       CAST((SELECT count(*) FROM sched WHERE status = 'FAIL') AS BIGINT) AS failed_checks,
       CAST((SELECT sum(invalid_rows) FROM sched WHERE status = 'INFO') AS BIGINT) AS missing_release_rows_info,
       CAST(total - missing AS BIGINT) AS known_release_rows,
       CASE WHEN total = 0 THEN 0.0 ELSE round(100.0 * missing / total, 2) END AS missing_release_percentage
FROM comp"""
)

STAGING_QUALITY_SUITE_SQL = with_star(
    "SELECT check_name, invalid_rows, CASE WHEN invalid_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (\n"
    + "\nUNION ALL\n".join(
        [
            _check(
                "Required fields are not null",
                "SELECT count(*) FROM staged WHERE listen_id IS NULL OR listened_at IS NULL OR user_name IS NULL "
                "OR artist_name IS NULL OR track_name IS NULL OR recording_msid IS NULL",
                0,
            ),
            _check("listen_id is unique", _unique("staged", "listen_id"), 1),
            _check("track_name is not blank", f"SELECT count(*) FROM staged WHERE {trim_sql('track_name')} = ''", 2),
            _check("artist_name is not blank", f"SELECT count(*) FROM staged WHERE {trim_sql('artist_name')} = ''", 3),
            _check("listened_at is not in the future", "SELECT count(*) FROM staged WHERE listened_at > timezone('UTC', now())", 4),
        ]
    )
    + "\n) c ORDER BY o"
)


def _schema_tests_sql() -> str:
    tables = {"staged_listens": "staged"}
    parts = []
    i = 0
    not_null = [("staged_listens", c) for c in ["listen_id", "listened_at", "user_name", "track_name", "artist_name", "recording_msid"]]
    not_null += list(Q.DIMENSION_KEYS)
    not_null += [("dim_user", "user_name"), ("dim_artist", "artist_name"), ("dim_track", "track_name"), ("dim_date", "full_date"), ("dim_time", "hour")]
    not_null += [("fact_listening_events", c) for c in ["listen_id", "user_id", "track_id", "date_id", "listen_count"]]
    for t, c in not_null:
        parts.append(_check(f"not_null:{t}.{c}", f"SELECT count(*) FROM {tables.get(t, t)} WHERE {c} IS NULL", i))
        i += 1
    for t, c in [("staged_listens", "listen_id"), *Q.DIMENSION_KEYS, ("fact_listening_events", "listen_id")]:
        src = tables.get(t, t)
        parts.append(_check(f"unique:{t}.{c}", f"SELECT count(*) FROM (SELECT {c} FROM {src} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) d", i))
        i += 1
    for (dim, col) in Q.DIMENSION_KEYS:
        parts.append(_check(f"relationships:fact_listening_events.{col}", _orphans(col, dim), i))
        i += 1
    return "\nUNION ALL\n".join(parts)


SCHEMA_TEST_SUITE_SQL = with_star(
    "SELECT check_name, invalid_rows, CASE WHEN invalid_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (\n"
    + _schema_tests_sql()
    + "\n) c ORDER BY o"
)
