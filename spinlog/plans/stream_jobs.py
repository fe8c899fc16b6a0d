"""Listen-topic queries over a folder's archived topic export.

The windowed and stateful queries replay ``listen_messages`` in arrival
order: the export is cut into spans of ingestion time, each span lands as new
files, and the streaming job runs once per span, resuming from its checkpoint
every time, as it would after a stop.  When the export is exhausted the topic
has ended, so the still-open windows are closed.  Outputs and checkpoints go
to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spinlog.plans.inputs import raw_listens, table_path
from spinlog.plans.live_star import start_into_star
from spinlog.plans.merge import ListenStore
from spinlog.plans.star_sql import with_star
from spinlog.session import job_dir, use_utc
from spinlog.streaming import jobs as J
from spinlog.streaming import windows as W
from spinlog.streaming.alerts import read_alerts, start_alerts
from spinlog.streaming.monitor import StreamMonitor
from spinlog.streaming.parse import filter_valid, parse_listens
from spinlog.streaming.topic import TopicReplay, file_topic_stream, read_messages

REPLAY_SLICES = 4


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export as a stream. A file source takes a folder or a pattern, and
    the export may be a single file, so its path is written as a pattern."""
    path = table_path(data_dir, "listen_messages")
    return file_topic_stream(spark, f"{path[:-1]}[{path[-1]}]")


def _replay_runs(spark: SparkSession, data_dir: str, work: str, run) -> DataFrame:
    """Deliver the export span by span, running ``run(stream)`` after each."""
    messages = read_messages(spark, table_path(data_dir, "listen_messages"))
    replay = TopicReplay(messages, os.path.join(work, "landing"), REPLAY_SLICES)
    for k in range(replay.slices):
        replay.deliver(k)
        run(file_topic_stream(spark, replay.pattern))
    return messages


def _windowed(spark: SparkSession, data_dir: str, name: str, make_job, schema) -> DataFrame:
    use_utc(spark)
    work = job_dir(spark, name)
    job = make_job(os.path.join(work, "out"))
    messages = _replay_runs(spark, data_dir, work, job.run)
    job.close(messages, schema)
    return job.result(spark, schema)


def stream_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens per 5-minute window, track and artist; closed windows appended."""
    return _windowed(spark, data_dir, "stream_song_counts", J.song_counts_job, J.SONG_COUNT_SCHEMA)


def stream_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten songs of every 5-minute window."""
    return _windowed(spark, data_dir, "stream_top_songs", J.top_songs_job, J.TOP_SONGS_SCHEMA)


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten artists of every hour-long window, sliding by 5 minutes."""
    return _windowed(spark, data_dir, "stream_top_artists", J.top_artists_job, J.TOP_ARTISTS_SCHEMA)


def stream_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid listens per minute of event time."""
    return _windowed(spark, data_dir, "stream_events_per_minute", J.events_per_minute_job, J.EVENT_COUNT_SCHEMA)


def stream_peak_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour (all ties) among the hourly counts the stream kept."""
    hourly = _windowed(spark, data_dir, "stream_peak_listening", J.hourly_listens_job, J.HOURLY_SCHEMA)
    return W.peak_windows(hourly)


def stream_trending_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten named releases of every hour."""
    return _windowed(spark, data_dir, "stream_trending_releases", J.trending_releases_job, J.TRENDING_RELEASES_SCHEMA)


def stream_release_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly share of valid listens without a release name."""
    return _windowed(
        spark, data_dir, "stream_release_completeness", J.release_completeness_job, J.COMPLETENESS_SCHEMA
    )


def stream_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of unusable messages by reason over the whole topic."""
    use_utc(spark)
    work = job_dir(spark, "stream_invalid_events")
    out = os.path.join(work, "out")
    _replay_runs(spark, data_dir, work, lambda s: J.run_invalid_totals(s, out))
    return J.read_invalid_totals(spark, out)


def stream_clean_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listens of the topic (the quarantine is written beside them)."""
    use_utc(spark)
    work = job_dir(spark, "stream_clean_listens")
    out = os.path.join(work, "out")
    _replay_runs(spark, data_dir, work, lambda s: J.run_clean_listens(s, out))
    return J.read_clean_listens(spark, out)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine the clean-listen stream writes: every unusable message
    with its raw body and first reason."""
    use_utc(spark)
    work = job_dir(spark, "stream_quarantine")
    out = os.path.join(work, "out")
    _replay_runs(spark, data_dir, work, lambda s: J.run_clean_listens(s, out))
    return J.read_quarantine(spark, out)


def stream_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from ``listens``, bring the topic's listens into it and
    return the fact table of both."""
    use_utc(spark)
    work = job_dir(spark, "stream_into_star")
    store = ListenStore(spark, os.path.join(work, "star"))
    store.rebuild(raw_listens(spark, data_dir))
    start_into_star(_topic(spark, data_dir), store, os.path.join(work, "_checkpoint")).awaitTermination()
    return store.star().fact


def run_stream_monitor(spark: SparkSession, data_dir: str, continuous: bool = False) -> DataFrame:
    """Keep the dashboard's nine tables from the topic and return their sizes.
    With ``continuous`` the job runs until its streams are stopped."""
    use_utc(spark)
    monitor = StreamMonitor(spark, job_dir(spark, "run_stream_monitor"))
    topic = _topic(spark, data_dir)
    if continuous:
        for query in monitor.start(topic):
            query.awaitTermination()
    else:
        monitor.catch_up(topic)
        monitor.close()
    return monitor.total_rows()


def stream_activity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows in which a song or the whole traffic was listened to
    far more than usual."""
    use_utc(spark)
    work = job_dir(spark, "stream_activity_alerts")
    songs, traffic = J.song_counts_job(os.path.join(work, "songs")), J.traffic_job(os.path.join(work, "traffic"))
    for job in (songs, traffic):
        job.run(_topic(spark, data_dir))
    start_alerts(spark, songs.stream_table, traffic.stream_table, work).awaitTermination()
    return read_alerts(spark, work)


def stream_parse_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message parsed into the six listen fields (batch read)."""
    use_utc(spark)
    return parse_listens(read_messages(spark, table_path(data_dir, "listen_messages")))


def stream_filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed messages that pass the stream's validity filter (batch read)."""
    use_utc(spark)
    return filter_valid(parse_listens(read_messages(spark, table_path(data_dir, "listen_messages"))))


# ---- DuckDB statements of the queries whose result is fixed by the topic ----

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_PARSED_CTE = f"""WITH m AS (
  SELECT kafka_partition, msg_offset, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT' THEN CAST(value AS JSON) END AS j
  FROM listen_messages
),
f AS (
  SELECT kafka_partition, msg_offset, value, j,
         j->>'user_name' AS user_name, j->>'track_name' AS track_name, j->>'artist_name' AS artist_name,
         j->>'release_name' AS release_name, j->>'recording_msid' AS recording_msid,
         json_type(j->'listened_at') AS at_type, j->>'listened_at' AS at_text
  FROM m
),
parsed AS (
  SELECT kafka_partition, msg_offset, value, j IS NULL AS malformed, user_name, track_name, artist_name, release_name, recording_msid,
         timezone('UTC', CASE WHEN at_type = 'VARCHAR' AND regexp_matches(at_text, '{_ISO}') THEN TRY_CAST(at_text AS TIMESTAMPTZ)
              WHEN at_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN to_timestamp(CAST(at_text AS DOUBLE)) END) AS listened_at,
         at_type
  FROM f
),
flagged AS (
  SELECT *, malformed OR coalesce(at_type = 'VARCHAR' AND listened_at IS NULL, false) AS parse_error FROM parsed
),
reasons AS (
  SELECT *, CASE
    WHEN malformed THEN 'malformed_message'
    WHEN parse_error THEN 'unparsable_listened_at'
    WHEN listened_at IS NULL THEN 'missing_listened_at'
    WHEN user_name IS NULL THEN 'missing_user_name'
    WHEN recording_msid IS NULL THEN 'missing_recording_msid'
    WHEN track_name IS NULL OR trim(track_name, ' ') = '' THEN 'blank_track_name'
    WHEN artist_name IS NULL OR trim(artist_name, ' ') = '' THEN 'blank_artist_name'
  END AS reason FROM flagged
)
"""
_COLS = "kafka_partition, msg_offset, user_name, track_name, artist_name, release_name, recording_msid, listened_at"
_VALID = (
    "user_name IS NOT NULL AND recording_msid IS NOT NULL AND track_name IS NOT NULL AND trim(track_name, ' ') <> '' "
    "AND artist_name IS NOT NULL AND trim(artist_name, ' ') <> ''"
)

STREAM_PARSE_LISTENS_SQL = _PARSED_CTE + f"SELECT {_COLS}, parse_error FROM flagged"
STREAM_FILTER_VALID_SQL = _PARSED_CTE + f"SELECT {_COLS} FROM flagged WHERE {_VALID}"
STREAM_CLEAN_LISTENS_SQL = _PARSED_CTE + f"SELECT {_COLS} FROM reasons WHERE reason IS NULL"
STREAM_QUARANTINE_SQL = _PARSED_CTE + "SELECT kafka_partition, msg_offset, value, reason FROM reasons WHERE reason IS NOT NULL"
STREAM_INVALID_EVENTS_SQL = (
    _PARSED_CTE + "SELECT reason, CAST(count(*) AS BIGINT) AS invalid_events FROM reasons WHERE reason IS NOT NULL GROUP BY reason"
)

_LIVE_AND_HISTORY = """(
  SELECT * FROM listens UNION ALL BY NAME
  SELECT timezone('UTC', listened_at) AS listened_at, user_name, artist_name, release_name, recording_msid, track_name FROM (""" + STREAM_CLEAN_LISTENS_SQL + """)
) live_and_history"""
STREAM_INTO_STAR_SQL = with_star("SELECT * FROM fact_listening_events", source=_LIVE_AND_HISTORY)
