"""Structured Streaming jobs: lateness, restarts and end-of-topic closing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from spinlog.plans import stream_jobs as SJ
from spinlog.schemas import TOPIC_MESSAGE_SCHEMA
from spinlog.streaming import jobs as J
from spinlog.streaming.topic import file_topic_stream
from tests.conftest import duck

UTC = dt.timezone.utc


def _message(offset: int, minute_of_day: str, track: str = "Song") -> tuple:
    h, m = (int(x) for x in minute_of_day.split(":"))
    t = dt.datetime(2025, 7, 1, h, m, tzinfo=UTC)
    # Made-up listen message for the test.
    body = {"user_name": "u1", "track_name": track, "artist_name": "Band", "recording_msid": "r1", "listened_at": t.strftime("%Y-%m-%dT%H:%M:%SZ")}
    return (0, offset, "u1", json.dumps(body), t + dt.timedelta(seconds=1))


def _deliver(spark, landing: str, k: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"slice={k:05d}"))


def _windows(df) -> dict:
    return {r.window_start.strftime("%H:%M"): r.total_listens for r in df.collect()}


def test_late_data_restart_and_close(spark, scratch):
    landing = os.path.join(scratch, "landing")
    job = J.song_counts_job(os.path.join(scratch, "out"))
    files = [["10:00", "10:01"], ["10:30"], ["10:31"], ["10:02", "10:26"]]
    offset = 0
    for k, times in enumerate(files):
        rows = []
        for t in times:
            rows.append(_message(offset, t))
            offset += 1
        _deliver(spark, landing, k, rows)
    stream = file_topic_stream(spark, os.path.join(landing, "*"), maxFilesPerTrigger="1")
    job.run(stream)
    assert _windows(job.result(spark, J.SONG_COUNT_SCHEMA)) == {"10:00": 2}
    _deliver(spark, landing, 4, [_message(offset, "12:00")])
    job.run(file_topic_stream(spark, os.path.join(landing, "*"), maxFilesPerTrigger="1"))
    assert _windows(job.result(spark, J.SONG_COUNT_SCHEMA)) == {"10:00": 2, "10:25": 1, "10:30": 2}
    # A restart with nothing new neither loses nor repeats a window.
    job.run(file_topic_stream(spark, os.path.join(landing, "*"), maxFilesPerTrigger="1"))
    assert _windows(job.result(spark, J.SONG_COUNT_SCHEMA)) == {"10:00": 2, "10:25": 1, "10:30": 2}
    everything = spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(os.path.join(landing, "*"))
    job.close(everything, J.SONG_COUNT_SCHEMA)
    assert _windows(job.result(spark, J.SONG_COUNT_SCHEMA)) == {"10:00": 2, "10:25": 1, "10:30": 2, "12:00": 1}


ON_TIME_SQL = """
WITH valid AS ({valid}),
ordered AS (
  SELECT *, max(listened_at) OVER (ORDER BY ingested_at, kafka_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM valid
),
tagged AS (
  SELECT *, time_bucket(INTERVAL '{size}', listened_at) AS window_start FROM ordered
)
SELECT window_start, {keys}
       count(*) AS full_count,
       count(*) FILTER (WHERE seen IS NULL OR window_start + INTERVAL '{size}' > seen - INTERVAL '10 minutes') AS on_time
FROM tagged GROUP BY ALL
"""


def _valid_sql() -> str:
    body = SJ.STREAM_FILTER_VALID_SQL
    with_ingest = body.replace(
        "SELECT kafka_partition, msg_offset, value,\n         CASE WHEN",
        "SELECT kafka_partition, msg_offset, value, ingested_at,\n         CASE WHEN",
    )
    with_ingest = with_ingest.replace("SELECT kafka_partition, msg_offset, value, j,", "SELECT kafka_partition, msg_offset, value, ingested_at, j,")
    with_ingest = with_ingest.replace(
        "SELECT kafka_partition, msg_offset, value, j IS NULL AS malformed,",
        "SELECT kafka_partition, msg_offset, value, ingested_at, j IS NULL AS malformed,",
    )
    with_ingest = with_ingest.replace(
        "SELECT kafka_partition, msg_offset, user_name, track_name, artist_name, release_name, recording_msid, listened_at FROM flagged WHERE",
        "SELECT kafka_partition, msg_offset, user_name, track_name, artist_name, release_name, recording_msid, listened_at, ingested_at FROM flagged WHERE listened_at IS NOT NULL AND",
    )
    return with_ingest


def test_song_counts_obey_the_lateness_bound(spark, small_dir):
    got = SJ.stream_song_counts(spark, small_dir).collect()
    con = duck(small_dir)
    con.sql("SET TimeZone = 'UTC'")
    sql = ON_TIME_SQL.format(valid=_valid_sql().replace("WITH m AS", "WITH m0 AS").replace("FROM m\n", "FROM m0\n"), size="5 minutes", keys="track_name, artist_name,")
    # The CTE names nest inside the outer WITH.
    sql = sql.replace("WITH valid AS (WITH m0 AS", "WITH valid AS (WITH m0 AS")
    bounds = {}
    for r in con.sql(sql).fetchall():
        ws = r[0].astimezone(UTC).replace(tzinfo=None) if r[0].tzinfo else r[0]
        bounds[(ws, r[1], r[2])] = (r[4], r[3])
    seen = set()
    for r in got:
        key = (r.window_start, r.track_name, r.artist_name)
        assert key not in seen
        seen.add(key)
        lo, hi = bounds[key]
        assert lo <= r.total_listens <= hi
    for key, (lo, _) in bounds.items():
        if lo > 0:
            assert key in seen


def test_clean_and_quarantine_cover_every_message(spark, small_dir):
    import uuid

    from spinlog.session import job_dir

    out = os.path.join(job_dir(spark, "test-clean", uuid.uuid4().hex), "out")
    from spinlog.streaming.topic import TopicReplay, read_messages

    messages = read_messages(spark, os.path.join(small_dir, "listen_messages.parquet"))
    replay = TopicReplay(messages, os.path.join(out, "..", "landing"), 3)
    for k in range(replay.slices):
        replay.deliver(k)
        J.run_clean_listens(file_topic_stream(spark, replay.pattern), out)
    clean = J.read_clean_listens(spark, out)
    bad = J.read_quarantine(spark, out)
    assert clean.count() + bad.count() == messages.count()
    keys = clean.select("kafka_partition", "msg_offset").unionByName(bad.select("kafka_partition", "msg_offset"))
    assert keys.distinct().count() == messages.select("kafka_partition", "msg_offset").distinct().count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("query,sql", [
    (SJ.stream_clean_listens, SJ.STREAM_CLEAN_LISTENS_SQL),
    (SJ.stream_invalid_events, SJ.STREAM_INVALID_EVENTS_SQL),
    (SJ.stream_quarantine, SJ.STREAM_QUARANTINE_SQL),
])
def test_unwindowed_streams_equal_batch_sql(spark, small_dir, query, sql):
    from tests.frames import assert_same_as_sql

    assert_same_as_sql(query(spark, small_dir), duck(small_dir), sql)


def test_rankings_are_consistent_with_counts(spark, small_dir):
    counts = {(r.window_start, r.track_name, r.artist_name): r.total_listens for r in SJ.stream_song_counts(spark, small_dir).collect()}
    top = SJ.stream_top_songs(spark, small_dir).collect()
    per_window = {}
    for r in top:
        per_window.setdefault(r.window_start, []).append(r)
        assert counts[(r.window_start, r.track_name, r.artist_name)] == r.total_listens
    for ws, rows in per_window.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(-r.total_listens, r.track_name, r.artist_name) for r in rows]
        assert keys == sorted(keys)


def test_hourly_metrics_agree(spark, small_dir):
    comp = SJ.stream_release_completeness(spark, small_dir).collect()
    for r in comp:
        assert r.missing_release_events + r.known_release_events == r.total_events
        assert r.missing_release_percentage == round(100.0 * r.missing_release_events / r.total_events + 1e-12, 2)
    peak = SJ.stream_peak_listening(spark, small_dir).collect()
    assert peak and len({r.total_listens for r in peak}) == 1


def test_events_per_minute_obey_the_lateness_bound(spark, small_dir):
    got = SJ.stream_events_per_minute(spark, small_dir).collect()
    con = duck(small_dir)
    con.sql("SET TimeZone = 'UTC'")
    sql = ON_TIME_SQL.format(valid=_valid_sql().replace("WITH m AS", "WITH m0 AS").replace("FROM m\n", "FROM m0\n"), size="1 minute", keys="")
    bounds = {}
    for r in con.sql(sql).fetchall():
        ws = r[0].astimezone(UTC).replace(tzinfo=None) if r[0].tzinfo else r[0]
        bounds[ws] = (r[2], r[1])
    seen = set()
    for r in got:
        assert r.window_start not in seen
        seen.add(r.window_start)
        lo, hi = bounds[r.window_start]
        assert lo <= r.total_events <= hi
    assert all(ws in seen for ws, (lo, _) in bounds.items() if lo > 0)
