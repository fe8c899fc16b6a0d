"""The live star, the dashboard monitor and activity alerts, stopped and started
again. Messages and listens are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from spinlog.operators.staging import stage_listens
from spinlog.operators.star import STAR_TABLES, read_star, star_from_staged
from spinlog.plans.live_star import live_listens, start_into_star
from spinlog.plans.merge import ListenStore
from spinlog.schemas import TOPIC_MESSAGE_SCHEMA
from spinlog.streaming.alerts import SONG, TRAFFIC, read_alerts, start_alerts
from spinlog.streaming.monitor import StreamMonitor
from spinlog.streaming.parse import classify_messages, parse_listens
from spinlog.streaming.topic import file_topic_stream, read_messages
from tests.frames import spark_rows
from tests.rows import at, edge_rows, listen, raw_frame


def message(offset: int, time: dt.datetime, track: str = "Song", user: str | None = "u1", **body) -> tuple:
    value = {"user_name": user, "track_name": track, "artist_name": "A", "release_name": "R", "recording_msid": "r1", "listened_at": time.strftime("%Y-%m-%dT%H:%M:%SZ"), **body}
    return (0, offset, user, json.dumps(value), time + dt.timedelta(seconds=1))


def deliver(spark, landing: str, k: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={k}"))


def test_live_star_equals_one_build_over_everything(spark, scratch):
    history = [*edge_rows(), listen(at(2024, 1, 6, 4, 59), "u1", "A", None, "R", "r1", "Song")]
    landing, topic = os.path.join(scratch, "landing"), os.path.join(scratch, "landing", "*")
    again = at(2024, 1, 6, 4, 59)
    batches = [
        [message(0, again), message(1, again, " Song "), message(2, at(2025, 7, 1), user=None)],
        # The same listen delivered again is a batch of its own and a further copy.
        [message(3, again)],
        [message(4, again)],
        [message(5, at(2023, 5, 5), "Late"), message(6, at(2025, 7, 2), "\t"), (0, 7, None, "{cut", again)],
    ]
    store = ListenStore(spark, os.path.join(scratch, "star"))
    store.rebuild(raw_frame(spark, history))
    for k, rows in enumerate(batches):
        deliver(spark, landing, k, rows)
        start_into_star(file_topic_stream(spark, topic), store, os.path.join(scratch, "_checkpoint")).awaitTermination()
    before = store.current_version()
    start_into_star(file_topic_stream(spark, topic), store, os.path.join(scratch, "_checkpoint")).awaitTermination()
    assert store.current_version() == before == len(batches)

    live = live_listens(classify_messages(read_messages(spark, topic)))
    whole = star_from_staged(stage_listens(raw_frame(spark, history).unionByName(live)))
    for table in STAR_TABLES:
        assert spark_rows(getattr(store.star(), "fact" if table.startswith("fact") else table)) == spark_rows(getattr(whole, "fact" if table.startswith("fact") else table)), table


def test_a_repeated_batch_is_merged_once(spark, scratch):
    store = ListenStore(spark, os.path.join(scratch, "star"))
    store.rebuild(raw_frame(spark, edge_rows()))
    rows = raw_frame(spark, edge_rows()[:1])
    counts = [store.merge(rows, batch_id=name).fact.count() for name in ("stream#0", "stream#0", "stream#1")]
    assert counts == [9, 9, 10]


def test_a_replaced_delivery_leaves_no_rows(spark, scratch):
    store = ListenStore(spark, os.path.join(scratch, "star"))
    history, first, second = (raw_frame(spark, [listen(at(2024, 1, d), "u", "A", None, None, "r", "T")]) for d in (1, 2, 3))
    for later in (first, second, second):
        store.rebuild(history, later=later)
        store.merge(later)
        assert {r.date_id for r in store.star().fact.collect()} == {20240101, 20240102 if later is first else 20240103}


def _windows(monitor: StreamMonitor, table: str) -> list:
    return [r.window_start for r in monitor.table(table).select("window_start").distinct().collect()]


def test_monitor_keeps_exact_tables_over_restarts(spark, scratch):
    landing, topic = os.path.join(scratch, "landing"), os.path.join(scratch, "landing", "*")
    hour = lambda h, m=0: at(2025, 7, 1, h, m)
    monitor = StreamMonitor(spark, os.path.join(scratch, "tables"))
    deliver(spark, landing, 0, [message(0, hour(9)), message(1, hour(9, 1)), (0, 2, None, "", hour(9))])
    monitor.catch_up(file_topic_stream(spark, topic))
    deliver(spark, landing, 1, [message(3, hour(12)), message(4, hour(12), " ")])
    queries = monitor.start(file_topic_stream(spark, topic))
    deliver(spark, landing, 2, [message(5, hour(15)), message(6, hour(15), user=None)])
    monitor.stop(queries)
    assert not any(query.isActive for query in queries)
    monitor = StreamMonitor(spark, os.path.join(scratch, "tables"))
    monitor.catch_up(file_topic_stream(spark, topic))
    monitor.close()
    sizes = {r.table_name: r.total_rows for r in monitor.total_rows().collect()}
    assert sizes == {
        "raw_messages": 7, "clean_listens": 4, "quarantine": 3, "invalid_events": 3, "top_songs": 3,
        "top_artists": 36, "events_per_minute": 4, "peak_listening": 3, "trending_releases": 3,
    }
    assert {r.reason: r.invalid_events for r in monitor.table("invalid_events").collect()} == {"malformed_message": 1, "blank_track_name": 1, "missing_user_name": 1}
    assert sorted(_windows(monitor, "peak_listening")) == sorted({r.window_start for r in monitor.table("trending_releases").collect()})


def test_alerts_on_a_spike_and_a_new_song(spark, scratch):
    songs, traffic = os.path.join(scratch, "songs"), os.path.join(scratch, "traffic")
    start = lambda i: at(2025, 7, 1) + dt.timedelta(minutes=5 * i)
    span = lambda i: (start(i), start(i + 1))
    columns = "window_start timestamp, window_end timestamp"

    def close(windows: dict[int, int], song_windows: dict[int, tuple[str, int]]) -> None:
        spark.createDataFrame([(*span(i), n) for i, n in windows.items()], f"{columns}, total_listens long").write.mode("append").parquet(traffic)
        rows = [(*span(i), track, "A", n) for i, (track, n) in song_windows.items()]
        spark.createDataFrame(rows, f"{columns}, track_name string, artist_name string, total_listens long").write.mode("append").parquet(songs)
        start_alerts(spark, songs, traffic, scratch).awaitTermination()

    close({i: 100 + i % 3 for i in range(20)}, {i: ("steady", 4) for i in range(20)})
    assert read_alerts(spark, scratch).count() == 0
    # The usual counts are remembered over the restart.
    close({20: 180, 21: 101}, {20: ("steady", 5), 21: ("viral", 30)})
    found = {(r.alert, r.track_name, r.total_listens): r.usual_listens for r in read_alerts(spark, scratch).collect()}
    assert found.keys() == {(TRAFFIC, "", 180), (SONG, "viral", 30)}
    assert found[TRAFFIC, "", 180] == pytest.approx(101, abs=1) and found[SONG, "viral", 30] == 0


@pytest.mark.parametrize("at_text", ["NaN", '"0000-05-05T00:00:00Z"', '"0001-01-01T00:00:00+02:00"'])
def test_values_that_are_no_times(spark, at_text):
    row = parse_listens(spark.createDataFrame([(0, 0, None, f'{{"listened_at": {at_text}}}', at(2025, 7, 1))], TOPIC_MESSAGE_SCHEMA)).first()
    assert row.parse_error and row.listened_at is None
