"""Small raw-listen tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spinlog.schemas import RAW_LISTEN_COLUMNS, RAW_LISTEN_SCHEMA

UTC = dt.timezone.utc


def at(y, mo, d, h=0, mi=0, s=0, us=0) -> dt.datetime:
    return dt.datetime(y, mo, d, h, mi, s, us, tzinfo=UTC)


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw listens from dicts; columns not given are NULL."""
    data = [tuple(r.get(c) for c in RAW_LISTEN_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_LISTEN_SCHEMA)


def listen(t, user, artist, mbids, release, recording, track, **more) -> dict:
    return {
        "listened_at": t,
        "user_name": user,
        "artist_name": artist,
        "artist_mbids": mbids,
        "release_name": release,
        "recording_msid": recording,
        "track_name": track,
        **more,
    }


def edge_rows() -> list[dict]:
    """Eight kept listens covering copies, trimming, shared keys, orphans,
    blank users and a future time, plus seven rows staging must drop."""
    base = listen(at(2024, 1, 6, 4, 59), "u1", "A", "m1", "R", "r1", "T1")
    kept = [
        base,
        dict(base),
        listen(at(2024, 1, 6, 5, 0), "u1", "\tA ", "m1", "R ", "r1", " T1"),
        listen(at(2024, 1, 8, 11, 59), "u2", "A", None, None, "r2", "T2"),
        listen(at(2024, 1, 8, 12, 0), "u2", "A", "", "", "r2", "T2"),
        listen(at(2024, 2, 29, 17, 0), "u2", "B", None, None, "r3", "T1"),
        listen(at(2024, 2, 29, 21, 0), "", "C", "m3", "S", "r3", "T1"),
        listen(at(2999, 1, 1, 20, 59), "u1", "A", "m1", "R", "r1", "T1"),
    ]
    dropped = []
    for col in ["listened_at", "user_name", "track_name", "artist_name", "recording_msid"]:
        r = dict(base)
        r[col] = None
        dropped.append(r)
    dropped.append({**base, "artist_name": "  　"})
    dropped.append({**base, "track_name": "\t"})
    return kept + dropped
