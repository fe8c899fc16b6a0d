"""Alerts on unusual activity: traffic spikes and songs that suddenly take off.

Every song, and the traffic as a whole, has its own usual count of listens per
window, kept as streaming state: a mean in which a window's weight halves every
few windows. A closed window whose count is far above that mean raises an alert.
Windows without listens have no row; they lower the mean all the same.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spinlog.streaming import sinks

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("total_listens", T.LongType()),
        T.StructField("usual_listens", T.DoubleType()),
    ]
)
_STATE = "usual double, weight double, last long"
TRAFFIC, SONG = "traffic_spike", "viral_song"


def raise_alerts(counts: DataFrame, window_seconds: int = 300, half_life: float = 6, deviations: float = 3, least: int = 5, warm_up: int = 6) -> DataFrame:
    """Alerts from ``alert`` (what a row would be an alert of), ``track_name``,
    ``artist_name``, ``window_start`` and ``total_listens`` of closed windows.

    A count is unusual if it is at least ``least`` and exceeds the usual count by
    ``deviations`` times the square root a steady source would vary by. Traffic
    is judged after ``warm_up`` windows; a song may be new."""
    keep = 0.5 ** (1 / half_life)

    def judge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        usual, weight, last = state.get if state.exists else (0.0, 0.0, None)
        found = []
        rows = pd.concat(list(frames)).sort_values("window_start")
        for start, total in zip(rows["window_start"], rows["total_listens"]):
            window = int(start.timestamp()) // window_seconds
            # Songs are silent before their first listen, and so are gaps.
            passed = 1 if last is None else max(1, window - last)
            usual, weight = usual * keep ** (passed - 1), 1 - (1 - weight) * keep ** (passed - 1)
            ready = key[0] == SONG or weight >= 1 - keep**warm_up - 1e-9
            expected = usual if key[0] == SONG or not weight else usual / weight
            if ready and total >= least and total > expected + deviations * math.sqrt(max(expected, 1)):
                found.append((*key, start, total, expected))
            usual, weight = usual * keep + total * (1 - keep), 1 - (1 - weight) * keep
            last = window if last is None else max(last, window)
        state.update((float(usual), float(weight), last))
        yield pd.DataFrame(found, columns=ALERT_SCHEMA.names)

    keyed = counts.groupBy("alert", "track_name", "artist_name")
    return keyed.applyInPandasWithState(judge, ALERT_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout)


def start_alerts(spark: SparkSession, song_counts: str, traffic_counts: str, out: str, available_now: bool = True) -> StreamingQuery:
    """Follow two tables of closed windows, listens by song and listens in all,
    and append alerts to ``out``."""
    count = "window_start timestamp, window_end timestamp"
    songs = spark.readStream.schema(f"{count}, track_name string, artist_name string, total_listens long").parquet(song_counts)
    traffic = spark.readStream.schema(f"{count}, total_listens long").parquet(traffic_counts)
    none = F.lit("")
    counts = songs.select(F.lit(SONG).alias("alert"), "track_name", "artist_name", "window_start", "total_listens").union(
        traffic.select(F.lit(TRAFFIC), none, none, "window_start", "total_listens")
    )
    return sinks.append_to_table(raise_alerts(counts), os.path.join(out, "alerts"), os.path.join(out, "_checkpoint"), available_now)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_or_empty(spark, os.path.join(out, "alerts"), ALERT_SCHEMA)
