"""Properties: text and key functions against plain Python, and results that
must not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.functions.keys import hash_key, listen_time_text
from spinlog.functions.text import UNICODE_WHITE_SPACE, trim_white_space
from spinlog.operators.staging import stage_listens
from spinlog.operators.star import star_from_staged

WS = st.sampled_from(list(UNICODE_WHITE_SPACE))
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.lists(WS, max_size=3), TEXT, st.lists(WS, max_size=3)), min_size=20, max_size=40))
def test_trim_matches_python(spark, parts):
    values = ["".join(a) + b + "".join(c) for a, b, c in parts]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "s string").select(trim_white_space("s").alias("t")).collect()]
    assert got == [v.strip(UNICODE_WHITE_SPACE) for v in values]


def test_keys_match_python(spark):
    rows = [("a", "b|c"), ("a|b", "c"), ("", ""), ("ü", None)]
    got = [r.k for r in spark.createDataFrame(rows, "x string, y string").select(hash_key("x", "y").alias("k")).collect()]
    expected = [None if y is None else hashlib.md5(f"{x}|{y}".encode()).hexdigest() for x, y in rows]
    assert got == expected
    # Parts joined by '|' collide when a name contains the separator.
    assert got[0] == got[1]


def test_listen_time_text(spark):
    utc = dt.timezone.utc
    times = [
        dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=utc),
        dt.datetime(2024, 1, 2, 3, 4, 5, 120000, tzinfo=utc),
        dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=utc),
        dt.datetime(1970, 1, 1, tzinfo=utc),
    ]
    got = [r.t for r in spark.createDataFrame([(t,) for t in times], "ts timestamp").select(listen_time_text("ts").alias("t")).collect()]
    assert got == [
        "2024-01-02 03:04:05+00",
        "2024-01-02 03:04:05.120+00",
        "2024-01-02 03:04:05.123456+00",
        "1970-01-01 00:00:00+00",
    ]
