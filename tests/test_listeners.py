"""Plays, catalogue ids, retention and year reviews on a few made-up listens."""

from __future__ import annotations

import datetime as dt
from spinlog.operators.listeners import listener_retention, listener_year_review
from spinlog.operators.staging import stage_listen_rows, stage_listens
from tests.rows import at, listen, raw_frame


def play(t: dt.datetime, user: str = "u", track: str = "T", artist: str = "A", **more) -> dict:
    return listen(t, user, artist, None, None, "r", track, **more)


def test_retention_and_year_review(spark):
    rows = [play(at(2023, 12, 31), artist="B"), play(at(2024, 2, 1), artist="B"), play(at(2024, 2, 1), artist="A"), play(at(2023, 12, 1), user="v"), play(at(1970, 1, 1), user="w"), play(at(2999, 1, 1), user="w")]
    staged = stage_listen_rows(raw_frame(spark, rows))
    assert [tuple(r)[1:] for r in listener_retention(staged).orderBy("months_since_start").collect()] == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]
    reviews = {(r.user_name, r.year): r for r in listener_year_review(staged).collect()}
    assert sorted(reviews) == [("u", 2023), ("u", 2024), ("v", 2023)]
    last = reviews["u", 2024]
    assert (last.total_listens, last.active_days, last.total_artists, last.new_artists, last.top_artist_name, last.top_track_artist_name, last.top_release_name) == (2, 1, 2, 1, "A", "A", None)
    assert listener_retention(staged, as_of=at(1999, 1, 1)).count() == 0
