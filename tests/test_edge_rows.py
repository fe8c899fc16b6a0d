"""Hand-worked results on a few edge-case listens."""

from __future__ import annotations

from pyspark.sql import functions as F

from spinlog.operators import quality as Q
from spinlog.operators import reports as R
from spinlog.operators.staging import rejected_raw_listens, stage_listens
from spinlog.operators.star import star_from_staged
from tests.rows import at, edge_rows, raw_frame


def _star(spark):
    raw = raw_frame(spark, edge_rows())
    staged = stage_listens(raw)
    return raw, staged, star_from_staged(staged)


def test_staging_keeps_copies_and_trims(spark):
    raw, staged, _ = _star(spark)
    rows = staged.collect()
    assert len(rows) == 8
    assert len({r.listen_id for r in rows}) == 8
    assert {r.artist_name for r in rows} == {"A", "B", "C"}
    assert {r.track_name for r in rows} == {"T1", "T2"}
    # Release names are not trimmed.
    assert "R " in {r.release_name for r in rows}
    assert rejected_raw_listens(raw).count() == 7
    reasons = [r.reason for r in rejected_raw_listens(raw).orderBy("reason").collect()]
    assert sorted(reasons) == sorted(
        [
            "missing_listened_at",
            "missing_user_name",
            "missing_track_name",
            "missing_artist_name",
            "missing_recording_msid",
            "blank_artist_name",
            "blank_track_name",
        ]
    )


def test_copies_are_numbered_and_ids_are_stable(spark):
    _, staged, _ = _star(spark)
    ids1 = sorted(r.listen_id for r in staged.collect())
    ids2 = sorted(r.listen_id for r in staged.repartition(3).collect())
    assert ids1 == ids2
    import hashlib

    expected = {hashlib.md5(f"2024-01-06 04:59:00+00|u1|r1|T1|A|{n}".encode()).hexdigest() for n in (1, 2)}
    assert expected <= set(ids1)


def test_dim_artist_prefers_empty_ids_over_null(spark):
    _, _, star = _star(spark)
    a = {(r.artist_name, r.artist_mbids) for r in star.dim_artist.collect()}
    assert ("A", "") in a and ("A", None) not in a


def test_reports(spark):
    _, _, star = _star(spark)
    kpis = R.summary_kpis(star).first()
    assert tuple(kpis) == (8, 3, 3, 4, 5)
    comp = R.release_completeness(star.dim_album).first()
    assert tuple(comp) == (4, 1, 3, 25.0)
    assert [tuple(r) for r in R.top_artists(star).collect()] == [("A", 6), ("B", 1), ("C", 1)]
    assert sorted(tuple(r) for r in R.top_songs(star).collect()) == sorted([("T1", "A", 4), ("T1", "B", 2), ("T2", "A", 2)])
    assert [tuple(r) for r in R.top_known_releases(star).collect()] == [("R", "A", 3), ("R ", "A", 1), ("S", "C", 1)]
    assert ("", "A", 2) in [tuple(r) for r in R.top_releases(star).collect()]
    assert [tuple(r) for r in R.listens_by_time_period(star).collect()] == [
        ("Night", 3),
        ("Evening", 2),
        ("Morning", 2),
        ("Afternoon", 1),
    ]
    for report in (R.listens_by_time_period(star), R.listens_by_hour(star), R.monthly_trend(star)):
        assert report.agg(F.sum("total_listens")).first()[0] == 8


def test_star_suite_fails_exactly_two_checks(spark):
    _, _, star = _star(spark)
    results = Q.star_quality_suite(star, as_of=at(2026, 1, 1)).collect()
    assert len(results) == 25
    failed = {r.check_name: r.invalid_rows for r in results if r.status == "FAIL"}
    assert failed == {"fact.album_id exists in dim_album when not null": 1, "listened_at is not in the future": 1}


def test_empty_input(spark):
    raw = raw_frame(spark, [])
    staged = stage_listens(raw)
    star = star_from_staged(staged)
    assert staged.count() == 0
    assert tuple(R.summary_kpis(star).first()) == (0, 0, 0, 0, 0)
    assert tuple(R.release_completeness(star.dim_album).first()) == (0, 0, 0, 0.0)
    assert R.top_artists(star).count() == 0
    assert {r.status for r in Q.star_quality_suite(star).collect()} == {"PASS"}


def test_large_copy_groups_are_numbered_in_slices(spark):
    from spinlog.operators.staging import number_copies, trim_names

    # One listen sent 7 times and another twice, plus a near copy that sorts
    # between them by release name.
    base = edge_rows()[0]
    rows = [dict(base) for _ in range(7)] + [{**base, "release_name": "Q"}] + [{**base, "release_name": None}] * 2
    valid = trim_names(raw_frame(spark, rows))
    whole = sorted((r.release_name or "~", r.copy_number) for r in number_copies(valid).collect())
    sliced = sorted((r.release_name or "~", r.copy_number) for r in number_copies(valid, slice_size=2).collect())
    assert whole == sliced
    assert [n for _, n in whole] == list(range(1, 11))
    assert whole[0] == ("Q", 1) and whole[-1] == ("~", 10)
