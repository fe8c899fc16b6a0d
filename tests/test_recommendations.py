"""Personal recommendations, their backtest, scores of later listens and genre
profiles. Plays and names are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from spinlog.operators.genres import listener_genre_profile
from spinlog.operators.staging import stage_listen_rows
from spinlog.plans import model_jobs
from tests.rows import at, listen, raw_frame


def test_personal_recommendations_keep_their_promises(spark, small_dir):
    rows = model_jobs.personal_recommendations(spark, small_dir).collect()
    training = model_jobs.training_dataset(spark, small_dir).select("user_name", "track_id", "artist_name").distinct().collect()
    listeners = {r.user_name for r in training}
    for kind, column in (("track", "track_id"), ("artist", "artist_name")):
        items, heard = {r[column] for r in training}, {(r.user_name, r[column]) for r in training}
        mine = [r for r in rows if r.item_type == kind]
        assert not {(r.user_name, r[column]) for r in mine} & heard
        for user in listeners:
            unheard = len(items) - sum(u == user for u, _ in heard)
            assert sorted(r["rank"] for r in mine if r.user_name == user) == list(range(1, min(10, unheard) + 1))


def test_backtest_is_one_row_of_shares(spark, small_dir):
    row = model_jobs.recommendation_backtest(spark, small_dir).first()
    assert row.evaluated_users > 0 and all(0 <= value <= 1 for value in row[1:])


def test_later_listens_are_scored_with_the_kept_encoders(spark, small_dir):
    rows = model_jobs.score_new_listens(spark, small_dir)
    new = model_jobs.FT.training_dataset(model_jobs.report_star(spark, small_dir, model_jobs.new_raw_listens))
    assert rows.count() == new.count()
    assert rows.where("NOT predicted_repeated_probability BETWEEN 0 AND 1").isEmpty()
    assert rows.where("predicted_repeated_listen <> int(predicted_repeated_probability > 0.5)").isEmpty()
    encoders = model_jobs._training_and_encoders(spark, small_dir)[1]
    vectors = model_jobs.FT.feature_vectors(new, encoders, unseen_code=-1).select("features")
    known = {r.value for r in encoders.where("feature = 'track_id'").collect()}
    unseen = new.where(~F.col("track_id").isin(*known)).count()
    assert 0 < unseen == vectors.where((F.col("features")[1] == -1) & (F.col("features")[8] == 0)).count()


def test_genres_count_once_a_listen(spark):
    tags = ["rock, Rock,rock ", ", jazz　,,", " , ", None, "rock"]
    rows = [listen(at(2024, 1, 1, i), "u", "A", None, None, "r", "T", tags=t) for i, t in enumerate(tags)]
    found = listener_genre_profile(stage_listen_rows(raw_frame(spark, rows))).collect()
    assert {r.genre: (r.total_listens, round(r.genre_share, 6)) for r in found} == {"rock": (2, 0.666667), "Rock": (1, 0.333333), "jazz": (1, 0.333333)}
