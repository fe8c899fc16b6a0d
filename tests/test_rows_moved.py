"""Jobs move, store and hold no more of the listens than they need."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from spinlog.operators import features, staging
from spinlog.operators.key_marks import part_by_marks
from spinlog.operators.ranking import ordered_positions
from spinlog.plans import merge, model_jobs
from tests.rows import edge_rows, raw_frame


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_category_codes_read_stored_training_rows(spark, scratch):
    raw_frame(spark, edge_rows()).write.parquet(os.path.join(scratch, "listens.parquet"))
    files = model_jobs.category_codes(spark, scratch).inputFiles()
    assert files and all("/training_rows/" in f for f in files)


def test_split_sorts_only_rows_at_the_border(spark, monkeypatch):
    moved = []

    def positions(rows, *args, **options):
        moved.append(rows.count())
        return ordered_positions(rows, *args, **options)

    monkeypatch.setattr(features, "ordered_positions", positions)
    keys = [F.lit("x").alias(c) for c in features.ROW_KEY_COLUMNS[1:]]
    # 1,000 listeners with one row each, and one listener with ten equal rows.
    rows = spark.range(1010).select(F.least("id", F.lit(1000)).cast("string").alias("user_name"), *keys, (F.col("id") >= 1000).cast("int").alias("repeated_listen"))
    split = features.stratified_split(rows, 0.2, 42)
    assert {(r[0], r[1]): r[2] for r in split.groupBy("repeated_listen", "is_test").count().collect()} == {(0, True): 200, (0, False): 800, (1, True): 2, (1, False): 8}
    assert len(moved) == 1 and moved[0] < 30


def test_only_rows_with_a_marked_key_are_picked(spark):
    rows = spark.range(2000).select("id", F.when(F.col("id") > 0, F.xxhash64("id")).alias("key"))
    near, far = part_by_marks(rows, rows.where("id % 100 = 0").select("key"), "key")
    assert near.columns == far.columns == ["id", "key"]
    picked = {r.id for r in near.collect()}
    assert {*range(100, 2000, 100)} <= picked and 0 not in picked and len(picked) < 30
    assert {r.id for r in far.collect()} == {*range(2000)} - picked
    # A bitmap that is full picks all keys, so none is lost.
    assert part_by_marks(rows, rows.select("key"), "key", bits=6)[0].count() == 1999


def test_listens_without_copies_are_numbered_in_place(spark, monkeypatch):
    parts = []

    def part(*args):
        parts.extend(part_by_marks(*args))
        return parts

    monkeypatch.setattr(staging, "part_by_marks", part)
    one = {"listened_at": F.timestamp_seconds("id"), "user_name": F.lit("u"), "recording_msid": F.lit("r"), "track_name": F.lit("t"), "artist_name": F.lit("a")}
    rows = spark.range(1000).union(spark.range(5))
    rows = rows.select(*[one.get(c, F.lit(None).cast("string")).alias(c) for c in staging.RAW_LISTEN_COLUMNS])
    numbered = staging.number_copies(rows).groupBy("copy_number").count().collect()
    assert sorted(map(tuple, numbered)) == [(1, 1000), (2, 5)]
    assert parts[0].count() == 10 and parts[1].count() == 995


def test_merge_leaves_listens_without_new_copies_in_place(spark, scratch, monkeypatch):
    near = []

    def part(*args):
        parts = part_by_marks(*args)
        near.append(parts[0].count())
        return parts

    monkeypatch.setattr(merge, "part_by_marks", part)
    one = edge_rows()[0]
    store = merge.ListenStore(spark, scratch)
    store.rebuild(raw_frame(spark, [{**one, "user_name": f"user {i}"} for i in range(200)]))
    merged = store.merge(raw_frame(spark, [{**one, "user_name": "user 7"}, {**one, "user_name": "new"}]))
    # Copies of one listen of 200; another may share its mark.
    assert len(near) == 2 and max(near) <= 3
    assert merged.fact.count() == store.staged().count() == 202
    assert merged.fact.select("listen_id").distinct().count() == 202


def test_recommendations_read_one_row_for_repeated_plays(spark, scratch):
    one = edge_rows()[0]
    plays = [{**one, "listened_at": one["listened_at"] + timedelta(hours=i)} for i in range(10)]
    raw_frame(spark, plays).write.parquet(os.path.join(scratch, "listens.parquet"))
    rows = model_jobs._stored_popularity(spark, scratch).collect()
    assert [(r.listen_count, *(r[c] for c in features.TOTALS.values())) for r in rows] == [(10, 10, 10, 10)]
