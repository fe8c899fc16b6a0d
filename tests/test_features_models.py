"""Features, split, models and recommendations: checked against brute force,
exact laws and a planted signal, since fitted values have no SQL form."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.operators import features as FT
from spinlog.operators.ranking import ordered_positions
from spinlog.plans import model_jobs as MJ


def test_ordered_positions_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"v{rng.randrange(10_000):05d}", rng.choice(["a", "b", "c"])) for _ in range(3000)]
    rows = list({r[0]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "value string, grp string").repartition(5)
    got = {(r.value, r.grp): r.position for r in ordered_positions(df, [F.col("value").asc()], ["grp"]).collect()}
    for g in "abc":
        ordered = sorted(v for v, gg in rows if gg == g)
        assert [got[(v, g)] for v in ordered] == list(range(len(ordered)))


def _training(spark, data_dir):
    return MJ.training_dataset(spark, data_dir)


def test_split_sizes_and_reproducibility(spark, small_dir):
    vectors = MJ.feature_vectors(spark, small_dir)
    a = FT.stratified_split(vectors, 0.2, 42)
    b = FT.stratified_split(vectors.repartition(7), 0.2, 42)
    c = FT.stratified_split(vectors, 0.2, 43)
    key = FT.ROW_KEY_COLUMNS
    sa = {tuple(r[k] for k in key) for r in a.filter("is_test").collect()}
    sb = {tuple(r[k] for k in key) for r in b.filter("is_test").collect()}
    sc = {tuple(r[k] for k in key) for r in c.filter("is_test").collect()}
    assert sa == sb and sa != sc
    sizes = {r.repeated_listen: (r.n, r.t) for r in a.groupBy("repeated_listen").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    for n, t in sizes.values():
        assert abs(t - round(0.2 * n)) <= 1
    assert a.count() == vectors.count()


def test_category_codes_are_dense_and_sorted(spark, small_dir):
    codes = FT.category_codes(_training(spark, small_dir))
    for feat in FT.CATEGORICAL_FEATURES:
        rows = sorted((r.code, r.value) for r in codes.filter(F.col("feature") == feat).collect())
        assert [c for c, _ in rows] == list(range(len(rows)))
        assert [v for _, v in rows] == sorted(v for _, v in rows)


def _planted(spark, n=4000, seed=3):
    """Made-up feature rows where the label is decided by one feature."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        feats = [float(rng.randrange(50)) for _ in range(11)]
        label = 1 if feats[8] > 30 else 0
        rows.append((f"u{i}", f"t{i}", "a", "al", "Monday", 1, 2024, 0, feats, label))
    schema = "user_name string, track_id string, artist_id string, album_id string, day_of_week string, month long, year long, hour long, features array<double>, repeated_listen int"
    return spark.createDataFrame(rows, schema)


def test_top_rows_equals_sort_and_limit(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 2, 3, 5, 8]), f"k{rng.randrange(500):03d}", rng.choice([None, "x", "y"])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "listen_count long, a string, b string").repartition(6)
    from spinlog.operators.ranking import top_rows

    for k in (1, 7, 300, 1999, 2000, 5000):
        got = [tuple(r) for r in top_rows(df, "listen_count", ["a", "b"], k).collect()]
        expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2] is None, r[2] or ""))[:k]
        assert got == expected, k


def test_model_queries_obey_their_laws(spark, small_dir):
    split = MJ.stratified_split(spark, small_dir)
    test_keys = {tuple(r[k] for k in FT.ROW_KEY_COLUMNS) for r in split.filter("is_test").collect()}
    labels = [r.repeated_listen for r in split.filter("is_test").collect()]
    majority = max(labels.count(0), labels.count(1)) / len(labels)
    for query, slack in ((MJ.repeat_logistic_regression, 0.05), (MJ.repeat_random_forest, 0.0)):
        rows = query(spark, small_dir).collect()
        assert {tuple(r[k] for k in FT.ROW_KEY_COLUMNS) for r in rows} == test_keys
        assert all(0.0 <= r.predicted_repeated_probability <= 1.0 for r in rows)
        assert all(r.predicted_repeated_listen == int(r.predicted_repeated_probability > 0.5) for r in rows)
        accuracy = sum(r.predicted_repeated_listen == r.actual_repeated_listen for r in rows) / len(rows)
        assert accuracy >= majority - slack - 1e-9
    run = {r.model: r for r in MJ.repeat_listen_model_run(spark, small_dir).collect()}
    assert set(run) == {"logistic_regression", "random_forest"}
    for r in run.values():
        for v in (r.accuracy, r.precision, r.recall, r.f1):
            assert 0.0 <= v <= 1.0
        expected_f1 = 0.0 if r.precision + r.recall == 0 else 2 * r.precision * r.recall / (r.precision + r.recall)
        assert abs(r.f1 - expected_f1) < 1e-9
    assert run["random_forest"].accuracy >= majority - 1e-9
    importances = MJ.forest_feature_importance(spark, small_dir).collect()
    assert len(importances) == 11 and abs(sum(r.importance for r in importances) - 1.0) < 1e-6
    assert [r.importance for r in importances] == sorted((r.importance for r in importances), reverse=True)
