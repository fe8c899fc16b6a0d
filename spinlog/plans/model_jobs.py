"""Repeat-listen model queries: datasets, features, split, models, metrics
and recommendations, over a folder's raw listens."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.operators import features as FT
from spinlog.operators import models as M
from spinlog.operators.backtest import newly_played, ranking_quality
from spinlog.operators.collaborative import learn_tastes, recommend_unheard
from spinlog.operators.recommend import recommend_tracks as recommend
from spinlog.operators.staging import stage_listen_rows
from spinlog.plans.inputs import new_raw_listens, raw_listens, report_star
from spinlog.plans.merge import batch_fingerprint
from spinlog.plans.star_sql import STAR_WIDE_SELECT_BODY, STAR_WIDE_SELECT_CTE, with_star
from spinlog.session import stable_job_dir
from spinlog.sources.tables import export_csv, read_csv, write_table

log = logging.getLogger(__name__)


def prediction_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export dataset, written as one CSV with a header; its row and
    column counts are logged."""
    dataset = FT.prediction_dataset(report_star(spark, data_dir))
    path = stable_job_dir(spark, "prediction_dataset", data_dir)
    export_csv(dataset, path)
    written = read_csv(spark, path)
    log.info("prediction dataset: %d rows, %d columns", written.count(), len(written.columns))
    # CSV cannot tell an empty string from NULL, so return the typed rows.
    return dataset


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.training_dataset(report_star(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.dataset_profile(training_dataset(spark, data_dir))


def training_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.null_counts(training_dataset(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.class_balance(training_dataset(spark, data_dir))


def _written_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as a stored table, for jobs that read them several times."""
    path = stable_job_dir(spark, "training_rows", data_dir)
    write_table(training_dataset(spark, data_dir), path)
    return spark.read.parquet(path)


def popularity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.popularity_features(_written_training(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.category_codes(_written_training(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    training = training_dataset(spark, data_dir).checkpoint(eager=True)
    return FT.feature_vectors(training, FT.encoders(training).checkpoint(eager=True))


def _kept(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and written first where there is none."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if not any(m in str(err) for m in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise
    write_table(make(), path)
    return spark.read.parquet(path)


def _training_and_encoders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training set of this input and the codes and totals of its values,
    written once. A model must be asked with the encoders it was fitted with."""
    root = _model_root(spark, data_dir)
    training = _kept(spark, os.path.join(root, "training"), lambda: training_dataset(spark, data_dir).select(*FT.ENCODED_COLUMNS))
    return training, _kept(spark, os.path.join(root, "encoders"), lambda: FT.encoders(training))


def _split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Feature rows with ``is_test``. The rows are written once per input (keyed
    by the folder and a content fingerprint of its listens) and read back by every
    model query; a seed always splits them alike, so both models and their reports
    see the same split."""

    def vectors() -> DataFrame:
        # Which rows a tree samples depends on their order.
        rows = FT.feature_vectors(*_training_and_encoders(spark, data_dir))
        return rows.sortWithinPartitions("repeated_listen", *FT.ROW_KEY_COLUMNS)

    return FT.stratified_split(_kept(spark, os.path.join(_model_root(spark, data_dir), "vectors"), vectors), 0.2, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select(*FT.ROW_KEY_COLUMNS, "repeated_listen", "is_test")


MODEL_CLASSES = {"logistic_regression": LogisticRegressionModel, "random_forest": RandomForestClassificationModel}


# Part of the key of kept splits and models; raise it when the features, the
# split or the model settings change, so older results are not reused.
MODEL_FORMAT = 3


def _model_root(spark: SparkSession, data_dir: str) -> str:
    """Where the split and the models fitted on this input are kept: keyed by
    the folder and a content fingerprint of its listens, so changed input is
    never scored by a stale model."""
    key = f"{data_dir}|{batch_fingerprint(raw_listens(spark, data_dir))}|{MODEL_FORMAT}"
    return stable_job_dir(spark, "models", key)


def _model_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    return os.path.join(_model_root(spark, data_dir), name)


def _fit(kind: str, train: DataFrame):
    return M.fit_logistic_regression(train) if kind == "logistic_regression" else M.fit_random_forest(train)


def _fitted(spark: SparkSession, data_dir: str, kind: str, train: DataFrame):
    """The kept model for this input, fitting and saving it when there is none."""
    path = _model_dir(spark, kind, data_dir)
    try:
        return MODEL_CLASSES[kind].load(path)
    except Exception as err:
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err) and "InvalidInputException" not in str(err):
            raise
    model = _fit(kind, train)
    model.write().overwrite().save(path)
    return model


def _fit_and_score(spark: SparkSession, data_dir: str, kind: str, refit: bool = True):
    """Fit (or, with ``refit=False``, reuse the kept model) and score the test split."""
    rows = _split(spark, data_dir)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    if refit:
        model = _fit(kind, train)
        model.write().overwrite().save(_model_dir(spark, kind, data_dir))
    else:
        model = _fitted(spark, data_dir, kind, train)
    return model, M.score(model, test), rows


def repeat_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline classifier (kept under the shared folder) and score the test split."""
    return _fit_and_score(spark, data_dir, "logistic_regression")[1]


def repeat_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest (kept under the shared folder) and score the test split."""
    return _fit_and_score(spark, data_dir, "random_forest")[1]


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept forest's per-class report on the test split."""
    return M.classification_report(_fit_and_score(spark, data_dir, "random_forest", refit=False)[1])


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the kept forest."""
    model = _fit_and_score(spark, data_dir, "random_forest", refit=False)[0]
    return M.feature_importance(spark, model)


def repeat_probability_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept forest's ten most probable repeat listens among test rows."""
    _, pred, rows = _fit_and_score(spark, data_dir, "random_forest", refit=False)
    return M.repeat_probability_top(pred, rows.filter(F.col("is_test")))


def score_new_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept forest's scores of the listens in ``new_listens``, written as a
    table. Listeners, tracks and artists it never saw have the code -1 and no
    listens; nothing is fitted again unless there is no forest yet."""
    model = _fitted(spark, data_dir, "random_forest", _split(spark, data_dir).filter(~F.col("is_test")))
    rows = FT.training_dataset(report_star(spark, data_dir, new_raw_listens))
    path = stable_job_dir(spark, "score_new_listens", data_dir)
    write_table(M.score(model, FT.feature_vectors(rows, _training_and_encoders(spark, data_dir)[1], unseen_code=-1)), path)
    return spark.read.parquet(path)


def repeat_listen_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers on one split, with holdout accuracy, precision, recall and F1."""
    rows = _split(spark, data_dir)
    train = rows.filter(~F.col("is_test"))
    test = rows.filter(F.col("is_test"))
    out = None
    for kind in ("logistic_regression", "random_forest"):
        model = _fit(kind, train)
        model.write().overwrite().save(_model_dir(spark, kind, data_dir))
        metrics = M.classification_metrics(M.score(model, test), kind)
        out = metrics if out is None else out.unionByName(metrics)
    return out


def _stored_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who played what how often, with the totals of the training rows, written once
    for all that reads it. Recommendations don't ask when something was played, so
    all plays of a release's track by one listener are one row."""
    plays, path = (stable_job_dir(spark, name, data_dir) for name in ("listener_plays", "popularity_features"))
    write_table(FT.listener_plays(report_star(spark, data_dir)), plays)
    write_table(FT.popularity_features(spark.read.parquet(plays)), path)
    return spark.read.parquet(path)


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(_stored_popularity(spark, data_dir))


def recommend_for_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for everyone who sent a listen in the latest delivery."""
    users = new_raw_listens(spark, data_dir).select("user_name").where("user_name IS NOT NULL")
    return recommend(_stored_popularity(spark, data_dir), users=users)


def _personal(training: DataFrame, item: str) -> DataFrame:
    """Every listener's ten best unheard values of the column ``item``."""
    plays = training.groupBy("user_name", F.col(item).alias("item")).agg(F.sum("listen_count").alias("listen_count"))
    if plays.isEmpty():
        return plays.select("user_name", F.lit(0).alias("rank"), "item", F.lit(0.0).alias("score"))
    return recommend_unheard(learn_tastes(plays))


def personal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unheard tracks and ten unheard artists for every listener, from two
    models of who played what how often."""
    training = _stored_popularity(spark, data_dir)
    names = training.groupBy(F.col("track_id").alias("item")).agg(F.first("track_name").alias("track_name"), F.first("track_artist_name").alias("artist_name"))
    tracks = _personal(training, "track_id").join(names, "item").select("user_name", F.lit("track").alias("item_type"), "rank", F.col("item").alias("track_id"), "track_name", "artist_name", "score")
    no_track = F.lit(None).cast("string")
    artists = _personal(training, "artist_name").select("user_name", F.lit("artist"), "rank", no_track, no_track, "item", "score")
    return tracks.union(artists)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well popular and personal track recommendations, made from ``listens``,
    foretell what listeners newly played in ``new_listens``."""
    staged = [stage_listen_rows(read(spark, data_dir)) for read in (raw_listens, new_raw_listens)]
    relevant = newly_played(*staged).checkpoint()
    training = _stored_popularity(spark, data_dir)
    users = relevant.select("user_name").distinct()
    lists = {"popularity": recommend(training, users=users), "collaborative": _personal(training, "track_id").withColumnRenamed("item", "track_id")}
    judged = [ranking_quality(rows, relevant).withColumn("name", F.lit(name)) for name, rows in lists.items()]
    value = lambda name, measure: F.max(F.when(F.col("name") == name, F.col(measure))).alias(f"{name}_{measure}_at_10")
    return judged[0].union(judged[1]).agg(F.max("listeners").alias("evaluated_users"), *(value(name, m) for name in lists for m in ("map", "ndcg")))


# ---- DuckDB statements of the deterministic queries ----

_PRED_GROUPS = ", ".join(FT.PREDICTION_GROUP_COLUMNS)
_TRAIN_GROUPS = ", ".join(FT.TRAINING_GROUP_COLUMNS)

# The export's groups before ranking, as a SELECT over the star CTEs.
PREDICTION_GROUP_SQL = (
    f"SELECT 1 FROM ({STAR_WIDE_SELECT_BODY}) wide "
    f"WHERE user_name IS NOT NULL AND track_id IS NOT NULL GROUP BY {_PRED_GROUPS}"
)

PREDICTION_DATASET_SQL = with_star(
    STAR_WIDE_SELECT_CTE
    + f"SELECT {_PRED_GROUPS}, CAST(count(*) AS BIGINT) AS listen_count FROM wide "
    "WHERE user_name IS NOT NULL AND track_id IS NOT NULL "
    f"GROUP BY {_PRED_GROUPS} ORDER BY listen_count DESC, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in FT.PREDICTION_GROUP_COLUMNS)
    + " LIMIT 100000"
)

_TRAINING_SELECT = (
    f"SELECT {_TRAIN_GROUPS}, CAST(count(*) AS BIGINT) AS listen_count FROM wide "
    "WHERE user_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL "
    f"GROUP BY {_TRAIN_GROUPS}"
)
TRAINING_DATASET_SQL = with_star(STAR_WIDE_SELECT_CTE + _TRAINING_SELECT)

_TRAINING_CTE = STAR_WIDE_SELECT_CTE.rstrip() + f",\ntraining AS ({_TRAINING_SELECT})\n"

DATASET_PROFILE_SQL = with_star(
    _TRAINING_CTE
    + "SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT user_name) AS BIGINT) AS unique_users, "
    "CAST(count(DISTINCT track_id) AS BIGINT) AS unique_tracks, CAST(count(DISTINCT artist_name) AS BIGINT) AS unique_artists "
    "FROM training"
)

TRAINING_NULL_COUNTS_SQL = with_star(
    _TRAINING_CTE
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM training"
        for c in [*FT.TRAINING_GROUP_COLUMNS, "listen_count"]
    )
)

CLASS_BALANCE_SQL = with_star(
    _TRAINING_CTE
    + "SELECT CAST(listen_count > 1 AS INTEGER) AS repeated_listen, CAST(count(*) AS BIGINT) AS row_count "
    "FROM training GROUP BY 1 ORDER BY 1"
)

_POPULAR_SELECT = (
    f"SELECT t.*, CAST(listen_count > 1 AS INTEGER) AS repeated_listen, "
    "CAST(sum(listen_count) OVER (PARTITION BY track_id) AS BIGINT) AS track_total_listens, "
    "CAST(sum(listen_count) OVER (PARTITION BY artist_id) AS BIGINT) AS artist_total_listens, "
    "CAST(sum(listen_count) OVER (PARTITION BY user_name) AS BIGINT) AS user_total_listens FROM training t"
)
POPULARITY_FEATURES_SQL = with_star(_TRAINING_CTE + _POPULAR_SELECT)

CATEGORY_CODES_SQL = with_star(
    _TRAINING_CTE
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) AS code "
        f"FROM (SELECT DISTINCT {c} AS value FROM training WHERE {c} IS NOT NULL) v"
        for c in FT.CATEGORICAL_FEATURES
    )
)

_CODES_CTE = ",\n".join(
    f"code_{c} AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS DOUBLE) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM training WHERE {c} IS NOT NULL) v)"
    for c in FT.CATEGORICAL_FEATURES
)
_KEYS = ", ".join(f"p.{c}" for c in FT.ROW_KEY_COLUMNS)
FEATURE_VECTORS_SQL = with_star(
    _TRAINING_CTE.rstrip()
    + f",\npopular AS ({_POPULAR_SELECT}),\n{_CODES_CTE}\n"
    + f"SELECT {_KEYS}, [cu.code, ct.code, ca.code, cd.code, cp.code, CAST(CAST(p.is_weekend AS INTEGER) AS DOUBLE), "
    "CAST(p.month AS DOUBLE), CAST(p.hour AS DOUBLE), CAST(p.track_total_listens AS DOUBLE), "
    "CAST(p.artist_total_listens AS DOUBLE), CAST(p.user_total_listens AS DOUBLE)] AS features, p.repeated_listen "
    "FROM popular p LEFT JOIN code_user_name cu ON p.user_name = cu.value LEFT JOIN code_track_id ct ON p.track_id = ct.value "
    "LEFT JOIN code_artist_id ca ON p.artist_id = ca.value LEFT JOIN code_day_of_week cd ON p.day_of_week = cd.value "
    "LEFT JOIN code_time_period cp ON p.time_period = cp.value"
)

RECOMMEND_TRACKS_SQL = with_star(
    _TRAINING_CTE.rstrip()
    + f",\npopular AS ({_POPULAR_SELECT}),\n"
    "candidates AS (SELECT DISTINCT track_id, track_name, artist_name, release_name, track_total_listens, artist_total_listens FROM popular),\n"
    "users AS (SELECT DISTINCT user_name FROM popular),\n"
    "heard AS (SELECT DISTINCT user_name, track_id FROM popular),\n"
    "ranked AS (SELECT u.user_name, c.*, row_number() OVER (PARTITION BY u.user_name ORDER BY c.track_total_listens DESC, "
    "c.artist_total_listens DESC, c.track_id NULLS LAST, c.track_name NULLS LAST, c.artist_name NULLS LAST, c.release_name NULLS LAST) AS rank "
    "FROM users u, candidates c WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_name = u.user_name AND h.track_id = c.track_id))\n"
    "SELECT user_name, CAST(rank AS INTEGER) AS rank, track_id, track_name, artist_name, release_name, track_total_listens, artist_total_listens "
    "FROM ranked WHERE rank <= 10"
)
