"""Model inputs for the repeat-listen study.

A training row is one listener's plays of one track on one weekday, month,
year and hour, with ``listen_count`` plays.  The label ``repeated_listen`` is
1 when that count exceeds 1.  Popularity totals are computed over the whole
training set before any split and include each row's own count, so they
partly reveal the label; holdout scores therefore overstate real accuracy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.keys import short_key
from spinlog.operators.heavy_keys import join_spread
from spinlog.operators.ranking import ordered_positions, top_rows
from spinlog.operators.star import Star, catalogue

PREDICTION_GROUP_COLUMNS = [
    "user_name",
    "track_id",
    "track_name",
    "track_artist_name",
    "artist_id",
    "artist_name",
    "album_id",
    "release_name",
    "day_of_week",
    "month",
    "year",
    "hour",
    "time_period",
]
TRAINING_GROUP_COLUMNS = [
    *PREDICTION_GROUP_COLUMNS[:9],
    "is_weekend",
    *PREDICTION_GROUP_COLUMNS[9:],
]
TRAINING_REQUIRED = ["user_name", "track_id", "track_name", "artist_name"]
PLAY_COLUMNS = ["user_name", "track_id", "track_name", "track_artist_name", "artist_id", "artist_name", "release_name"]
TIME_COLUMNS = ["day_of_week", "is_weekend", "month", "year", "hour", "time_period"]
ROW_KEY_COLUMNS = ["user_name", "track_id", "artist_id", "album_id", "day_of_week", "month", "year", "hour"]
# What vectors and their encoders read of a training row.
ENCODED_COLUMNS = [*ROW_KEY_COLUMNS, "is_weekend", "time_period", "listen_count"]
CATEGORICAL_FEATURES = ["user_name", "track_id", "artist_id", "day_of_week", "time_period"]
FEATURE_NAMES = [
    "user_name_encoded",
    "track_id_encoded",
    "artist_id_encoded",
    "day_of_week_encoded",
    "time_period_encoded",
    "is_weekend",
    "month",
    "hour",
    "track_total_listens",
    "artist_total_listens",
    "user_total_listens",
]


def listen_groups(star: Star, group_cols: list[str], required: list[str]) -> DataFrame:
    """Listen counts per ``group_cols`` of the denormalized listens.

    The fact is first counted per listener, catalogue item and the parts of the
    time that are asked for (a partial aggregate that combines a hot listener's or
    recording's rows map-side). Dates, one for each day, and times are broadcast.
    A key has one row in its dimension, so names and ids are attached to the
    counts and need no grouping; until then rows carry two keys of 16 bytes.
    Rows with a NULL in any ``required`` column are dropped; NULL is
    otherwise an ordinary group value.
    """
    times = [c for c in group_cols if c in TIME_COLUMNS]
    timed = star.fact.join(F.broadcast(star.dim_date), "date_id", "left").join(F.broadcast(star.dim_time), "time_id", "left")
    item_ids = ["track_id", "artist_id", "album_id"]
    counted = timed.groupBy(short_key("user_id").alias("_user"), short_key(*item_ids).alias("_item"), *times).agg(F.count(F.lit(1)).alias("listen_count"))
    # Ids come from the dimension side, as in the denormalized listens.
    users = star.dim_user.select(short_key("user_id").alias("_user"), "user_name")
    items = catalogue(star).withColumn("_item", short_key(*[f"item.{c}" for c in item_ids])).drop("item")
    wide = counted.join(users, "_user", "left").drop("_user").join(items, "_item", "left")
    for c in required:
        wide = wide.filter(F.col(c).isNotNull())
    return wide.select(*group_cols, "listen_count")


def prediction_dataset(star: Star, limit: int | None = 100_000) -> DataFrame:
    """Listen counts per user, track, artist, release, weekday, month, year and
    hour; the ``limit`` largest, ties by the grouping columns ascending."""
    groups = listen_groups(star, PREDICTION_GROUP_COLUMNS, ["user_name", "track_id"])
    if limit is None:
        return groups.orderBy(
            F.col("listen_count").desc(), *[F.col(c).asc_nulls_last() for c in PREDICTION_GROUP_COLUMNS]
        )
    return top_rows(groups, "listen_count", PREDICTION_GROUP_COLUMNS, limit)


def training_dataset(star: Star) -> DataFrame:
    """Training rows: the export's groups plus a weekend flag, with no cap."""
    return listen_groups(star, TRAINING_GROUP_COLUMNS, TRAINING_REQUIRED)


def listener_plays(star: Star) -> DataFrame:
    """The listens of the training rows, counted per listener and catalogue item
    whatever their time."""
    return listen_groups(star, PLAY_COLUMNS, TRAINING_REQUIRED)


def dataset_profile(training: DataFrame) -> DataFrame:
    """Rows and exact distinct users, tracks and artist names."""
    return training.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("user_name").alias("unique_users"),
        F.countDistinct("track_id").alias("unique_tracks"),
        F.countDistinct("artist_name").alias("unique_artists"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column in column order."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"_c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return agg.select(F.inline(F.array(*entries)))


def repeat_label() -> Column:
    return (F.col("listen_count") > 1).cast("int")


def label_repeats(df: DataFrame) -> DataFrame:
    return df.withColumn("repeated_listen", repeat_label())


def class_balance(training: DataFrame) -> DataFrame:
    """Training rows per label value."""
    return (
        label_repeats(training)
        .groupBy("repeated_listen")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("repeated_listen")
    )


def join_group_total(df: DataFrame, training: DataFrame, key: str, out: str) -> DataFrame:
    """Attach the sum of listen_count over all rows of ``training`` sharing ``key``.

    A grouped sum joined back (not a window), so a hot key is pre-combined
    map-side, and the rows of the most frequent keys are spread over tasks.
    A NULL key gets a NULL total.
    """
    totals = training.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("listen_count").cast("long").alias(out), F.count(F.lit(1)).alias("_rows"))
    return join_spread(df, totals, key, "_rows")


def popularity_features(training: DataFrame) -> DataFrame:
    """Training rows with the label and track, artist and user listen totals.

    Totals of tracks and artists are looked up for each pair of them, so rows are
    moved once for both. ``training`` is read once for every total, so it had better
    be a stored table."""
    pairs = training.groupBy("track_id", "artist_id").agg(F.count(F.lit(1)).alias("_pair_rows"))
    for key in ("track_id", "artist_id"):
        pairs = join_group_total(pairs, training, key, TOTALS[key])
    pair = short_key("track_id", "artist_id").alias("_pair")
    totals = pairs.select(pair, TOTALS["track_id"], TOTALS["artist_id"], "_pair_rows")
    out = join_spread(label_repeats(training).select("*", pair), totals, "_pair", "_pair_rows")
    out = join_group_total(out, training, "user_name", TOTALS["user_name"])
    return out.select(*training.columns, "repeated_listen", *TOTALS.values())


# Inputs whose values come from a fixed set: weekday names and day parts.
BOUNDED_FEATURES = {"day_of_week": 7, "time_period": 4}


# Leading bits of a row's hash by which a split is counted: 65,536 ranges for each label.
RANGE_BITS = 16


# Inputs that also count how often their value was listened to.
TOTALS = {"track_id": "track_total_listens", "artist_id": "artist_total_listens", "user_name": "user_total_listens"}


def encoders(training: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """``code`` and ``total`` of every value of each categorical input: 0-based
    codes in code-point order, and the listens of all rows with the value.

    Kept beside a model, the table encodes later listens as the model learned
    them. Users, tracks and artists are coded by a distributed sort of their
    distinct values, so no vocabulary is held on the driver or in one task;
    weekdays and day parts (at most 7 and 4 values) are ranked directly.
    """
    parts = []
    for feat in features:
        values = training.groupBy(F.col(feat).alias("value")).agg(F.sum("listen_count").alias("total")).filter(F.col("value").isNotNull())
        if feat in BOUNDED_FEATURES:
            coded = values.withColumn("code", F.row_number().over(Window.orderBy("value")) - 1)
        else:
            coded = ordered_positions(values, [F.col("value").asc()], out="code")
        parts.append(coded.select(F.lit(feat).alias("feature"), "value", F.col("code").cast("long"), "total"))
    return reduce(DataFrame.unionByName, parts)


def category_codes(training: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """The codes alone: ``feature``, ``value`` and ``code``."""
    return encoders(training, features).drop("total")


def feature_vectors(training: DataFrame, encoders: DataFrame, unseen_code: int | None = None) -> DataFrame:
    """The 11 numeric features, in model order, and the label per training row.

    A value's code and listen total come with one join. Weekday and day-part
    tables hold at most 7 and 4 rows and are broadcast; those of users, tracks
    and artists grow with the data. Tracks and artists are looked up for each pair
    of them, so rows are moved once for both. With ``unseen_code``, values that the encoders
    don't know have this code and a total of 0; otherwise they are NULL.
    """

    def encode(df: DataFrame, feat: str) -> DataFrame:
        known = encoders.filter(F.col("feature") == feat)
        known = known.select(F.col("value").alias(feat), F.col("code").alias(f"{feat}_encoded"), F.col("total").alias(TOTALS.get(feat, "_")))
        return df.join(F.broadcast(known) if feat in BOUNDED_FEATURES else known, feat, "left").drop("_")

    pair = short_key("track_id", "artist_id").alias("_pair")
    pairs = reduce(encode, ["track_id", "artist_id"], training.select("track_id", "artist_id").distinct())
    df = label_repeats(training).select("*", pair).join(pairs.select(pair, *[c for c in pairs.columns if c not in ("track_id", "artist_id")]), "_pair")
    df = reduce(encode, ["user_name", *BOUNDED_FEATURES], df)
    if unseen_code is not None:
        df = df.fillna({f"{feat}_encoded": unseen_code for feat in CATEGORICAL_FEATURES} | dict.fromkeys(TOTALS.values(), 0))
    values = [F.col(name).cast("int") if name == "is_weekend" else F.col(name) for name in FEATURE_NAMES]
    return df.select(*ROW_KEY_COLUMNS, F.array(*[v.cast("double") for v in values]).alias("features"), "repeated_listen")


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark round(test_size * c) rows of each label class of size c as test.

    Rows are ordered within their class by a seeded hash of the row key (ties
    by the key), so the split is reproducible for a seed whatever the
    partitioning, and different seeds give different splits.

    Only the rows around the border are sorted: counts by the leading bits of the
    hash tell on which side all others are. ``df`` is read several times, so it had
    better be a stored table.
    """
    keyed = df.withColumn(
        "_h", F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in ROW_KEY_COLUMNS])
    ).withColumn("_range", F.shiftright("_h", 64 - RANGE_BITS))
    counts = keyed.groupBy("repeated_listen", "_range").agg(F.count(F.lit(1)).alias("_n"))
    up_to = Window.partitionBy("repeated_listen").orderBy("_range")
    quota = F.round(F.sum("_n").over(Window.partitionBy("repeated_listen")) * F.lit(test_size)).cast("long")
    reached = counts.withColumns({"_quota": quota, "_reached": F.sum("_n").over(up_to)}).where("_reached > _quota")
    # One row per label value; a class that is all test has none.
    borders = reached.groupBy(F.col("repeated_listen").alias("_label")).agg(
        F.min("_range").alias("_border"), F.min_by(F.col("_quota") - F.col("_reached") + F.col("_n"), "_range").alias("_left")
    )
    sided = keyed.join(F.broadcast(borders), F.col("repeated_listen") == F.col("_label"), "left")
    at_border = F.coalesce(F.col("_range") == F.col("_border"), F.lit(False))
    order = [F.col("_h").asc()] + [F.col(c).asc_nulls_last() for c in ROW_KEY_COLUMNS]
    sorted_ = ordered_positions(sided.where(at_border), order, group_cols=["repeated_listen"], out="_pos")
    is_test = F.coalesce(F.col("_range") < F.col("_border"), F.lit(True))
    others = sided.where(~at_border).select(*df.columns, is_test.alias("is_test"))
    return others.unionByName(sorted_.select(*df.columns, (F.col("_pos") < F.col("_left")).alias("is_test")))
