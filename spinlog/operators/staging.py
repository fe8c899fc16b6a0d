"""Cleaning raw listens into staged listens.

Staging trims artist and track names, keeps rows that carry every required
field, adds UTC date, hour and minute and gives each kept row a stable
``listen_id``.  It does not deduplicate: client retries are real rows of the
feed, so copies are kept and numbered, and their ids differ by that number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlog.functions.keys import hash_key, listen_time_text
from spinlog.functions.text import is_blank, trim_white_space
from spinlog.operators.key_marks import part_by_marks
from spinlog.schemas import RAW_LISTEN_COLUMNS

# The natural key of a listen; copies share it and are numbered within it.
LISTEN_KEY_COLUMNS = ["listened_at", "user_name", "recording_msid", "track_name", "artist_name"]
# The other raw columns, which order the copies of one natural key.
COPY_ORDER_COLUMNS = [c for c in RAW_LISTEN_COLUMNS if c not in LISTEN_KEY_COLUMNS]

STAGED_COLUMNS = ["listen_id", *RAW_LISTEN_COLUMNS, "listen_date", "listen_hour", "listen_minute"]

# Reasons a raw listen is not staged, in the order they are tested.
REJECTION_RULES = [
    ("missing_listened_at", lambda: F.col("listened_at").isNull()),
    ("missing_user_name", lambda: F.col("user_name").isNull()),
    ("missing_track_name", lambda: F.col("track_name").isNull()),
    ("missing_artist_name", lambda: F.col("artist_name").isNull()),
    ("missing_recording_msid", lambda: F.col("recording_msid").isNull()),
    ("blank_track_name", lambda: is_blank("track_name")),
    ("blank_artist_name", lambda: is_blank("artist_name")),
]

# Copies of one row that one task expands at a time.
COPIES_PER_SLICE = 1 << 16


def rejection_reason(rules=REJECTION_RULES) -> Column:
    """The first staging rule a raw row breaks, or NULL when it is kept."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond(), F.lit(name)) if expr is None else expr.when(cond(), F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def trim_names(raw: DataFrame) -> DataFrame:
    """Project the 12 raw columns, trimming only artist and track names."""
    return raw.select(
        *[
            trim_white_space(c).alias(c) if c in ("artist_name", "track_name") else F.col(c)
            for c in RAW_LISTEN_COLUMNS
        ]
    )


def filter_valid_listens(raw: DataFrame) -> DataFrame:
    """Keep raw rows that break no staging rule (untrimmed)."""
    return raw.filter(rejection_reason().isNull())


def derive_time_parts(df: DataFrame) -> DataFrame:
    """Add listen_date, listen_hour and listen_minute in the session zone (UTC)."""
    return df.withColumns(
        {
            "listen_date": F.to_date("listened_at"),
            "listen_hour": F.hour("listened_at").cast("long"),
            "listen_minute": F.minute("listened_at").cast("long"),
        }
    )


def number_copies(valid: DataFrame, slice_size: int = COPIES_PER_SLICE) -> DataFrame:
    """Number rows from 1 within each natural listen key, keeping every row.

    Copies are ordered by the other seven raw columns ascending, NULLs last.
    Keys are counted first. Only rows whose key repeats are moved, to number them
    beside their copies; the others stay where they are. Keys with more than
    ``slice_size`` copies take a longer way that gathers no such key in one task;
    there are few of them, whatever the number of rows.
    """
    keyed = valid.withColumn("_key", F.xxhash64(*LISTEN_KEY_COLUMNS))
    counts = keyed.groupBy("_key").count()
    repeated, single = part_by_marks(keyed, counts.filter(F.col("count") > 1).select("_key"), "_key")
    hot = counts.filter(F.col("count") > slice_size).select("_key")
    in_order = Window.partitionBy(*LISTEN_KEY_COLUMNS).orderBy(*[F.col(c).asc_nulls_last() for c in COPY_ORDER_COLUMNS])
    few = repeated.join(F.broadcast(hot), "_key", "left_anti").select(
        *RAW_LISTEN_COLUMNS, F.row_number().over(in_order).cast("long").alias("copy_number")
    )
    many = _number_many_copies(repeated.join(F.broadcast(hot), "_key", "left_semi"), slice_size)
    return single.select(*RAW_LISTEN_COLUMNS, F.lit(1).cast("long").alias("copy_number")).unionByName(few).unionByName(many)


def _number_many_copies(valid: DataFrame, slice_size: int) -> DataFrame:
    """The same numbers for keys with very many copies.

    Rows equal in all twelve columns are interchangeable, so they are first
    collapsed into one row with a multiplicity (combined map-side, which keeps
    a hot group of retries from landing whole in one task), the window then
    runs over distinct rows only, and each distinct row is expanded back into
    its copies with consecutive numbers, in slices that are spread over tasks.
    """
    distinct_rows = valid.groupBy(*RAW_LISTEN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    before = Window.partitionBy(*LISTEN_KEY_COLUMNS).orderBy(
        *[F.col(c).asc_nulls_last() for c in COPY_ORDER_COLUMNS]
    ).rowsBetween(Window.unboundedPreceding, -1)

    slices = (
        distinct_rows.withColumn("_first", F.coalesce(F.sum("_copies").over(before), F.lit(0)) + F.lit(1))
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / slice_size))))
        .repartition("_slice", *LISTEN_KEY_COLUMNS)
    )
    lo = F.col("_first") + F.col("_slice") * slice_size
    hi = F.least(F.col("_first") + F.col("_copies") - 1, lo + slice_size - 1)
    return slices.select(*RAW_LISTEN_COLUMNS, F.explode(F.sequence(lo, hi)).alias("copy_number"))


def assign_listen_id(numbered: DataFrame) -> DataFrame:
    """listen_id: MD5 of time text, user, recording id, track, artist and copy number."""
    return numbered.withColumn(
        "listen_id",
        hash_key(
            listen_time_text("listened_at"),
            "user_name",
            "recording_msid",
            "track_name",
            "artist_name",
            F.col("copy_number").cast("string"),
        ),
    ).drop("copy_number")


def stage_listens(raw: DataFrame) -> DataFrame:
    """Clean raw listens into staged listens (16 columns, key listen_id).

    Rows need a time, user, recording id and non-blank track and artist
    names.  Blank user names, 1970 and future times and copies all stay.
    """
    valid = trim_names(filter_valid_listens(raw))
    return derive_time_parts(assign_listen_id(number_copies(valid))).select(*STAGED_COLUMNS)


def stage_listen_rows(raw: DataFrame) -> DataFrame:
    """The rows staging keeps, trimmed but not yet numbered (12 columns)."""
    return trim_names(filter_valid_listens(raw))


def rejected_raw_listens(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, untrimmed, with the first rule they break.

    Kept and rejected rows together account for every raw row, copies included.
    """
    return raw.select(*RAW_LISTEN_COLUMNS, rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def invalid_listen_sample(staged: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` staged rows lacking a required field, for drill-down.

    Ordered by listen_id, then the remaining columns, NULLs first.  Empty on a
    correctly staged table; useful when a table was changed after staging.
    """
    required = ["listen_id", "listened_at", "user_name", "artist_name", "track_name", "recording_msid"]
    cond = None
    for c in required:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    cols = staged.columns
    return staged.filter(cond).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
