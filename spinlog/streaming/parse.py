"""Parsing and validating listen-topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlog.functions.text import is_space_padded_blank
from spinlog.schemas import MESSAGE_TEXT_FIELDS

PARSED_COLUMNS = [
    "kafka_partition",
    "msg_offset",
    "user_name",
    "track_name",
    "artist_name",
    "release_name",
    "recording_msid",
    "listened_at",
]

# ISO 8601 instants the stream accepts: a date, 'T', a time with an optional
# fraction, and 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Reasons a message is unusable, in the order they are tested.
INVALID_REASONS = [
    "malformed_message",
    "unparsable_listened_at",
    "missing_listened_at",
    "missing_user_name",
    "missing_recording_msid",
    "blank_track_name",
    "blank_artist_name",
]


# First and last second of the years 1 to 9999.
EPOCH_SECONDS = (-62135596800, 253402300799)

BODY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in MESSAGE_TEXT_FIELDS]
    + [
        # Kept as a semi-structured value so its JSON type (text or number) is known.
        T.StructField("listened_at", T.VariantType(), True),
    ]
)


def parse_listens(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per message: the six listen fields, position and ``parse_error``.

    Each body is parsed once with a declared schema.  Text times are parsed
    as ISO 8601 instants, JSON numbers as epoch seconds, and a missing field,
    JSON null or a number outside the years 1 to 9999 gives NULL.  ``parse_error``
    is true for an empty or non-object body (all fields NULL) and for a text time
    that does not parse or lies outside these years.
    ``keep_raw`` also keeps the body as ``value`` and a ``malformed`` flag for
    bodies that are not JSON objects.
    """
    value = F.col("value").cast("string")
    # Read as the only element of an array, a body can't be followed by anything.
    bodies = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(BODY_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    parsed = messages.select("kafka_partition", "msg_offset", value.alias("value"), bodies.alias("_all"))
    parsed = parsed.withColumn("_b", F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))).drop("_all")
    malformed = F.col("_b").isNull()
    at = F.col("_b.listened_at")
    at_type = F.expr("schema_of_variant(_b.listened_at)")
    at_text = F.expr("try_variant_get(_b.listened_at, '$', 'string')")
    instant = F.when(at_text.rlike(ISO_INSTANT_PATTERN), F.expr("try_cast(try_variant_get(_b.listened_at, '$', 'string') AS TIMESTAMP)"))
    text_time = F.when(F.unix_seconds(instant).between(*EPOCH_SECONDS), instant)
    seconds = F.expr("try_variant_get(_b.listened_at, '$', 'decimal(38,6)')")
    in_calendar = F.when(seconds.between(*EPOCH_SECONDS), seconds)
    number_time = F.timestamp_micros(F.round(in_calendar.cast("decimal(18,6)") * F.lit(1_000_000)).cast("long"))
    is_text = F.coalesce(at_type == F.lit("STRING"), F.lit(False))
    is_number = F.coalesce(at_type.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"), F.lit(False))
    ok = ~malformed
    listened_at = F.when(ok & at.isNotNull() & is_text, text_time).when(ok & at.isNotNull() & is_number, number_time)
    bad_time = ok & is_text & text_time.isNull()
    out = [
        "kafka_partition",
        "msg_offset",
        *[F.when(ok, F.col(f"_b.{f}")).alias(f) for f in MESSAGE_TEXT_FIELDS],
        listened_at.alias("listened_at"),
        (malformed | bad_time).alias("parse_error"),
    ]
    if keep_raw:
        out += ["value", malformed.alias("malformed")]
    return parsed.select(*out).select(*PARSED_COLUMNS, "parse_error", *(["value", "malformed"] if keep_raw else []))


def valid_condition() -> Column:
    """The stream's validity filter: user and recording present, track and
    artist not blank after stripping U+0020 spaces.  Time is not checked."""
    return (
        F.col("user_name").isNotNull()
        & F.col("recording_msid").isNotNull()
        & ~is_space_padded_blank("track_name")
        & ~is_space_padded_blank("artist_name")
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Parsed messages that pass the stream's validity filter, untrimmed."""
    return parsed.filter(valid_condition()).select(*PARSED_COLUMNS)


def timed_listens(parsed: DataFrame) -> DataFrame:
    """Valid messages with a listen time: the input of every windowed metric."""
    return filter_valid(parsed).filter(F.col("listened_at").isNotNull())


def invalid_reason() -> Column:
    """The first reason a message is unusable, or NULL when it is a clean listen.

    Works on the output of ``parse_listens(..., keep_raw=True)``.
    """
    tests = [
        F.col("malformed"),
        F.col("parse_error"),
        F.col("listened_at").isNull(),
        F.col("user_name").isNull(),
        F.col("recording_msid").isNull(),
        is_space_padded_blank("track_name"),
        is_space_padded_blank("artist_name"),
    ]
    checks = list(zip(INVALID_REASONS, tests))
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message parsed, with its raw body and first invalid reason."""
    return parse_listens(messages, keep_raw=True).withColumn("reason", invalid_reason())
