"""Declared schemas of the raw inputs.

Raw listens arrive with no key and any column may be NULL, so every field is
nullable.  Reading with these schemas instead of inferring keeps a job's
output stable when a delivery happens to lack a column's values.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_LISTEN_COLUMNS = [
    "listened_at",
    "user_name",
    "artist_msid",
    "artist_name",
    "artist_mbids",
    "release_msid",
    "release_name",
    "release_mbid",
    "recording_msid",
    "recording_mbid",
    "track_name",
    "tags",
]

RAW_LISTEN_SCHEMA = T.StructType(
    [T.StructField("listened_at", T.TimestampType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_LISTEN_COLUMNS[1:]]
)

# One message of the listen topic, as a broker hands it over.
TOPIC_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)

# Fields of a listen message body.
MESSAGE_TEXT_FIELDS = ["user_name", "track_name", "artist_name", "release_name", "recording_msid"]
