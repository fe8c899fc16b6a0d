"""Reading the listen topic as a stream, and replaying an archived topic.

In production the topic is read from Kafka (the connector must be on the
classpath); the same message columns can come from files, which is how an
archived export of the topic is replayed in arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.schemas import TOPIC_MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in TOPIC_MESSAGE_SCHEMA.fields]


def kafka_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the listen topic on Kafka, e.g. options
    ``{"kafka.bootstrap.servers": ..., "subscribe": ...}``, and map the
    connector's columns to the message columns."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingested_at"),
    )


def file_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read message files landing under ``path`` as a stream, with the
    declared message schema."""
    reader = spark.readStream.schema(TOPIC_MESSAGE_SCHEMA).format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(path).select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """An archived topic export as a batch DataFrame."""
    return spark.read.schema(TOPIC_MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)


class TopicReplay:
    """Deliver an archived topic to a landing folder in arrival order.

    The export is cut into ``slices`` spans of ``ingested_at``; ``deliver(k)``
    writes span ``k`` as new files under ``landing/slice=k``, where a file
    stream on ``landing/*`` picks them up on its next run.  Each delivery is a
    filtered, distributed write, so no slice passes through the driver.
    """

    def __init__(self, messages: DataFrame, landing: str, slices: int) -> None:
        self.messages = messages
        self.landing = landing
        self.slices = max(1, slices)
        bounds = messages.agg(
            F.min(F.unix_micros("ingested_at")).alias("lo"), F.max(F.unix_micros("ingested_at")).alias("hi")
        ).first()
        self.lo = bounds.lo if bounds.lo is not None else 0
        self.hi = bounds.hi if bounds.hi is not None else 0
        self.width = max(1, (self.hi - self.lo) // self.slices + 1)

    @property
    def pattern(self) -> str:
        return os.path.join(self.landing, "*")

    def slice_of(self):
        return F.floor((F.unix_micros("ingested_at") - F.lit(self.lo)) / F.lit(self.width)).cast("int")

    def deliver(self, k: int) -> None:
        part = self.messages.filter(self.slice_of() == F.lit(k))
        if k == 0:
            part = part.unionByName(self.messages.filter(F.col("ingested_at").isNull()))
        part.sortWithinPartitions("kafka_partition", "msg_offset").write.mode("overwrite").parquet(
            os.path.join(self.landing, f"slice={k:05d}")
        )
