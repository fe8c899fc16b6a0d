"""Live listens in the star that was built from history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spinlog.plans.merge import ListenStore
from spinlog.schemas import RAW_LISTEN_SCHEMA
from spinlog.streaming import sinks
from spinlog.streaming.parse import classify_messages


def live_listens(classified: DataFrame) -> DataFrame:
    """Usable messages as raw listens; what a message doesn't carry is NULL."""
    given = set(classified.columns)
    columns = [F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_LISTEN_SCHEMA.fields]
    return classified.where(F.col("reason").isNull()).select(*columns)


def start_into_star(messages: DataFrame, store: ListenStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge a stream of topic messages into the store, batch by batch.

    The store logs each batch under its number in this checkpoint, so a batch
    that is repeated after a stop isn't merged twice. However the stream is cut,
    the star equals one built from history and all live listens together."""

    def handle(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                store.merge(batch, batch_id=f"{checkpoint}#{number}")
        finally:
            batch.unpersist()

    return sinks.for_each_batch(live_listens(classify_messages(messages)), handle, checkpoint, available_now=available_now)
