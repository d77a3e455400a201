"""Publishing encoded trip events to the trip topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.schema import PICKUP
from tripyard.sources.store import Published, publish
from tripyard.streaming.events import encode_events

# Producer settings that make retries safe: the broker drops a re-sent batch.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
}


def earliest(trips: DataFrame, max_events: int) -> DataFrame:
    """The ``max_events`` trips with the earliest pickups (a capped publish)."""
    return trips.orderBy(F.col(PICKUP).asc_nulls_last()).limit(max_events)


def publish_events(trips: DataFrame, target: str, max_events: int = 0) -> Published:
    """Encodes trips and writes the messages as a new snapshot of the topic folder ``target``.

    ``max_events`` caps the publish to the earliest pickups; 0 means no cap. A
    retried run writes a new snapshot and readers see exactly one, so retries
    never duplicate messages.
    """
    if max_events < 0:
        raise ValueError("max_events must not be negative")
    rows = earliest(trips, max_events) if max_events else trips
    return publish(encode_events(rows), target)


def publish_to_kafka(events: DataFrame, topic: str, bootstrap_servers: str, options: dict | None = None) -> None:
    """Bulk-publishes ``key, value`` messages to a Kafka topic, keyed by pickup zone.

    The idempotent producer with ``acks=all`` keeps retries from duplicating
    messages. Bulk publishing promises no order across keys.
    """
    (
        events.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**KAFKA_PRODUCER_OPTIONS)
        .options(**(options or {}))
        .save()
    )
