"""A trip table fed by the event topic, in which a re-sent message counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.numeric import is_finite
from tripyard.operators.quality import has_event_keys
from tripyard.schema import EVENT_SCHEMA, FARE
from tripyard.session import session_settings
from tripyard.streaming.events import parse_events
from tripyard.streaming.live import ROCKSDB_PROVIDER, SHUFFLE_PARTITIONS, STATE_STORE_PROVIDER

ORIGIN = ("topic", "partition", "offset")
TRIP_FIELDS = [*EVENT_SCHEMA.names, "event_time"]
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *EVENT_SCHEMA.fields,
        T.StructField("event_time", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def judge_messages(raw: DataFrame) -> DataFrame:
    """Decoded messages with the first ``reason`` why each can't be used, null for a usable one.

    ``keys``: not a JSON object with the required keys; ``fare``: no positive
    fare; ``event_time``: no readable pickup time. ``event_id`` is a fingerprint of a usable
    message's bytes, and the place in the topic of any other message.
    """
    judged = raw.withColumns({"has_keys": has_event_keys(F.col("value")), "print": F.sha2("value", 256)})
    paid = F.coalesce((F.col(FARE) > 0) & is_finite(FARE), F.lit(False))
    reason = F.when(~F.col("has_keys"), "keys").when(~paid, "fare").when(F.col("event_time").isNull(), "event_time")
    decoded = parse_events(judged, (*ORIGIN, "has_keys", "print")).withColumn("reason", reason)
    return decoded.withColumn("event_id", F.when(F.col("reason").isNull(), F.col("print")).otherwise(F.concat_ws(":", *ORIGIN)))


def land_trip_events(raw_stream: DataFrame, target: str, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Starts the stream that lands all new messages in ``target`` and then stops.

    The stream remembers the fingerprint of every event it has landed, however
    long ago, in RocksDB on the executors' disks and in ``checkpoint``; a stream
    keeps the ``state_partitions`` it first started with. Spark's file sink lists
    each finished micro-batch once, so a restart or a replayed batch neither loses nor
    repeats rows.
    """
    fresh = judge_messages(raw_stream).dropDuplicates(["event_id"]).select(*LANDED_SCHEMA.names)
    settings = {STATE_STORE_PROVIDER: ROCKSDB_PROVIDER}
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    writer = fresh.writeStream.format("parquet").partitionBy("reason").option("path", target).option("checkpointLocation", checkpoint)
    with session_settings(raw_stream.sparkSession, settings):
        return writer.trigger(availableNow=True).start()


def read_trip_table(spark: SparkSession, target: str) -> DataFrame:
    """The landed trips, one row per event."""
    return spark.read.schema(LANDED_SCHEMA).parquet(target).where(F.col("reason").isNull()).select(*TRIP_FIELDS)


def read_set_aside(spark: SparkSession, target: str) -> DataFrame:
    """The unusable messages: where each stands in the topic, and the reason."""
    return spark.read.schema(LANDED_SCHEMA).parquet(target).where(F.col("reason").isNotNull()).select(*ORIGIN, "reason")
