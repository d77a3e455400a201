"""Replaying a stored topic through the live demand stream, one part after the other.

A topic read back from storage normally arrives at once, so nothing in it can be
late. Here its messages are delivered in steps, such as partitions or days, and
the stream is started again from its checkpoint for each. A step is one
micro-batch, judged late by all steps before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.schema import RAW_EVENT_SCHEMA
from tripyard.sources.store import publish
from tripyard.streaming.events import MESSAGE_COLUMNS, decode_events, is_impossible, sliding_zone_demand
from tripyard.streaming.live import read_event_stream, read_live_table, run_live_demand


def replay_live_demand(messages: DataFrame, step: Column, base: str, **options) -> None:
    """Runs the live stream over ``messages`` in ascending order of ``step``, one micro-batch for each value.

    The live table is written to ``<base>/table``. Interrupted replays aren't
    taken up again: each call needs a new ``base``. ``options`` go to
    ``run_live_demand``.
    """
    spark = messages.sparkSession
    names = RAW_EVENT_SCHEMA.names
    dealt = messages.select(*names, step.alias("step")).hint("rebalance", "step")
    staged = spark.read.schema(dealt.schema).parquet(publish(dealt, f"{base}/staged", partition_by=["step"]).path)
    # One row per step: a topic has few partitions, and few days.
    for (value,) in staged.select("step").distinct().orderBy("step").collect():
        staged.where(F.col("step") == value).select(*names).write.mode("append").parquet(f"{base}/topic")
        run_live_demand(
            read_event_stream(spark, f"{base}/topic", fmt="parquet"),
            f"{base}/table",
            f"{base}/checkpoint",
            available_now=True,
            state_partitions=spark.sparkContext.defaultParallelism,
            prompt_lateness=True,
            **options,
        ).awaitTermination()


def reconcile_live_demand(messages: DataFrame, base: str) -> DataFrame:
    """Per zone and window, the trips that the live table counted, all trips, and those it missed by being late.

    ``messages`` are replayed by the UTC day they were sent. Events that happened
    after their own message count nowhere; they are written to
    ``<base>/impossible`` with the partition and offset of their message.
    """
    replay_live_demand(messages, F.to_date("timestamp"), base, drop_impossible=True)
    events = decode_events(messages, MESSAGE_COLUMNS)
    publish(events.where(is_impossible()), f"{base}/impossible")
    keys = ["zone_id", "window_start", "window_end"]
    every = sliding_zone_demand(events.where(~is_impossible())).where(F.col("zone_id").isNotNull())
    live = read_live_table(messages.sparkSession, f"{base}/table").select(*keys, F.col("trip_count").alias("live_trips"))
    counted = F.coalesce("live_trips", F.lit(0).cast("bigint"))
    return every.join(live, keys, "left").select(
        *keys,
        counted.alias("live_trips"),
        F.col("trip_count").alias("all_trips"),
        (F.col("trip_count") - counted).alias("missed_trips"),
    )
