"""How late events arrive, to choose a watermark's delay from data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.joins import materialize
from tripyard.streaming.events import is_impossible

# Watermark delays to judge, in minutes.
DELAYS = (0, 5, 10, 30, 60, 360, 1440)

# Offsets that one task reads in order.
BLOCK_OFFSETS = 100_000


def lateness_by_partition(events: DataFrame, delays: tuple[int, ...] = DELAYS, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """One row per topic partition and delay: how many events come later than the delay allows.

    An event is late by the time between it and the latest event up to its
    offset in its partition. Events need ``partition``, ``offset``, ``timestamp``
    and ``event_time``; those without a time, or after their own message, don't count.

    The latest event so far is found per block of offsets first, then within
    each block, so no task needs a whole partition of the topic.
    """
    timed = materialize(
        events.where(F.col("event_time").isNotNull() & ~is_impossible()).select(
            "partition", "offset", F.floor(F.col("offset") / block_offsets).alias("block"), F.unix_micros("event_time").alias("at")
        )
    )
    blocks_before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = timed.groupBy("partition", "block").agg(F.max("at").alias("latest"))
    reached = blocks.select("partition", "block", F.max("latest").over(blocks_before).alias("reached"))
    so_far = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    late = timed.join(reached, ["partition", "block"]).select(
        "partition", (F.greatest(F.max("at").over(so_far), "reached") - F.col("at")).alias("late")
    )
    counts = late.groupBy("partition").agg(
        F.count(F.lit(1)).alias("event_count"),
        (F.max("late") / 1e6).alias("max_late_seconds"),
        *[F.count_if(F.col("late") > minutes * 60_000_000).alias(f"late_{minutes}") for minutes in delays],
    )
    each = [F.struct(F.lit(minutes).alias("delay_minutes"), F.col(f"late_{minutes}").alias("late_count")) for minutes in delays]
    return counts.select("partition", "event_count", "max_late_seconds", F.inline(F.array(*each))).select(
        "partition", "delay_minutes", "event_count", "late_count", (F.col("late_count") / F.col("event_count")).alias("late_share"), "max_late_seconds"
    )
