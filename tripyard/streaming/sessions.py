"""Activity sessions: stretches of trip events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.numeric import cents
from tripyard.schema import FARE, PICKUP_ZONE

# A longer time without an event ends a session.
PAUSE = "15 minutes"


def zone_activity_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """One row per pickup zone and session of decoded events, a single event included.

    An event more than ``pause`` after the one before it starts a new session.
    Events without a time belong to none; a null zone forms its own group.

    Equal times are counted first, then sessions are found within each day of a
    zone, and last the sessions of neighbouring days are joined. So no task needs
    all events of a busy zone, only the few sessions of its days.
    """
    gap = F.expr(f"INTERVAL {pause}")

    def sessions(rows: DataFrame, *keys: str) -> DataFrame:
        ordered = Window.partitionBy(*keys).orderBy("session_start")
        opens = F.col("session_start") > F.lag("session_end").over(ordered) + gap
        numbered = rows.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("session", F.sum("opens").over(ordered))
        return numbered.groupBy(*keys, "session").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("trip_count", "fares", "fare_cents")],
        )

    moments = (
        events.where(F.col("event_time").isNotNull())
        .groupBy(F.col(PICKUP_ZONE).alias("zone_id"), F.col("event_time").alias("session_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count(cents(FARE)).alias("fares"), F.sum(cents(FARE)).alias("fare_cents"))
        .withColumns({"session_end": F.col("session_start"), "day": F.to_date("session_start")})
    )
    whole = sessions(sessions(moments, "zone_id", "day").drop("session"), "zone_id")
    mean = F.try_divide(F.col("fare_cents").cast("decimal(30,0)"), (F.col("fares") * 100).cast("decimal(30,0)"))
    return whole.select("zone_id", "session_start", "session_end", "trip_count", F.round(mean, 2).cast("double").alias("avg_fare"))
