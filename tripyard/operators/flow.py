"""Where cabs gather and where they run short."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.operators.joins import enrich_zones
from tripyard.schema import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE


def zone_flow_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips that leave and reach each zone per hour, and how many cabs gathered there since midnight.

    A trip departs in the hour of its pickup and arrives in the hour of its
    dropoff; without a dropoff time it never arrives. Hours in which a zone has
    neither have no row.
    """

    def move(zone: str, time: str, departures: int) -> F.Column:
        hour = F.date_trunc("hour", F.col(time))
        return F.struct(F.col(zone).alias("zone_id"), hour.alias("hour_start"), F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"))

    moves = clean_trips(trips).select(F.inline(F.array(move(PICKUP_ZONE, PICKUP, 1), move(DROPOFF_ZONE, DROPOFF, 0))))
    hourly = (
        moves.where(F.col("hour_start").isNotNull())
        .groupBy("zone_id", "hour_start")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
    )
    today = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy("hour_start")
    balance = hourly.withColumn("gathered_today", F.sum("net_arrivals").over(today))
    return enrich_zones(balance, zones).drop("zone_label")
