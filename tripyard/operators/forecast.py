"""Hourly demand forecasts per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.dates import day_start

WEEK_HOURS = 168
WEEKS = 12
PRIOR_WEEKS = 4


def forecast_zone_demand(hourly: DataFrame, start: str, hours: int = WEEK_HOURS, weeks: int = WEEKS, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """Forecast and actual trips per zone for each of the ``hours`` from ``start``.

    ``hourly`` has ``zone_id``, ``hour_start`` and ``trip_count``; hours it lacks
    had no trips. Only rows before ``start`` enter the forecast, and every zone
    among them gets all hours.

    The forecast for an hour is the zone's mean over the same hour of the last
    ``weeks`` weeks. A quiet zone has few trips in any one hour, so this mean is
    drawn towards the zone's hourly level times the weekly course of all zones,
    which weighs as much as ``prior_weeks`` further weeks.
    """
    begin = day_start(start)
    since = begin - F.expr(f"INTERVAL {weeks * 7} DAYS")
    slot = F.pmod((F.unix_timestamp("hour_start") - F.unix_timestamp(begin)) / 3600, F.lit(WEEK_HOURS)).cast("int")
    past = hourly.where((F.col("hour_start") < begin) & (F.col("hour_start") >= since)).withColumn("slot", slot)

    per_slot = past.groupBy("zone_id", "slot").agg(F.sum("trip_count").alias("slot_trips"))
    levels = per_slot.groupBy("zone_id").agg(F.sum("slot_trips").alias("zone_trips"))
    course = per_slot.groupBy("slot").agg(F.sum("slot_trips").alias("all_trips"))
    total = course.agg(F.sum("all_trips")).scalar()

    every_hour = F.sequence(begin, begin + F.expr(f"INTERVAL {hours - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    grid = hourly.where(F.col("hour_start") < begin).select("zone_id").distinct()
    grid = grid.select("zone_id", F.explode(every_hour).alias("hour_start")).withColumn("slot", slot)
    known = grid.join(levels, "zone_id", "left").join(course, "slot", "left").join(per_slot, ["zone_id", "slot"], "left")
    known = known.join(hourly.select("zone_id", "hour_start", "trip_count"), ["zone_id", "hour_start"], "left")

    none = F.lit(0)
    expected = F.coalesce(F.try_divide(F.col("zone_trips") * F.col("all_trips"), total), none) / weeks
    blended = (F.coalesce("slot_trips", none) + prior_weeks * expected) / (weeks + prior_weeks)
    return known.select("zone_id", "hour_start", F.coalesce("trip_count", none.cast("bigint")).alias("trip_count"), blended.cast("double").alias("predicted_trips"))
