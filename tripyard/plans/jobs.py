"""End-to-end batch jobs: read source data, build a dataset, publish it.

Each job takes explicit input and output locations and returns what it
published (snapshot path and row count). Errors propagate, so a failing job
fails its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.features import fare_features, fare_features_at_pickup
from tripyard.operators.marts import (
    daily_summary,
    hourly_zone_demand,
    payment_fare_stats_from_text,
    zone_hour_stats_from_text,
)
from tripyard.sources.store import Published, publish
from tripyard.sources.trips import scan_trips


def hourly_zone_demand_job(spark: SparkSession, trips_path: str, target: str) -> Published:
    """Build the hourly pickup-zone demand mart and publish it, replacing the previous one."""
    return publish(hourly_zone_demand(scan_trips(spark, trips_path)), target)


def daily_summary_job(spark: SparkSession, trips_path: str, target: str) -> Published:
    """Build the daily revenue and payment-mix mart and publish it."""
    return publish(daily_summary(scan_trips(spark, trips_path)), target)


def fare_features_job(spark: SparkSession, trips_path: str, target: str) -> Published:
    """Write one fare-model feature row per clean trip as Snappy Parquet."""
    return publish(
        fare_features(scan_trips(spark, trips_path)),
        target,
        options={"compression": "snappy"},
    )


def fare_features_at_pickup_job(spark: SparkSession, trips_path: str, target: str) -> Published:
    """Write the feature rows that hold only what was known at pickup, as Snappy Parquet."""
    return publish(fare_features_at_pickup(scan_trips(spark, trips_path)), target, options={"compression": "snappy"})


def zone_hour_stats_job(lines: DataFrame, target: str) -> Published:
    """Zone-hour statistics from exported CSV lines, published as a new output folder."""
    return publish(zone_hour_stats_from_text(lines), target)


def payment_fare_stats_job(lines: DataFrame, target: str) -> Published:
    """Payment-code statistics from exported CSV lines, published as a new output folder."""
    return publish(payment_fare_stats_from_text(lines), target)
