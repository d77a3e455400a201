"""A daily mart that takes up arriving files without reading the earlier ones again.

What is stored are sums per source file and date, not finished means: a few rows
per file, which add up to the mart. A file that arrives again in another version
replaces its own sums, and a file that is already in the mart is not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.numeric import cents
from tripyard.operators.cleaning import clean_trips, trip_metrics
from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.marts import DAILY_COLUMNS
from tripyard.schema import DISTANCE, FARE, PASSENGERS, SOURCE_FILE, TOTAL
from tripyard.sources.landing import LISTING_BROADCAST_ROWS
from tripyard.sources.store import latest_run, publish

# Summed measures: name, column, units in one.
MEASURES = (("revenue", TOTAL, 100), ("fare", FARE, 100), ("distance", DISTANCE, 100), ("passengers", PASSENGERS, 1))

SUMS = ["total_trips", "cash_trips", "credit_trips", *[f"{name}_{part}" for name, _, _ in MEASURES for part in ("sum", "n")]]


def file_sums(trips: DataFrame, files: DataFrame) -> DataFrame:
    """Sums per file and date over the clean trips of ``files`` (file_name, size_bytes).

    A file without clean trips gives one row without a date, so that it counts
    as read. Names are compared exactly.
    """
    names = broadcast_if_small(files.select(F.col("file_name").alias(SOURCE_FILE), "size_bytes"), LISTING_BROADCAST_ROWS)
    arrived = trip_metrics(clean_trips(trips)).join(names.select(SOURCE_FILE), SOURCE_FILE, "left_semi")
    parts = [part for name, column, scale in MEASURES for part in (F.sum(cents(column, scale)).alias(f"{name}_sum"), F.count(cents(column, scale)).alias(f"{name}_n"))]
    by_date = arrived.groupBy(SOURCE_FILE, "trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"), F.count_if("is_cash").alias("cash_trips"), F.count_if("is_credit").alias("credit_trips"), *parts
    )
    return names.join(by_date, SOURCE_FILE, "left").select(SOURCE_FILE, "size_bytes", "trip_date", *SUMS)


def mart_of_sums(sums: DataFrame) -> DataFrame:
    """The daily mart that ``sums`` add up to; the same rows as ``daily_summary`` over the trips of all files."""
    total = sums.where(F.col("trip_date").isNotNull()).groupBy("trip_date").agg(*[F.sum(name).alias(name) for name in SUMS])

    def share(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
        part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
        return F.round(F.try_divide(part.cast("decimal(22,0)"), (whole * scale).cast("decimal(22,0)")), 2).cast("double")

    return total.select(
        "trip_date",
        "total_trips",
        (F.col("revenue_sum").cast("decimal(20,0)") / F.lit(100)).cast("double").alias("total_revenue"),
        share("fare_sum", "fare_n", 100).alias("avg_fare"),
        share("distance_sum", "distance_n", 100).alias("avg_trip_distance"),
        share(F.col("cash_trips") * 100, "total_trips").alias("cash_payment_pct"),
        share(F.col("credit_trips") * 100, "total_trips").alias("credit_payment_pct"),
        share("passengers_sum", "passengers_n").alias("avg_passenger_count"),
    )


def update_daily_mart(trips: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Adds ``files`` (file_name, size_bytes) to the mart stored under ``target`` and returns the dates they add trips to.

    Each returned row is the date's updated mart row with ``trips_added``. Files
    that the mart already holds in the same size are passed over; if that
    leaves none, nothing is written. ``read_daily_mart`` reads the whole mart.
    """
    spark = trips.sparkSession
    stored = latest_run(spark, target)
    held = spark.read.parquet(stored.path) if stored else None
    if held is not None:
        known = held.select(F.col(SOURCE_FILE).alias("file_name"), "size_bytes").distinct()
        files = files.join(known, ["file_name", "size_bytes"], "left_anti")
    added = spark.read.parquet(publish(file_sums(trips, files), f"{target}/_added").path)
    every = added
    if held is not None:
        every = held.join(added.select(SOURCE_FILE).distinct(), SOURCE_FILE, "left_anti").unionByName(added)
    if not added.isEmpty():
        every = spark.read.parquet(publish(every, target).path)
    new = added.where(F.col("trip_date").isNotNull()).groupBy("trip_date").agg(F.sum("total_trips").alias("trips_added"))
    return mart_of_sums(every).join(new, "trip_date").select("trip_date", "trips_added", *DAILY_COLUMNS[1:])


def read_daily_mart(spark, target: str) -> DataFrame:
    """The stored mart, all dates."""
    stored = latest_run(spark, target)
    if stored is None:
        raise FileNotFoundError(f"no daily mart under {target}")
    return mart_of_sums(spark.read.parquet(stored.path))
