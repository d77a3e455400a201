"""Approximate and exact fare quantiles per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.schema import FARE, PICKUP_ZONE

# Relative rank error of the sketch is 1 / accuracy; 10,000 keeps each quantile
# within 0.0001 * n ranks of exact.
QUANTILE_ACCURACY = 10_000


def zone_fare_quantiles(trips: DataFrame, cleaned: bool = False, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile fare per zone.

    Uses mergeable quantile sketches: each task summarises its rows and only the
    sketches are shuffled, so a zone holding a large share of trips costs no more
    than any other.
    """
    base = trips if cleaned else clean_trips(trips)
    return base.groupBy(F.col(PICKUP_ZONE).alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(FARE, [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "zone_id",
        "trip_count",
        F.col("_q")[0].alias("fare_p50"),
        F.col("_q")[1].alias("fare_p90"),
    )


def zone_fare_quantiles_exact(trips: DataFrame, cleaned: bool = False) -> DataFrame:
    """Exact median and 90th percentile fare per zone, never interpolated.

    The ``_low`` and ``_high`` columns are the fares one hundredth of the zone's
    trips below and above: the range an approximate quantile must stay in. Trips
    are counted per zone and fare before the shuffle, so ranks are found over a
    zone's distinct fares, of which the fare bound leaves few.
    """
    base = trips if cleaned else clean_trips(trips)
    counts = base.groupBy(F.col(PICKUP_ZONE).alias("zone_id"), F.col(FARE).alias("fare")).agg(F.count(F.lit(1)).alias("n"))
    zone = Window.partitionBy("zone_id")
    ranked = counts.select("zone_id", "fare", F.sum("n").over(zone.orderBy("fare")).alias("rank"), F.sum("n").over(zone).alias("total"))
    ranks = {"fare_p50": "(total + 1) div 2", "fare_p90": "(9 * total + 9) div 10"}
    at = lambda rank: F.min(F.when(F.col("rank") >= F.expr(rank), F.col("fare")))
    columns = []
    for name, rank in ranks.items():
        columns += [
            at(rank).alias(name),
            at(f"greatest(1, {rank} - total div 100)").alias(f"{name}_low"),
            at(f"least(total, {rank} + total div 100)").alias(f"{name}_high"),
        ]
    return ranked.groupBy("zone_id").agg(F.max("total").alias("trip_count"), *columns)
