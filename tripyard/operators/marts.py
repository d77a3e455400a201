"""The aggregate marts built from trips and from exported trip text.

Every mart is a single ``groupBy().agg()``: Spark computes partial aggregates
before the shuffle, so a hot zone costs one partial row per task, not its rows.
Means are exact decimal means rounded half-up (see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.dates import hour_text
from tripyard.functions.numeric import (
    RATIO_UNITS,
    cents,
    is_finite,
    mean_of_cents,
    mean_of_units,
    sum_of_cents,
)
from tripyard.operators.cleaning import clean_trips, trip_metrics
from tripyard.schema import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    PICKUP_ZONE,
    TIP,
    TOTAL,
)
from tripyard.sources.text import parse_payment_fields, parse_zone_hour_fields, split_lines

HOURLY_COLUMNS = [
    "zone_id",
    "hour_start",
    "trip_count",
    "avg_fare",
    "avg_distance",
    "avg_duration_minutes",
    "total_revenue",
    "avg_tip_percentage",
]

DAILY_COLUMNS = [
    "trip_date",
    "total_trips",
    "total_revenue",
    "avg_fare",
    "avg_trip_distance",
    "cash_payment_pct",
    "credit_payment_pct",
    "avg_passenger_count",
]


def hourly_zone_demand(trips: DataFrame, cleaned: bool = False) -> DataFrame:
    """Hourly pickup-zone demand over clean trips.

    One row per pickup ``zone_id`` and ``hour_start``: ``trip_count``,
    ``avg_fare``, ``avg_distance``, ``avg_duration_minutes`` (whole seconds / 60,
    negative allowed), ``total_revenue`` (sum of ``total_amount``) and
    ``avg_tip_percentage`` (mean of per-trip percentages). Measures skip nulls and
    are rounded half-up to two places.
    """
    base = trips if cleaned else clean_trips(trips)
    t = trip_metrics(base)
    secs = F.col("duration_seconds")
    return (
        t.groupBy(F.col(PICKUP_ZONE).alias("zone_id"), "hour_start")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            mean_of_cents(cents(FARE), 2).alias("avg_fare"),
            mean_of_cents(cents(DISTANCE), 2).alias("avg_distance"),
            F.round(
                F.try_divide(
                    F.sum(secs).cast("decimal(20,0)"),
                    (F.count(secs) * F.lit(60)).cast("decimal(20,0)"),
                ),
                2,
            )
            .cast("double")
            .alias("avg_duration_minutes"),
            sum_of_cents(cents(TOTAL)).alias("total_revenue"),
            mean_of_units(F.col("tip_ratio"), 2, RATIO_UNITS // 100).alias("avg_tip_percentage"),
        )
        .select(*HOURLY_COLUMNS)
    )


def daily_summary(trips: DataFrame, cleaned: bool = False) -> DataFrame:
    """Daily revenue and payment mix over clean trips.

    One row per UTC ``trip_date``. The payment percentages are shares of all
    trips of the day, so trips with other or null codes stay in the denominator
    and the two need not add to 100.
    """
    base = trips if cleaned else clean_trips(trips)
    t = trip_metrics(base)
    n = F.count(F.lit(1))
    return (
        t.groupBy("trip_date")
        .agg(
            n.alias("total_trips"),
            sum_of_cents(cents(TOTAL)).alias("total_revenue"),
            mean_of_cents(cents(FARE), 2).alias("avg_fare"),
            mean_of_cents(cents(DISTANCE), 2).alias("avg_trip_distance"),
            F.round(
                F.try_divide(F.count_if("is_cash").cast("decimal(20,0)") * 100, n.cast("decimal(20,0)")), 2
            )
            .cast("double")
            .alias("cash_payment_pct"),
            F.round(
                F.try_divide(F.count_if("is_credit").cast("decimal(20,0)") * 100, n.cast("decimal(20,0)")), 2
            )
            .cast("double")
            .alias("credit_payment_pct"),
            mean_of_cents(F.col(PASSENGERS), 2, scale=1).alias("avg_passenger_count"),
        )
        .select(*DAILY_COLUMNS)
    )


def monthly_revenue_statement(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean trips and revenue per month, by pickup zone, by borough and in total.

    ``level`` is ``zone``, ``borough`` or ``total``; ``borough`` and ``zone_id`` are
    null above their level. Zones missing from ``zones`` share a null borough.
    Trips are first added up per month and zone, so the levels are built from a
    few rows and add up exactly.
    """
    by_zone = (
        clean_trips(trips)
        .groupBy(F.month(PICKUP).alias("month"), F.col(PICKUP_ZONE).alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(cents(TOTAL)), F.lit(0)).alias("cents"))
    )
    boroughs = zones.select(F.col("location_id").alias("zone_id"), "borough")
    # Grouping numbers: 0 for a zone, 1 without the zone, 3 without the borough, 7 without the month.
    level = F.when(F.col("grouping") == 0, "zone").when(F.col("grouping") == 1, "borough").otherwise("total")
    return (
        by_zone.join(boroughs, "zone_id", "left")
        .rollup("month", "borough", "zone_id")
        .agg(F.grouping_id().alias("grouping"), F.sum("trips").alias("trip_count"), sum_of_cents(F.col("cents")).alias("total_revenue"))
        .where(F.col("grouping") < 7)
        .select("month", level.alias("level"), "borough", "zone_id", "trip_count", "total_revenue")
    )


def zone_pair_avg_fare(trips: DataFrame, cleaned: bool = False) -> DataFrame:
    """Unrounded mean fare and trip count per directed route over clean trips."""
    base = trips if cleaned else clean_trips(trips)
    return base.groupBy(
        F.col(PICKUP_ZONE).alias("pickup_zone_id"), F.col(DROPOFF_ZONE).alias("dropoff_zone_id")
    ).agg(
        F.avg(FARE).alias("zone_pair_avg_fare"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def _round4(dec_mean):
    return F.round(dec_mean, 4).cast("double")


def zone_hour_stats(trips: DataFrame) -> DataFrame:
    """Zone-hour trip statistics from typed trips.

    Unlike the marts, no cleaning bounds apply: a row needs only a pickup time and
    a positive, finite fare and distance. A null zone forms its own group. The
    hour key is ``YYYY-MM-DDTHH``; measures are rounded half-up to four places.
    """
    kept = trips.where(
        F.col(PICKUP).isNotNull()
        & (F.col(FARE) > 0)
        & is_finite(FARE)
        & (F.col(DISTANCE) > 0)
        & is_finite(DISTANCE)
    )
    return kept.groupBy(
        F.col(PICKUP_ZONE).alias("zone_id"), hour_text(PICKUP).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_of_cents(cents(FARE), 4).alias("avg_fare"),
        mean_of_cents(cents(DISTANCE), 4).alias("avg_distance"),
    )


def payment_fare_stats(trips: DataFrame) -> DataFrame:
    """Fare and tip statistics per payment code from typed trips.

    Keeps a positive, finite fare and a finite tip; a null code forms its own
    group. Measures are rounded half-up to four places.
    """
    kept = trips.where((F.col(FARE) > 0) & is_finite(FARE) & is_finite(TIP))
    return kept.groupBy(F.col(PAYMENT).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_of_cents(cents(FARE), 4).alias("avg_fare"),
        mean_of_cents(cents(TIP), 4).alias("avg_tip"),
    )


def _mean4(ok, value: str) -> F.Column:
    """Exact mean of the accepted values, or their mean as doubles where one is too large for the exact type."""
    exact = _round4(F.try_divide(F.sum(F.when(ok, F.col(value))), F.count_if(ok)))
    too_large = F.count_if(ok & F.col(value).isNull()) > 0
    return F.when(too_large, F.round(F.avg(F.when(ok, F.col(f"{value}_double"))), 4)).otherwise(exact)


def zone_hour_stats_from_text(lines: DataFrame) -> DataFrame:
    """Zone-hour statistics from exported CSV lines (``line`` column).

    Lines that fail to parse, and lines with fare or distance at or below zero,
    are left out; nothing raises. The rejected lines are excluded inside the
    aggregation rather than by a filter before it, so each line is split once
    (see ``sources.text.split_lines``); groups left with no trips are dropped.
    """
    p = parse_zone_hour_fields(split_lines(lines))
    ok = F.col("parsed") & F.col("positive")
    return (
        p.groupBy("zone_id", "hour")
        .agg(
            F.count_if(ok).alias("trip_count"),
            _mean4(ok, "fare").alias("avg_fare"),
            _mean4(ok, "distance").alias("avg_distance"),
        )
        .where(F.col("trip_count") > 0)
    )


def payment_fare_stats_from_text(lines: DataFrame) -> DataFrame:
    """Payment-code fare and tip statistics from exported CSV lines.

    Lines that fail to parse are left out, then lines with fare at or below zero.
    """
    p = parse_payment_fields(split_lines(lines))
    ok = F.col("parsed") & F.col("positive")
    return (
        p.groupBy("payment_type")
        .agg(
            F.count_if(ok).alias("trip_count"),
            _mean4(ok, "fare").alias("avg_fare"),
            _mean4(ok, "tip").alias("avg_tip"),
        )
        .where(F.col("trip_count") > 0)
    )
