"""Row filters and derived trip columns shared by the marts and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.dates import day_start, duration_seconds, within_date_column, within_dates
from tripyard.functions.labels import payment_label, payment_slug
from tripyard.functions.numeric import cents, ratio_units
from tripyard.schema import (
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    FARE,
    PAYMENT,
    PICKUP,
    PICKUP_ZONE,
    TIP,
)

# Default cleaning bounds: pickups in 2024, fares below $500, distances below 200 miles.
CLEAN_START = "2024-01-01"
CLEAN_END = "2025-01-01"
MAX_FARE = 500
MAX_DISTANCE = 200

# Distance bucket edges in miles and their names.
DISTANCE_EDGES = (1, 5, 15)
DISTANCE_NAMES = ("short", "medium", "long", "very_long")


def clean_trips(
    trips: DataFrame,
    start: str = CLEAN_START,
    end: str = CLEAN_END,
    max_fare: float = MAX_FARE,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Trips fit for the marts.

    Keeps ``start <= pickup < end``, ``0 < fare < max_fare``,
    ``0 < distance < max_distance`` and non-null pickup and dropoff zones. A null
    or NaN in a tested column drops the row. Repeated rows are kept; duration is
    not checked. Every predicate is a plain comparison so it reaches the scan.
    """
    return trips.where(
        (F.col(PICKUP) >= day_start(start))
        & (F.col(PICKUP) < day_start(end))
        & (F.col(FARE) > 0)
        & (F.col(FARE) < max_fare)
        & ~F.isnan(F.col(FARE))
        & (F.col(DISTANCE) > 0)
        & (F.col(DISTANCE) < max_distance)
        & ~F.isnan(F.col(DISTANCE))
        & F.col(PICKUP_ZONE).isNotNull()
        & F.col(DROPOFF_ZONE).isNotNull()
    )


def rejection_reason(
    start: str = CLEAN_START,
    end: str = CLEAN_END,
    max_fare: float = MAX_FARE,
    max_distance: float = MAX_DISTANCE,
) -> Column:
    """The first test of ``clean_trips`` that a trip fails, null for a clean trip.

    In this order: ``pickup_time``, ``fare``, ``distance``, ``pickup_zone``,
    ``dropoff_zone``. A null or NaN fails its test.
    """

    def within(name: str, limit: float) -> Column:
        c = F.col(name)
        return F.coalesce((c > 0) & (c < limit) & ~F.isnan(c), F.lit(False))

    in_range = (F.col(PICKUP) >= day_start(start)) & (F.col(PICKUP) < day_start(end))
    return (
        F.when(~F.coalesce(in_range, F.lit(False)), "pickup_time")
        .when(~within(FARE, max_fare), "fare")
        .when(~within(DISTANCE, max_distance), "distance")
        .when(F.col(PICKUP_ZONE).isNull(), "pickup_zone")
        .when(F.col(DROPOFF_ZONE).isNull(), "dropoff_zone")
    )


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Adds the per-trip measures the marts aggregate.

    ``hour_start`` and ``trip_date`` of the pickup; ``duration_seconds`` (whole
    seconds, may be negative); ``tip_ratio``, tip / fare as a long in units of
    1e-10 (so the tip percentage is ``tip_ratio / 1e8``), null unless the fare
    is positive; ``is_credit`` and ``is_cash`` flags (null code counts as
    neither).
    """
    with_cents = trips.withColumns({"_tip_c": cents(TIP), "_fare_c": cents(FARE)})
    return with_cents.withColumns(
        {
            "hour_start": F.date_trunc("hour", F.col(PICKUP)),
            "trip_date": F.to_date(F.col(PICKUP)),
            "duration_seconds": duration_seconds(PICKUP, DROPOFF),
            "tip_ratio": ratio_units("_tip_c", "_fare_c"),
            "is_credit": F.coalesce(F.col(PAYMENT) == 1, F.lit(False)),
            "is_cash": F.coalesce(F.col(PAYMENT) == 2, F.lit(False)),
        }
    ).drop("_tip_c", "_fare_c")


def calendar_features(trips: DataFrame) -> DataFrame:
    """Adds ``hour_of_day`` (0-23), ``day_of_week`` (1 Sunday to 7 Saturday) and ``month``."""
    return trips.withColumns(
        {
            "hour_of_day": F.hour(F.col(PICKUP)),
            "day_of_week": F.dayofweek(F.col(PICKUP)),
            "month": F.month(F.col(PICKUP)),
        }
    )


def distance_bucket(trips: DataFrame, edges: tuple = DISTANCE_EDGES) -> DataFrame:
    """Adds ``distance_bucket``: short, medium, long below the edges, else very_long."""
    d = F.col(DISTANCE)
    expr = F.when(d < edges[0], DISTANCE_NAMES[0])
    for edge, name in zip(edges[1:], DISTANCE_NAMES[1:]):
        expr = expr.when(d < edge, name)
    return trips.withColumn("distance_bucket", expr.otherwise(DISTANCE_NAMES[-1]))


def zone_pair(trips: DataFrame) -> DataFrame:
    """Adds the directed route key ``<pickup>-<dropoff>``."""
    return trips.withColumn(
        "zone_pair",
        F.concat_ws("-", F.col(PICKUP_ZONE).cast("string"), F.col(DROPOFF_ZONE).cast("string")),
    )


def label_payments(df: DataFrame, code: str = PAYMENT) -> DataFrame:
    """Adds ``payment_slug`` and ``payment_label`` for a payment code column.

    Codes 1 to 6 map to their slugs, other codes to their decimal text; the label
    is the slug's title-case name, and unmapped values pass through unchanged.
    """
    slug = payment_slug(code)
    return df.withColumns({"payment_slug": slug, "payment_label": payment_label(slug)})


def slice_dates(df: DataFrame, column: str, date_from, date_to) -> DataFrame:
    """Rows whose calendar date of ``column`` lies in [date_from, date_to], both included.

    Works on timestamp and date columns; a reversed range is empty. The bounds
    are plain comparisons on the column, so they reach the scan.
    """
    is_date = dict(df.dtypes)[column] == "date"
    cond = within_date_column(column, date_from, date_to) if is_date else within_dates(column, date_from, date_to)
    return df.where(cond)
