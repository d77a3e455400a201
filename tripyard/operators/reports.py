"""Report queries over the hourly and daily marts.

Reports read a mart, never trips, so their cost grows with the number of
zone-hours or days, not with trips. Date ranges are inclusive on both ends and
are applied as half-open bounds on the bare column so they reach the scan.
Summary means are plain means of the mart's already rounded values (a zone-hour
of 1 trip weighs as much as one of 100): that is what the dashboards show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.dates import within_date_column, within_dates
from tripyard.functions.numeric import amount
from tripyard.operators.joins import enrich_zones


def _check(cond: bool, msg: str) -> None:
    if not cond:
        raise ValueError(msg)


def _require_range(date_from, date_to) -> None:
    _check(date_from is not None and date_to is not None, "date_from and date_to are required")


def _plain_mean(c: str) -> F.Column:
    """Unrounded mean of a two-decimal double column, exact before the final cast."""
    return F.try_divide(F.sum(amount(c)), F.count(amount(c))).cast("double")


def date_bounds(hourly: DataFrame) -> DataFrame:
    """One row: ``min_date`` and ``max_date`` of ``hour_start``; nulls when empty."""
    return hourly.agg(
        F.to_date(F.min("hour_start")).alias("min_date"),
        F.to_date(F.max("hour_start")).alias("max_date"),
    )


def trailing_range(hourly: DataFrame, days: int | None = 30) -> DataFrame:
    """The last ``days`` days of the data, anchored at the mart's last date.

    ``date_to`` is the last date; ``date_from`` is the later of the first date and
    ``date_to - (days - 1)``. ``days=None`` gives the whole span.
    """
    _check(days is None or days >= 1, "days must be at least 1")
    b = date_bounds(hourly)
    start = F.col("min_date") if days is None else F.greatest(
        F.col("min_date"), F.date_sub(F.col("max_date"), days - 1)
    )
    return b.select(start.alias("date_from"), F.col("max_date").alias("date_to"))


def trip_summary(hourly: DataFrame, date_from, date_to) -> DataFrame:
    """Headline KPIs over mart rows in range, all zero for an empty range.

    ``total_trips`` and ``total_revenue`` are sums; ``avg_fare``, ``avg_tip_pct``
    and ``avg_distance`` are unweighted means of the rows' rounded averages.
    """
    _require_range(date_from, date_to)
    rows = hourly.where(within_dates("hour_start", date_from, date_to))
    return rows.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce(F.sum(amount("total_revenue")).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(_plain_mean("avg_fare"), F.lit(0.0)).alias("avg_fare"),
        F.coalesce(_plain_mean("avg_tip_percentage"), F.lit(0.0)).alias("avg_tip_pct"),
        F.coalesce(_plain_mean("avg_distance"), F.lit(0.0)).alias("avg_distance"),
    )


def zone_hour_profile(hourly: DataFrame, zones: DataFrame, date_from, date_to) -> DataFrame:
    """Mean trips per zone and hour of day over the mart rows that exist.

    Hours without trips are absent, not zeros. Aggregates first, then adds
    ``zone_name`` and ``borough`` (null for unknown zones). Ordered by zone, hour.
    """
    _require_range(date_from, date_to)
    prof = (
        hourly.where(within_dates("hour_start", date_from, date_to))
        .groupBy("zone_id", F.hour("hour_start").alias("hour"))
        .agg(F.avg("trip_count").alias("avg_trip_count"))
    )
    return (
        enrich_zones(prof, zones)
        .select("zone_id", "hour", "avg_trip_count", "zone_name", "borough")
        .orderBy("zone_id", "hour")
    )


def payment_breakdown(daily: DataFrame, date_from, date_to) -> DataFrame:
    """Estimated cash and card trips and revenue, rebuilt from daily percentages.

    Always two rows, ``cash`` then ``credit_card``. ``trip_count`` is the rounded
    sum of ``total_trips * pct / 100`` and ``revenue`` the unrounded sum of
    ``total_revenue * pct / 100``. These are estimates: the daily mart keeps only
    rounded shares, and revenue is split by trip share, not by actual amounts.
    """
    _require_range(date_from, date_to)
    rows = daily.where(within_date_column("trip_date", date_from, date_to))
    trips = F.col("total_trips").cast("decimal(20,0)")
    rev = amount("total_revenue")

    def share(pct_col: str):
        pct = amount(pct_col)
        n = F.round(F.sum(trips * pct / F.lit(100).cast("decimal(3,0)")), 0).cast("bigint")
        r = F.sum(rev * pct / F.lit(100).cast("decimal(3,0)")).cast("double")
        return F.coalesce(n, F.lit(0).cast("bigint")), F.coalesce(r, F.lit(0.0))

    cash_n, cash_r = share("cash_payment_pct")
    card_n, card_r = share("credit_payment_pct")
    one = rows.agg(
        cash_n.alias("cash_n"), cash_r.alias("cash_r"), card_n.alias("card_n"), card_r.alias("card_r")
    )
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("cash").alias("payment_type"), F.col("cash_n").alias("trip_count"), F.col("cash_r").alias("revenue")),
                F.struct(F.lit("credit_card").alias("payment_type"), F.col("card_n").alias("trip_count"), F.col("card_r").alias("revenue")),
            )
        )
    )


def tip_by_hour(hourly: DataFrame, date_from, date_to) -> DataFrame:
    """Mean tip percentage per hour of day present in range, to 2 places; 0 when all null."""
    _require_range(date_from, date_to)
    tip = amount("avg_tip_percentage")
    return (
        hourly.where(within_dates("hour_start", date_from, date_to))
        .groupBy(F.hour("hour_start").alias("hour"))
        .agg(
            F.coalesce(
                F.round(F.try_divide(F.sum(tip), F.count(tip)), 2).cast("double"), F.lit(0.0)
            ).alias("avg_tip_pct")
        )
        .orderBy("hour")
    )


def fare_distribution(hourly: DataFrame, date_from, date_to, bucket_size: int = 5) -> DataFrame:
    """Histogram of zone-hour mean fares, weighted by trips.

    This buckets each zone-hour's mean fare, not single trips: keeps rows with
    ``0 < avg_fare < 200``, ``fare_bucket = floor(avg_fare / size) * size`` and
    ``count`` = summed ``trip_count``. Empty buckets are absent.
    """
    _require_range(date_from, date_to)
    _check(1 <= bucket_size <= 50, "bucket_size must be between 1 and 50")
    fare = amount("avg_fare")
    size = F.lit(bucket_size).cast("decimal(4,0)")
    return (
        hourly.where(within_dates("hour_start", date_from, date_to))
        .where((F.col("avg_fare") > 0) & (F.col("avg_fare") < 200))
        .groupBy((F.floor(fare / size) * size).cast("double").alias("fare_bucket"))
        .agg(F.sum("trip_count").cast("bigint").alias("count"))
        .orderBy("fare_bucket")
    )


def hourly_trips(
    hourly: DataFrame,
    date_from,
    date_to,
    zone_id: int | None = None,
    hour_from: int = 0,
    hour_to: int = 23,
    limit: int = 5000,
) -> DataFrame:
    """Earliest mart rows in a date range, inclusive hour band and optional zone.

    The band does not wrap past midnight, so ``hour_from > hour_to`` is empty.
    Ordered by ``hour_start`` then ``zone_id``; at most ``limit`` rows.
    """
    _require_range(date_from, date_to)
    _check(0 <= hour_from <= 23 and 0 <= hour_to <= 23, "hours must be between 0 and 23")
    _check(limit >= 1, "limit must be positive")
    cond = within_dates("hour_start", date_from, date_to) & F.hour("hour_start").between(
        hour_from, hour_to
    )
    if zone_id is not None:
        cond = cond & (F.col("zone_id") == F.lit(zone_id))
    return (
        hourly.where(cond)
        .select("zone_id", "hour_start", "trip_count", "avg_fare", "avg_distance", "total_revenue")
        .orderBy("hour_start", "zone_id")
        .limit(limit)
    )


def daily_revenue(daily: DataFrame, date_from, date_to) -> DataFrame:
    """Date-ordered daily trips, revenue, fare and payment shares in range."""
    _require_range(date_from, date_to)
    return (
        daily.where(within_date_column("trip_date", date_from, date_to))
        .select(
            "trip_date",
            "total_trips",
            "total_revenue",
            "avg_fare",
            F.col("cash_payment_pct").alias("cash_pct"),
            F.col("credit_payment_pct").alias("credit_pct"),
        )
        .orderBy("trip_date")
    )


def top_zones(hourly: DataFrame, zones: DataFrame, date_from, date_to, n: int = 10) -> DataFrame:
    """The ``n`` zones with most trips in range, ties to the smaller id, with names and labels."""
    _require_range(date_from, date_to)
    _check(1 <= n <= 100, "n must be between 1 and 100")
    ranked = (
        hourly.where(within_dates("hour_start", date_from, date_to))
        .groupBy("zone_id")
        .agg(
            F.sum("trip_count").cast("bigint").alias("trip_count"),
            F.sum(amount("total_revenue")).cast("double").alias("total_revenue"),
        )
        .orderBy(F.col("trip_count").desc(), F.col("zone_id").asc())
        .limit(n)
    )
    return (
        enrich_zones(ranked, zones)
        .select("zone_id", "trip_count", "total_revenue", "zone_name", "borough", "zone_label")
        .orderBy(F.col("trip_count").desc(), F.col("zone_id").asc())
    )


def range_values(range_row: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The two dates of a one-row range, fetched to the driver as scalars."""
    r = range_row.first()
    if r is None:
        return None, None
    return r["date_from"], r["date_to"]
