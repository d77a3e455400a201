"""Dashboard insights derived from the report queries.

Their inputs are bounded aggregates (at most zones x 24 profile rows, two
payment rows, 24 hours, a few dozen bins), so the unpartitioned windows here
see small inputs regardless of trip volume. Rankings over sums of doubles are
compared at 9 decimal places so summation order cannot decide a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.labels import zone_display_name
from tripyard.functions.numeric import quantize
from tripyard.operators.cleaning import label_payments
from tripyard.schema import PAYMENT


def fare_bins_capped(dist: DataFrame, width: int = 10, cap: int = 100) -> DataFrame:
    """Re-bins a fare histogram into ``width``-dollar bins, merging ``cap`` and up.

    ``label`` is ``$<bin>``, or ``$<cap>+`` for the merged bin, which appears only
    with a positive count. The total count is preserved.
    """
    if width < 1 or cap < 0:
        raise ValueError("width must be positive and cap non-negative")
    w = F.lit(width).cast("decimal(10,0)")
    raw = (F.floor(F.col("fare_bucket").cast("decimal(20,6)") / w) * w).cast("bigint")
    bins = (
        dist.groupBy(F.least(raw, F.lit(cap).cast("bigint")).alias("bin"))
        .agg(F.sum("count").cast("bigint").alias("count"))
        .where(F.col("count") > 0)
    )
    label = F.when(F.col("bin") == cap, F.lit(f"${cap}+")).otherwise(
        F.concat(F.lit("$"), F.col("bin").cast("string"))
    )
    return bins.select("bin", "count", label.alias("label")).orderBy("bin")


def peak_fare_bin(bins: DataFrame) -> DataFrame:
    """The bin with the largest count; the highest bin wins a tie; no row when empty."""
    return bins.orderBy(F.col("count").desc(), F.col("bin").desc()).limit(1)


def peak_tip_hour(tips: DataFrame) -> DataFrame:
    """The hour with the largest mean tip; the latest hour wins a tie; no row when empty."""
    return (
        tips.select("hour", "avg_tip_pct")
        .orderBy(F.col("avg_tip_pct").desc(), F.col("hour").desc())
        .limit(1)
    )


def busiest_zones(profile: DataFrame, n: int) -> DataFrame:
    """The ``n`` zones with the largest summed ``avg_trip_count``, ties to the smaller id.

    Each keeps its name, borough and ``hours`` (at most 24 of them), so that
    reports on these zones need the profile only once.
    """
    if n < 1:
        raise ValueError("n must be positive")
    return (
        profile.groupBy("zone_id")
        .agg(
            quantize(F.sum("avg_trip_count")).alias("_total"),
            F.min("zone_name").alias("zone_name"),
            F.min("borough").alias("borough"),
            F.collect_list(F.struct("hour", "avg_trip_count")).alias("hours"),
        )
        .orderBy(F.col("_total").desc(), F.col("zone_id").asc())
        .limit(n)
    )


def zone_peak_hours(profile: DataFrame, n: int = 5) -> DataFrame:
    """Busiest hour of each of the top ``n`` zones; the earliest hour wins a tie.

    Zones rank by the sum of their profile means. ``name`` falls back to
    ``Zone <id>``.
    """
    best = F.array_max(F.transform("hours", lambda h: F.struct(h["avg_trip_count"].alias("value"), (-h["hour"]).alias("early"), h["hour"].alias("hour"))))
    return (
        busiest_zones(profile, n)
        .withColumn("_peak", best)
        .orderBy(F.col("_total").desc(), F.col("zone_id").asc())
        .select(
            "zone_id",
            zone_display_name("zone_id", "zone_name").alias("name"),
            "borough",
            F.col("_peak.hour").alias("peak_hour"),
            F.col("_peak.value").alias("peak_value"),
        )
    )


def demand_heatmap(profile: DataFrame, top_n: int = 20) -> DataFrame:
    """Dense zone x 24-hour grid of the ``top_n`` busiest zones, in long form.

    ``value`` is the profile mean, 0 where the profile has no row;
    ``intensity = value / max(1, largest value in the grid)``.
    """
    grid = busiest_zones(profile, top_n).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    found = F.get(F.filter("hours", lambda h: h["hour"] == F.col("hour")), 0)["avg_trip_count"]
    whole = Window.partitionBy()
    return (
        grid.select(
            "zone_id",
            zone_display_name("zone_id", "zone_name").alias("name"),
            "hour",
            F.coalesce(found, F.lit(0.0)).alias("value"),
            "_total",
        )
        .withColumn(
            "intensity", F.col("value") / F.greatest(F.lit(1.0), F.max("value").over(whole))
        )
        .orderBy(F.col("_total").desc(), F.col("zone_id").asc(), "hour")
        .drop("_total")
    )


def payment_share(breakdown: DataFrame) -> DataFrame:
    """Adds ``pct``: each row's share of the summed trip counts; a zero sum counts as 1."""
    total = F.sum("trip_count").over(Window.partitionBy())
    return breakdown.withColumn(
        "pct",
        F.col("trip_count").cast("double") / F.greatest(total, F.lit(1)).cast("double") * 100.0,
    )


def tip_vs_average(tips: DataFrame) -> DataFrame:
    """Adds the plain mean over all hours and an at-or-above flag compared at 9 places."""
    mean = F.avg("avg_tip_pct").over(Window.partitionBy())
    return (
        tips.select("hour", "avg_tip_pct")
        .withColumn("mean_tip_pct", mean)
        .withColumn(
            "above_average", quantize("avg_tip_pct") >= quantize("mean_tip_pct")
        )
        .orderBy("hour")
    )


def payment_labels(trips: DataFrame) -> DataFrame:
    """Slug, display label and trip count for every payment code seen, null included."""
    counts = trips.groupBy(PAYMENT).agg(F.count(F.lit(1)).alias("trip_count"))
    return label_payments(counts).select(
        PAYMENT, "payment_slug", "payment_label", "trip_count"
    ).orderBy(PAYMENT)
