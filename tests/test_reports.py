"""Report and insight queries over small hand-built marts."""

import datetime as dt

import pytest

from helpers import rows
from tripyard.operators import insights, reports

# Mart rows and zones below are made up for the tests.
HOURLY_SCHEMA = (
    "zone_id int, hour_start timestamp, trip_count bigint, avg_fare double, avg_distance double, "
    "avg_duration_minutes double, total_revenue double, avg_tip_percentage double"
)
DAILY_SCHEMA = (
    "trip_date date, total_trips bigint, total_revenue double, avg_fare double, avg_trip_distance double, "
    "cash_payment_pct double, credit_payment_pct double, avg_passenger_count double"
)
ZONES_SCHEMA = "location_id int, borough string, zone_name string, service_zone string"


def hourly(spark, data):
    full = [(z, dt.datetime.fromisoformat(h), n, f, 1.0, 10.0, r, tip) for z, h, n, f, r, tip in data]
    return spark.createDataFrame(full, HOURLY_SCHEMA)


def zones(spark):
    return spark.createDataFrame(
        [(1, "Borough A", "Alpha", "Core Zone"), (2, None, "Beta", "N/A"), (3, "Borough C", "Gamma", None)],
        ZONES_SCHEMA,
    )


def test_summary_takes_plain_means_of_rounded_rows(spark):
    h = hourly(spark, [(1, "2024-01-01 08:00:00", 1, 10.0, 10.0, 5.0), (1, "2024-01-01 09:00:00", 9, 20.0, 180.0, None)])
    r = rows(reports.trip_summary(h, "2024-01-01", "2024-01-01"))[0]
    assert r == {"total_trips": 10, "total_revenue": 190.0, "avg_fare": 15.0, "avg_tip_pct": 5.0, "avg_distance": 1.0}


def test_empty_range_gives_zeros(spark):
    h = hourly(spark, [(1, "2024-01-01 08:00:00", 1, 10.0, 10.0, 5.0)])
    r = rows(reports.trip_summary(h, "2024-02-01", "2024-02-28"))[0]
    assert r == {"total_trips": 0, "total_revenue": 0.0, "avg_fare": 0.0, "avg_tip_pct": 0.0, "avg_distance": 0.0}
    reversed_range = rows(reports.trip_summary(h, "2024-01-02", "2024-01-01"))[0]
    assert reversed_range["total_trips"] == 0


def test_range_is_inclusive_of_the_last_day(spark):
    h = hourly(spark, [(1, "2024-01-31 23:00:00", 3, 10.0, 10.0, 5.0), (1, "2024-02-01 00:00:00", 4, 10.0, 10.0, 5.0)])
    assert rows(reports.trip_summary(h, "2024-01-01", "2024-01-31"))[0]["total_trips"] == 3


def test_payment_breakdown_is_rebuilt_from_percentages(spark):
    d = spark.createDataFrame([(dt.date(2024, 1, 1), 2, 28.0, 12.5, 2.5, 50.0, 50.0, 1.5)], DAILY_SCHEMA)
    out = rows(reports.payment_breakdown(d, "2024-01-01", "2024-01-31"))
    assert out == [
        {"payment_type": "cash", "trip_count": 1, "revenue": 14.0},
        {"payment_type": "credit_card", "trip_count": 1, "revenue": 14.0},
    ]
    empty = rows(reports.payment_breakdown(d, "2025-01-01", "2025-01-31"))
    assert [(r["trip_count"], r["revenue"]) for r in empty] == [(0, 0.0), (0, 0.0)]
    shares = rows(insights.payment_share(reports.payment_breakdown(d, "2025-01-01", "2025-01-31")))
    assert [r["pct"] for r in shares] == [0.0, 0.0]


def test_fare_histogram_and_capped_bins(spark):
    h = hourly(spark, [
        (1, "2024-01-01 08:00:00", 1, 4.99, 1.0, 1.0), (1, "2024-01-01 09:00:00", 2, 5.0, 1.0, 1.0),
        (1, "2024-01-01 10:00:00", 3, 199.99, 1.0, 1.0), (1, "2024-01-01 11:00:00", 4, 200.0, 1.0, 1.0),
        (1, "2024-01-01 12:00:00", 5, 95.0, 1.0, 1.0), (1, "2024-01-01 13:00:00", 6, 100.0, 1.0, 1.0),
    ])
    dist = reports.fare_distribution(h, "2024-01-01", "2024-01-01", 5)
    assert [(r["fare_bucket"], r["count"]) for r in rows(dist)] == [(0.0, 1), (5.0, 2), (95.0, 5), (100.0, 6), (195.0, 3)]
    bins = rows(insights.fare_bins_capped(dist))
    assert {r["label"]: r["count"] for r in bins} == {"$0": 3, "$90": 5, "$100+": 9}
    assert sum(r["count"] for r in bins) == sum(r["count"] for r in rows(dist))
    peak = rows(insights.peak_fare_bin(insights.fare_bins_capped(dist)))
    assert peak == [{"bin": 100, "count": 9, "label": "$100+"}]
    with pytest.raises(ValueError):
        reports.fare_distribution(h, "2024-01-01", "2024-01-01", 0)


def test_unknown_zone_gets_a_label(spark):
    h = hourly(spark, [(999, "2024-01-01 08:00:00", 5, 10.0, 50.0, 1.0), (2, "2024-01-01 08:00:00", 5, 10.0, 50.0, 1.0),
                       (1, "2024-01-01 08:00:00", 7, 10.0, 70.0, 1.0)])
    out = rows(reports.top_zones(h, zones(spark), "2024-01-01", "2024-01-01", 3))
    assert [(r["zone_id"], r["zone_label"]) for r in out] == [(1, "Alpha (Borough A)"), (2, "Beta"), (999, "Zone 999")]
    assert out[2]["zone_name"] is None and out[2]["borough"] is None
    with pytest.raises(ValueError):
        reports.top_zones(h, zones(spark), "2024-01-01", "2024-01-01", 0)


def test_peak_ties(spark):
    h = hourly(spark, [(1, "2024-01-01 08:00:00", 5, 10.0, 1.0, 12.0), (1, "2024-01-01 17:00:00", 5, 10.0, 1.0, 12.0)])
    prof = reports.zone_hour_profile(h, zones(spark), "2024-01-01", "2024-01-01")
    assert rows(insights.zone_peak_hours(prof, 5))[0]["peak_hour"] == 8
    tips = reports.tip_by_hour(h, "2024-01-01", "2024-01-01")
    assert rows(insights.peak_tip_hour(tips)) == [{"hour": 17, "avg_tip_pct": 12.0}]
    flags = rows(insights.tip_vs_average(tips))
    assert all(r["above_average"] for r in flags)


def test_heatmap_is_dense(spark):
    h = hourly(spark, [(1, "2024-01-01 08:00:00", 4, 10.0, 1.0, 1.0), (3, "2024-01-01 09:00:00", 2, 10.0, 1.0, 1.0)])
    prof = reports.zone_hour_profile(h, zones(spark), "2024-01-01", "2024-01-01")
    grid = rows(insights.demand_heatmap(prof, 20))
    assert len(grid) == 48
    cell = {(r["zone_id"], r["hour"]): (r["value"], r["intensity"]) for r in grid}
    assert cell[(1, 8)] == (4.0, 1.0) and cell[(3, 9)] == (2.0, 0.5) and cell[(1, 0)] == (0.0, 0.0)


def test_hour_band_does_not_wrap(spark):
    h = hourly(spark, [(1, "2024-01-01 23:00:00", 1, 10.0, 1.0, 1.0), (1, "2024-01-01 01:00:00", 1, 10.0, 1.0, 1.0)])
    assert rows(reports.hourly_trips(h, "2024-01-01", "2024-01-01", hour_from=22, hour_to=2)) == []
    assert len(rows(reports.hourly_trips(h, "2024-01-01", "2024-01-01", zone_id=1, hour_from=0, hour_to=23))) == 2


def test_date_bounds_and_trailing_range(spark):
    h = hourly(spark, [(1, "2024-01-01 08:00:00", 1, 10.0, 1.0, 1.0), (1, "2024-01-30 08:00:00", 1, 10.0, 1.0, 1.0)])
    assert rows(reports.trailing_range(h, 7)) == [{"date_from": dt.date(2024, 1, 24), "date_to": dt.date(2024, 1, 30)}]
    assert rows(reports.trailing_range(h, 90))[0]["date_from"] == dt.date(2024, 1, 1)
    empty = h.limit(0)
    assert rows(reports.date_bounds(empty)) == [{"min_date": None, "max_date": None}]
