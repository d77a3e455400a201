"""Cleaning bounds, derived columns and the marts on small hand-built trips."""

import math

from helpers import rows, trip, trips_df
from tripyard.operators import cleaning, marts

# Made-up trips: three in one zone and hour, one in the next hour.
EVENING = [
    trip("2024-07-19 18:05:00", "2024-07-19 18:17:00", trip_distance=1.6, PULocationID=79, DOLocationID=4,
         passenger_count=1, payment_type=1, fare_amount=9.0, tip_amount=1.8, total_amount=14.3),
    trip("2024-07-19 18:20:00", "2024-07-19 18:26:00", trip_distance=0.9, PULocationID=79, DOLocationID=107,
         passenger_count=4, payment_type=2, fare_amount=6.0, tip_amount=0.0, total_amount=9.5),
    trip("2024-07-19 18:59:59", "2024-07-19 19:29:59", trip_distance=8.0, PULocationID=79, DOLocationID=138,
         passenger_count=1, payment_type=2, fare_amount=36.0, tip_amount=3.6, total_amount=48.0),
    trip("2024-07-19 19:00:00", "2024-07-19 19:10:00", trip_distance=2.5, PULocationID=79, DOLocationID=79,
         passenger_count=2, payment_type=4, fare_amount=13.0, tip_amount=0.0, total_amount=16.2),
]


def test_hourly_mart_groups_by_zone_and_hour(spark):
    out = {r["hour_start"].hour: r for r in rows(marts.hourly_zone_demand(trips_df(spark, EVENING)))}
    assert {hour: r["trip_count"] for hour, r in out.items()} == {18: 3, 19: 1}
    r = out[18]
    assert (r["avg_fare"], r["avg_distance"], r["avg_duration_minutes"]) == (17.0, 3.5, 16.0)
    assert (r["total_revenue"], r["avg_tip_percentage"]) == (71.8, 10.0)


def test_daily_mart_shares_and_means(spark):
    (r,) = rows(marts.daily_summary(trips_df(spark, EVENING)))
    assert r["total_trips"] == 4 and r["total_revenue"] == 88.0
    assert (r["avg_fare"], r["avg_trip_distance"]) == (16.0, 3.25)
    assert (r["cash_payment_pct"], r["credit_payment_pct"], r["avg_passenger_count"]) == (50.0, 25.0, 2.0)


def test_tips_of_any_size_count(spark):
    when = ("2024-05-05 10:00:00", "2024-05-05 10:10:00")
    big = [trip(*when, fare_amount=10.0, tip_amount=5_000_000.0), trip(*when, fare_amount=10.0, tip_amount=1.0)]
    assert rows(marts.hourly_zone_demand(trips_df(spark, big)))[0]["avg_tip_percentage"] == 25_000_005.0
    steep = [trip(*when, fare_amount=0.01, tip_amount=3_900_000.0)] * 4
    assert rows(marts.hourly_zone_demand(trips_df(spark, steep)))[0]["avg_tip_percentage"] == 3.9e10


def test_clean_trips_bounds(spark):
    nan = float("nan")
    base = dict(tpep_pickup_datetime="2024-06-01 10:00:00", tpep_dropoff_datetime="2024-06-01 10:10:00")
    dropped = [
        {**base, "fare_amount": 0.0}, {**base, "fare_amount": 500.0}, {**base, "fare_amount": None},
        {**base, "fare_amount": nan}, {**base, "trip_distance": 0.0}, {**base, "trip_distance": 200.0},
        {**base, "trip_distance": nan}, {**base, "PULocationID": None}, {**base, "DOLocationID": None},
        {**base, "tpep_pickup_datetime": "2025-01-01 00:00:00"},
        {**base, "tpep_pickup_datetime": "2023-12-31 23:59:59"},
        {**base, "tpep_pickup_datetime": None},
    ]
    kept = [
        {**base, "fare_amount": 499.99},
        {**base, "tpep_pickup_datetime": "2024-01-01 00:00:00"},
        {**base, "tpep_dropoff_datetime": "2024-06-01 09:00:00"},
        {**base, "tip_amount": None, "total_amount": None},
    ]
    out = cleaning.clean_trips(trips_df(spark, dropped + kept))
    assert out.count() == len(kept)


def test_repeated_rows_count_each_time(spark):
    t = EVENING[0]
    out = rows(marts.hourly_zone_demand(trips_df(spark, [t, t, t])))
    assert out[0]["trip_count"] == 3


def test_mean_rounds_half_up_on_decimal_value(spark):
    ts = [trip("2024-02-01 08:00:00", "2024-02-01 08:10:00", fare_amount=f) for f in (1.00, 1.01)]
    assert rows(marts.hourly_zone_demand(trips_df(spark, ts)))[0]["avg_fare"] == 1.01


def test_negative_duration_and_null_measures(spark):
    ts = [
        trip("2024-02-01 08:30:00", "2024-02-01 08:00:00", tip_amount=None, total_amount=None),
        trip("2024-02-01 08:40:00", None, tip_amount=None, total_amount=None),
    ]
    r = rows(marts.hourly_zone_demand(trips_df(spark, ts)))[0]
    assert r["avg_duration_minutes"] == -30.0
    assert r["total_revenue"] is None and r["avg_tip_percentage"] is None


def test_payment_shares_keep_other_codes_in_denominator(spark):
    ts = [trip("2024-03-01 08:00:00", "2024-03-01 08:10:00", payment_type=p) for p in (1, 2, 3, None)]
    r = rows(marts.daily_summary(trips_df(spark, ts)))[0]
    assert (r["credit_payment_pct"], r["cash_payment_pct"]) == (25.0, 25.0)


def test_typed_statistics_keep_null_groups_and_skip_nan(spark):
    nan = float("nan")
    ts = [
        trip("2023-05-01 10:15:00", "2023-05-01 10:30:00", PULocationID=None, fare_amount=10.0, trip_distance=2.0),
        trip("2023-05-01 10:45:00", "2023-05-01 10:50:00", PULocationID=None, fare_amount=20.0, trip_distance=4.0),
        trip("2023-05-01 10:45:00", "2023-05-01 10:50:00", fare_amount=nan),
        trip("2023-05-01 10:45:00", "2023-05-01 10:50:00", payment_type=None, tip_amount=None),
    ]
    zh = rows(marts.zone_hour_stats(trips_df(spark, ts)))
    null_zone = [r for r in zh if r["zone_id"] is None]
    assert null_zone == [{"zone_id": None, "hour": "2023-05-01T10", "trip_count": 2, "avg_fare": 15.0, "avg_distance": 3.0}]
    pf = {r["payment_type"]: r for r in rows(marts.payment_fare_stats(trips_df(spark, ts)))}
    assert None not in pf  # the only null-code row has a null tip
    assert pf[1]["trip_count"] == 2
    assert not any(math.isnan(r["avg_fare"]) for r in pf.values())


def test_slice_dates_on_timestamps_and_dates(spark):
    ts = [trip(f"2024-01-{d:02d} 23:59:59", None) for d in (1, 2, 3)]
    df = trips_df(spark, ts)
    assert cleaning.slice_dates(df, "tpep_pickup_datetime", "2024-01-02", "2024-01-03").count() == 2
    assert cleaning.slice_dates(df, "tpep_pickup_datetime", "2024-01-03", "2024-01-02").count() == 0
    days = df.selectExpr("to_date(tpep_pickup_datetime) AS d")
    assert cleaning.slice_dates(days, "d", "2024-01-01", "2024-01-01").count() == 1
