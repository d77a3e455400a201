"""Positional parsing of exported CSV lines."""

from helpers import rows
from tripyard.operators import marts

# Made-up CSV trip lines for the test; the variants below are deliberately malformed.
LINE = "2,2024-09-03 21:47:12,2024-09-03 22:02:40,2,6.25,1,N,48,170,1,27.75,1.0,0.5,6.3,0.0,1.0,39.05,2.5,0.0"
HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance"


def lines_df(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_one_line_gives_zone_hour_and_payment_records(spark):
    zh = rows(marts.zone_hour_stats_from_text(lines_df(spark, [LINE])))
    assert zh == [{"zone_id": 48, "hour": "2024-09-03T21", "trip_count": 1, "avg_fare": 27.75, "avg_distance": 6.25}]
    pf = rows(marts.payment_fare_stats_from_text(lines_df(spark, [LINE])))
    assert pf == [{"payment_type": 1, "trip_count": 1, "avg_fare": 27.75, "avg_tip": 6.3}]
