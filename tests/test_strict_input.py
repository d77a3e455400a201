"""Input that only looks valid: JSON, payment codes, file names and unreachable files (all made up)."""

import pytest

from helpers import rows
from tripyard.operators import marts
from tripyard.operators.cleaning import label_payments
from tripyard.sources import listing
from tripyard.streaming import events
from tripyard.streaming.live import read_feed

KEYS = '"tpep_pickup_datetime": "2024-06-03 10:00:00", "PULocationID": 7, "fare_amount": '


def messages(spark, values):
    return spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")


def test_events_keep_only_standard_numbers(spark):
    raw = messages(spark, ["{" + KEYS + fare + "}" for fare in ("12.5", "NaN", '"NaN"', "Infinity")])
    assert [r["offset"] for r in events.decode_events(raw).collect()] == [0]


def test_payment_code_beyond_32_bits(spark):
    codes = spark.createDataFrame([(1,), (3_000_000_000,)], "payment_type long")
    assert [r["payment_slug"] for r in rows(label_payments(codes))] == ["credit_card", "3000000000"]


def test_file_names_with_blanks_and_nan_counts(spark, tmp_path):
    name = "yellow_tripdata_2024-01 (1).parquet"
    spark.sql("SELECT double('NaN') AS passenger_count, 12.5D AS fare_amount").toPandas().to_parquet(tmp_path / name)
    (tmp_path / "broken.parquet").write_bytes(b"no parquet")
    found = listing.list_trip_files(spark, str(tmp_path))
    assert {r["file_name"]: r["column_names"] is not None for r in found.collect()} == {name: True, "broken.parquet": False}
    (trip,) = listing.read_trip_files(spark, found).collect()
    assert trip["source_file"] == name and trip["passenger_count"] is None and trip["fare_amount"] == 12.5


def test_unreachable_files_are_no_broken_files():
    with pytest.raises(Exception):
        listing.read_footer("nowhere://store/trips.parquet")
    with pytest.raises(FileNotFoundError):
        listing.read_footer("/no/such/file.parquet")


def test_no_feed_yet(spark, tmp_path):
    assert rows(read_feed(spark, str(tmp_path / "none"))) == [{"feed": "[]", "entries": 0}]


def test_numbers_and_flags_are_no_text(spark):
    values = ['20240101', '"20240101"', "true", '"true"', '{"a": 1}', '["x"]', '"2024-06-03 10:00:00"', "null"]
    raw = messages(spark, [f'{{"tpep_pickup_datetime": {v}, "PULocationID": 7, "fare_amount": 1}}' for v in values])
    found = [r["tpep_pickup_datetime"] for r in events.decode_events(raw).orderBy("offset").collect()]
    assert found == [None, "20240101", None, "true", None, None, "2024-06-03 10:00:00", None]


def test_hadoop_names_of_s3_reach_the_file_library():
    assert listing.library_uri("s3a://bucket/trips.parquet") == "s3://bucket/trips.parquet"
    assert listing.library_uri("s3n://bucket/a b") == "s3://bucket/a b"
    assert listing.library_uri("hdfs://node/s3a://x") == "hdfs://node/s3a://x"


def test_means_of_immense_numbers_in_text(spark):
    line = "1,2024-03-05T08:15:00.000Z,,1,{0},1,N,161,5,1,{0},0,0,{0}"
    lines = spark.createDataFrame([(line.format(v),) for v in ("2e18", "10")], "line string")
    (zone,), (payment,) = rows(marts.zone_hour_stats_from_text(lines)), rows(marts.payment_fare_stats_from_text(lines))
    assert zone["trip_count"] == payment["trip_count"] == 2
    assert zone["avg_fare"] == zone["avg_distance"] == payment["avg_fare"] == payment["avg_tip"] == 1e18
