"""File validation, landing idempotence and the validated ingest."""

import datetime as dt
import os
import tempfile

import pytest

from helpers import rows, trip, trips_df
from tripyard.plans import ingest
from tripyard.sources import landing

# File listings and trips below are made up for the tests.
LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp, column_names array<string>, column_types array<string>"
REQUIRED = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount", "trip_distance", "total_amount"]
NOW = dt.datetime(2024, 7, 1)


def listing(spark, files):
    return spark.createDataFrame([(n, s, NOW, cols, None if cols is None else ["double"] * len(cols)) for n, s, cols in files], LISTING_SCHEMA)


def month_trips(name, n, null_fares=0):
    return [trip("2024-01-05 10:00:00", "2024-01-05 10:10:00", source_file=name,
                 fare_amount=None if i < null_fares else 10.0) for i in range(n)]


def test_landing_is_idempotent_and_replaces_only_changed_files(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    root, manifest = os.path.join(base, "raw"), os.path.join(base, "manifest")
    names = ["yellow_tripdata_2024-01.parquet", "yellow_tripdata_2024-02.parquet"]
    t = trips_df(spark, month_trips(names[0], 3) + month_trips(names[1], 2) + month_trips("odd name.parquet", 1))
    files = listing(spark, [(names[0], 100, REQUIRED), (names[1], 200, REQUIRED), ("odd name.parquet", 5, REQUIRED), ("x.csv", 1, None)])

    first = {r["file_name"]: r["action"] for r in rows(landing.land_incremental(spark, files, t, root, manifest))}
    assert first == {names[0]: "new", names[1]: "new", "odd name.parquet": "unrecognized", "x.csv": "ignored"}
    landed = landing.read_landed(spark, root, manifest)
    assert landed.count() == 5
    part = {(r["source_file"], r["taxi_type"], r["year"], r["month"]) for r in rows(landed)}
    assert part == {(names[0], "yellow", 2024, 1), (names[1], "yellow", 2024, 2)}

    second = {r["file_name"]: r["action"] for r in rows(landing.land_incremental(spark, files, t, root, manifest))}
    assert second[names[0]] == "skip" and second[names[1]] == "skip"
    assert landing.read_manifest(spark, manifest).count() == 2

    changed = listing(spark, [(names[0], 100, REQUIRED), (names[1], 201, REQUIRED)])
    t2 = trips_df(spark, month_trips(names[0], 3) + month_trips(names[1], 4))
    third = {r["file_name"]: r["action"] for r in rows(landing.land_incremental(spark, changed, t2, root, manifest))}
    assert third == {names[0]: "skip", names[1]: "replace"}
    counts = {r["source_file"]: r["n"] for r in landing.read_landed(spark, root, manifest).groupBy("source_file").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert counts == {names[0]: 3, names[1]: 4}


def test_partition_comes_from_the_file_name(spark):
    base = tempfile.mkdtemp(prefix="landing-")
    late = trip("2024-02-01 00:05:00", "2024-02-01 00:20:00", source_file="green_tripdata_2024-01.parquet")
    odd_year = trip("2029-05-01 00:05:00", "2029-05-01 00:20:00", source_file="green_tripdata_2024-01.parquet")
    skipped = trip("2024-01-01 00:05:00", "2024-01-01 00:20:00", source_file="misc.parquet")
    snap = landing.land_monthly(trips_df(spark, [late, odd_year, skipped]), base)
    out = rows(landing.read_landed_run(spark, snap.path))
    assert {(r["taxi_type"], r["year"], r["month"]) for r in out} == {("green", 2024, 1)}
    assert len(out) == 2
