"""Listing a folder of monthly files and reading files whose schemas drift."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import rows
from tripyard.sources.listing import list_trip_files, read_trip_files

REQUIRED = {
    "tpep_pickup_datetime": pa.array([0, 3_600_000_000], pa.timestamp("us", tz="UTC")),
    "tpep_dropoff_datetime": pa.array([600_000_000, 4_200_000_000], pa.timestamp("us", tz="UTC")),
    "PULocationID": pa.array([1, 2], pa.int32()),
    "DOLocationID": pa.array([3, 4], pa.int32()),
    "fare_amount": pa.array([10.0, None], pa.float64()),
    "trip_distance": pa.array([1.5, 2.5], pa.float64()),
    "total_amount": pa.array([12.0, 3.0], pa.float64()),
}


def test_ingest_from_a_folder_twice(spark):
    from tripyard.plans import ingest
    folder = tempfile.mkdtemp(prefix="monthly-")
    full = {**REQUIRED, "fare_amount": pa.array([10.0, 11.0], pa.float64())}
    pq.write_table(pa.table(full), os.path.join(folder, "yellow_tripdata_2024-03.parquet"))
    base = tempfile.mkdtemp(prefix="landing-")
    first = {r["file_name"]: r["status"] for r in rows(ingest.ingest_folder(spark, folder, f"{base}/raw", f"{base}/manifest"))}
    assert first == {"yellow_tripdata_2024-03.parquet": "new"}
    second = {r["file_name"]: r["status"] for r in rows(ingest.ingest_folder(spark, folder, f"{base}/raw", f"{base}/manifest"))}
    assert second == {"yellow_tripdata_2024-03.parquet": "skip"}
