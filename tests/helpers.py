"""Small hand-built inputs for the operator tests.

All trip rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tripyard.schema import TRIP_TABLE_SCHEMA

TRIP_DEFAULTS = {
    "VendorID": 1,
    "tpep_pickup_datetime": None,
    "tpep_dropoff_datetime": None,
    "passenger_count": 1,
    "trip_distance": 1.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 132,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.0,
    "tip_amount": 0.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.0,
    "total_amount": 10.0,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "source_file": "yellow_tripdata_2024-01.parquet",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trips_df(spark, rows: list[dict]):
    """Trips with every unspecified column at a neutral default."""
    full = []
    for r in rows:
        row = {**TRIP_DEFAULTS, **r}
        for k in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            if isinstance(row[k], str):
                row[k] = ts(row[k])
        full.append(tuple(row[f.name] for f in TRIP_TABLE_SCHEMA.fields))
    return spark.createDataFrame(full, TRIP_TABLE_SCHEMA)


def trip(pickup: str, dropoff: str, **kw) -> dict:
    return {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff, **kw}


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
