"""Fixed schemas of the trip data model.

Trip files carry 19 nullable columns under their public source names. The
positions matter: the CSV export and the text jobs address fields by index.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source column names used throughout the library.
VENDOR = "VendorID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
RATE_CODE = "RatecodeID"
FLAG = "store_and_fwd_flag"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL = "total_amount"
SOURCE_FILE = "source_file"

# The 19 trip columns in file order, with their contract types.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField(VENDOR, T.IntegerType()),
        T.StructField(PICKUP, T.TimestampType()),
        T.StructField(DROPOFF, T.TimestampType()),
        T.StructField(PASSENGERS, T.LongType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(RATE_CODE, T.LongType()),
        T.StructField(FLAG, T.StringType()),
        T.StructField(PICKUP_ZONE, T.IntegerType()),
        T.StructField(DROPOFF_ZONE, T.IntegerType()),
        T.StructField(PAYMENT, T.LongType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Trip rows as stored in a table: the 19 columns plus the file each row came from.
TRIP_TABLE_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType())]
)

# Columns a monthly file must have before it may be landed.
REQUIRED_COLUMNS = (
    PICKUP,
    DROPOFF,
    PICKUP_ZONE,
    DROPOFF_ZONE,
    FARE,
    DISTANCE,
    TOTAL,
)

# Zone dimension, named by position.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Fields of a trip event message, as the stream decodes them.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField(VENDOR, T.IntegerType()),
        T.StructField(PICKUP, T.StringType()),
        T.StructField(DROPOFF, T.StringType()),
        T.StructField(PASSENGERS, T.IntegerType()),
        T.StructField(DISTANCE, T.DoubleType()),
        T.StructField(PICKUP_ZONE, T.IntegerType()),
        T.StructField(DROPOFF_ZONE, T.IntegerType()),
        T.StructField(PAYMENT, T.IntegerType()),
        T.StructField(FARE, T.DoubleType()),
        T.StructField(TIP, T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Raw messages of the trip topic, as a message source delivers them.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
