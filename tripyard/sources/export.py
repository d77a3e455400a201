"""Exporting trip rows as headed CSV text, the input of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.schema import TRIP_TABLE_SCHEMA
from tripyard.sources.store import Published, publish

# Timestamps keep microseconds and their UTC offset in the text; blanks around
# values are data (file and zone names can end in one), so nothing is trimmed.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, target: str, files: int = 4) -> Published:
    """Writes ``df`` as headed CSV in at most ``files`` files, keeping column order.

    Every run is a new snapshot of ``target``. The file bound merges partitions
    without a shuffle, so it also bounds the write parallelism: raise ``files``
    for large exports.
    """
    return publish(df, target, fmt="csv", max_files=files, options=CSV_OPTIONS)


def read_exported(spark: SparkSession, path: str, schema=TRIP_TABLE_SCHEMA) -> DataFrame:
    """Reads an exported folder back with its header and the trip schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def export_parquet_as_csv(spark: SparkSession, pattern: str, target: str, files: int = 4) -> Published:
    """Reads Parquet files matching ``pattern`` with their own schema and exports them."""
    return export_csv(spark.read.parquet(pattern), target, files)
