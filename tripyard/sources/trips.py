"""Reading trip rows under the fixed 19-column contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schema import SOURCE_FILE, TRIP_TABLE_SCHEMA


def read_file_name() -> Column:
    """Name of the file a row was read from; file metadata gives it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def scan_trips(spark: SparkSession, path: str | list[str], has_source_file: bool | None = None) -> DataFrame:
    """Trip rows from Parquet, typed by the 19-column contract plus ``source_file``.

    A trip table carries ``source_file``; raw monthly files do not, and then the
    name of the file each row was read from is used. Columns the files lack read
    as null. Filters and projections applied later reach the scan.
    ``has_source_file`` says which case applies; when it is None one footer is
    read to find out.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.schema(TRIP_TABLE_SCHEMA).parquet(*paths)
    if has_source_file is None:
        has_source_file = SOURCE_FILE in spark.read.parquet(*paths).columns
    # Tables with the column keep their own value and the scan never touches
    # file metadata.
    if has_source_file:
        return df
    return df.withColumn(SOURCE_FILE, read_file_name())
