"""Splitting trips into a curated table and a quarantine in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.cleaning import rejection_reason
from tripyard.schema import SOURCE_FILE, TRIP_TABLE_SCHEMA
from tripyard.sources.store import Published, publish, read_latest

CURATED = "curated"
OUTCOME_SCHEMA = T.StructType([*TRIP_TABLE_SCHEMA.fields, T.StructField("outcome", T.StringType())])


def curate_trips(trips: DataFrame, target: str) -> Published:
    """Writes every trip once, in a folder named for its outcome: ``curated``, or the first test it fails.

    Both tables are parts of one snapshot, so a new run replaces them together
    and readers never see the curated trips of one run with the quarantine of
    another. Values stay as they are and repeated rows are kept.
    """
    return publish(trips.withColumn("outcome", F.coalesce(rejection_reason(), F.lit(CURATED))), target, partition_by=["outcome"])


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, OUTCOME_SCHEMA).where(F.col("outcome") == CURATED).drop("outcome")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The rejected trips, with the failed test as ``reason``."""
    return read_latest(spark, target, OUTCOME_SCHEMA).where(F.col("outcome") != CURATED).withColumnRenamed("outcome", "reason")


def tally_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """Trips per source file and outcome; only the file names are read."""
    return read_latest(spark, target, OUTCOME_SCHEMA).groupBy(SOURCE_FILE, "outcome").agg(F.count(F.lit(1)).alias("trip_count"))
