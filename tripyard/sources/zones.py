"""The zone dimension: loading it from its source and replacing it whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schema import ZONE_SCHEMA
from tripyard.sources.store import Published, publish


def read_zone_source(spark: SparkSession, path: str) -> DataFrame:
    """Zone rows with columns named by position.

    A ``.csv`` source is quoted and headed; its header names are ignored and the
    four columns are taken in order. Any other path is read as Parquet, again by
    position. Values are kept as they are: no trimming or case change, and the
    text ``N/A`` stays text.
    """
    if path.lower().endswith(".csv"):
        return spark.read.schema(ZONE_SCHEMA).option("header", True).option("quote", '"').csv(path)
    raw = spark.read.parquet(path)
    cols = raw.columns[: len(ZONE_SCHEMA.fields)]
    return raw.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(cols, ZONE_SCHEMA.fields)]
    )


def load_zones(spark: SparkSession, source: str, target: str) -> Published:
    """Replaces the zone dimension at ``target`` with the rows of ``source``."""
    return publish(read_zone_source(spark, source), target)
