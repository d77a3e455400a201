"""Joins to small tables, broadcast only behind a measured size bound."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.labels import zone_label
from tripyard.session import checkpoint_root, output_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse: written to a new folder of its own and read back.

    The folder lies in the shared checkpoint folder, else under the output root,
    so the rows outlive lost executors. A cached DataFrame would not do: Spark
    finds it again for any later query over the same paths, even when the files
    there have changed.
    """
    spark = df.sparkSession
    path = f"{(checkpoint_root(spark) or output_root(spark)).rstrip('/')}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    A larger side is returned as is and joins by shuffle, where adaptive
    execution can still split skewed partitions. ``df`` is counted here, so
    materialize it first unless it is a plain scan.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def enrich_zones(df: DataFrame, zones: DataFrame, key: str = "zone_id") -> DataFrame:
    """Left-joins zone names: adds ``zone_name``, ``borough`` and ``zone_label``.

    The zone table is read anew by every query, and Spark broadcasts it by its
    file size. Unknown zones keep nulls and are labelled ``Zone <id>``. The zone table
    should hold each id once (``quality.check_constraints`` counts repeats); a
    repeated id would repeat the joined rows.
    """
    z = zones.select(
        F.col("location_id").alias("_zone_key"),
        F.col("zone_name"),
        F.col("borough"),
    )
    joined = df.join(z, F.col(key) == F.col("_zone_key"), "left").drop("_zone_key")
    return joined.withColumn("zone_label", zone_label(F.col(key), "zone_name", "borough"))
