"""Publishing marts to a relational database and reading them back.

The dashboards' database is one possible home for the marts; the snapshot
folders of ``tripyard.sources.store`` are the other. Batch marts recreate their
table; the live stream truncates it and keeps its definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.store import read_latest


def jdbc_options(url: str, table: str, truncate: bool = False, batch_size: int = 10_000, extra: dict | None = None) -> dict:
    """Writer options for replacing ``table``; ``truncate`` keeps the table definition."""
    return {
        "url": url,
        "dbtable": table,
        "truncate": "true" if truncate else "false",
        "batchsize": str(batch_size),
        **(extra or {}),
    }


def write_jdbc(df: DataFrame, url: str, table: str, truncate: bool = False, extra: dict | None = None) -> None:
    """Replaces ``table`` with the rows of ``df`` over JDBC, one connection per task."""
    df.write.format("jdbc").mode("overwrite").options(**jdbc_options(url, table, truncate, extra=extra)).save()


def read_mart(spark: SparkSession, location: str, table: str | None = None, extra: dict | None = None) -> DataFrame:
    """A published mart: the newest snapshot under a folder, or a table behind a JDBC URL.

    Filters applied to a JDBC mart are pushed to the database.
    """
    if location.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC location needs a table name")
        return spark.read.format("jdbc").options(url=location, dbtable=table, **(extra or {})).load()
    return read_latest(spark, location)
