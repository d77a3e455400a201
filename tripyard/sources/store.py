"""Publishing datasets as immutable snapshots.

A job never deletes what an earlier run wrote. Each run writes its rows into a
fresh ``run=<id>`` folder under the target and then appends one commit row to
``<target>/_commits``. Readers take the newest committed run, so they see
either the previous version or the new one, never a half-written folder, and a
run that dies midway can simply be started again. Replacing a dataset means
publishing a newer snapshot; old snapshots are left for an operator's retention
policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("format", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class Published:
    target: str
    run: str
    path: str
    rows: int
    format: str
    schema: T.StructType | None = None
    partitioned: bool = False


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random tag."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    max_files: int | None = None,
    options: dict | None = None,
) -> Published:
    """Write ``df`` as a new snapshot of ``target`` and commit it.

    The row count is observed during the write itself, so publishing costs one
    pass over the data. ``max_files`` bounds the number of output files by
    merging partitions without a shuffle.
    """
    spark = df.sparkSession
    run = new_run_id()
    path = f"{target.rstrip('/')}/run={run}"
    obs = Observation(f"published_rows_{uuid.uuid4().hex[:8]}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if max_files is not None:
        out = out.coalesce(max_files)
    writer = out.write.mode("errorifexists").format(fmt)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = int(obs.get.get("rows", 0) or 0)
    commit = spark.createDataFrame(
        [(run, rows, fmt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        COMMIT_SCHEMA,
    )
    commit.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/{COMMITS}")
    return Published(target, run, path, rows, fmt, df.schema, bool(partition_by))


def read_snapshot(spark: SparkSession, snap: Published, options: dict | None = None) -> DataFrame:
    """Reads a snapshot just published, with the schema it was written with.

    Knowing the schema skips reading footers to infer it; partitioned snapshots
    are read with partition discovery.
    """
    reader = spark.read.format(snap.format)
    if snap.schema is not None and not snap.partitioned:
        reader = reader.schema(snap.schema)
    if options:
        reader = reader.options(**options)
    return reader.load(snap.path)


def latest_run(spark: SparkSession, target: str) -> Published | None:
    """The newest committed snapshot of ``target``, or None if there is none."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target.rstrip('/')}/{COMMITS}")
        row = commits.orderBy(F.col("run").desc()).limit(1).collect()
    except Exception as exc:  # a target that was never published has no commit folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not row:
        return None
    r = row[0]
    return Published(target, r["run"], f"{target.rstrip('/')}/run={r['run']}", r["rows"], r["format"])


def read_latest(
    spark: SparkSession,
    target: str,
    schema: T.StructType | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read the newest committed snapshot of ``target``."""
    snap = latest_run(spark, target)
    if snap is None:
        raise FileNotFoundError(f"no committed snapshot under {target}")
    reader = spark.read.format(snap.format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(snap.path)
