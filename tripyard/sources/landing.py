"""Landing monthly trip files into a partitioned raw area.

The partition of a row comes from the name of the file it was read from, never
from its pickup time, so late rows and odd years stay with their file.

The landed area is append-only. Every landing run writes the rows of the files
it lands into a new ``run=<id>`` folder partitioned by ``taxi_type``, ``year``
and ``month``, then appends one manifest row per landed file (name, source
size, time, target path). A file's current rows are those of its newest
manifest entry, so re-landing a changed file replaces its rows for every reader
without deleting the old ones, and a run stopped before its manifest append
can simply be run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.joins import broadcast_if_small
from tripyard.schema import SOURCE_FILE, TRIP_COLUMNS
from tripyard.sources.store import Published, publish

# Monthly trip file names, matched as a prefix: <type>_tripdata_<YYYY>-<MM>.parquet
LANDING_PATTERN = r"^([A-Za-z0-9_]+)_tripdata_([0-9]{4})-([0-9]{2})\.parquet"

PARTITION_COLUMNS = ["taxi_type", "year", "month"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("target_path", T.StringType()),
    ]
)

# A listing has one row per source file; this bound keeps its broadcast small.
LISTING_BROADCAST_ROWS = 1_000_000


def matches_landing_name(name: Column) -> Column:
    return F.coalesce(name.rlike(LANDING_PATTERN), F.lit(False))


def landing_partition(name: Column) -> dict[str, Column]:
    """``taxi_type``, ``year`` and ``month`` of a matching file name, else nulls."""
    ok = matches_landing_name(name)
    return {
        "taxi_type": F.when(ok, F.regexp_extract(name, LANDING_PATTERN, 1)),
        "year": F.when(ok, F.regexp_extract(name, LANDING_PATTERN, 2).cast("int")),
        "month": F.when(ok, F.regexp_extract(name, LANDING_PATTERN, 3).cast("int")),
    }


def file_partitions(names: DataFrame) -> DataFrame:
    """``source_file`` with its partition columns, for recognised names only."""
    name = F.col(SOURCE_FILE)
    return names.where(matches_landing_name(name)).select(SOURCE_FILE, *[v.alias(k) for k, v in landing_partition(name).items()])


def landable_rows(trips: DataFrame) -> DataFrame:
    """Trip rows of files with a recognised name, with their partition columns."""
    name = F.col(SOURCE_FILE)
    return trips.where(matches_landing_name(name)).withColumns(landing_partition(name))


def land_rows(rows: DataFrame, root: str) -> Published:
    """Writes landable rows as a new run of the raw area, partitioned by file name parts.

    Rows are rebalanced by partition first, so a task writes few files however
    the input mixes the months; a large month is still split over tasks.
    """
    landed = rows.select(*TRIP_COLUMNS, SOURCE_FILE, *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    return publish(landed, root, partition_by=PARTITION_COLUMNS)


def land_monthly(trips: DataFrame, root: str) -> Published:
    """Lands every row of a recognised monthly file; other names are skipped."""
    return land_rows(landable_rows(trips), root)


def read_landed_run(spark: SparkSession, path: str) -> DataFrame:
    """One landing run read back, partition columns typed and last."""
    df = spark.read.parquet(path)
    return df.select(
        *TRIP_COLUMNS,
        SOURCE_FILE,
        F.col("taxi_type").cast("string"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
    )


def current_manifest(manifest: DataFrame) -> DataFrame:
    """The newest manifest entry of each file name."""
    newest = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    return manifest.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def landing_actions(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """What an idempotent landing run does with each listed file.

    ``ignored`` unless the name ends in ``.parquet``; ``unrecognized`` unless it
    matches the landing pattern; ``new`` without a manifest entry; ``skip`` when
    the newest entry has the listed size; ``replace`` otherwise. Manifest entries
    of unlisted files produce no row.
    """
    logged = current_manifest(manifest).select(
        "file_name", F.col("size_bytes").alias("_logged_size")
    )
    name = F.col("file_name")
    action = (
        F.when(~name.endswith(".parquet"), "ignored")
        .when(~matches_landing_name(name), "unrecognized")
        .when(F.col("_logged_size").isNull(), "new")
        .when(F.col("_logged_size") == F.col("size_bytes"), "skip")
        .otherwise("replace")
    )
    parts = landing_partition(name)
    return listing.select("file_name", "size_bytes").join(logged, "file_name", "left").select(
        "file_name",
        parts["taxi_type"].alias("taxi_type"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        action.alias("action"),
        "size_bytes",
    )


def land_files(spark: SparkSession, to_land: DataFrame, trips: DataFrame, root: str, manifest_path: str) -> Published | None:
    """Lands the rows of the files in ``to_land`` and records them in the manifest.

    ``to_land`` has ``file_name`` and ``size_bytes``. Returns the landing run, or
    None when nothing was to be landed.
    """
    names = broadcast_if_small(to_land.select("file_name", "size_bytes"), LISTING_BROADCAST_ROWS)
    if names.isEmpty():
        return None
    # At most as many rows as ``names``, whose size was just checked.
    parts = file_partitions(names.select(F.col("file_name").alias(SOURCE_FILE)))
    rows = trips.join(F.broadcast(parts), SOURCE_FILE, "inner")
    snap = land_rows(rows, root)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = names.select(
        "file_name",
        F.col("size_bytes").cast("bigint"),
        F.lit(now).cast("timestamp").alias("landed_at"),
        F.lit(snap.path).alias("target_path"),
    )
    entries.coalesce(1).write.mode("append").parquet(manifest_path)
    return snap


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    except Exception as exc:  # no landing has been recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def land_incremental(
    spark: SparkSession, listing: DataFrame, trips: DataFrame, root: str, manifest_path: str
) -> DataFrame:
    """One idempotent landing run; returns the action taken for each listed file.

    New and changed files are landed; a second run on unchanged input finds
    every file skipped and writes nothing.
    """
    actions = record_decisions(spark, landing_actions(listing, read_manifest(spark, manifest_path)), root)
    land_files(spark, actions.where(F.col("action").isin("new", "replace")), trips, root, manifest_path)
    return actions.drop("size_bytes")


def record_decisions(spark: SparkSession, decisions: DataFrame, root: str) -> DataFrame:
    """Writes a run's per-file decisions under ``<root>/_decisions`` and reads them back.

    The decisions must not change once files start landing (landing appends to
    the manifest they were computed from), so they are fixed in a written table
    rather than cached; the table also records what each run did.
    """
    return spark.read.parquet(publish(decisions, f"{root.rstrip('/')}/_decisions").path)


def read_landed(spark: SparkSession, root: str, manifest_path: str) -> DataFrame:
    """The current landed rows: for each file, the rows of its newest landing run."""
    current = current_manifest(read_manifest(spark, manifest_path)).select(
        F.col("file_name").alias(SOURCE_FILE),
        F.regexp_extract("target_path", r"run=([^/]+)", 1).alias("run"),
    )
    landed = spark.read.parquet(root).withColumn("run", F.col("run").cast("string"))
    keep = broadcast_if_small(current, LISTING_BROADCAST_ROWS)
    return landed.join(keep, [SOURCE_FILE, "run"], "left_semi").drop("run")
