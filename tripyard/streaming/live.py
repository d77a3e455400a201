"""The live demand stream and the reports read from its table.

The stream reads raw trip messages, decodes them, bounds lateness with a
watermark and keeps sliding-window zone demand as state. Each micro-batch
writes only the windows it changed. The live table is an append-only log of
those rows tagged with their batch id: in ``upsert`` mode a reader keeps, per
(zone, window), the row of the newest batch; in ``replace`` mode only the
newest batch's rows. Nothing is ever deleted, so a replayed batch cannot lose
rows, and re-appending the same batch changes nothing a reader sees.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripyard.operators.joins import enrich_zones
from tripyard.schema import RAW_EVENT_SCHEMA
from tripyard.session import session_settings
from tripyard.sources.store import latest_run, publish
from tripyard.streaming.events import (
    LATENESS,
    WINDOW_SIZE,
    MESSAGE_COLUMNS,
    WINDOW_SLIDE,
    bound_lateness,
    decode_events,
    is_impossible,
    sliding_zone_demand,
)

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("avg_fare", T.DoubleType()),
    ]
)
LIVE_COLUMNS = [f.name for f in LIVE_SCHEMA.fields]
# The stored log: live rows plus the micro-batch that wrote them.
LOG_SCHEMA = T.StructType(LIVE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
MODES = ("upsert", "replace")
COMPACT_EVERY = 100
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PROMPT_LATENESS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_event_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    options: dict | None = None,
) -> DataFrame:
    """Raw trip messages as a stream.

    ``fmt="kafka"`` subscribes to the topic ``source`` from the latest offsets
    (pass ``kafka.bootstrap.servers`` in ``options``). Any other format reads
    files with the same ``key, value, topic, partition, offset, timestamp,
    timestampType`` columns from the folder ``source``, oldest first.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", source)
        reader = reader.option("startingOffsets", opts.pop("startingOffsets", "latest"))
        return reader.options(**opts).load()
    return spark.readStream.format(fmt).schema(RAW_EVENT_SCHEMA).options(**opts).load(source)


def live_windows(
    raw: DataFrame,
    delay: str = LATENESS,
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    time_bounds: tuple[str | None, str | None] = (None, None),
    drop_impossible: bool = False,
) -> DataFrame:
    """Decoded events, lateness-bounded, aggregated into sliding zone windows.

    ``time_bounds`` optionally drops events outside a plausible event-time range
    before they can move the watermark, and ``drop_impossible`` those that
    happened after their own message was sent.
    """
    events = decode_events(raw, MESSAGE_COLUMNS, time_bounds[0], time_bounds[1])
    if drop_impossible:
        events = events.where(~is_impossible())
    return sliding_zone_demand(bound_lateness(events, delay), size, slide)


def live_batch_writer(target: str, feed_target: str | None = None, zones: DataFrame | None = None):
    """A ``foreachBatch`` function appending each batch's changed windows.

    Empty batches and rows without a zone are skipped. With ``feed_target``, the
    live feed is recomputed from the table after every batch, also one that
    changed no window; the table is compacted every COMPACT_EVERY batches, so
    that this doesn't reread its whole history. A replayed batch appends its
    feed once more; ``read_feeds`` returns one per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("zone_id").isNotNull()).select(*LIVE_COLUMNS).persist()
        try:
            if not rows.isEmpty():
                (
                    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                    .write.mode("append")
                    .partitionBy("batch_id")
                    .parquet(target)
                )
        finally:
            rows.unpersist()
        if feed_target is not None and zones is not None:
            spark = batch.sparkSession
            if batch_id and batch_id % COMPACT_EVERY == 0 and not read_live_table(spark, target).isEmpty():
                compact_live_table(spark, target, batch_id - 1)
            feed = live_feed(read_live_table(spark, target, "upsert", compacted=True), zones)
            feed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(
                feed_target
            )

    return write


def run_live_demand(
    raw_stream: DataFrame,
    target: str,
    checkpoint: str,
    mode: str = "upsert",
    available_now: bool = False,
    processing_time: str | None = None,
    feed_target: str | None = None,
    zones: DataFrame | None = None,
    state_partitions: int | None = None,
    rocksdb_state: bool = False,
    time_bounds: tuple[str | None, str | None] = (None, None),
    drop_impossible: bool = False,
    prompt_lateness: bool = False,
) -> StreamingQuery:
    """Starts the restartable live demand stream.

    Offsets and window state live in ``checkpoint``, so a restart resumes where
    the last committed batch ended without counting anything twice. ``mode``
    only changes how the table is read (see ``read_live_table``); both modes
    keep the full log. ``state_partitions`` sets how many partitions hold the
    window state; a stream keeps the number it first started with.
    ``rocksdb_state`` keeps the window state in RocksDB instead of executor
    memory, for streams with many open windows. ``time_bounds`` keeps events
    outside a plausible time range from closing all windows, ``drop_impossible``
    those from the future (see ``live_windows``).

    Spark normally judges lateness by the watermark before last, and runs extra
    batches without data to close windows. With ``prompt_lateness`` a batch is
    judged by all batches before it, and only batches with data run.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = raw_stream.sparkSession
    writer = (
        live_windows(raw_stream, time_bounds=time_bounds, drop_impossible=drop_impossible)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(live_batch_writer(target, feed_target, zones))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = {}
    if state_partitions is not None:
        settings[SHUFFLE_PARTITIONS] = str(state_partitions)
    if rocksdb_state:
        settings[STATE_STORE_PROVIDER] = ROCKSDB_PROVIDER
    if prompt_lateness:
        settings |= PROMPT_LATENESS
    with session_settings(spark, settings):
        return writer.start()


def read_live_table(spark: SparkSession, target: str, mode: str = "upsert", compacted: bool = False) -> DataFrame:
    """The live table as readers see it.

    ``upsert``: per (zone, window) the row written by the newest batch.
    ``replace``: the rows of the newest batch only, as when each batch replaced
    the whole table. With ``compacted`` (for tables maintained with
    ``compact_live_table``) an upsert read starts from the newest compacted
    snapshot and scans only the batches written after it.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(target)
    except Exception as exc:  # nothing written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], LIVE_SCHEMA)
        raise
    if mode == "upsert" and compacted:
        log = _with_compacted(spark, target, log)
    if mode == "replace":
        newest = log.where(F.col("batch_id") == log.select(F.max("batch_id")).scalar())
        return newest.select(*LIVE_COLUMNS).dropDuplicates(["zone_id", "window_start"])
    latest = Window.partitionBy("zone_id", "window_start").orderBy(F.col("batch_id").desc())
    return (
        log.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select(*LIVE_COLUMNS)
    )


def _compacted_path(target: str) -> str:
    return f"{target.rstrip('/')}/_compacted"


def _with_compacted(spark: SparkSession, target: str, log: DataFrame) -> DataFrame:
    """The newest compacted snapshot plus only the batches written after it."""
    snap = latest_run(spark, _compacted_path(target))
    if snap is None:
        return log
    base = spark.read.parquet(snap.path)
    upto = base.select(F.max("compacted_upto")).first()[0]
    if upto is None:
        return log
    newer = log.where(F.col("batch_id") > F.lit(upto))
    return base.select(*LOG_SCHEMA.names).unionByName(newer)


def compact_live_table(spark: SparkSession, target: str, upto_batch: int):
    """Folds all batches up to ``upto_batch`` into one snapshot of the upsert view.

    Readers then read the snapshot plus only later batches, so a long-running
    stream does not make every read scan its whole history. ``upto_batch`` must
    be a batch the stream has finished writing (for example the last progress
    reported by the query). Nothing is deleted.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(target).where(F.col("batch_id") <= F.lit(upto_batch))
    if latest_run(spark, _compacted_path(target)) is not None:
        log = _with_compacted(spark, target, log)
    latest = Window.partitionBy("zone_id", "window_start").orderBy(F.col("batch_id").desc())
    view = log.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn")
    return publish(view.withColumn("compacted_upto", F.lit(upto_batch).cast("bigint")), _compacted_path(target))


def read_feed(spark: SparkSession, feed_target: str) -> DataFrame:
    """The newest feed that the stream wrote (``feed``, ``entries``); an empty one if it wrote none."""
    try:
        written = spark.read.parquet(feed_target)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.sql("SELECT '[]' AS feed, 0 AS entries")
    return written.orderBy(F.col("batch_id").desc()).limit(1).select("feed", "entries")


def read_feeds(spark: SparkSession, feed_target: str) -> DataFrame:
    """Every feed that the stream wrote: one row per batch (``batch_id``, ``feed``, ``entries``)."""
    try:
        return spark.read.parquet(feed_target).dropDuplicates(["batch_id"]).select("batch_id", "feed", "entries")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "batch_id bigint, feed string, entries int")


def live_demand(live: DataFrame, zones: DataFrame, lookback: str = "1 hour", limit: int = 500) -> DataFrame:
    """Recent live windows with zone names, newest first, then by zone.

    Keeps windows starting within ``lookback`` of the newest window in the table
    (anchored to the data, not the clock), adds ``zone_name`` and ``borough``,
    and returns at most ``limit`` rows.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    anchor = live.select(F.max("window_start")).scalar()
    recent = live.where(F.col("window_start") >= anchor - F.expr(f"INTERVAL {lookback}"))
    return (
        enrich_zones(recent, zones)
        .select(*LIVE_COLUMNS, "zone_name", "borough")
        .orderBy(F.col("window_start").desc(), F.col("zone_id").asc())
        .limit(limit)
    )


def live_feed(live: DataFrame, zones: DataFrame, lookback: str = "15 minutes", limit: int = 100) -> DataFrame:
    """The monitor feed: recent windows as one ordered JSON array.

    One row: ``feed`` (objects with ISO timestamps, nulls kept, ``[]`` when the
    table is empty) and ``entries``, its length.
    """
    rows = live_demand(live, zones, lookback, limit)
    iso = "yyyy-MM-dd'T'HH:mm:ss"
    item = F.struct(
        "zone_id",
        F.date_format("window_start", iso).alias("window_start"),
        F.date_format("window_end", iso).alias("window_end"),
        "trip_count",
        "avg_fare",
        "zone_name",
        "borough",
    )
    order = Window.orderBy(F.col("window_start").desc(), F.col("zone_id").asc())
    ranked = rows.select(F.row_number().over(order).alias("pos"), item.alias("item"))
    collected = ranked.agg(F.array_sort(F.collect_list(F.struct("pos", "item"))).alias("items"))
    items = F.transform(F.col("items"), lambda x: x["item"])
    return collected.select(
        F.to_json(items, {"ignoreNullFields": "false"}).alias("feed"),
        F.size(items).cast("int").alias("entries"),
    )
