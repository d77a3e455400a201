"""Session settings and the shared folders jobs write to.

All date logic assumes a UTC session. Jobs never pick a machine-local folder:
outputs go under the configured output root (``spark.tripyard.output.dir``,
else Spark's warehouse directory) and lineage is cut in the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tripyard.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

# Settings every job expects; the time zone matters for hour and date keys.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "tripyard", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on in an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs publish their datasets."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get(CHECKPOINT_DIR_CONF, None) or None


def limit_batches(spark: SparkSession) -> None:
    """Bounds what a Python function gets at a time, unless the session has a limit of its own.

    Spark counts rows by default. Ten thousand whole texts can take tens of
    megabytes, held several times over by the executor and its Python workers.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Changes settings for a while. A stream started meanwhile keeps its own copy of them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
