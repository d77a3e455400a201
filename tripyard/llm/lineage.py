"""Cutting lineage with tables in the shared checkpoint folder."""

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import BATCH_BYTES, BATCH_CONF, session_settings

#: Rows up to which a join sends a written table of narrow rows to every task; larger ones join by shuffle.
BROADCAST_ROWS = 500_000
#: Size up to which Spark may choose by itself to broadcast a table. Each broadcast passes through the driver, and an operator's steps can have a hundred joins.
#: Python functions get whole texts in batches of bounded size.
STEP_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "256k", "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k", BATCH_CONF: BATCH_BYTES}

#: The folder of every table that ``written`` made in this process and that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); only where none is set, one under the warehouse directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return context.getCheckpointDir()


def written(frame: DataFrame, name: str = "step") -> DataFrame:
    """``frame`` computed once, written as Parquet to a new folder of the checkpoint folder, and read back.

    Lost executors can't take it along, and later plans start from its real size.
    Only tiny tables, and those marked by ``small``, are broadcast on the way.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    with session_settings(spark, STEP_SETTINGS):
        frame.write.parquet(path)
    step = spark.read.schema(frame.schema).parquet(path)
    _folders[step] = path
    return step


def discard(*steps: DataFrame) -> None:
    """Removes the files of tables that ``written`` returned and nothing will read again. Other frames are left alone."""
    for step in steps:
        folder = _folders.pop(step, None)
        if folder:
            context = step.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def small(frame: DataFrame) -> DataFrame:
    """``frame``, marked for broadcast if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame
