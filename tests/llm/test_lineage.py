"""How the steps of the text operators are written."""

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tripyard.llm import models
from tripyard.llm.lineage import written


def test_steps_broadcast_no_large_tables(spark, monkeypatch, capsys):
    left, right = (written(spark.range(200_000).withColumn(name, F.rand(1))) for name in ("a", "b"))
    both, write, threshold = left.join(right, "id"), DataFrameWriter.parquet, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def explained(writer, path):
        both.select("*").explain()
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    assert written(both).count() == 200_000
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold


def test_steps_hand_texts_to_python_in_bounded_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    found = [row["size"] for row in written(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 20_000_000 and max(found) < 6_000_000


def test_workers_free_the_models_of_earlier_tasks(monkeypatch):
    monkeypatch.setattr(models, "_models", {})
    for task, make in ((1, list), (1, dict), (2, dict), (2, set)):
        monkeypatch.setattr(models, "current_task", lambda task=task: task)
        assert models.kept_model(make) is models.kept_model(make)
    assert {make for make, _ in models._models} == {dict, set}
    monkeypatch.setattr(models, "current_task", lambda: 3)
    models.drop_idle_models()
    assert not models._models
