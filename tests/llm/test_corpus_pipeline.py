"""The pipeline's stages on made-up documents with copies, leaks, secrets, nulls and repeated ids."""

import random

import pytest
from odd_rows import ODD_TEXTS
from pyspark.sql import functions as F

import corpus_pipeline
from tripyard.session import BATCH_CONF

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, document_key string"


def prose(count: int, seed: int) -> str:
    own = random.Random(seed)
    return " ".join("".join(own.choices("abcdefghijklm", k=own.randint(3, 7))) for _ in range(count))


def table(spark, rows: list[tuple]):
    """Documents from (id, text), with extra columns named like the stages' own."""
    return spark.createDataFrame([(i, text, "aa", "made up", len(text or ""), "f", "k") for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(0, prose(40, 1)), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def stages(spark, docs, folder):
    """What every stage returns, by name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = corpus_pipeline.written(stage(spark, docs, folder), name)
    return results


def test_stages_take_effect_and_keep_clean_documents(spark, folder):
    copied, leaked = prose(80, 2), f"{prose(30, 3)} {prose(40, 1)} {prose(30, 4)}"
    # The credential is made up.
    secret = f"{prose(30, 5)} password = hunter2hunter2"
    rows = [(1, copied), (2, f"{copied} more"), (3, leaked), (4, secret), (5, prose(50, 6)), (5, prose(50, 7)), (6, prose(50, 8)), (6, prose(50, 8)), (None, prose(50, 9)), (None, leaked + " end"), (7, "123 ...")]
    results = stages(spark, table(spark, rows), folder)
    found = {name: sorted(r["doc_id"] or 0 for r in frame.collect()) for name, frame in results.items()}
    one = results["near_duplicates"].where(F.col("text").startswith(copied)).first()["doc_id"]
    other = results["near_duplicates"].where(F.col("text").startswith(leaked)).first()["doc_id"] or 0
    assert one in (1, 2) and other in (0, 3)
    assert found["language"] == [0, 0, 1, 2, 3, 4, 5, 5, 6, 6]
    assert found["near_duplicates"] == sorted([0, one, other, 4, 5, 5, 6])
    assert found["decontamination"] == found["secrets"] == found["tokens"] == [0, one, 4, 5, 5, 6]
    masked = results["secrets"].where("doc_id = 4").first()
    assert masked["text"] == f"{prose(30, 5)} [secret]" and masked["n_chars"] == len(masked["text"])
    assert all(frame.columns == table(spark, []).columns for name, frame in results.items() if name != "tokens")


def test_odd_and_empty_tables(spark, folder):
    odd = stages(spark, table(spark, [(i % 7 or None, text) for i, text in enumerate(ODD_TEXTS)]), folder)
    assert odd["language"].count() == 7 and odd["tokens"].count() == 6
    assert stages(spark, table(spark, []), folder)["tokens"].count() == 0


def test_languages_are_predicted_once_a_document(spark, folder):
    docs = corpus_pipeline.keep_languages(spark, table(spark, [(1, prose(50, 6))]), folder)
    assert docs._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_stages_bound_the_texts_a_python_function_gets_at_a_time(spark, folder):
    docs = table(spark, [(1, prose(50, 6))])
    for stage in (corpus_pipeline.keep_languages, corpus_pipeline.hide_secrets, corpus_pipeline.encode):
        spark.conf.unset(BATCH_CONF)
        stage(spark, docs, folder)
        assert spark.conf.get(BATCH_CONF, None) == "4m"
    spark.conf.set(BATCH_CONF, "1m")
    corpus_pipeline.encode(spark, docs, folder)
    assert spark.conf.get(BATCH_CONF) == "1m"
    spark.conf.unset(BATCH_CONF)
