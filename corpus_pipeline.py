"""From raw documents to token ids: the stages that turn the documents table into training data.

Every stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept. All but the last return the columns of the documents table.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.byte_bpe import encode_column, ship_ranks
from tripyard.llm.decontamination import find_leaks
from tripyard.llm.keys import document_key
from tripyard.llm.language import UNKNOWN, language_column, learn_languages
from tripyard.llm.lineage import written
from tripyard.llm.secret_scan import mask_secrets
from tripyard.llm.shingle_join import link_documents
from tripyard.session import limit_batches


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of id and text, and its name: ids may be null, or stand for several texts."""
    key = new_name(docs, "document_key")
    return docs.withColumn(key, document_key(F.col("doc_id"), F.col("text"))), key


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets ``lang`` to the predicted language; documents without any (no letters, null text) go.

    If no document states its language, none can be predicted and all of them go.
    """
    limit_batches(spark)
    found = new_name(docs, "found")
    judged = docs.withColumn(found, language_column(learn_languages(docs), F.col("text")))
    return judged.where(F.col(found).lang_pred != UNKNOWN).withColumn("lang", F.col(found).lang_pred).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group (five-word shingles, 80 percent similar), the one with the smallest key.

    Of repeated rows, one stays. Different texts under one id are documents of their own.
    """
    keyed, key = with_key(docs)
    firsts = link_documents(keyed, id_col=key).where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(firsts, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    keyed, key = with_key(docs)
    leaks = find_leaks(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=key)
    return keyed.join(leaks.select(key), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret in the texts, and counts the characters anew."""
    limit_batches(spark)
    hidden = docs.withColumn("text", mask_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, by the byte-level vocabulary in TOKENIZER_DIR."""
    limit_batches(spark)
    ranks = ship_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", encode_column(ranks, F.col("text")).alias("ids"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
