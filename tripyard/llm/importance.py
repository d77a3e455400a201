"""Quality selection by importance resampling of hashed n-gram models.

Two generative models over hashed words and word pairs are counted, one on
texts known to be good and one on everything. A document's log weight is the
mean log ratio of the two over its n-grams. Adding Gumbel noise to the weights
and keeping the largest draws documents without replacement, in proportion to
their weights.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import written
from tripyard.llm.word_arrays import FOLDED, hash_runs, hash_words, joined_bytes, text_blocks

BUCKETS = 1 << 16


def hashed_ngrams(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and word pair of the texts, and the text of each."""
    data, starts = joined_bytes(texts)
    words, at = hash_words(data, FOLDED)
    text = np.searchsorted(starts, at, side="right") - 1
    pairs = hash_runs(words, 2)
    inside = text[:-1] == text[1:]
    grams = np.concatenate((words, pairs[inside]))
    return (grams >> np.uint64(48)).astype(np.int64), np.concatenate((text, text[:-1][inside]))


def count_ngrams(docs: DataFrame, text_col: str, target: Column) -> DataFrame:
    """(bucket, raw, target): n-grams of all texts, and of those where ``target`` holds.

    Each task adds up its own texts first and sends at most one row per bucket.
    """

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, wanted = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), bool)
            for low, high in text_blocks(texts):
                grams, text = hashed_ngrams(texts[low:high])
                total[0] += np.bincount(grams, minlength=BUCKETS)
                total[1] += np.bincount(grams[wanted[low:high][text]], minlength=BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], names=["bucket", "raw", "target"])

    rows = docs.select(F.col(text_col).alias("text"), F.coalesce(target, F.lit(False)).alias("wanted"))
    return rows.mapInArrow(count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, strength: float = 4.0 * BUCKETS) -> np.ndarray:
    """Log ratio of the target's share to the raw share for each bucket; the table has BUCKETS rows at most.

    ``strength`` n-grams of raw text are added to the target, so that buckets
    seen too rarely to tell the two apart stay near 0.
    """
    found, total = counts.toPandas(), np.zeros((2, BUCKETS))
    total[0, found["bucket"]] = found["raw"]
    total[1, found["bucket"]] = found["target"]
    raw = (total[0] + 1) / (total[0].sum() + BUCKETS)
    return np.log((total[1] + strength * raw) / (total[1].sum() + strength) / raw)


@lru_cache(maxsize=1)
def _ratios(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float64)


def weight_column(ratios: np.ndarray, text: Column) -> Column:
    """Mean log ratio over the n-grams of ``text``; null where it has no words."""
    packed = ratios.astype(np.float64).tobytes()

    @F.arrow_udf("double")
    def weigh(batch: pa.Array) -> pa.Array:
        texts, weights = batch.to_pylist(), [np.empty(0)]
        for low, high in text_blocks(texts):
            grams, text = hashed_ngrams(texts[low:high])
            count = np.bincount(text, minlength=high - low)
            total = np.bincount(text, _ratios(packed)[grams], high - low)
            weights.append(np.where(count > 0, total / np.maximum(count, 1), np.nan))
        return pa.array(np.concatenate(weights), from_pandas=True)

    return weigh(text)


def resample(weighted: DataFrame, share: float, sharpness: float = 100.0, seed: int = 7, id_col: str = "doc_id") -> DataFrame:
    """The ``share`` of rows with the largest ``sharpness`` * log_weight + Gumbel noise, in column ``draw``.

    The noise is a hash of the id, so a repeated run draws the same rows. The cut
    is a quantile over all rows, exact up to a hundred-thousandth of them; ties
    at the cut are all kept. Rows without a weight are never drawn.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weighted.where("log_weight is not null").withColumn("draw", sharpness * F.col("log_weight") - F.log(-F.log(uniform)))
    cut = keyed.agg(F.percentile_approx("draw", F.lit(max(0.0, 1 - share)), F.lit(100_000))).first()[0]
    return keyed.where(F.col("draw") >= F.lit(cut))


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", targets: int = 50_000, share: float | None = None) -> DataFrame:
    """Draws the documents most like those labelled 1: the id, ``log_weight`` and ``draw``.

    ``targets`` bounds the labelled documents of the target model, which are
    chosen by a hash of their id; the raw model counts every document. ``share``
    defaults to the share of 1 among the labels. Null and empty texts and texts
    without words have no weight and aren't drawn; other columns don't matter.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    if share is None:
        share = known.agg(F.avg(label_col)).first()[0] or 0.0
    good = known.where(F.col(label_col) == 1).orderBy(F.xxhash64(id_col), id_col).limit(targets).select(F.col(id_col), F.lit(True).alias("good_"))
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text_"))
    ratios = log_ratios(count_ngrams(texts.join(F.broadcast(good.distinct()), id_col, "left"), "text_", F.col("good_")))
    weighted = written(texts.select(id_col, weight_column(ratios, F.col("text_")).alias("log_weight")))
    return resample(weighted, share, id_col=id_col)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return select_quality(docs, labels).withColumn("kept", F.lit(True))
