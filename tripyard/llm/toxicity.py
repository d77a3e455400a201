"""Toxicity by multiple-instance learning: documents carry the labels, sentences carry the toxicity.

A sentence's probability is logistic in the words it holds. A document is toxic
unless none of its sentences is (noisy-or), and that product is trained against
the document labels. Scoring then also tells which sentences offend.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.language import held_out
from tripyard.llm.word_arrays import LETTERS, hash_words, joined_bytes, text_blocks

IS_END = np.zeros(256, dtype=bool)
IS_END[list(b".!?\n")] = True

#: Log-odds of a sentence when nothing is known to be toxic.
NEVER = -50.0


def sentence_words(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the sentence of each, and each sentence's first byte and text.

    Sentences end at ``.``, ``!``, ``?`` or a line's end; only those with words count.
    """
    data, starts = joined_bytes(texts)
    words, at = hash_words(data, LETTERS)
    ends = np.flatnonzero(IS_END[data])
    after = np.searchsorted(ends, at)
    numbers, sentence = np.unique(after, return_inverse=True)
    first = np.where(numbers > 0, ends[numbers - 1] + 1, 0) if len(numbers) else np.empty(0, np.int64)
    return words, sentence, first, np.searchsorted(starts, first, side="right") - 1


class SentenceModel:
    """Word weights and the bias of a sentence's log-odds."""

    def __init__(self, words: bytes, weights: bytes, bias: float):
        self.words, self.weights, self.bias = np.frombuffer(words, np.uint64), np.frombuffer(weights, np.float64), bias
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.words >> np.uint64(44)).astype(np.int64)] = True

    def score(self, texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's probability; each sentence's probability, first byte and text."""
        words, sentence, first, text = sentence_words(texts)
        known = np.flatnonzero(self.maybe[(words >> np.uint64(44)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.words, words[known]), len(self.words) - 1)
        hit = self.words[slot] == words[known]
        pairs = np.unique(sentence[known[hit]].astype(np.int64) * len(self.words) + slot[hit])
        odds = self.bias + np.bincount(pairs // len(self.words), self.weights[pairs % len(self.words)], len(first))
        clean = np.bincount(text, np.logaddexp(0, odds), len(texts))
        return -np.expm1(-clean), 1 / (1 + np.exp(-odds)), first, text


@lru_cache(maxsize=1)
def _model(words: bytes, weights: bytes, bias: float) -> SentenceModel:
    return SentenceModel(words, weights, bias)


def fit_sentences(texts: list, labels: np.ndarray, counts_for: np.ndarray, steps: int = 400, penalty: float = 0.02, features: int = 5000) -> tuple[bytes, bytes, float]:
    """Word hashes, weights and bias that maximise the documents' likelihood under noisy-or.

    Each document stands for ``counts_for`` documents of its class.
    """
    blocks, base = [], 0
    for low, high in text_blocks(texts):
        words, sentence, first, text = sentence_words(texts[low:high])
        blocks.append((words, sentence + base, text + low))
        base += len(first)
    words, sentence = (np.concatenate([b[i] for b in blocks]) for i in (0, 1))
    owner = np.concatenate([b[2] for b in blocks])
    vocabulary, word = np.unique(words, return_inverse=True)
    seen = np.unique(owner[sentence] * len(vocabulary) + word)
    docs_with = np.bincount(seen % len(vocabulary), minlength=len(vocabulary))
    toxic_with = np.bincount(seen % len(vocabulary), labels[seen // len(vocabulary)], len(vocabulary))
    share = max(labels.mean(), 1e-6)
    surprise = (toxic_with - docs_with * share) / np.sqrt(docs_with * share * (1 - share) + 1)
    chosen = np.flatnonzero((toxic_with >= 3) & (surprise > 2.5))
    chosen = np.sort(chosen[np.argsort(-surprise[chosen], kind="stable")[:features]])
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[word] >= 0
    size = max(len(chosen), 1)
    pairs = np.unique(sentence[used] * size + place[word[used]])
    row, column = pairs // size, pairs % size
    held, row = np.unique(row, return_inverse=True)
    doc = owner[held]
    plain = np.bincount(owner, minlength=len(texts)) - np.bincount(doc, minlength=len(texts))

    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    value = np.zeros(size + 1)
    value[-1] = -6.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        odds = value[-1] + np.bincount(row, value[column], len(held))
        clean = np.bincount(doc, np.logaddexp(0, odds), len(texts)) + plain * np.logaddexp(0, value[-1])
        pull = counts_for * np.where(labels > 0, -1 / np.maximum(np.expm1(clean), 1e-9), 1.0)
        by_sentence = pull[doc] * sigmoid(odds)
        slope = np.append(np.bincount(column, by_sentence[row], size), by_sentence.sum() + (pull * plain).sum() * sigmoid(value[-1]))
        slope[:-1] += penalty * counts_for.sum() / 1000 * value[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    hashes = vocabulary[chosen] if len(chosen) else np.zeros(1, np.uint64)
    return hashes.tobytes(), value[:-1].tobytes(), float(value[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_class: int = 4000) -> tuple[bytes, bytes, float]:
    """Fits the model on at most ``per_class`` labelled documents of each class, chosen by a hash of their id.

    Documents of a class with more labels count for those left out, so scores don't
    depend on how many labels there are. Without any labelled document, the model finds nothing toxic.
    """
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label_"))
    some = lambda label: marked.where(F.col("label_") == label).orderBy(F.xxhash64(id_col), id_col).limit(per_class)
    chosen = F.broadcast(some(0).unionByName(some(1)))
    rows = docs.select(id_col, F.col(text_col).alias("text_")).join(chosen, id_col).select("text_", "label_").toPandas()
    if rows.empty:
        return bytes(8), bytes(8), NEVER
    counts_for = {row["label_"]: max(row["count"] / per_class, 1.0) for row in marked.groupBy("label_").count().collect()}
    return fit_sentences(rows["text_"].tolist(), rows["label_"].to_numpy(np.float64), rows["label_"].map(counts_for).to_numpy(np.float64))


def toxicity_column(model: tuple[bytes, bytes, float], text: Column, threshold: float = 0.5) -> Column:
    """(score, offending) of ``text``: its probability and the character spans of sentences at or over ``threshold``."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @F.arrow_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def score(batch: pa.Array) -> pa.Array:
        texts, scores, spans = batch.to_pylist(), [np.empty(0)], []
        for low, high in text_blocks(texts):
            some = texts[low:high]
            value, by_sentence, first, owner = _model(*model).score(some)
            scores.append(value)
            found = [[] for _ in some]
            bad = np.flatnonzero(by_sentence >= threshold)
            if len(bad):
                data, starts = joined_bytes(some)
                stops = np.flatnonzero(IS_END[data])
                for i in bad:
                    head = int(starts[owner[i]])
                    end = int(stops[np.searchsorted(stops, first[i])])
                    start = len(data[head : first[i]].tobytes().decode())
                    length = len(data[first[i] : end].tobytes().decode())
                    found[owner[i]].append({"start": start, "end": start + length, "score": float(by_sentence[i])})
            spans += found
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, pa.list_(span))], names=["score", "offending"])

    return score(text)


def score_toxicity(docs: DataFrame, model: tuple[bytes, bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``score`` (0 for texts without words) and ``offending`` sentence spans."""
    return docs.select(F.col(id_col), toxicity_column(model, F.col(text_col)).alias("found")).select(id_col, "found.*")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_toxicity(docs, labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "offending"
    )
