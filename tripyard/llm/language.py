"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds
its letters: each is rotated by its distance from the end, and they are
multiplied. A text bundles (adds) its n-gram vectors, and so does a language
over the texts known to be in it; the nearest language by cosine wins.

Bundling is linear, so a text's product with a language is the sum, over its
n-grams, of the n-gram's own product with the language. Workers keep those
products in a table and never build a text's vector. Random vectors of this
many dimensions are nearly orthogonal, which gives the text's length from its
n-gram counts.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.models import kept_model
from tripyard.llm.word_arrays import text_blocks

DIMENSIONS = 2048
CLASSES = 128
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    """Class of every code point: 0 for what is no letter, 1-26 for a-z in either case, the rest shared by other letters."""
    classes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[point] = low - 96 if 97 <= low <= 122 else 27 + low % 101
    return classes


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' random vectors, rotated by two, one and no places."""
    signs = np.random.default_rng(20240229).integers(0, 2, (CLASSES, DIMENSIONS), dtype=np.int8) * 2 - 1
    letters = signs.astype(np.float32)
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def bind(grams: np.ndarray) -> np.ndarray:
    """The vectors of trigram codes, one row each."""
    first, second, third = letter_vectors()
    return first[grams // CLASSES**2] * second[grams // CLASSES % CLASSES] * third[grams % CLASSES]


def trigrams(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The trigram code around every letter of the texts, and which text it belongs to.

    Each run of other characters counts as one blank, and blanks frame every text.
    """
    framed = "\0" + "\0".join(text or "" for text in texts) + "\0"
    classes = letter_classes()[np.frombuffer(framed.encode("utf-32-le"), np.uint32)]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text or "") + 1 for text in texts])
    kept = classes > 0
    kept[1:] |= kept[:-1]
    kept[0] = True
    at = np.flatnonzero(kept)
    codes = classes[at].astype(np.int32)
    middle = np.flatnonzero(codes)
    grams = (codes[middle - 1] * CLASSES + codes[middle]) * CLASSES + codes[middle + 1]
    return grams, rows[at[middle] - 1]


class LanguageProfiles:
    """Unit prototype vectors of the languages, and the products of n-grams with them."""

    def __init__(self, languages: tuple, prototypes: bytes):
        self.languages = np.array([*languages, UNKNOWN], dtype=object)
        self.prototypes = np.frombuffer(prototypes, np.float32).reshape(len(languages), DIMENSIONS)
        self.products = np.zeros((CLASSES**3, len(languages)), np.float32)
        self.known = np.zeros(CLASSES**3, bool)

    def classify(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of each text; UNKNOWN and 0 where it has no letters."""
        grams, rows = trigrams(texts)
        seen = np.bincount(grams, minlength=CLASSES**3) if len(grams) > CLASSES**3 // 16 else None
        used = np.unique(grams[~self.known[grams]]) if seen is None else np.flatnonzero((seen > 0) & ~self.known)
        for first in range(0, len(used), 2048):
            some = used[first : first + 2048]
            self.products[some] = bind(some) @ self.prototypes.T
            self.known[some] = True
        sums = np.stack([np.bincount(rows, self.products[grams, i], len(texts)) for i in range(len(self.prototypes))], axis=1)
        letters = np.bincount(rows, minlength=len(texts))
        keys, counts = np.unique(rows.astype(np.int64) * CLASSES**3 + grams, return_counts=True)
        squares = np.bincount(keys // CLASSES**3, counts.astype(np.float64) ** 2, len(texts))
        cosines = sums / np.sqrt(np.maximum(squares, 1) * DIMENSIONS)[:, None]
        best = np.where(letters > 0, cosines.argmax(axis=1), len(self.prototypes))
        scores = np.where(letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0.0)
        return self.languages[best], scores


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 3000) -> tuple[tuple, bytes]:
    """Languages and their prototypes, from about ``per_language`` texts of each.

    The texts are chosen by a hash of the text itself, so the choice does not
    depend on the partitioning. Rows with a null text or language are left out;
    if no letters are left to learn from, there are no languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return (), b""
    size_of = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), size_of) < per_language)

    def count_trigrams(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch]).to_pydict()
            for first, last in text_blocks(table["text"]):
                grams, at = trigrams(table["text"][first:last])
                names, index = np.unique(np.array(table["lang"][first:last], dtype=str), return_inverse=True)
                keys, counts = np.unique(index[at].astype(np.int64) * CLASSES**3 + grams, return_counts=True)
                lang = names[keys // CLASSES**3].tolist() if len(keys) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang, pa.string()), pa.array(keys % CLASSES**3, pa.int64()), pa.array(counts, pa.int64())],
                    names=["lang", "gram", "n"],
                )

    counted = chosen.mapInArrow(count_trigrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    languages, prototypes = tuple(sorted(found["lang"].unique())), []
    if not languages:
        return (), b""
    for language in languages:
        own = found[found["lang"] == language]
        grams, counts, bundle = own["gram"].to_numpy(), own["n"].to_numpy(np.float32), np.zeros(DIMENSIONS, np.float32)
        for first in range(0, len(grams), 4096):
            bundle += counts[first : first + 4096] @ bind(grams[first : first + 4096])
        prototypes.append(bundle / np.linalg.norm(bundle))
    return languages, np.stack(prototypes).astype(np.float32).tobytes()


def language_column(model: tuple[tuple, bytes], text: Column) -> Column:
    """(lang_pred, score) of ``text``; ("und", 0) where it is null or has no letters, or if the model has no languages."""
    if not model[0]:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang_pred string, score double")
    def classify(batch: pa.Array) -> pa.Array:
        texts, names, scores = batch.to_pylist(), [], []
        for first, last in text_blocks(texts):
            found = kept_model(LanguageProfiles, *model).classify(texts[first:last])
            names += found[0].tolist()
            scores.append(found[1])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())], names=["lang_pred", "score"]
        )

    # Spark repeats a deterministic function for every filter on its result.
    return classify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: tuple[tuple, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``lang_pred`` and ``score`` (cosine, 0 to 1)."""
    return docs.select(F.col(id_col), language_column(model, F.col(text_col)).alias("found")).select(id_col, "found.*")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that models must not learn from, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
