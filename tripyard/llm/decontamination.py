"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over neighbouring words: some places count, others are
ignored, so a changed word only hides the seeds that look at it. Seeds of the
documents are joined with seeds of the benchmark. Around each hit the item is
laid over the document, and the overlap is confirmed where most words agree.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import BROADCAST_ROWS, small, written

#: Places of the words that each seed looks at. In 16 words or more, one of the first two still fits between changes to a fifth of them.
MASKS = ((0, 1, 3, 5, 6), (0, 1, 2, 5, 7), (0, 1, 2, 4, 5), (0, 1, 2, 4), (0, 1, 2), (0, 1), (0,))
LONG_MASKS = (0, 1)

#: The mask that items of 1, 2, ... 15 words need besides, so that one seed stays whole whichever fifth of the words changes.
SHORT_MASKS = (6, 5, 4, 4, 5, 4, 3, 2, 2, 2, 2, 2, 2, 2, 2)


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for null text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def places(rows: DataFrame, id_col: str, words_col: str, masks: tuple[int, ...]) -> DataFrame:
    """(id, words, at, start): one row per word; ``start`` hashes the words from there on that each of ``masks`` looks at."""
    shared = [place for place in MASKS[masks[0]] if all(place in MASKS[number] for number in masks)]
    each = rows.select(id_col, words_col, F.posexplode(words_col).alias("at", "word_"))
    return each.select(id_col, words_col, "at", F.xxhash64(*[F.get(words_col, F.col("at") + place) for place in shared]).alias("start"))


def seeds(found: DataFrame, id_col: str, words_col: str, masks: tuple[int, ...]) -> DataFrame:
    """(id, at, seed): one row per place and mask, given by its number; places past the last word count as empty."""
    seed = lambda number: F.xxhash64(F.lit(number), *[F.get(words_col, F.col("at") + place) for place in MASKS[number]])
    return found.select(id_col, "at", F.explode(F.array(*map(seed, masks))).alias("seed"))


def agreement(words: Column, item: Column, offset: Column, window: int) -> Column:
    """Largest share of equal words in any ``window`` words (or all, if fewer) of ``item`` laid over ``words`` at ``offset``."""
    width = F.least(F.size(item), F.lit(window))
    same = F.transform(item, lambda word, i: F.coalesce((F.get(words, i + offset) == word).cast("int"), F.lit(0)))
    sums = lambda flags: F.transform(
        F.sequence(F.lit(1), F.size(item) - width + 1), lambda first: F.aggregate(F.slice(flags, first, width), F.lit(0), lambda a, b: a + b)
    )
    return F.transform(F.array(same), lambda flags: F.array_max(sums(flags)))[0] / width


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", similarity: float = 0.8, window: int = 16) -> DataFrame:
    """(id, item, first_word, agreement) for every document that holds a benchmark passage.

    A passage counts when ``similarity`` of the words in some stretch of
    ``window`` words of an item (the whole item, if shorter) stand in the
    document in the same places. Null texts and texts without words match
    nothing. Repeated rows give one row per item and id; documents without an id
    are reported under a null id.
    """
    items = written(benchmark.select(F.col(item_col).alias("item_"), words_of(F.col("text")).alias("item_words_")).where(F.size("item_words_") > 0).distinct())
    short_mask = F.get(F.array(*map(F.lit, SHORT_MASKS)), F.least(F.size("item_words_"), F.lit(window)) - 1)
    further = tuple(row[0] for row in items.select(short_mask).distinct().collect() if row[0] is not None)
    masks = LONG_MASKS + further
    item_places = places(items, "item_", "item_words_", masks)
    wanted = seeds(item_places, "item_", "item_words_", LONG_MASKS)
    for mask in further:
        wanted = wanted.unionByName(seeds(item_places.where(short_mask == mask), "item_", "item_words_", (mask,)))
    wanted = wanted.select("item_", F.col("at").alias("item_at_"), "seed").distinct()
    texts = docs.select(F.col(id_col).alias("doc_"), words_of(F.col(text_col)).alias("words_"))
    text_places = places(texts, "doc_", "words_", masks)
    starts = written(item_places.select("start").distinct())
    if starts.count() <= BROADCAST_ROWS:  # a shuffle would move the whole text once for each of its words
        text_places = text_places.join(F.broadcast(starts), "start", "left_semi")
    hits = seeds(text_places, "doc_", "words_", masks).join(small(written(wanted)), "seed").select("doc_", "item_", (F.col("at") - F.col("item_at_")).alias("offset_"))
    hits = written(hits.distinct())
    near = small(hits.withColumnRenamed("doc_", "hit_"))
    laid = texts.join(near, F.col("doc_").eqNullSafe(F.col("hit_"))).join(small(items), "item_")
    checked = laid.select("doc_", "item_", "offset_", agreement(F.col("words_"), F.col("item_words_"), F.col("offset_"), window).alias("agreement"))
    best = checked.where(F.col("agreement") >= similarity).groupBy("doc_", "item_").agg(F.max(F.struct("agreement", "offset_")).alias("best_"))
    return best.select(
        F.col("doc_").alias(id_col), F.col("item_").alias(item_col), F.greatest("best_.offset_", F.lit(0)).alias("first_word"), F.col("best_.agreement").alias("agreement")
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and where it stands."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)
