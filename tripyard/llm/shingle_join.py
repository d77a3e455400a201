"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

Shingles have one global order, rare before frequent. Two sets as similar as
asked must then share one of their first shingles, the prefix. Documents with
the same size and prefix are one group, and only groups enter the join.

Groups that share a prefix shingle are candidates, and are then expanded to
their members (one for each different set). But a shingle that thousands
of near copies share must not pair them all. So candidates are checked in two
steps. First each member is compared with one leader per shingle (the one with
the fewest rare shingles, which is closest to all others), and the links
found join members into classes. Then only members of different classes that
still share a prefix shingle are compared with each other. A pair that is never
compared is thus always in one class already, and no link is lost.

Comparing takes two steps as well. Each set has a sketch: how many of its
shingles fall in each of some buckets. Two sets can't have more in common than
the smaller count in every bucket, so most unrelated pairs end there, and only
the others meet their whole sets.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.keys import document_key
from tripyard.llm.lineage import small, written
from tripyard.llm.models import drop_idle_models
from tripyard.llm.word_arrays import FOLDED, hash_runs, hash_words, joined_bytes, mix, text_blocks

#: Cells in which shingles are counted. Every task sends all of them, so more cells for more text would make shuffles grow with its square.
CELLS = 1 << 21
CELL_SHIFT = np.uint64(43)
SLICES = 16


def shingle_sets(texts: list, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; fewer words make one run; no words, none."""
    data, starts = joined_bytes(texts)
    words, at = hash_words(data, FOLDED)
    bounds = np.searchsorted(at, starts)
    runs, sets = hash_runs(words, width), []
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= width:
            sets.append(np.unique(runs[low : high - width + 1]))
        elif high > low:
            sets.append(mix(hash_runs(words[low:high], int(high - low)) + np.uint64(high - low)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def packed_counts(counts: np.ndarray) -> bytes:
    """32-bit counts as compressed bytes: all lowest bytes first, since most counts need no more."""
    return zstandard.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked_counts(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def count_shingles(texts: DataFrame, width: int) -> bytes:
    """How many documents hold shingles of each hash cell: CELLS 32-bit counts over all documents."""

    def count(batches):
        drop_idle_models()
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            values = batch.column(0).to_pylist()
            for low, high in text_blocks(values):
                every = np.concatenate([*shingle_sets(values[low:high], width), np.empty(0, np.uint64)])
                cells += np.bincount((every >> CELL_SHIFT).astype(np.int64), minlength=CELLS).astype(np.uint32)
        parts = [packed_counts(part) for part in np.split(cells, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CELLS // SLICES, np.uint32)
        for part in rows["counts"]:
            total += unpacked_counts(part)
        return pd.DataFrame({"slice": rows["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    summed = texts.mapInArrow(count, schema).groupBy("slice").applyInPandas(add, schema).toPandas()
    return b"".join(summed.sort_values("slice")["counts"]) or bytes(4 * CELLS)


def sketch(own: np.ndarray) -> bytes:
    """How many shingles of a set fall in each bucket, a byte each, with four to eight a bucket; empty if a count needs more than a byte."""
    size = 1 << max(0, len(own).bit_length() - 3)
    counts = np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def most_in_common(left: Column, right: Column) -> Column:
    """At most so many shingles two sets share, by their sketches; null if either sketch is empty."""

    @F.arrow_udf("int")
    def most(a: pa.Array, b: pa.Array) -> pa.Array:
        sizes = np.stack([pc.binary_length(side).to_numpy() for side in (a, b)], axis=1)
        found = np.zeros(len(a), np.int32)
        for pair in np.unique(sizes, axis=0):
            rows, width = np.flatnonzero((sizes == pair).all(axis=1)), int(pair.min())
            if width:
                sides = [np.frombuffer(b"".join(side.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1, width).sum(axis=1, dtype=np.int32) for side in (a, b)]
                found[rows] = np.minimum(*sides).sum(axis=1)
        return pa.array(found, mask=sizes.min(axis=1) == 0)

    return most(left, right)


def prefix_column(counts, text: Column, percent: int, width: int) -> Column:
    """(n, rare, print, sketch, prefix) of ``text``: how many shingles, how many of them rare, a fingerprint of the set, its sketch, its first shingles.

    A shingle's place in the order is its cell's count in steps of a half power
    of two over the mean, then its hash. Any order gives exact results; this one
    keeps frequent shingles out of the prefixes.
    """

    @F.arrow_udf("n int, rare int, print long, sketch binary, prefix array<long>")
    def prefixes(batch: pa.Array) -> pa.Array:
        cells = np.frombuffer(counts.value, np.uint32)
        mean = max(cells.mean(), 1.0)
        values, sizes, rare, prints, sketches, firsts = batch.to_pylist(), [], [], [], [], []
        for low, high in text_blocks(values):
            for own in shingle_sets(values[low:high], width):
                often = cells[(own >> CELL_SHIFT).astype(np.int64)] / mean
                step = np.clip(np.ceil(2 * np.log2(np.maximum(often, 1) / 1.5)), 0, 255).astype(np.uint64)
                keys = (step << np.uint64(55)) | (own >> np.uint64(9))
                size = len(own)
                length = size - (percent * size + 99) // 100 + 1 if size else 0
                firsts.append(np.sort(np.partition(keys, length - 1)[:length] if size else keys).astype(np.int64))
                sizes.append(size)
                rare.append(int((step == 0).sum()))
                prints.append(mix(own).sum(dtype=np.uint64))
                sketches.append(sketch(own))
        offsets = np.cumsum([0] + [len(f) for f in firsts]).astype(np.int32)
        prefix = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*firsts, np.empty(0, np.int64)])))
        columns = [pa.array(sizes, pa.int32()), pa.array(rare, pa.int32()), pa.array(np.array(prints, np.uint64).astype(np.int64)), pa.array(sketches, pa.binary()), prefix]
        return pa.StructArray.from_arrays(columns, names=["n", "rare", "print", "sketch", "prefix"])

    return prefixes(text)


def set_column(text: Column, width: int) -> Column:
    """The shingle set of ``text`` as array<long>."""

    @F.arrow_udf("array<long>")
    def sets(batch: pa.Array) -> pa.Array:
        values = batch.to_pylist()
        found = [own.astype(np.int64) for low, high in text_blocks(values) for own in shingle_sets(values[low:high], width)]
        offsets = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.empty(0, np.int64)])))

    return sets(text)


def similar(candidates: DataFrame, signed: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Those of the distinct pairs (a, b) whose sets are ``percent`` similar."""
    sketches = signed.select("id_", "n", "sketch")
    near = candidates.join(sketches.toDF("a", "a_n", "a_sketch"), "a").join(sketches.toDF("b", "b_n", "b_sketch"), "b")
    most = F.coalesce(most_in_common(F.col("a_sketch"), F.col("b_sketch")), F.least("a_n", "b_n"))
    near = written(near.select("a", "b", "a_n", "b_n", most.alias("most")).where((100 + percent) * F.col("most") >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b"))
    used = near.select(F.col("a").alias("id_")).unionByName(near.select(F.col("b").alias("id_"))).distinct()
    wanted = written(signed.join(used, "id_", "left_semi").select("id_", "key_"))
    sets = written(texts.join(small(wanted), "key_").dropDuplicates(["id_"]).select("id_", set_column(F.col("text_"), width).alias("set_")))
    both = near.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.withColumn("common", common).where(100 * F.col("common") >= percent * (F.size("a_set") + F.size("b_set") - F.col("common"))).select("a", "b")


def may_be_similar(n: str, at: str, other_n: str, other_at: str, percent: int) -> Column:
    """Whether two sets can be similar if their first common shingle stands at these places: enough must be left from there on."""
    needed = F.ceil(percent * (F.col(n) + F.col(other_n)) / F.lit(100 + percent) - 1e-6)
    return F.least(F.col(n) - F.col(at), F.col(other_n) - F.col(other_at)) >= needed


def link_documents(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Documents link when their sets of ``width``-word shingles, with A-Z lowered,
    are ``percent`` similar by Jaccard; the component is the smallest id
    reachable. Null texts and texts without words have no shingles and stay
    alone. Different texts under one id are linked each on their own. Other columns don't matter.
    """
    texts = docs.select(F.col(id_col).alias("own_"), document_key(F.col(id_col), F.col(text_col)).alias("key_"), F.col(text_col).alias("text_"))
    counts = docs.sparkSession.sparkContext.broadcast(count_shingles(texts.select("text_"), width))
    signatures = texts.select("own_", "key_", prefix_column(counts, F.col("text_"), percent, width).alias("s")).select("own_", "key_", "s.*")
    signed = written(signatures.withColumn("group_print", F.xxhash64("prefix")).withColumn("id_", F.monotonically_increasing_id()))

    sets = signed.where("n > 0").groupBy("n", "print", "group_print").agg(F.min("id_").alias("member"), F.min("own_").alias("first"))
    sets = written(sets)
    groups = sets.groupBy("n", "group_print").agg(F.min("member").alias("group"), F.count("*").alias("members"))
    others = sets.join(groups, ["n", "group_print"]).where("member <> group").select("member", F.col("group").alias("id"))

    leaders = groups.select(F.col("group").alias("id_"), "members")
    postings = signed.where("n > 0").join(leaders, "id_").select(F.col("id_").alias("id"), "n", "rare", "members", F.posexplode("prefix").alias("at", "shingle"))
    # Most shingles stand in one set only. The others are written first, so that the join with them can split a frequent one.
    repeated = written(postings.groupBy("shingle").agg(F.sum("members").alias("size")).where("size > 1").select("shingle"))
    postings = written(postings.drop("members").join(repeated, "shingle"))
    heads = written(postings.groupBy("shingle").agg(F.min(F.struct("rare", "id", "n", "at")).alias("head")))
    by_group = written(postings.join(heads, "shingle").select("shingle", "id", "n", "at", F.col("head.id").alias("head"), F.col("head.n").alias("head_n"), F.col("head.at").alias("head_at")))
    by_member = by_group.join(others, "id").select("shingle", F.col("member").alias("id"), "n", "at", "head", "head_n", "head_at")
    shared = by_group.unionByName(by_member)
    led = shared.where((F.col("id") != F.col("head")) & may_be_similar("n", "at", "head_n", "head_at", percent))
    star = led.select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct()
    links = written(similar(star, signed, texts, percent, width))

    classes = connected_components(links).select(F.col("node").alias("id"), "component")
    placed = shared.join(classes, "id", "left").select("shingle", "id", "n", "at", F.coalesce("component", "id").alias("class"))
    open_ = placed.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("shingle")
    rest = written(placed.join(open_, "shingle"))
    other = rest.select("shingle", F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("at").alias("b_at"), F.col("class").alias("b_class"))
    across = rest.join(other, "shingle").where((F.col("class") < F.col("b_class")) & may_be_similar("n", "at", "b_n", "b_at", percent))
    untested = across.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    links = links.unionByName(similar(untested, signed, texts, percent, width))

    classes = connected_components(links).withColumnRenamed("node", "member")
    smallest = classes.join(sets, "member").groupBy("component").agg(F.min("first").alias("smallest"))
    named = classes.join(smallest, "component").select("member", "smallest")
    of_member = sets.join(named, "member", "left").select("n", "print", "group_print", F.coalesce("smallest", "first").alias("component_id"))
    alone = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("own_"))
    return signed.drop("prefix", "sketch").join(of_member, ["n", "print", "group_print"], "left").select(F.col("own_").alias(id_col), F.col("n").cast("long").alias("n_shingles"), alone.alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, 85 percent similar."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), percent=85, width=4)
