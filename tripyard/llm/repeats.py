"""Removal of long repeated passages, by refining buckets of equal substrings.

As in bucket-pointer refinement of suffix arrays, positions are first put in
buckets by a short q-gram, and buckets are refined by the bucket identifiers of
later offsets: the identifier for twice the length joins two identifiers of half
the length, and every new identifier is used again for the next length. Here
identifiers are 64-bit hashes, so tasks compute them without a global sort, and
only buckets are compared across tasks.

A passage of ``length`` bytes is looked at through one of its q-grams, the one
with the smallest identifier. Equal passages pick the same q-gram, so passages
that pick a unique one are unique. Neighbouring passages that pick the same
place form a run. Runs that occur again as a whole are decided at once; runs
that share only their q-gram are cut out and refined with longer q-grams, until
the q-gram is the passage itself.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.lineage import discard, small, written
from tripyard.llm.word_arrays import FINISHER, MULTIPLIER

#: Bytes per piece of a very long text, and the bits that number places in a block of pieces.
PIECE_BYTES = 1 << 20
PLACE_BITS = np.uint64((1 << 22) - 1)

RUNS = "key binary, base long, start int, end int, bucket long, whole long"


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of substrings made of two parts, from the parts' identifiers."""
    both = left * MULTIPLIER + right
    both ^= both >> np.uint64(32)
    both *= FINISHER
    both ^= both >> np.uint64(29)
    return both


def identifiers(data: np.ndarray, wanted: set[int]) -> dict[int, np.ndarray]:
    """Identifiers of the substrings of each ``wanted`` length at every place of ``data``."""
    ids, length, found = data.astype(np.uint64), 1, {}
    while True:
        for more in wanted:
            if length <= more < 2 * length:
                found[more] = joined(ids[: len(ids) - (more - length)], ids[more - length :]) if more > length else ids
        if len(found) == len(wanted):
            return found
        if length < 8:
            ids = ids[:-length] | ids[length:] << np.uint64(8 * length)
        else:
            ids = joined(ids[:-length], ids[length:])
        length *= 2


def sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_runs(data: np.ndarray, bounds: np.ndarray, gram: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages of ``length`` bytes that pick the same q-gram: piece, first and last start, q-gram's and run's identifier.

    ``bounds`` are the offsets of the pieces in ``data``; passages stay within one.
    """
    half = length * 5 // 8
    ids = identifiers(data, {gram, half})
    places = np.arange(len(ids[gram]), dtype=np.uint64)
    smallest = sliding_smallest(ids[gram] & ~PLACE_BITS | places, length - gram + 1)
    picked = (smallest & PLACE_BITS).astype(np.int64)
    piece = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(picked)]
    inside = np.arange(len(picked)) + length <= bounds[piece + 1]
    begins = inside.copy()
    begins[1:] &= (picked[1:] != picked[:-1]) | (piece[1:] != piece[:-1])
    start = np.flatnonzero(begins)
    piece = piece[start]
    end = np.minimum(np.append(start[1:], len(picked)), bounds[piece + 1] - length + 1) - 1
    size = end - start + length
    parts = ids[half]
    whole = joined(joined(parts[start], parts[start + np.minimum(half, size - half)]), parts[start + size - half]) + size.astype(np.uint64)
    return piece, start - bounds[piece], end - bounds[piece], ids[gram][picked[start]], whole


def runs_of(pieces: DataFrame, gram: int, length: int) -> DataFrame:
    """The runs (RUNS) of all ``pieces`` (key, base, body)."""

    def find(batches):
        for batch in batches:
            keys, bases, bodies = batch.columns
            sizes = pc.binary_length(bodies).to_numpy(zero_copy_only=False).astype(np.int64)
            ends, low = np.cumsum(sizes), 0
            while low < len(sizes):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PIECE_BYTES, side="right")))
                data = np.frombuffer(b"".join(bodies[low:high].to_pylist()), np.uint8)
                piece, start, end, bucket, whole = find_runs(data, np.append(0, np.cumsum(sizes[low:high])), gram, length)
                at = pa.array(piece + low)
                columns = [keys.take(at), bases.take(at), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(bucket.view(np.int64)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "base", "start", "end", "bucket", "whole"])
                low = high

    return pieces.select("key", "base", "body").mapInArrow(find, RUNS)


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(key, first, last): starts of passages of ``length`` bytes that start elsewhere too, from ``texts`` (key, body)."""
    cuts = F.sequence(F.lit(0), F.length("body") - length, F.lit(PIECE_BYTES))
    pieces = texts.where(F.length("body") >= length).select("key", "body", F.explode(cuts).alias("cut"))
    pieces = pieces.select("key", F.col("cut").cast("long").alias("base"), F.substring("body", F.col("cut") + 1, F.lit(PIECE_BYTES + length - 1)).alias("body"))
    grams, found = (length * 4 // 25, length * 23 // 25, length), []
    for gram in grams:
        runs = written(runs_of(pieces, gram, length))
        # Written, so that the join can split the rows of a bucket that many texts share.
        buckets = written(runs.groupBy("bucket").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")).where("n > 1"))
        again = written(runs.join(buckets.drop("n"), "bucket"))
        discard(runs, buckets)
        mixed = again.where("low < high")
        wholes = written(mixed.groupBy("bucket", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "base", "start", "end")).alias("run")))
        twice = mixed.join(wholes.where("n > 1").select("bucket", "whole"), ["bucket", "whole"])
        decided = again.where("low = high").select("key", "base", "start", "end").unionByName(twice.select("key", "base", "start", "end"))
        found.append(decided.select("key", (F.col("base") + F.col("start")).alias("first"), (F.col("base") + F.col("end")).alias("last")))
        if gram < length:
            body = F.substring("body", F.col("start") + 1, F.col("end") - F.col("start") + length)
            cut = written(pieces.join(small(wholes.select("run.*")), ["key", "base"]).select("key", (F.col("base") + F.col("start")).alias("base"), body.alias("body")))
            discard(pieces)
            pieces = cut
    discard(pieces)
    return found[0].unionByName(found[1]).unionByName(found[2])


def removal_column(body: Column, runs: Column, length: int) -> Column:
    """(kept, removed spans) of ``body``: its bytes outside the passages that start in ``runs``, and the maximal spans inside."""

    @F.arrow_udf("kept binary, removed array<struct<start:long,end:long>>")
    def remove(bodies: pa.Array, found: pa.Array) -> pa.Array:
        kept, removed = [], []
        for body, row in zip(bodies, found, strict=True):
            text, spans = body.as_py(), []
            for run in sorted((r["first"], r["last"]) for r in row.as_py() or []):
                if spans and run[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], run[1] + length)
                else:
                    spans.append([run[0], run[1] + length])
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], names=["kept", "removed"])

    return remove(body, runs)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, kept, removed) per row of ``docs``: the bytes left, and the spans taken out.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same text or another; all copies go, the first one too. Null
    texts are empty. Repeated rows are copies of each other. Other columns don't
    matter.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("-")).cast("binary"), F.lit(b"\n"), body)))
    texts = docs.select(F.col(id_col).alias("id_"), key.alias("key"), body.alias("body"))
    by_text = repeated_runs(texts, length).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    cut = texts.join(by_text, "key", "left").select("id_", F.length("body").cast("long").alias("n_bytes"), removal_column(F.col("body"), F.col("runs"), length).alias("cut"))
    return cut.select(F.col("id_").alias(id_col), "n_bytes", "cut.kept", "cut.removed")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in passages of 400 bytes, a digest of what is left, and the removed byte spans."""
    done = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )
