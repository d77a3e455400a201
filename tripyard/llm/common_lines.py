"""Removal of lines that many documents share, such as footers, menus and licence notices.

Every line becomes a hash with its document and place. The hashes are dealt out
by range and sorted by document and place, so equal lines stand together, and a
line that a third of all documents hold is spread over many tasks. One pass
over the sorted rows counts each document at its first occurrence of a line.
Equal lines that the end of a batch cuts in two are added up afterwards. What
comes back per document is a compressed bitmap of the lines that stay; texts
aren't moved until they are cut.
"""

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.keys import document_key
from tripyard.llm.lineage import written

BLANKS = b" \t\n\v\f\r"
EMITTED_LINES = 50_000


def line_rows(texts: DataFrame) -> DataFrame:
    """(line, key, place, first) for every line of ``texts`` (key, body) that isn't blank; ``first`` marks its first occurrence in the document."""

    def split(batches):
        for batch in batches:
            lines, rows, places, firsts = [], [], [], []

            def packed():
                columns = [pa.array(lines, pa.binary()), batch.column(0).take(pa.array(rows, pa.int32())), pa.array(places, pa.int32()), pa.array(firsts, pa.bool_())]
                return pa.RecordBatch.from_arrays(columns, names=["line", "key", "place", "first"])

            for row, body in enumerate(batch.column(1)):
                seen = set()
                for place, line in enumerate(body.as_py().split(b"\n")):
                    line = line.strip(BLANKS).lower()
                    if line:
                        digest = xxhash.xxh3_128_digest(line)
                        lines.append(digest)
                        rows.append(row)
                        places.append(place)
                        firsts.append(digest not in seen)
                        seen.add(digest)
                    if len(lines) == EMITTED_LINES:
                        yield packed()
                        lines, rows, places, firsts = [], [], [], []
            yield packed()

    return texts.select("key", "body").mapInArrow(split, "line binary, key binary, place int, first boolean")


def shared_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """(key, place) of the ``lines`` whose text at least ``min_docs`` documents hold.

    Equal lines inside one batch are decided at once. Those at its edges may go
    on in the next batch or task: their counts are added up by line, and only
    rows of edges with fewer than ``min_docs`` documents wait for the sum.
    """

    def count(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            line = np.frombuffer(b"".join(batch.column(0).to_pylist()), "V16")
            starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
            docs = np.add.reduceat(batch.column(3).to_numpy(zero_copy_only=False).astype(np.int64), starts)
            sizes = np.diff(np.append(starts, len(line)))
            edge = np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            decided = np.flatnonzero(np.repeat(docs >= min_docs, sizes))
            waiting = np.flatnonzero(np.repeat(edge & (docs < min_docs), sizes))
            edges = starts[edge]
            at, none = pa.array(np.append(decided, waiting)), pa.nulls
            named = pa.concat_arrays([none(len(decided), pa.binary()), batch.column(0).take(pa.array(np.append(waiting, edges)))])
            keys = pa.concat_arrays([batch.column(1).take(at), none(len(edges), pa.binary())])
            places = pa.concat_arrays([batch.column(2).take(at), none(len(edges), pa.int32())])
            counts = pa.array(np.append(np.zeros(len(at), np.int64), docs[edge]))
            yield pa.RecordBatch.from_arrays([named, keys, places, counts], names=["line", "key", "place", "docs"])

    order = ("line", "key", "place")
    found = written(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(count, "line binary, key binary, place int, docs long"))
    common = written(found.where("line is not null").groupBy("line").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("line"))
    waiting = found.where("line is not null and key is not null").join(common, "line", "left_semi")
    return found.where("line is null").select("key", "place").unionByName(waiting.select("key", "place"))


def keep_bitmap(dropped: Column) -> Column:
    """Compressed bitmap with a 1 for every line that stays, up to the last of the ``dropped`` places; all later lines stay."""

    @F.arrow_udf("binary")
    def pack(places: pa.Array) -> pa.Array:
        maps = []
        for row in places:
            own = row.values.to_numpy()
            keep = np.ones(int(own.max()) // 8 * 8 + 8, bool)
            keep[own] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())

    return pack(dropped)


def cut_lines(body: Column, keep: Column) -> Column:
    """(n_lines, n_dropped, kept) of ``body``: how many lines it has, how many the bitmap ``keep`` drops, and the bytes of the others."""

    @F.arrow_udf("n_lines long, n_dropped long, kept binary")
    def cut(bodies: pa.Array, maps: pa.Array) -> pa.Array:
        before, after, kept = [], [], []
        for body, packed in zip(bodies, maps, strict=True):
            lines = body.as_py().split(b"\n")
            before.append(len(lines))
            if packed.is_valid:
                stays = np.unpackbits(np.frombuffer(zlib.decompress(packed.as_py()), np.uint8))
                lines = [line for line, stay in zip(lines, stays.tolist()) if stay] + lines[len(stays) :]
            after.append(len(lines))
            kept.append(b"\n".join(lines))
        columns = [pa.array(before, pa.int64()), pa.array(np.subtract(before, after), pa.int64()), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, names=["n_lines", "n_dropped", "kept"])

    return cut(body, keep)


def common_line_maps(texts: DataFrame, min_docs: int = 10) -> DataFrame:
    """(key, keep) for every document of ``texts`` (key, body) that loses lines; see ``keep_bitmap``."""
    dropped = shared_lines(line_rows(texts), min_docs)
    return dropped.groupBy("key").agg(F.collect_set("place").alias("places")).select("key", keep_bitmap(F.col("places")).alias("keep"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_lines, n_dropped, kept) per row of ``docs``: its text without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z lowered.
    All copies of a common line go, the first one too; blank lines stay. A
    null or empty text is one empty line. Repeated rows count as documents of
    their own. Other columns don't matter.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id_"), document_key(F.col(id_col), F.col(text_col)).alias("key"), body.alias("body"))
    cut = texts.join(written(common_line_maps(texts, min_docs)), "key", "left").select("id_", cut_lines(F.col("body"), F.col("keep")).alias("cut"))
    return cut.select(F.col("id_").alias(id_col), "cut.n_lines", "cut.n_dropped", F.col("cut.kept").cast("string").alias("kept"))


def common_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document shares with nine others or more, and a digest of what is left without them."""
    done = drop_common_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
