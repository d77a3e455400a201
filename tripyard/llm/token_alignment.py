"""Which tokens of two vocabularies cover the same text.

Both token sequences of a document spell the same bytes, so they can be merged
like two sorted lists of byte offsets. One state vector holds a pair of pointers
for every document of a batch. Each step emits the link between the two tokens
under each pair, and a cut where both tokens end; then it moves on the pointer
of the token that ends first, or both. Documents that have ended leave the
vector. Long documents take part as several stretches, so that one of them
doesn't go on alone.

How often two tokens are linked is counted over all documents. Pairs that make up
at least a millionth of all links, at most a million, are sent to every task;
links of the other pairs meet their counts in a join.
"""

import hashlib
import json
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripyard.llm.byte_bpe import SPLIT_PATTERN
from tripyard.llm.lineage import written
from tripyard.llm.word_arrays import text_blocks

#: Pairs with a smaller share of all links aren't sent to every task. So at most this many are.
FREQUENT_PAIRS = 1 << 20
#: Tokens of the first vocabulary after which a document's next stretch begins.
STRETCH = 128
#: Tokens aligned, and links counted, at once.
BLOCK_TOKENS = 1 << 18
COUNTED_LINKS = 1 << 20
B_BITS = np.int64(24)
NO_TOKENS = np.empty(0, np.int32)


class Spelling(NamedTuple):
    """The bytes of every token id, joined, with where each begins and how many it has."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` spell in a row."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.starts[ids] - ends + lengths, lengths)]


def spelling(tokens: list[bytes]) -> Spelling:
    lengths = np.array([len(token) for token in tokens])
    return Spelling(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


def byte_level_tokens(vocabulary: dict) -> dict[bytes, int]:
    """Bytes and id of every ordinary token in a byte-level BPE file, which writes each byte as one visible character."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    special = {token["content"] for token in vocabulary["added_tokens"]}
    return {bytes(byte_of[c] for c in token): number for token, number in vocabulary["model"]["vocab"].items() if token not in special}


class TokenizerPair:
    """A byte-level BPE vocabulary (A, JSON) and a piece vocabulary (B, a model that puts a space before the text)."""

    def __init__(self, a_file: bytes, b_file: bytes):
        ranks = byte_level_tokens(json.loads(a_file))
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_file)
        of_id = {number: token for token, number in ranks.items()}
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_spelling = spelling([of_id.get(i, b"") for i in range(max(of_id) + 1)])
        self.a_kind, self.b_kind = np.min_scalar_type(max(of_id)), np.min_scalar_type(len(pieces))
        self.b_spelling = spelling([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces])

    def encode(self, texts: list) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Each text's ids in A (with a space before it) and B; none where B doesn't spell the text. A has a token for every byte, so it always does."""
        a = [np.array(self.a.encode_ordinary(f" {text}") if text else [], np.int32) for text in texts]
        b = [np.array(ids, np.int32) for ids in self.b.encode([text or "" for text in texts], num_threads=1)]
        every = np.concatenate([*b, NO_TOKENS])
        spelt = self.b_spelling.of(every).tobytes()
        ends = np.append(0, np.cumsum(self.b_spelling.lengths[every]))[np.append(0, np.cumsum([len(ids) for ids in b])).astype(np.int64)].tolist()
        for i, text in enumerate(texts):
            if spelt[ends[i] : ends[i + 1]] != (f" {text}".encode() if text else b""):
                a[i] = b[i] = NO_TOKENS
        return a, b


@lru_cache(maxsize=1)
def loaded(a_file: bytes, b_file: bytes) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


class Links(NamedTuple):
    """Linked tokens of both sides by their places, and the ends of the groups between cuts."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def merge(a_lengths: np.ndarray, b_lengths: np.ndarray, bounds: np.ndarray) -> Links:
    """Links and cuts of documents that stand one after the other; ``bounds`` are the places where their A tokens begin, and the end.

    A stretch holds the links of its own A tokens. It begins at the B token that
    covers the first byte of its first A token.
    """
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
    counts = -(-np.diff(bounds) // STRETCH)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    i = np.repeat(bounds[:-1], counts) + inner * STRETCH
    stop = np.append(i[1:], bounds[-1])
    j = np.searchsorted(b_ends, a_ends[i] - a_lengths[i], side="right")
    found = []
    while len(i):
        a_end, b_end = a_ends[i], b_ends[j]
        found.append((i, j, a_end == b_end))
        i, j = i + (a_end <= b_end), j + (b_end <= a_end)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    if not found:
        return Links(*np.empty((4, 0), np.int64))
    a, b, both = (np.concatenate(part) for part in zip(*found, strict=True))
    return Links(a, b, np.sort(a[both]) + 1, np.sort(b[both]) + 1)


def token_blocks(pair: TokenizerPair, a: pa.Array, b: pa.Array):
    """(first, last, a ids, b ids, bounds in a, bounds in b) of consecutive documents, of about BLOCK_TOKENS tokens of A together."""
    a_bounds, b_bounds = (np.append(0, np.cumsum(pc.binary_length(ids).to_numpy() // kind.itemsize)) for ids, kind in ((a, pair.a_kind), (b, pair.b_kind)))
    unpacked = lambda ids, kind: np.frombuffer(b"".join(ids.to_pylist()), kind)
    first = 0
    while first < len(a):
        last = max(first + 1, int(np.searchsorted(a_bounds, a_bounds[first] + BLOCK_TOKENS, side="right")) - 1)
        own = [bounds[first : last + 1] - bounds[first] for bounds in (a_bounds, b_bounds)]
        yield first, last, unpacked(a[first:last], pair.a_kind), unpacked(b[first:last], pair.b_kind), *own
        first = last


def encode_both(docs: DataFrame, files: Broadcast) -> DataFrame:
    """(id_, a, b) for every row of ``docs`` (id_, text_): its ids in both vocabularies as packed integers, empty where they don't spell the text."""

    def encode(batches):
        for batch in batches:
            pair, texts = loaded(*files.value), batch.column(1).to_pylist()
            for first, last in text_blocks(texts):
                a, b = pair.encode(texts[first:last])
                packed = [pa.array([ids.astype(kind).tobytes() for ids in side], pa.binary()) for side, kind in ((a, pair.a_kind), (b, pair.b_kind))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *packed], names=["id_", "a", "b"])

    return docs.mapInArrow(encode, f"id_ {docs.schema['id_'].dataType.simpleString()}, a binary, b binary")


def count_links(tokens: DataFrame, files: Broadcast) -> DataFrame:
    """(pair, n, best) over all documents: how many links join a token of A with one of B, and whether no other A token has more with it."""

    def count(batches):
        held, size = [], 0

        def packed():
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

        for batch in batches:
            pair = loaded(*files.value)
            for _, _, a, b, bounds, _ in token_blocks(pair, *batch.columns):
                links = merge(pair.a_spelling.lengths[a], pair.b_spelling.lengths[b], bounds)
                held.append(pair_codes(a[links.a], b[links.b]))
                size += len(links.a)
                if size >= COUNTED_LINKS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    counts = written(tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    of_b = counts.withColumn("b", F.col("pair") % (1 << int(B_BITS)))
    return of_b.join(of_b.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << B_BITS | b.astype(np.int64)


def group_texts(a: np.ndarray, b: np.ndarray, links: Links, bounds: np.ndarray, names: Spelling) -> list[bytes]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``; ``bounds`` are where its tokens begin, both sides together.

    ``names`` holds every id as it is written inside and at the end of a group, first for A and then for B.
    """
    a_sizes, b_sizes = (np.diff(np.append(0, cuts)) for cuts in (links.a_cuts, links.b_cuts))
    codes = np.empty(len(a) + len(b), np.int64)
    a_codes, b_codes = 4 * a.astype(np.int64), 4 * b.astype(np.int64) + 2
    a_codes[links.a_cuts - 1] += 1
    b_codes[links.b_cuts - 1] += 1
    codes[np.arange(len(a)) + np.repeat(links.b_cuts - b_sizes, a_sizes)] = a_codes
    codes[np.arange(len(b)) + np.repeat(links.a_cuts, b_sizes)] = b_codes
    text, ends = names.of(codes).tobytes(), np.append(0, np.cumsum(names.lengths[codes]))[bounds].tolist()
    return [text[low:high][:-1] for low, high in zip(ends[:-1], ends[1:], strict=True)]


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """Aligned tokens of every row of ``docs`` in two vocabularies: (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups).

    A encodes a space and the text, B the text, to which it adds the space.
    ``groups`` lists the ids between cuts as ``a1,a2|b1;a3|b2,b3``, or is its
    SHA-256 if ``digests`` is set, which spares moving long strings. Two tokens
    are linked where they share a byte. ``count_sum`` adds up, over all links,
    how often the same two ids are linked in all documents; ``n_best`` counts
    the links whose B id has no more frequent partner.

    Null and empty texts, and texts that a vocabulary changes, have no tokens:
    all counts are 0 and ``groups`` is ''. Strings of special tokens are ordinary
    text. Repeated rows count each time. Other columns don't matter.
    """
    context = docs.sparkSession.sparkContext
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    encoded = encode_both(docs.select(F.col(id_col).alias("id_"), F.col(text_col).alias("text_")), files)
    tokens = written(encoded.withColumn("row", F.monotonically_increasing_id()))
    counts = written(count_links(tokens, files))
    least = (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT_PAIRS
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    known = context.broadcast([frequent[name].to_numpy() for name in ("pair", "n", "best")])

    def align(batches):
        names = None
        for batch in batches:
            pair, (pairs, often, best) = loaded(*files.value), known.value
            names = names or spelling([f"{i}{mark}".encode() for i in range(max(len(pair.a_spelling.lengths), len(pair.b_spelling.lengths))) for mark in ",|,;"])
            for first, last, a, b, a_bounds, b_bounds in token_blocks(pair, batch.column(2), batch.column(3)):
                links = merge(pair.a_spelling.lengths[a], pair.b_spelling.lengths[b], a_bounds)
                texts = group_texts(a, b, links, a_bounds + b_bounds, names)
                if digests:
                    texts = [hashlib.sha256(text).hexdigest().encode() if text else b"" for text in texts]
                doc = np.repeat(np.arange(last - first), np.diff(a_bounds))
                linked, codes = doc[links.a], pair_codes(a[links.a], b[links.b])
                at = np.minimum(np.searchsorted(pairs, codes), max(len(pairs) - 1, 0))
                here = pairs[at] == codes if len(codes) else np.empty(0, bool)
                per_doc = lambda docs_, weights=None: np.bincount(docs_, weights, last - first).astype(np.int64)
                counted = np.zeros(last - first, np.int64)
                np.add.at(counted, linked[here], often[at[here]])
                rare = np.argsort(linked[~here], kind="stable")
                offsets = np.append(0, np.cumsum(per_doc(linked[~here]))).astype(np.int32)
                numbers = [np.diff(a_bounds), np.diff(b_bounds), per_doc(doc[links.a_cuts - 1]), per_doc(linked), per_doc(linked[here][best[at[here]]]), counted]
                columns = [batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first), *map(pa.array, numbers), pa.array(texts, pa.binary()).cast(pa.string())]
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[~here][rare])))
                yield pa.RecordBatch.from_arrays(columns, names=[*names_of_output])

    schema = f"id_ {tokens.schema['id_'].dataType.simpleString()}, row long, {ALIGNED}, rare array<long>"
    names_of_output = [field.split()[0] for field in schema.split(", ")]
    aligned = written(tokens.select("id_", "row", "a", "b").mapInArrow(align, schema))
    rare = aligned.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(F.sum("n").alias("more"), F.count_if("best").alias("more_best"))
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return aligned.join(rare, "row", "left").select(F.col("id_").alias(id_col), "n_a", "n_b", "n_groups", "n_links", add("n_best", "more_best"), add("count_sum", "more"), "groups")


def alignment_report(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    import os

    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    done = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digests=True)
    return done.withColumnRenamed("groups", "groups_sha256")
