"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pieces by a pattern, and each distinct piece is encoded
once per worker. New pieces are laid out as rows of padded matrices, one matrix
per length class. In each round every row merges its leftmost pair of lowest
rank, looked up in a hashed pair table, and closes the gap; rows without a
mergeable pair are finished. Very long pieces use a heap instead, because a
matrix would cost the square of their length.
"""

import base64
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.models import kept_model
from tripyard.llm.word_arrays import text_blocks

#: Contractions, words, numbers, other symbols and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of these characters only (ASCII and accented Latin letters) can be split by the faster standard library.
PLAIN_TEXT = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
PLAIN_CLASSES = {r"\p{L}": "A-Za-zÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9", r"\s": r"\t-\r ", r"\S": r"[^\t-\r ]"}

NO_PAIR = np.int64(1 << 40)
CACHED_PIECES = 400_000
LONGEST_ROW = 256
DECODED_IDS = 1 << 18


def plain_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for PLAIN_TEXT: its character classes written out."""

    def spelt(match: re.Match) -> str:
        inside = pattern.rfind("[", 0, match.start()) > pattern.rfind("]", 0, match.start())
        letters = PLAIN_CLASSES[match[0]]
        return letters if inside or letters.startswith("[") else f"[{letters}]"

    return re.compile(re.sub(r"\\p\{[LN]\}|\\[sS]", spelt, pattern))


class PairTable:
    """Open-addressing table from a pair of token ids to the id of their merger."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int64)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The merged id of each pair key, NO_PAIR where the pair doesn't merge."""
        slots = self._slots(keys)
        seen = self.keys[slots]
        found = np.where(seen == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((seen != keys) & (seen != -1))
        slots = slots[open_]
        while len(open_):
            slots = self._next(slots)
            seen, wanted = self.keys[slots], keys[open_]
            hit = seen == wanted
            found[open_[hit]] = self.values[slots[hit]]
            more = ~hit & (seen != -1)
            open_, slots = open_[more], slots[more]
        return found


class ByteBpe:
    """Encoder and decoder for one rank file's content (base64 token and rank per line)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.pattern, self.plain = regex.compile(pattern), plain_pattern(pattern)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.token_bytes = np.frombuffer(b"".join(self.ranks), np.uint8)
        sizes, ids = np.array([len(token) for token in self.ranks]), np.fromiter(self.ranks.values(), np.int64)
        self.token_lengths, self.token_starts = np.zeros((2, int(ids.max()) + 1), np.int64)
        self.token_lengths[ids], self.token_starts[ids] = sizes, np.cumsum(sizes) - sizes
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.table = PairTable(np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs)))
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers; none for a null or empty text."""
        split = [(self.plain if PLAIN_TEXT.fullmatch(text) else self.pattern).findall(text) if text else [] for text in texts]
        new = set().union(*split) - self.cache.keys()
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = set().union(*split)
        self._learn(list(new))
        encoded = [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_ROW:
                del self.cache[piece]
        return encoded

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and how many bytes each id gives."""
        lengths = self.token_lengths[ids]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.token_starts[ids] - ends + lengths, lengths)
        return self.token_bytes[places], lengths

    def _learn(self, pieces: list[str]) -> None:
        classes: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.cache[piece] = np.int32(whole).tobytes()
            elif len(raw) > LONGEST_ROW:
                self.cache[piece] = np.array(self._merge_long(raw), np.int32).tobytes()
            else:
                classes.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
        for width, rows in classes.items():
            step = max(1, (1 << 18) // width)
            for first in range(0, len(rows), step):
                some = rows[first : first + step]
                for (piece, _), ids in zip(some, self._merge_rows([raw for _, raw in some], width), strict=True):
                    self.cache[piece] = ids

    def _merge_rows(self, rows: list[bytes], width: int) -> list[bytes]:
        lengths = np.array([len(row) for row in rows])
        cells = np.frombuffer(b"".join(row.ljust(width, b"\0") for row in rows), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[cells], -1)
        number, done = np.arange(len(rows)), [b""] * len(rows)
        ranks = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            every = np.arange(len(ids))
            at = ranks.argmin(axis=1)
            best = ranks[every, at]
            live = best < NO_PAIR
            if not live.all():
                ended = ids[~live]
                kept = ended >= 0
                ends = np.cumsum(kept.sum(axis=1)) * 4
                packed = ended[kept].astype(np.int32).tobytes()
                for row, low, high in zip(number[~live].tolist(), [0, *ends.tolist()], ends.tolist()):
                    done[row] = packed[low:high]
                ids, ranks, at, best, number = ids[live], ranks[live], at[live], best[live], number[live]
                every = np.arange(len(ids))
            ids[every, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1) if ids.shape[1] < 2 else ids
            columns = np.arange(ids.shape[1] - 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), ranks.shape[1] - 1), axis=1)
            inner = np.minimum(at, ids.shape[1] - 2)
            ranks[every, inner] = self._pair_ranks(ids[every, inner], ids[every, inner + 1])
            previous = np.maximum(at - 1, 0)
            ranks[every, previous] = self._pair_ranks(ids[every, previous], ids[every, previous + 1])
        return done

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(left.shape, NO_PAIR)
        real = (left >= 0) & (right >= 0)
        ranks[real] = self.table.find(left[real] << 32 | right[real])
        return ranks

    def _merge_long(self, raw: bytes) -> list[int]:
        ids = self.byte_ids[np.frombuffer(raw, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        keys = np.array(ids[:-1]) << 32 | np.array(ids[1:])
        heap = [(rank, i, key) for i, (rank, key) in enumerate(zip(self.table.find(keys).tolist(), keys.tolist(), strict=True)) if rank < NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, key = heapq.heappop(heap)
            j = after[i] if ids[i] >= 0 else len(ids)
            if j >= len(ids) or ids[i] << 32 | ids[j] != key:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    key = ids[a] << 32 | ids[b]
                    rank = int(self.table.find(np.array([key]))[0])
                    if rank < NO_PAIR:
                        heapq.heappush(heap, (rank, a, key))
        return [i for i in ids if i >= 0]


def ship_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """The rank file's content for the workers: a vocabulary, so its size doesn't follow the data."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(ranks: Broadcast, text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` as array<int>; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        bpe, texts, ids = kept_model(ByteBpe, ranks.value, pattern), batch.to_pylist(), []
        for first, last in text_blocks(texts):
            ids += bpe.encode(texts[first:last])
        offsets = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
        packed = b"".join(ids)
        ids.clear()
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(packed, np.int32)))

    return encode(text)


def decode_column(ranks: Broadcast, ids: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that the token ids stand for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        bpe, decoded = kept_model(ByteBpe, ranks.value, pattern), []
        values, bounds = batch.flatten().to_numpy(), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(batch), 0).to_numpy()))
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + DECODED_IDS, side="right")) - 1)
            text, lengths = bpe.decode(values[bounds[low] : bounds[high]])
            ends = np.append(0, np.cumsum(lengths))[bounds[low : high + 1] - bounds[low]]
            packed = text.tobytes()
            decoded += [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            low = high
        return pa.array(decoded, pa.binary())

    return decode(ids)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``ids`` (array<int>) and ``decoded`` (the bytes read back from them).

    Special tokens are never produced: their strings are ordinary text. Null and
    empty texts have no ids and no bytes. Other columns of ``docs`` don't matter.
    """
    ranks = ship_ranks(docs.sparkSession, rank_file)
    encoded = docs.select(F.col(id_col), encode_column(ranks, F.col(text_col)).alias("ids"))
    return encoded.withColumn("decoded", decode_column(ranks, F.col("ids")))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    import os

    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
