"""Numpy views of many texts at once, for the Arrow functions of this package.

What separates words (blanks, or all ASCII punctuation) is a single byte in
UTF-8, so words are found on bytes and whole batches of texts are handled by
array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FINISHER = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * FINISHER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> np.uint64(32))


class Alphabet(NamedTuple):
    """Which bytes separate words, and the hash value of every other byte."""

    breaks: np.ndarray
    values: np.ndarray


def alphabet(breaks: bytes, fold_case: bool) -> Alphabet:
    is_break = np.zeros(256, dtype=bool)
    is_break[list(breaks)] = True
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    values[is_break] = 0
    return Alphabet(is_break, values)


#: Words between white space, with A-Z taken as a-z.
FOLDED = alphabet(b" \t\n\v\f\r", fold_case=True)
#: Letters and digits only: every other ASCII character separates words; A-Z taken as a-z.
LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, MULTIPLIER)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


POWERS = _powers(4096)


def text_blocks(texts: list, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters together; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if size and size + length > limit:
            yield first, i
            first, size = i, 0
        size += length + 1
    if first < len(texts):
        yield first, len(texts)


def joined_bytes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, each text followed by a newline, and where each text starts."""
    encoded = [(text or "").encode() for text in texts]
    starts = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8), starts


def hash_words(data: np.ndarray, letters: Alphabet = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and byte offset of every word.

    Works through the bytes in blocks that end between words, so memory follows
    the block (or the longest word), not the text.
    """
    hashes, offsets = [], []
    low, total = 0, len(data)
    while low < total:
        high = min(total, low + BLOCK_BYTES)
        while high < total:
            ahead = np.flatnonzero(letters.breaks[data[high : high + 4096]])
            if len(ahead):
                high += int(ahead[0])
                break
            high = min(total, high + 4096)
        block = data[low:high]
        solid = ~letters.breaks[block]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        starts = np.flatnonzero(begins)
        if len(starts):
            first = int(starts[0])
            lengths = np.diff(np.append(starts, len(block)))
            place = np.arange(first, len(block)) - np.repeat(starts, lengths)
            longest = int(lengths.max())
            powers = POWERS if longest <= len(POWERS) else _powers(longest)
            hashes.append(mix(np.add.reduceat(letters.values[block[first:]] * powers[place], starts - first)))
            offsets.append(starts + low)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, one per starting word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs = words[:count].copy()
    for i in range(1, length):
        runs = mix(runs * MULTIPLIER + words[i : i + count])
    return runs
