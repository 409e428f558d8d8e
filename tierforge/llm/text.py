"""Words of many texts at once, as numpy arrays over Arrow text buffers.

Operators that look at every word work on blocks of a few megabytes of text.
Words, lines and windows of words are found with array operations over the
block's bytes and compared by 64-bit hash, so no Python object is made per
word and memory stays bounded however long the table or a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 4 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


SPACES = byte_set((0x09, 0x0D), (0x20, 0x20))
NEWLINES = byte_set((0x0A, 0x0A))
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@lru_cache(maxsize=2)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIXER
    return values ^ (values >> np.uint64(29))


@dataclass
class Runs:
    """Stretches of wanted bytes in a block: words or lines.

    ``first[d]:first[d + 1]`` are the runs of document ``d``; ``start`` and
    ``end`` are byte offsets in the block.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @cached_property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first run and hash of every ``size`` consecutive runs of one document."""
        n = len(self.start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        key = np.zeros(len(at), np.uint64)
        for k in range(size):
            key = key * _MULTIPLIER + self.hash[at + k]
        return at, mix(key)


class Block:
    """The bytes of consecutive documents; ``bounds`` has each one's offsets."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z in lower case."""
        return Block(_LOWER[self.data], self.bounds)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each document."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.bounds])

    @cached_property
    def characters(self) -> np.ndarray:
        """Code points before each byte offset."""
        return np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)))

    def runs(self, wanted: np.ndarray) -> Runs:
        """Maximal runs, within one document, of bytes that the table ``wanted`` marks."""
        inside = wanted[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside))
        start = np.flatnonzero(inside & (edge[:-1] | ~before[:-1]))
        after = np.concatenate((inside[1:], [False]))
        end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        first = np.searchsorted(start, self.bounds)
        if not len(start):
            return Runs(start, end, first, np.zeros(0, np.uint64))
        length = end - start
        offset = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(length.sum()) - np.repeat(offset, length)
        powers = _powers(1 << max(12, int(length.max()).bit_length()))
        values = powers[place] * (self.data[inside].astype(np.uint64) + np.uint64(1))
        return Runs(start, end, first, mix(np.add.reduceat(values, offset)))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary Arrow array into blocks of about ``size`` bytes; null counts as empty."""
    texts = pc.fill_null(texts, b"")
    n = len(texts)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    ends = (np.frombuffer(offsets, kind)[texts.offset:texts.offset + n + 1].astype(np.int64)
            if n else np.zeros(1, np.int64))
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield Block(data[ends[row]:ends[to]], ends[row:to + 1] - ends[row])
        row = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def per_document(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that agree only within one document of a block."""
    return mix(keys + doc.astype(np.uint64) * _MIXER)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
