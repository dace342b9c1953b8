"""Words of whole text columns as flat numpy arrays, without a Python loop per word.

Arrow hands a batch of texts over as one UTF-8 buffer with offsets. Words are
found by comparing neighbouring bytes and hashed by differences of a running
polynomial sum, so the cost is a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; bounds the working arrays of a task.
BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


#: Space and the control characters from tab to carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(n, x, np.uint64) for x in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one mapping)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of documents first..last-1 of a batch, in order.

    starts, ends: byte positions in data. offsets: document i has the words
    offsets[i]..offsets[i+1]-1. hashes: 64 bits of each word, A-Z taken as a-z.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hashes of the first bytes of each word, so inflected forms share one."""
        return self._hash(np.minimum(self.starts + length, self.ends))

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        down = _powers(_room(len(self.data)))[1]
        return mix((self.sums[ends] - self.sums[self.starts]) * down[self.starts])

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def _room(n: int) -> int:
    return max(BLOCK_BYTES, 1 << int(n).bit_length()) + 1


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n+1 offsets into them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of documents of at most `limit` bytes together, or one longer document."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """Split every text at the given separator bytes, block by block."""
    flat, offsets = text_bytes(texts)
    for first, last in blocks(offsets):
        data = flat[offsets[first] : offsets[last]]
        at = offsets[first : last + 1] - offsets[first]
        solid = ~separators[data]
        begins = np.zeros(len(data) + 1, bool)
        begins[at] = True
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = begins[1:-1] | ~(solid[:-1] & solid[1:])
        starts = np.flatnonzero(solid & edge[:-1])
        ends = np.flatnonzero(solid & edge[1:]) + 1
        up = _powers(_room(len(data)))[0]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * up[: len(data)], out=sums[1:])
        block = Words(first, last, data, starts, ends, np.searchsorted(starts, at), np.zeros(0, np.uint64), sums)
        block.hashes = block._hash(ends)
        yield block
