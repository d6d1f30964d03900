"""Hashes of words and word sequences, computed over whole Arrow columns at once.

Words are the runs of characters other than space and the controls tab to
carriage return. Every word of a column becomes one 64-bit hash; sequences of
words are hashed from those with prefix sums, so the cost per word does not
depend on the length of the sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; bounds the memory of the temporary arrays.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers_of_size(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES * 2, 1 << max(1, count - 1).bit_length())
    return _powers_of_size(size)


@dataclass
class Words:
    """The words of some consecutive texts; word i of text t is ``first[t] + i``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        up, self._down = _powers(len(self.hashes) + 1)
        self._sums = np.zeros(len(self.hashes) + 1, dtype=np.uint64)
        np.cumsum(self.hashes * up[:len(self.hashes)], out=self._sums[1:])

    def sequence_hashes(self, begin: np.ndarray, length) -> np.ndarray:
        """One hash for each word sequence that begins at ``begin`` and has ``length`` words."""
        plain = (self._sums[begin + length] - self._sums[begin]) * self._down[begin]
        return mix(plain + np.asarray(length).astype(np.uint64))


def _hash_slice(data: np.ndarray, offsets: np.ndarray, lowered: bool) -> Words:
    up, down = _powers(len(data) + 1)
    inside = _IS_WORD[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # the first byte of a text never continues a word
    fresh[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWERED_VALUES if lowered else _BYTE_VALUES)[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def hashed_words(texts: pa.Array, lowered: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, row after the last, words) over slices of a text column.

    Null texts count as empty. With ``lowered``, A-Z hash like a-z. A slice
    holds at least one whole text, however long.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, ends[low] + SLICE_BYTES, side="right")) - 1)
        high = min(high, len(texts))
        yield low, high, _hash_slice(data[ends[low]:ends[high]], ends[low:high + 1] - ends[low], lowered)
        low = high
