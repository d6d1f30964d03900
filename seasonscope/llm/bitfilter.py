"""A Bloom filter with levels, built by Spark in blocks and small enough to broadcast.

Keys are 64-bit hashes. A key may be stored with a level: it then answers every
level up to that one, which is how a log-frequency filter holds quantised
counts. All bits of a key lie in one block of 8 KB, so each task builds whole
blocks from the keys that hash to them. The filter never grows beyond
``MAX_BLOCKS``; fuller ones give more false positives, never a false negative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonscope.llm.wordhash import mix

BLOCK_BITS = 1 << 16
MAX_BLOCKS = 1 << 12  # 32 MB
BITS_PER_ENTRY = 12
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(keys) >> np.uint64(40)) * np.uint64(blocks) >> np.uint64(24)


def _places(keys: np.ndarray, level) -> np.ndarray:
    """Four bit positions inside its block for each key at a level."""
    return mix(keys + np.asarray(level).astype(np.uint64) * _STEP).view(np.uint16).reshape(-1, 4)


class BitFilter:
    """Levels of 64-bit keys; each row of ``bits`` is one block."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits.reshape(-1, BLOCK_BITS // 8)

    def has(self, keys: np.ndarray, level=1) -> np.ndarray:
        """Whether each key is stored with at least this level."""
        block, found = _block(keys, len(self.bits)).astype(np.int64), np.ones(len(keys), dtype=bool)
        for place in _places(keys, level).T:
            found &= (self.bits[block, place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return found

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 where it isn't stored, found by probing level after level."""
        found, left, level = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 1
        while len(left):
            left = left[self.has(keys[left], level)]
            found[left] = level
            level += 1
        return found


def blocks_for(entries: int) -> int:
    """How many blocks hold this many pairs of key and level well."""
    return int(np.clip(-(-entries * BITS_PER_ENTRY // BLOCK_BITS), 1, MAX_BLOCKS))


def build(keys: DataFrame, entries: int) -> BitFilter:
    """The filter of a table (key bigint, level int) with ``entries`` as the sum of its levels."""
    blocks = blocks_for(entries)

    def with_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), *batch.columns], names=["block", "key", "level"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            block, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            levels = batch.column(2).to_numpy()
            at = np.repeat(np.arange(len(keys)), levels)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            places, home = _places(keys[at], nth), block[at]
            order = np.argsort(home, kind="stable")
            found, first = np.unique(home[order], return_index=True)
            for number, rows in zip(found.tolist(), np.split(order, first[1:])):
                bits = own.setdefault(number, np.zeros(BLOCK_BITS, dtype=bool))
                bits[places[rows].ravel()] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(own.keys(), pa.int32()), pa.array([np.packbits(b, bitorder="little").tobytes() for b in own.values()], pa.binary())],
            names=["block", "bits"])

    rows = (keys.mapInArrow(with_block, "block int, key bigint, level int").repartition(max(1, blocks // 64), "block")
            .mapInArrow(fill, "block int, bits binary").collect())
    bits = np.zeros((blocks, BLOCK_BITS // 8), dtype=np.uint8)
    for row in rows:
        bits[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return BitFilter(bits)
