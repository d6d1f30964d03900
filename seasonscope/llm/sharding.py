"""A uniform shuffle into shards of exact sizes, by a communication matrix.

How many rows go from each partition to each shard is drawn first, from the
multivariate hypergeometric distribution: the counts that a uniform shuffle of
all rows would have had. Then each partition deals its rows at random to these
counts, the rows are exchanged, and each shard is permuted again. The result is
a uniform shuffle, yet no shard's size is left to chance.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.session import checkpoint_dir

ROWS_PER_BLOCK = 500_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are good; the counts may be of any size.

    The probabilities follow from the most likely value by their ratios, as far
    as 12 standard deviations and 40 rows away; all further values together are less
    likely than a rounding error.
    """
    total, low, high = good + bad, max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 40 + int(12 * (draws * (good / total) * (bad / total) * ((total - draws) / (total - 1))) ** 0.5)
    values = np.arange(max(low, mode - reach), min(high, mode + reach) + 1)
    at = values[:-1].astype(np.float64)
    steps = np.log((good - at) / (at + 1)) + np.log((draws - at) / (bad - draws + at + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return int(values[min(np.searchsorted(below, random.random() * below[-1], side="right"), len(values) - 1)])


def deal_counts(random: np.random.Generator, room: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows each shard takes when every free place is equally likely."""
    taken, rest = np.zeros_like(room), int(room.sum())
    for shard, own in enumerate(room.tolist()):
        rest -= own
        taken[shard] = hypergeometric(random, own, rest, draws)
        draws -= int(taken[shard])
    return taken


def communication_matrix(rows: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    random = np.random.Generator(np.random.PCG64(seed))
    total = int(rows.sum())
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for partition, count in enumerate(rows):
        matrix[partition] = deal_counts(random, room, int(count))
        room -= matrix[partition]
    return matrix


def _dealer(matrix: dict[int, list[int]], seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each row of a partition a shard and a random place, by the partition's row of the matrix."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        random = np.random.Generator(np.random.PCG64([seed, partition]))
        left = np.array(matrix.get(partition, [0]), dtype=np.int64)
        for batch in batches:
            take = deal_counts(random, left, len(batch))
            left = left - take
            shard = random.permutation(np.repeat(np.arange(len(take)), take))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shard.astype(np.int32)), pa.array(random.integers(0, 1 << 62, len(batch)))],
                names=[*batch.schema.names, "shard", "place"])
    return deal


def _numberer(before: dict[tuple[int, int], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the rows of each shard; rows come sorted by shard."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        next_slot: dict[int, int] = {}
        for batch in batches:
            shard = batch.column(batch.schema.get_field_index("shard")).to_numpy()
            slots = np.zeros(len(shard), dtype=np.int64)
            for own in np.unique(shard).tolist():
                rows = np.flatnonzero(shard == own)
                begin = next_slot.get(own, before.get((partition, own), 0))
                slots[rows] = begin + np.arange(len(rows))
                next_slot[own] = begin + len(rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(slots)], names=[*batch.schema.names[:-1], "slot"])
    return number


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add shard (from 0) and slot (the row's place in its shard, gapless from 0).

    Shard sizes differ by one row at most, and every assignment of rows to the
    places is equally likely. All rows count, repeated ones and rows of nulls
    too. Columns named shard, slot or place are replaced. ``rows`` should hold
    ids and measures rather than texts: it is written to the checkpoint folder
    twice, which fixes its partitions while executors come and go.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    rows = rows.drop("shard", "slot", "place").checkpoint()
    counts = {r.partition: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()}
    partitions = sorted(counts)
    matrix = communication_matrix(np.array([counts[p] for p in partitions], dtype=np.int64), shards, seed)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    dealt = rows.mapInArrow(_dealer(dict(zip(partitions, matrix.tolist())), seed), f"{columns}, shard int, place bigint")
    blocks = shards * (1 + sum(counts.values()) // shards // ROWS_PER_BLOCK)
    placed = dealt.repartitionByRange(blocks, "shard", "place").sortWithinPartitions("shard", "place").checkpoint()
    sizes = sorted((r.shard, r.partition, r["count"]) for r in
                   placed.groupBy("shard", F.spark_partition_id().alias("partition")).count().collect())
    before, last, total = {}, None, 0
    for shard, partition, count in sizes:  # range partitions are in the order of shard and place
        total = total if shard == last else 0
        before[partition, shard] = total
        total, last = total + count, shard
    return placed.mapInArrow(_numberer(before), f"{columns}, shard int, slot bigint")
