"""Near-duplicate documents by minimum hashing, banding and connected components.

A document is the set of its five-word sequences, A-Z read as a-z. Two
documents are linked when their sets overlap by a given percentage of their
union, ``SIMILARITY`` by default. The steps:

1. One pass hashes every document: 128 universal hash minima, combined a few at
   a time into band keys (25 keys of five minima at 85 percent, 28 of four at 80),
   and one bit of each minimum as a 128-bit sketch. Documents with equal word
   sequences go on as one.
2. Documents that share a band key are candidates. Each key gets as pivot the
   document that shares most keys with others, and the rest are compared with
   it, which keeps the number of pairs linear in the size of a group.
3. Links between components that still share a band key are found by comparing
   the members outside the key's largest component with the others. Sketches
   and the number of sequences that occur in no other candidate rule out pairs
   before any text is read.

Every link is confirmed on the full sets. Two documents at the threshold share
no band key with a probability of ``MISSED`` at most, and less the more alike they are.
"""

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.components import connected_components
from seasonscope.llm.wordhash import hashed_words, mix
from seasonscope.session import checkpoint_dir, small_batches

SHINGLE_WORDS = 5
SIMILARITY = 85
MINIMA = 128
# Chances that two sets at the threshold share no band key, and that their sketches
# differ in more bits than those of pairs that are compared.
MISSED = 5e-7
SKETCH_MISSED = 1e-7

_RANDOM = np.random.Generator(np.random.PCG64(5))
_FACTORS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_SEEDS = _RANDOM.integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)
_COLUMNS_AT_ONCE = 1024

FEATURES = ("doc_id bigint, sequence_a bigint, sequence_b bigint, n_shingles bigint, "
            "bands array<bigint>, sketch_a bigint, sketch_b bigint")


def band_shape(similarity: int) -> tuple[int, int]:
    """How many band keys a document gets and how many minima each combines: the most selective keys within ``MISSED``."""
    for rows in range(MINIMA, 0, -1):
        for bands in range(1, MINIMA // rows + 1):
            if (1 - (similarity / 100) ** rows) ** bands <= MISSED:
                return bands, rows
    raise ValueError(f"{MINIMA} minima are too few to find sets that overlap by {similarity} percent")


def sketch_limit(similarity: int) -> int:
    """The most sketch bits in which compared sets differ; a bit differs for half of the minima that do."""
    differs, beyond = (1 - similarity / 100) / 2, 0.0
    for bits in range(MINIMA, 0, -1):
        beyond += comb(MINIMA, bits) * differs ** bits * (1 - differs) ** (MINIMA - bits)
        if beyond > SKETCH_MISSED:
            return bits
    return 0


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, tuple[int, int]]]:
    """For each text: the sorted hashes of its distinct shingles, and a hash of all its words."""
    for low, high, words in hashed_words(texts, lowered=True):
        first = words.first
        counts = np.diff(first)
        whole = words.sequence_hashes(first[:-1], counts)
        shingles = words.sequence_hashes(np.arange(max(0, len(words.hashes) - SHINGLE_WORDS + 1)), SHINGLE_WORDS)
        for row in range(high - low):
            count = counts[row]
            if count >= SHINGLE_WORDS:
                found = np.unique(shingles[first[row]:first[row] + count - SHINGLE_WORDS + 1])
            else:
                found = whole[row:row + 1] if count else whole[:0]
            yield found, (int(whole[row]), int(count))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set of shingles."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(keys), _COLUMNS_AT_ONCE):
        part = np.multiply.outer(_FACTORS, keys[at:at + _COLUMNS_AT_ONCE])
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def sketches(signatures: np.ndarray) -> np.ndarray:
    """One bit of each minimum, as two 64-bit numbers a row.

    The lowest bit of a minimum would be that of the shingle under every hash
    function; mixed with the function's number, the bits of one shingle are independent.
    """
    numbered = signatures.astype(np.uint64) | np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)
    return np.packbits((mix(numbered) & np.uint64(1)).astype(bool), axis=1).view(np.int64)


def _features(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Word sequence, set size, band keys and sketch of each document."""
    n_bands, n_rows = band_shape(similarity)
    seeds = _BAND_SEEDS[:n_bands * n_rows].reshape(n_bands, n_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("sequence_a", pa.int64()), ("sequence_b", pa.int64()),
                            ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64())),
                            ("sketch_a", pa.int64()), ("sketch_b", pa.int64())])
        for batch in batches:
            sizes, whole, signatures = [], [], []
            for shingles, sequence in shingle_sets(batch.column(1)):
                sizes.append(len(shingles))
                whole.append(sequence)
                signatures.append(minima(shingles))
            if not sizes:
                continue
            signatures = np.array(signatures)
            rows = signatures[:, :n_bands * n_rows].reshape(-1, n_bands, n_rows).astype(np.uint64)
            keys = mix((rows * seeds).sum(axis=2, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))
            bits = sketches(signatures)
            sizes = np.array(sizes)
            none = sizes == 0
            sequences = np.array([s for s, _ in whole], dtype=np.uint64).view(np.int64)
            counts = np.array([c for _, c in whole], dtype=np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * n_bands),
                                             pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()), pa.array(sequences, mask=none), pa.array(counts, mask=none),
                pa.array(sizes.astype(np.int64)), bands, pa.array(bits[:, 0]), pa.array(bits[:, 1])], schema=schema)
    return features


def _compare(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pairs whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            linked = np.zeros(len(a), dtype=bool)
            for row, ((left, _), (right, _)) in enumerate(zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))):
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked[row] = 100 * common >= similarity * (len(left) + len(right) - common)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])
    return compare


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        owners, found, size = [], [], 0
        for doc_id, (shingles, _) in zip(ids, shingle_sets(batch.column(1))):
            owners.append(np.full(len(shingles), doc_id))
            found.append(shingles.view(np.int64))
            size += len(shingles)
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))],
                                                 names=["shingle", "node"])
                owners, found, size = [], [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))],
                                             names=["shingle", "node"])


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: int, ends: tuple[str, str] = ("a", "b")) -> DataFrame:
    """The columns ``ends`` of the pairs (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select(*ends, "text_a", "text_b").mapInArrow(_compare(similarity), "a bigint, b bigint"))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each member of a band key with the key's pivot."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    pivots = (members.select("key", "node").join(weights, "node")
              .groupBy("key").agg(F.max(F.struct("weight", "node")).alias("pivot")))
    return (members.select("key", "node").join(pivots, "key").where("node <> pivot.node")
            .select(F.col("pivot.node").alias("a"), F.col("node").alias("b")).distinct())


def _pairs_between(members: DataFrame, components: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """Pairs that share a band key, lie in different components and may still be similar, with those components."""
    placed = (members.join(components.withColumnRenamed("component", "found"), "node", "left")
              .withColumn("component", F.coalesce("found", "node")).drop("found", "size"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(mixed.select("key"), "key").checkpoint()
    alone = (texts.join(placed.select("node").distinct(), "node", "left_semi").select("node", "text")
             .mapInArrow(_shingle_rows, "shingle bigint, node bigint")
             .groupBy("shingle").agg(F.count("*").alias("owners"), F.min("node").alias("node"))
             .where("owners = 1").groupBy("node").agg(F.count("*").alias("alone")))
    # A shingle that no other candidate has can be in no intersection.
    placed = (placed.join(alone, "node", "left").withColumn("shared", F.col("n_shingles") - F.coalesce("alone", F.lit(0)))
              .where(F.expr(f"100 * shared >= {similarity} * n_shingles")).drop("alone").checkpoint())
    largest = (placed.groupBy("key", "component").agg(F.count("*").alias("count"))
               .groupBy("key").agg(F.max(F.struct("count", "component")).alias("largest"))
               .select("key", F.col("largest.component").alias("largest")))
    own_keys = placed.groupBy("node").agg(F.collect_list("key").alias("keys"))
    placed = placed.join(largest, "key").join(own_keys, "node")
    return placed.where("component <> largest").alias("x").join(placed.alias("y"), F.expr(f"""
        x.key = y.key AND x.component <> y.component AND (y.component = y.largest OR x.node < y.node)
        AND bit_count(x.sketch_a ^ y.sketch_a) + bit_count(x.sketch_b ^ y.sketch_b) <= {sketch_limit(similarity)}
        AND (100 + {similarity}) * least(x.shared, y.shared) >= {similarity} * (x.n_shingles + y.n_shingles)
        AND x.key = array_min(array_intersect(x.keys, y.keys))
        """)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                     F.col("x.component").alias("component_a"), F.col("y.component").alias("component_b")).distinct()


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near duplicates of every document, linked from ``similarity`` percent.

    Returns doc_id, n_shingles, component_id (the least doc_id reachable over
    links, the document's own included) and kept (doc_id = component_id), one
    row per row of ``docs``. Documents without words form groups of their own.
    Rows that share a doc_id are taken for versions of one document and share
    its group. A row with a null doc_id joins only rows with the same words; where
    none of them has a doc_id its component_id is null and it is kept. Only the
    columns doc_id and text are read.
    """
    checkpoint_dir(docs.sparkSession)
    with small_batches(docs.sparkSession):
        features = docs.select("doc_id", "text").mapInArrow(_features(similarity), FEATURES).checkpoint()
        sequence = ["sequence_a", "sequence_b"]
        nodes = features.where("doc_id is not null and n_shingles > 0").groupBy(*sequence).agg(F.min("doc_id").alias("node"))
        distinct = (features.withColumnRenamed("doc_id", "node").join(nodes, [*sequence, "node"])
                    .dropDuplicates([*sequence, "node"]))
        keys = distinct.select("node", "n_shingles", "sketch_a", "sketch_b", F.explode("bands").alias("key"))
        shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        members = keys.join(shared, "key").checkpoint()
        texts = (docs.select(F.col("doc_id").alias("node"), "text")
                 .join(members.select("node").distinct(), "node", "left_semi").checkpoint())

        links = _confirmed(_pivot_pairs(members), texts, similarity).checkpoint()
        components = connected_components(links)
        between = _confirmed(_pairs_between(members, components, texts, similarity), texts, similarity,
                             ("component_a", "component_b"))
        merged = connected_components(between).toDF("component", "merged")

    placed = (nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .join(merged, "component", "left")
              .select(*sequence, F.coalesce("merged", "component").alias("component_id")))
    return (features.select("doc_id", "n_shingles", *sequence).join(placed, sequence, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))
