"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical once A-Z are read as a-z. The index:

* The directory maps hash prefixes to buckets. It starts as one bucket and
  splits each bucket with more than ``BUCKET_ROWS`` rows in two, doubling its
  depth where needed. How deep it can get follows from the number of rows.
* Equal texts of one batch are merged before the shuffle, so a text that a
  third of all documents share sends one row per batch.
* Each bucket has one owner task. It reads its rows in key order, compares the
  bytes of texts with equal keys and chains those that differ.
* The chains are written to the shared checkpoint folder, and every document
  is answered from there.
"""

import hashlib
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from seasonscope.session import checkpoint_dir

BUCKET_ROWS = 20_000
KEY_BITS = 64
# Rows of a batch whose texts a task holds as Python objects at once.
ROWS_AT_ONCE = 1000

ROWS = "rows array<struct<doc_id: bigint, text_crc32: bigint>>"
_ROWS = pa.list_(pa.struct([("doc_id", pa.int64()), ("text_crc32", pa.int64())]))

_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def directory(counts: dict[int, int], capacity: int, max_depth: int) -> list[int]:
    """The bucket of every hash prefix of ``max_depth`` bits, from row counts by prefix.

    A bucket is halved while it holds more than ``capacity`` rows; equal keys
    cannot be separated, so a bucket of one prefix may stay larger.
    """
    cells = [counts.get(prefix, 0) for prefix in range(1 << max_depth)]
    buckets, found = [0] * len(cells), 0
    waiting = [(0, len(cells))]
    while waiting:
        low, high = waiting.pop()
        if high - low > 1 and sum(cells[low:high]) > capacity:
            middle = (low + high) // 2
            waiting += [(middle, high), (low, middle)]
        else:
            buckets[low:high] = [found] * (high - low)
            found += 1
    return buckets


def _key(digest: bytes, key_bits: int) -> int:
    return int.from_bytes(digest[:8], "big") >> (64 - key_bits) << (64 - key_bits)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS_AT_ONCE`` at most."""
    for batch in batches:
        for low in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(low, ROWS_AT_ONCE)


def _bytes(texts: pa.Array) -> list[bytes]:
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def _prefixes(key_bits: int, depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hash prefix of each different text of a batch."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            keys = {_key(hashlib.sha256(text.translate(_TO_LOWER)).digest(), key_bits) for text in _bytes(batch.column(0))}
            yield pa.RecordBatch.from_arrays([pa.array([k >> (64 - depth) for k in keys], pa.int32())], names=["prefix"])
    return prefixes


def _merged(buckets: list[int], depth: int, key_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the equal texts of each batch into one row that lists their documents."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            groups: dict[bytes, list[dict]] = {}
            for doc_id, text in zip(batch.column(0).to_pylist(), _bytes(batch.column(1))):
                groups.setdefault(text.translate(_TO_LOWER), []).append({"doc_id": doc_id, "text_crc32": zlib.crc32(text)})
            digests = [hashlib.sha256(text).digest() for text in groups]
            keys = [_key(digest, key_bits) for digest in digests]
            yield pa.RecordBatch.from_arrays(
                [pa.array([buckets[k >> (64 - depth)] for k in keys], pa.int32()),
                 pa.array([k - (1 << 63) for k in keys], pa.int64()), pa.array(list(groups), pa.binary()),
                 pa.array([d.hex() for d in digests], pa.string()), pa.array(list(groups.values()), _ROWS)],
                names=["bucket", "key", "text", "text_sha256", "rows"])
    return merge


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the different texts of each key; rows come sorted by key."""
    key, chain = None, []
    for batch in _parts(batches):
        places = []
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != key:
                key, chain = own, []
            if text not in chain:
                chain.append(text)
            places.append(chain.index(text))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int32()), batch.column(2), batch.column(3)],
                                         names=["key", "place", "text_sha256", "rows"])


def _directory(docs: DataFrame, bucket_rows: int, key_bits: int) -> tuple[list[int], int]:
    """The directory and its depth, with room for four buckets where one would do on average."""
    depth = 2 + (docs.count() // bucket_rows).bit_length()
    counts = docs.select("text").mapInArrow(_prefixes(key_bits, depth), "prefix int").groupBy("prefix").count().collect()
    return directory({row.prefix: row["count"] for row in counts}, bucket_rows, depth), depth


def exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS, key_bits: int = KEY_BITS) -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    text_sha256 (of the text with A-Z lowered) and text_crc32 (of the text as
    given, to tell apart rows that share a doc_id), one row per row of ``docs``.
    Null texts count as empty. A repeated row counts in group_size and shares
    its twin's verdict. A row with a null doc_id stays only in a group without
    any doc_id; its keep_id is then null. Only doc_id and text are read.
    """
    checkpoint_dir(docs.sparkSession)
    buckets, depth = _directory(docs, bucket_rows, key_bits)
    index = (docs.select("doc_id", "text")
             .mapInArrow(_merged(buckets, depth, key_bits),
                         f"bucket int, key bigint, text binary, text_sha256 string, {ROWS}")
             .repartitionById(max(buckets) + 1, "bucket").sortWithinPartitions("key")
             .select("key", "text", "text_sha256", "rows")
             .mapInArrow(_chained, f"key bigint, place int, text_sha256 string, {ROWS}").checkpoint())
    groups = index.groupBy("key", "place").agg(F.max(F.array_max("rows.doc_id")).alias("keep_id"),
                                               F.sum(F.size("rows")).alias("group_size"))
    return (index.join(groups, ["key", "place"])
            .select(F.explode("rows").alias("row"), "keep_id", "group_size", "text_sha256")
            .select("row.doc_id", "keep_id", "group_size", F.expr("row.doc_id <=> keep_id").alias("kept"), "text_sha256",
                    "row.text_crc32"))


def _best(batch: pa.RecordBatch) -> tuple[list[int], list[bytes]]:
    """The rows of a batch with the largest doc_id of their text, and those texts."""
    texts = [text.translate(_TO_LOWER) for text in _bytes(pc.struct_field(batch.column("doc"), "text"))]
    ids = pc.struct_field(batch.column("doc"), "doc_id").to_pylist()
    best: dict[bytes, int] = {}
    for at, text in enumerate(texts):
        other = best.setdefault(text, at)
        if ids[at] is not None and (ids[other] is None or ids[at] > ids[other]):
            best[text] = at
    return list(best.values()), list(best)


def without_exact_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS, key_bits: int = KEY_BITS) -> DataFrame:
    """The documents without exact duplicates, with all their columns.

    Of each group of equal texts exactly one row stays, one with the largest
    doc_id; a row with a null doc_id stays only in a group without any. Null texts
    count as empty. The index holds whole documents here, so its owner tasks
    return those that stay and nothing is joined.
    """
    buckets, depth = _directory(docs, bucket_rows, key_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows, texts = _best(batch)
            keys = [_key(hashlib.sha256(text).digest(), key_bits) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([buckets[k >> (64 - depth)] for k in keys], pa.int32()), pa.array([k - (1 << 63) for k in keys], pa.int64()),
                 batch.column("doc").take(pa.array(rows, pa.int64()))], names=["bucket", "key", "doc"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key = None  # rows of the last key wait, as the next batch may go on with it
        for batch in _parts(batches):
            if open_key is not None:
                batch = pa.concat_batches([open_key, batch])
            if len(batch):
                batch = batch.take(pa.array(_best(batch)[0], pa.int64()))
                last = pc.equal(batch.column("key"), pc.max(batch.column("key")))
                open_key = batch.filter(last)
                yield pa.RecordBatch.from_arrays([batch.filter(pc.invert(last)).column("doc")], names=["doc"])
        if open_key is not None:
            yield pa.RecordBatch.from_arrays([open_key.column("doc")], names=["doc"])

    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    whole = rows.schema["doc"]
    placed = StructType().add("bucket", IntegerType()).add("key", LongType()).add(whole)
    return (rows.mapInArrow(place, placed).repartitionById(max(buckets) + 1, "bucket").sortWithinPartitions("key")
            .select("key", "doc").mapInArrow(settle, StructType([whole])).select("doc.*"))
