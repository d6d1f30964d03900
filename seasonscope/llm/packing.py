"""Packing of tokenized documents into fixed-length sequences by reciprocal classes.

A piece belongs to class k when k such pieces fill a sequence: its length is at
most ``CAPACITY`` / k. Documents are cut so that pieces nearly reach the bound of
their class; then every sequence of class k takes exactly k pieces, and workers
fill their sequences without knowing of each other. The few pieces that a worker
has left over in each class meet in a second pass, which fills the last
sequences from large to small.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonscope.session import checkpoint_dir
from seasonscope.llm.bpe import SPACE, KeptIds, byte_alphabet, packed

CAPACITY = 4096
END_ID = 2
# A piece may miss the bound of its class by this share before it is cut again.
SLACK = 0.02

_CHUNKS = re.compile(f"[^{SPACE}]++")
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Text whose normal form is its lower case; all else goes through the library's normalisation.
_LATIN = re.compile(r"[!-~ß-öø-ÿ]+")
_LATIN_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, class int")


class WordIds(KeptIds):
    """Ids of white-space separated chunks of text.

    For vocabularies that drop white space and lower-case the text, a chunk's
    ids do not depend on its neighbours.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = dict(enumerate(byte_alphabet()))
        self._specials = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def compute(self, chunk: str) -> bytes:
        lowered = chunk.lower()
        if not _LATIN.fullmatch(lowered):
            return packed(self._tokenizer.encode(chunk, add_special_tokens=False).ids)
        words = _LATIN_TOKENS.findall(lowered)
        if len(words) > 1:
            return b"".join(map(self.__getitem__, words))
        letters = lowered if lowered.isascii() else lowered.encode().decode("latin-1").translate(self._letters)
        return packed([token.id for token in self._model.tokenize(letters)])

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self._specials):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        # str.split also cuts at four controls that the vocabulary does not take for white space.
        chunks = _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def pieces(tokens: int, capacity: int = CAPACITY, slack: float = SLACK) -> list[tuple[int, int]]:
    """Lengths and classes of the pieces that a document of ``tokens`` ids is cut into."""
    found = []
    while tokens:
        k = max(1, capacity // tokens)
        bound = capacity // k
        if tokens < bound * (1 - slack):  # too short for this class: fill the next smaller one
            k += 1
            bound = capacity // k
        length = min(tokens, bound)
        found.append((length, k))
        tokens -= length
    return found


def _filler(path: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut documents and fill the sequences of each class with a fixed number of pieces."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_ids(path)
        end = np.array([END_ID], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = defaultdict(list)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "").to_pylist()):
                ids = own.encode(text) + end
                start, total = 0, len(ids) // 4
                for length, k in pieces(total, capacity):
                    group = waiting[k]
                    group.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total))
                    start += length
                    if len(group) == k:
                        rows += _placed(waiting.pop(k), sequence, k)
                        sequence += 1
            yield _batch(rows)
        yield _batch([(*piece, None, None, k) for k, group in waiting.items() for piece in group])
    return fill


def _placed(group: list[tuple], sequence: int, k: int | None) -> Iterator[tuple]:
    at = 0
    for piece in group:
        yield (*piece, sequence, at, k)
        at += piece[2]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.int32()]
    names = [column.split()[0] for column in PIECES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


def _rest(capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill sequences with pieces of all classes; rows come from long to short."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = (1 << 62) + (TaskContext.get().partitionId() << 40)
        by_room: dict[int, list[list[tuple]]] = defaultdict(list)
        rooms = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns[:5])):
                fits = np.flatnonzero(rooms[row[2]:])
                group = by_room[room := int(fits[0]) + row[2]].pop() if len(fits) else []
                if len(fits):
                    rooms[room] -= 1
                else:
                    room = capacity
                group.append(row)
                by_room[room - row[2]].append(group)
                rooms[room - row[2]] += 1
        rows = []
        for groups in by_room.values():
            for group in groups:
                rows += _placed(group, sequence, None)
                sequence += 1
        yield _batch(rows)
    return fill


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Place the token ids of all documents in sequences of at most ``capacity`` ids.

    A document is its text's ids and the end id. Returns a row for each piece:
    doc_id, start (ids of the document before it), length, ids_crc32 (of the ids
    as little-endian unsigned 32-bit integers), doc_tokens, sequence_id and
    offset in the sequence. Null and empty texts are the end id alone; repeated
    rows are packed each. Only the columns doc_id and text are read.

    The first pass leaves fewer than k pieces of each class in each task, so the
    second pass reads a bounded number of rows from every task of the first; it
    runs in one task for every 2 million ids.
    """
    checkpoint_dir(docs.sparkSession)
    placed = docs.select("doc_id", "text").mapInArrow(_filler(vocabulary, capacity), PIECES).checkpoint()
    left = placed.where("sequence_id is null")
    tasks = 1 + (left.agg(F.sum("length")).first()[0] or 0) // 2_000_000
    rest = (left.repartition(tasks, F.xxhash64("doc_id", "start")).sortWithinPartitions(F.desc("length"))
            .mapInArrow(_rest(capacity), PIECES))
    return placed.where("sequence_id is not null").union(rest).drop("class")
