"""Phrases whose words belong together, mined from the counts of all phrases.

Phrases are counted by length. Each task keeps its counts in a trie of word ids
with hash tables as leaves (``phrase_trie``). Subtrees leave it whole, for lack of
room or at the end, as runs sorted by path. The runs are merged per prefix of two
words, so a word that starts a large share of all phrases is spread over many tasks.

A phrase can only be frequent if all shorter ones inside it are. A Bloom filter
of these, bounded in size, spares the trie most rare phrases; those that it lets
through are dropped by their exact counts.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm import bitfilter
from seasonscope.llm.phrase_trie import MAX_WORDS, WORD_BITS, PhraseTrie
from seasonscope.llm.wordhash import hashed_words, mix
from seasonscope.session import workspace

MIN_COUNT = 10
PHRASES_LISTED = 2000
# A phrase is part of a longer one that has at least this percentage of its count.
PART_FROM = 50
# What a task counts at once, and how much its trie and vocabulary may hold. An executor runs
# a task on every core, so these bound its memory; whatever leaves a task early is summed later.
WORDS_AT_ONCE = 100_000
TEXT_AT_ONCE = 1 << 20
PHRASES_HELD = 250_000
PREFIX_WORDS = 2
WORDS_HELD = 1 << 17

_END = b"."
# A-Z become a-z; all marks that end a piece become the same one.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_ODD = np.uint64(0xD1342543DE82EF95)


def _key(lang: str, hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, from the hashes of its first words, its second words and so on."""
    key = np.full(len(hashes[0]), zlib.crc32(lang.encode()), dtype=np.uint64)
    for of_word in hashes:
        key = mix(key * _ODD + of_word)
    return key


def _hashes(words: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(found.hashes for _, _, found in hashed_words(words))])


class _Vocabulary(dict):
    """Ids of words in order of first use; the end of a piece has id 0."""

    def __init__(self):
        super().__init__({_END: 0})
        self.hashes = np.zeros(1, dtype=np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def ids(self, words: list[bytes]) -> np.ndarray:
        known = len(self)
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(self) > known:
            fresh = pa.array(list(self)[known:], pa.binary()).cast(pa.large_binary()).view(pa.large_string())
            self.hashes = np.concatenate([self.hashes, _hashes(fresh)])
        return ids


class _Counter:
    """Counts the phrases of ``length`` words of one task."""

    def __init__(self, length: int, frequent: bitfilter.BitFilter | None, held: int):
        self.length, self.frequent, self.held = length, frequent, held
        self.words, self.tries = _Vocabulary(), {}

    def add(self, lang: str, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(words), WORDS_AT_ONCE):
            ids = self.words.ids(words[low:low + WORDS_AT_ONCE + self.length - 1])
            starts = np.flatnonzero(self._countable(lang, ids))
            phrases = np.zeros(len(starts), dtype=np.int64)
            for nth in range(self.length):
                phrases = (phrases << WORD_BITS) + ids[starts + nth]
            self.tries.setdefault(lang, PhraseTrie(self.length)).add(phrases)
            if len(self.words) > WORDS_HELD:
                yield from self.runs()
            elif sum(trie.size for trie in self.tries.values()) > self.held:
                yield from self.runs(self.held // 2 // len(self.tries))

    def _countable(self, lang: str, ids: np.ndarray) -> np.ndarray:
        """Where a phrase starts that stays inside a piece and may be frequent."""
        count = max(0, len(ids) - self.length + 1)
        inside = ids > 0
        found = np.ones(count, dtype=bool)
        for nth in range(self.length):
            found &= inside[nth:nth + count]
        if self.frequent is not None and count:
            hashes, size = self.words.hashes[ids], count + 1
            part = self.frequent.has(_key(lang, [hashes[nth:nth + size] for nth in range(self.length - 1)]))
            found &= part[:-1] & part[1:]
        return found

    def runs(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Take subtrees until each trie holds ``keep`` phrases, as sorted runs."""
        words = pa.array(list(self.words), pa.binary())
        joined = lambda parts: pc.binary_join_element_wise(*parts, b" ").view(pa.string())
        for lang, trie in self.tries.items():
            if taken := [found for found in trie.take(keep) if len(found[0])]:
                phrases, counts = map(np.concatenate, zip(*taken))
                order = np.argsort(phrases)
                phrases, counts = phrases[order], counts[order]
                parts = [words.take(pa.array(phrases >> WORD_BITS * nth & (1 << WORD_BITS) - 1)) for nth in reversed(range(self.length))]
                rest = joined(parts[PREFIX_WORDS:]) if self.length > PREFIX_WORDS else pa.nulls(len(counts), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), joined(parts[:PREFIX_WORDS]), rest, pa.array(counts)],
                                                 names=["lang", "prefix", "rest", "n"])
        if not keep:
            self.words, self.tries = _Vocabulary(), {}


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size, cut only where a piece ends."""
    low = 0
    while low < len(text):
        cut = text.find(_END, low + TEXT_AT_ONCE) + 1 or len(text)
        yield text[low:cut]
        low = cut


def _count(length: int, frequent, held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, waiting = _Counter(length, frequent and frequent.value, held), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in _pieces(text.as_py().translate(_PLAIN)):
                    words = waiting.setdefault(lang, [])
                    words += part.replace(_END, b" . ").split()
                    words.append(_END)
                    if len(words) >= WORDS_AT_ONCE:
                        yield from counter.add(lang, waiting.pop(lang))
        for lang, words in waiting.items():
            yield from counter.add(lang, words)
        yield from counter.runs()
    return count


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, phrases = np.array(batch.column(0).to_pylist(), dtype=object), batch.column(1)
        for lang in set(langs):
            own = phrases.filter(pa.array(langs == lang))
            hashes = _hashes(own).reshape(len(own), -1)
            keys = _key(lang, list(hashes.T)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.ones(len(keys), np.int32))], names=["key", "level"])


def _scored(counts: DataFrame) -> DataFrame:
    """Candidates (lang, words, phrase, a, l, r, score), each cut where its score is lowest."""
    joined = "array_join(slice(words, {}, {}), ' ')"
    cuts = (counts.where("size(words) > 1")
            .select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .withColumn("first", F.expr(joined.format("1", "k"))).withColumn("rest", F.expr(joined.format("k + 1", "size(words)"))))
    part = lambda column, count: counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(count))
    wide = lambda column: f"cast({column} as decimal(16, 0))"
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})").alias("score")
    return (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "words", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
            .select("lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, listed: int = PHRASES_LISTED,
                 phrases_held: int = PHRASES_HELD) -> DataFrame:
    """The phrases of two to ``max_words`` words (at most 3) that hold together best, by language.

    Returns lang, rank, phrase, a (its count), l and r (the counts of its two
    parts), n (all words of the language) and score, a * a / (l * r) in
    millionths at the cut where it is lowest. Phrases never cross a mark or line
    break. One that is mostly part of a longer phrase is left out. The first
    ``listed`` of each language are kept, by falling score and count, then by phrase.

    Null texts count as empty, a null language as ``und``. Repeated rows count
    again. Only the columns text and lang are read.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = counts = None
    for length in range(1, max_words + 1):
        merged = f"{folder}/{length}"
        (texts.mapInArrow(_count(length, frequent, phrases_held), "lang string, prefix string, rest string, n bigint")
         .repartition("lang", "prefix").groupBy("lang", "prefix", "rest").agg(F.sum("n").alias("n"))
         .where(F.col("n") >= (min_count if length > 1 else 1))
         .select("lang", F.concat_ws(" ", "prefix", "rest").alias("phrase"), "n").write.parquet(merged))
        found = spark.read.parquet(merged).where(F.col("n") >= min_count)
        if length < max_words:
            keys = found.select("lang", "phrase").mapInArrow(_phrase_keys, "key bigint, level int")
            frequent = spark.sparkContext.broadcast(bitfilter.build(keys, found.count()))
        found = found.withColumn("words", F.split("phrase", " "))
        counts = found if counts is None else counts.union(found)

    scored = _scored(counts)
    longer = (counts.where("size(words) > 2").select("lang", F.col("n").alias("longer"), F.explode(F.expr("""
        flatten(transform(sequence(2, size(words) - 1), size_ ->
            transform(sequence(1, size(words) - size_ + 1), at -> array_join(slice(words, at, size_), ' '))))""")).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    total = spark.read.parquet(f"{folder}/1").groupBy("lang").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * longer < {PART_FROM} * a")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
            .join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
