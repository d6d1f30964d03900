"""Removal of passages that repeat text of an earlier document.

A window is ``WINDOW`` consecutive words of one document. A word goes when a
window covering it has the same words as a window that starts earlier: in a
document with a smaller id, or further up in the same document. What is left
of each document is its own first use of every passage.

Seed and extend:

1. Winnowing picks the least six-word hash of each window as its anchor, so
   equal windows have equal anchors and one row stands for up to 15 windows.
2. Occurrences of one anchor meet in a shuffle. Where the words around two
   occurrences agree over all their windows, the later one is a repeat as a
   whole. Within each batch such repeats are settled before the shuffle, so a
   passage that very many documents hold sends few rows.
3. Where the surroundings differ, as at the ends of a shared passage, the
   windows themselves are compared, which extends each match to its full length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.llm.wordhash import Words, hashed_words, mix
from seasonscope.session import checkpoint_dir

WINDOW = 20
ANCHOR_WORDS = 6
REACH = WINDOW - ANCHOR_WORDS + 1


def anchors(words: Words, length: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Anchors of all windows, as text number, first window, window count, anchor hash, surroundings hash."""
    first, total = words.first, len(words.hashes)
    reach = length - ANCHOR_WORDS + 1
    none = np.zeros(0, dtype=np.int64)
    if total < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    grams = words.sequence_hashes(np.arange(total - ANCHOR_WORDS + 1), ANCHOR_WORDS)
    least, at = grams[:total - length + 1].copy(), np.zeros(total - length + 1, dtype=np.int64)
    for step in range(1, reach):
        other = grams[step:step + len(least)]
        smaller = other < least
        least[smaller] = other[smaller]
        at[smaller] = step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(least)]
    begin = np.arange(len(least))
    inside = begin + length <= first[text + 1]
    begin, text, least, at = begin[inside], text[inside], least[inside], (at + np.arange(len(at)))[inside]
    if not len(begin):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[new, len(begin)])
    begin, text, least = begin[new], text[new], least[new]
    around = words.sequence_hashes(begin, count + length - 1)
    return text, begin - first[text], count, least, around


def _settled(doc: np.ndarray, start: np.ndarray, key: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Settle repeats within one batch.

    Returns the keys to shuffle by, which rows repeat an earlier row of the
    batch with equal keys, and the order of the rows that this refers to. Settled
    rows need not meet the others, so their keys are spread. A second row of the
    same place is left out.
    """
    order = np.lexsort((start, doc, *more, key))
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for column in (key, *more):
        same[1:] &= column[order][1:] == column[order][:-1]
    leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    repeat = same & ((doc[order] != doc[leader]) | (start[order] != start[leader]))
    order, repeat = order[repeat | ~same], repeat[repeat | ~same]
    return np.where(repeat, mix(doc[order].astype(np.uint64) * np.uint64(1 << 24) + start[order].astype(np.uint64)).view(np.int64),
                    key[order]), repeat, order


ANCHOR_ROWS = "anchor bigint, around bigint, doc_id bigint, start int, windows int, repeat boolean"


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        parts = [[] for _ in range(5)]
        for low, high, words in hashed_words(batch.column(1)):
            text, start, count, anchor, around = anchors(words)
            for part, values in zip(parts, (ids[low + text], start, count, anchor.view(np.int64), around.view(np.int64))):
                part.append(values)
        if not parts[0]:
            continue
        doc, start, count, anchor, around = map(np.concatenate, parts)
        keys, repeat, kept = _settled(doc, start, anchor, around)
        columns = [keys, around[kept], doc[kept], start[kept].astype(np.int32), count[kept].astype(np.int32), repeat]
        for at in range(0, len(keys), 200_000):
            yield pa.RecordBatch.from_arrays([pa.array(column[at:at + 200_000]) for column in columns],
                                             names=["anchor", "around", "doc_id", "start", "windows", "repeat"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window that needs a comparison of its own."""
    for batch in batches:
        ids, spans = batch.column(0).to_numpy(), batch.column(2)
        for low, high, words in hashed_words(batch.column(1)):
            own = spans.slice(low, high - low)
            sizes = np.diff(own.offsets.to_numpy())
            flat = own.flatten()
            start, count = (np.asarray(flat.field(n)).astype(np.int64) for n in (0, 1))
            text = np.repeat(np.repeat(np.arange(high - low), sizes), count)
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(start, count) + step
            hashes = words.sequence_hashes(words.first[text] + begin, WINDOW).view(np.int64)
            keys, repeat, kept = _settled(ids[low + text], begin, hashes)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[low + text][kept]), pa.array(begin[kept].astype(np.int32)),
                                              pa.array(repeat)], names=["hash", "doc_id", "start", "repeat"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of windows whose words occur earlier, as (doc_id, start, windows); start counts words from 0."""
    rows = docs.mapInArrow(_anchor_rows, ANCHOR_ROWS)
    group = Window.partitionBy("anchor").orderBy("around", "doc_id", "start")
    seeds = (rows.withColumn("above", F.lag(F.struct("around", "doc_id", "start", "repeat")).over(group))
             .withColumn("below", F.lead(F.struct("around", "repeat")).over(group))
             .where("repeat or above is not null or below is not null")
             .withColumn("settled", F.expr("""repeat or coalesce(above.around = around and not above.repeat
                 and struct(above.doc_id, above.start) <> struct(doc_id, start), false)"""))
             .select("doc_id", "start", "windows", "settled").checkpoint())
    compare = (seeds.where("not settled").groupBy("doc_id")
               .agg(F.collect_set(F.struct("start", "windows")).alias("spans")))
    windows = (docs.join(compare, "doc_id").select("doc_id", "text", "spans")
               .mapInArrow(_window_rows, "hash bigint, doc_id bigint, start int, repeat boolean"))
    same = Window.partitionBy("hash").orderBy("doc_id", "start")
    later = (windows.withColumn("above", F.lag(F.struct("doc_id", "start")).over(same))
             .where("repeat or above <> struct(doc_id, start)").select("doc_id", "start", F.lit(1).alias("windows")))
    return seeds.where("settled").select("doc_id", "start", "windows").union(later)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, n_words, n_removed, texts = batch.column(2), [], [], []
        for low, high, words in hashed_words(batch.column(1)):
            for row in range(low, high):
                begin, end = words.first[row - low], words.first[row - low + 1]
                change = np.zeros(end - begin + 1, dtype=np.int64)
                if spans[row].is_valid:
                    flat = spans[row].values
                    start, count = (np.asarray(flat.field(n)).astype(np.int64) for n in (0, 1))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + WINDOW - 1, -1)
                kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
                data = words.data
                starts, ends = words.starts[begin:end][kept], words.ends[begin:end][kept]
                texts.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts.tolist(), ends.tolist())]))
                n_words.append(end - begin)
                n_removed.append(end - begin - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the words that repeat an earlier passage.

    Returns doc_id, n_words, n_removed and kept_text (the kept words joined by
    one space), one row per row of ``docs``. Windows are judged on the texts as
    given, not on what is left. Null texts count as empty. A row with a null
    doc_id is compared with nothing and keeps all its words; rows that share
    doc_id are one document to the comparison, so a repeated row is not a repeat
    of itself. Only the columns doc_id and text are read.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    named = docs.where("doc_id is not null")  # the same shuffle of texts serves the comparison and the cut
    repeats = repeated_windows(named).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    found = named.join(repeats, "doc_id", "left").select("doc_id", "text", "spans")
    unnamed = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(found.schema["spans"].dataType).alias("spans"))
    return found.union(unnamed).mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
