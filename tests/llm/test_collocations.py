"""Phrase mining against a plain count, on small texts made up for the tests."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from seasonscope.llm import collocations as mining
from seasonscope.llm.bitfilter import BitFilter, build
from seasonscope.llm.phrase_trie import WORD_BITS, PhraseTrie
from tests.llm.plain import LOWER


def plain_collocations(docs, max_words, min_count, listed):
    counts, found = defaultdict(Counter), []
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts["und" if lang is None else lang].update(
                tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent, rows = [p for p in f if len(p) > 1 and f[p] >= min_count], []
        for p in frequent:
            a = f[p]
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 2 * f[q] >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q in frequent):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(count for p, count in f.items() if len(p) == 1)
        found += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:listed], 1)]
    return sorted(found)


@pytest.mark.parametrize("held, words_at_once", [(1_500_000, 400_000), (60, 50)])
def test_equals_a_plain_count(spark, monkeypatch, held, words_at_once):
    monkeypatch.setattr(mining, "WORDS_AT_ONCE", words_at_once)
    random.seed(8)
    vocabulary = ["the", "The", "of", "new", "york", "times", "é", "日本", "a-b", "\x1cx", "\0"]
    texts = ["".join(random.choice(vocabulary) + random.choice([" ", " ", " \t", " ", ".", "\n", " ! "]) for _ in range(random.randint(0, 80)))
             for _ in range(80)]
    rows = [(text, random.choice(["en", "en", "fr", None]), i) for i, text in enumerate(texts)] + [(None, "en", 1), ("", "de", 2), (" .. ", "", 3)]
    rows += [("New York Times " * 400, "en", 4), ("new york", "und", 5)]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase int").repartition(3)
    for max_words, least, listed in ((3, 4, 25), (2, 1, 500)):
        found = mining.collocations(docs, max_words, least, listed, held)
        assert sorted(map(tuple, found.collect())) == plain_collocations([row[:2] for row in rows], max_words, least, listed)


def test_memory_of_a_task_does_not_follow_its_words():
    """A text of ever new words, made up for the test, counted with what a task may hold."""
    def batches():
        for low in range(0, 800_000, 50_000):
            text = " ".join(f"word{i}" for i in range(low, low + 50_000))
            yield pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], names=["lang", "text"])

    count = mining._count(1, None, mining.PHRASES_HELD)
    assert sum(batch.num_rows for batch in count(iter([next(batches())]))) == 50_000
    tracemalloc.start()
    found = sum(pc.sum(batch.column(3)).as_py() for batch in count(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 800_000 and peak < 90 << 20


def test_empty_table(spark):
    assert mining.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_bursts_and_gives_up_subtrees():
    random.seed(2)
    trie, expected, taken = PhraseTrie(3, burst=20), Counter(), Counter()
    for _ in range(30):
        phrases = [tuple(min(int(random.expovariate(0.3)), 40) + 1 for _ in range(3)) for _ in range(50)]
        expected.update(phrases)
        trie.add(np.array([(a << 2 * WORD_BITS) + (b << WORD_BITS) + c for a, b, c in phrases]))
        if trie.size > 300:
            for found, counts in trie.take(100):
                taken.update(dict(zip(found.tolist(), counts.tolist())))
            assert trie.size <= 300
    assert isinstance(trie.root, dict) and not isinstance(trie.root, Counter)
    for found, counts in trie.take():
        taken.update(dict(zip(found.tolist(), counts.tolist())))
    mask = (1 << WORD_BITS) - 1
    assert {(p >> 2 * WORD_BITS, p >> WORD_BITS & mask, p & mask): n for p, n in taken.items()} == expected and trie.size == 0


def test_filter_answers_levels(spark):
    random.seed(4)
    stored = {random.getrandbits(64) - (1 << 63): random.randint(1, 6) for _ in range(20_000)}
    keys = spark.createDataFrame(list(stored.items()), "key long, level int").repartition(3)
    found = build(keys, sum(stored.values()))
    levels = found.levels(np.array(list(stored)).view(np.uint64))
    assert (levels >= list(stored.values())).all() and (levels == list(stored.values())).mean() > 0.97
    assert found.has(np.random.default_rng(1).integers(0, 1 << 64, 20_000, dtype=np.uint64)).mean() < 0.02
    assert not BitFilter(np.zeros(8192, np.uint8)).has(np.arange(5, dtype=np.uint64)).any()
