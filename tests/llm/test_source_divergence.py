"""The audit of sources against a plain version, on small texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from seasonscope.llm.source_divergence import opening_levels, source_divergence
from tests.llm.plain import LOWER


def plain_divergence(docs, min_documents, terms_listed):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = []
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        own = {source: counts for (of, source), counts in groups.items() if of == lang}
        own[None] = sum((Counter(c) for c in own.values()), Counter())
        share = {}
        for source, counts in own.items():
            total = sum(counts[t] for t in kept)
            share[source] = {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in own.keys() - {None}:
            pairs = [(-sum(abs(share[source][t] - share[o][t]) for t in kept), o.encode()) for o in own if o not in (None, source)]
            terms = [(share[None][t] - share[source][t], t.encode()) for t in kept
                     if own[source][t] and share[source][t] > share[None][t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:terms_listed])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)]
    return sorted(found)


def test_equals_a_plain_count(spark):
    random.seed(5)
    stems = ["a", "ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefghi", "été", "ét", "日本", "日本語", "x" * 70, "x" * 71, "Zoo", "zoo"]
    texts = [" 1-".join(random.choices(stems, k=random.randint(0, 12))) for _ in range(300)]
    rows = [(text, random.choice(["en", "en", "en", "fr", None]), random.choice(["s1", "s1", "s2", "É", None]), i) for i, text in enumerate(texts)]
    rows += [(None, "en", "silent", 1), ("only here", "de", "one", 2), ("", "de", "two", 2), ("", "", "", 3), *rows[:40]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int").repartition(5)
    for least in (1, 8, 60):
        found = source_divergence(docs, least, 4)
        assert sorted(map(tuple, found.collect())) == plain_divergence([row[:3] for row in rows], least, 4)


def test_levels_count_each_prefix_once_per_document():
    assert opening_levels([b"a", b"ab", b"abcdef", b"abcdefg", b"abcdefghijkl", b"abcdefghijklm", b"b"]) == [0, 0, 0, 1, 1, 2, 0]
    assert opening_levels([]) == []


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
