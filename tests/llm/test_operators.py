"""Corpus operators against plain versions, on small texts made up for the tests."""

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonscope.llm import (bpe, exact_duplicates, near_duplicates, packing, personal_data, quality_model, quality_rules,
                             repeated_passages, sharding, token_counts)
from seasonscope.llm.components import connected_components
from tests.llm import plain

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented prose with copies, edited copies, shared passages, invented personal data and odd texts."""
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeéñstr", k=random.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(random.choices(vocabulary, k=n))
    base, shared = prose(120), prose(45)
    texts = [base, base.upper(), base, shared, None, "", " \n\t", "one two", "One TWO", "word " * 70, "x" * 30_000]
    for _ in range(12):
        words = base.split()
        for at in random.sample(range(len(words)), random.choice([1, 1, 2, 4])):
            words[at] = random.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{prose(30)} {shared[random.randint(0, 60):]}\n{prose(25)}" for _ in range(8)]
    texts += [f"{prose(20)}\n# * $ | <b>\n{prose(60)}\n{prose(3)}\n" * 2 for _ in range(3)]
    texts += ["mail a.b@c.example.org, again a.b@c.example.org@x.y or @c.d", "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
              "card 4111 1111 1111 1111 not 4111-1111-1111-1112", "call +1 (555) 010-9999 or +1 2", "1" * 5000 + ".1.1.1",
              "a <|endoftext|> b  c\x1c d ''s it's  　 İÉ́ 9² 日本語 🙂 \r\n end "]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """The made-up texts with ids out of order and columns whose names operators use themselves."""
    rows = [((i * 37) % 101, text, "x", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, key int").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) for row in df.collect()}


@pytest.mark.parametrize("similarity", [85, 80])
def test_near_duplicates(docs, texts, similarity):
    found = by_id(near_duplicates.near_duplicate_groups(docs, similarity), "n_shingles", "component_id")
    assert found == plain.near_duplicate_groups(texts.items(), similarity)


def test_sketches_of_short_similar_texts_stay_close():
    # Seven shingles, of which the other text lacks the only one with an even key.
    keys = np.random.default_rng(1).integers(0, 1 << 32, (10_000, 7), dtype=np.uint64) | np.uint64(1)
    keys[:, 0] -= np.uint64(1)
    whole, part = (near_duplicates.sketches(np.array([near_duplicates.minima(k << np.uint64(32)) for k in some]))
                   for some in (keys, keys[:, 1:]))
    differing = np.bitwise_count((whole ^ part).view(np.uint64)).sum(axis=1)
    assert differing.max() <= near_duplicates.sketch_limit(85)


def test_bands_and_sketches_follow_the_similarity():
    assert [near_duplicates.band_shape(s) for s in (85, 80)] == [(25, 5), (28, 4)]
    assert [near_duplicates.sketch_limit(s) for s in (85, 80)] == [28, 33]


@pytest.mark.parametrize("links", [[], [(7, 7)], [(i, i + 1) for i in range(40)], [(50, i) for i in range(60)] + [(80, 59), (81, 82)]])
def test_components_of_chains_and_stars(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(plain.components(links).items())


def test_repeated_passages(docs, texts):
    kept = repeated_passages.without_repeated_passages(docs).withColumn("digest", F.sha2("kept_text", 256))
    assert by_id(kept, "n_words", "n_removed", "digest") == plain.without_repeats(texts.items())


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_duplicates_also_when_keys_collide(docs, texts, key_bits):
    found = exact_duplicates.exact_duplicates(docs, bucket_rows=4, key_bits=key_bits)
    assert by_id(found, "keep_id", "group_size", "text_sha256") == plain.exact_groups(texts.items())


def test_directory_splits_only_overfull_buckets():
    buckets = exact_duplicates.directory({0: 5, 1: 5, 6: 3}, capacity=5, max_depth=3)
    assert buckets == sorted(buckets) and buckets[0] != buckets[1] and len(set(buckets[4:])) == 1


def test_rule_measures(docs, texts):
    found = by_id(quality_rules.measured(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert found == {doc_id: plain.rule_measures(text) for doc_id, text in texts.items()}


def test_votes_of_reliable_rules_decide():
    good, bad = (1, 1, 1), (-1, 1, -1)
    prior, weights = quality_rules.estimate({good: 900, bad: 80, (0, 1, 1): 20})
    odds = lambda votes: prior + sum(w[v] for w, v in zip(weights, votes))
    assert odds(good) > 0 > odds(bad)


def test_pattern_spans(texts):
    for text in filter(None, texts.values()):
        if "1" * 5000 not in text:
            assert [(personal_data.KINDS[k], s, e) for k, s, e in personal_data.pattern_spans(text)] == plain.personal_spans(text)
    assert not [s for s in personal_data.pattern_spans("1" * 5000 + ".1.1.1") if s[0] == 1]


def test_a_shortened_mention_follows_the_full_one():
    # Invented names and numbers.
    told = [f"write to {n}.{i}@mail.example.org or +1 (555) 010-{i}{i}{i}{i} with 12 more" for i, n in enumerate(["anna", "bertil", "carla"] * 3)]
    field = personal_data.SkipChainField().fit([personal_data.Tokens(t, personal_data.pattern_spans(t)) for t in told])
    text = "ask bertil.77@mail.example.org today. Yes, bertil.77 knows, room 12."
    added = field.added_spans(text, personal_data.pattern_spans(text))
    assert [text[s:e] for _, s, e in added] == ["bertil.77"]
    assert field.added_spans("bertil.77 knows room 12", []) == []


def test_encoding_equals_the_library_and_decodes(docs, texts):
    library = Tokenizer.from_file(BYTES)
    for row in bpe.decode(bpe.encode(docs, BYTES), BYTES).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.text == library.decode(ids, skip_special_tokens=False)


def test_counts_after_edits_equal_a_fresh_count(texts):
    own, library = bpe.codec(BYTES), Tokenizer.from_file(BYTES)
    random.seed(5)
    for text in filter(None, texts.values()):
        cuts = sorted(random.sample(range(len(text) + 1), min(6, len(text) // 2 * 2)))
        edits = [(a, b, random.choice(["", " ", "new words", "\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        tree = token_counts.CountTree(text, own)
        tree.edit(edits)
        text = edited(text, edits)
        assert tree.text == text and tree.total == len(library.encode(text, add_special_tokens=False).ids)


def edited(text, edits):
    for start, end, new in sorted(edits, reverse=True):
        text = text[:start] + new + text[end:]
    return text


def test_counts_stay_right_over_many_edits_beside_each_other(texts, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_FRAGMENTS", 2)
    own, library = bpe.codec(BYTES), Tokenizer.from_file(BYTES)
    random.seed(6)
    for text in [t for t in texts.values() if t and len(t) < 2000]:
        tree = token_counts.CountTree(text, own)
        at = random.randint(0, len(text))
        for step in range(12):
            start = max(0, min(len(text), at + random.randint(-9, 9)))
            edits = [(start, min(len(text), start + random.choice([0, 1, 12])), random.choice(["", "", " ", "new", " a b"]))]
            if step % 4 == 3:
                tree = token_counts.CountTree(tree.text, own, *tree.leaves())
            tree.edit(edits)
            text = edited(text, edits)
            assert tree.text == text and tree.total == len(library.encode(text, add_special_tokens=False).ids)


def test_stored_trees_are_edited_again(docs, texts):
    library = Tokenizer.from_file(BYTES)
    first = lambda text: [(0, min(3, len(text)), "One")]
    second = lambda text: [(len(text) // 2, len(text) // 2, " two ")]
    trees = token_counts.edit_trees(token_counts.token_trees(docs, BYTES), BYTES, first).checkpoint()
    for row in token_counts.edit_trees(trees, BYTES, second).collect():
        once = edited(texts[row.doc_id] or "", first(texts[row.doc_id] or ""))
        text = edited(once, second(once))
        assert row.text == text and row.leaf_ends[-1] == len(text) and sum(row.leaf_tokens) == row.n_tokens_after
        assert row.n_tokens_after == len(library.encode(text, add_special_tokens=False).ids)


def test_packing_places_every_id_once(docs, texts):
    library, parts, sequences = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, WORDS, capacity=256).collect():
        parts[row.doc_id].append((row.start, row.length, row.ids_crc32, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], dtype="<u4")
        at = 0
        for start, length, crc, total in sorted(parts[doc_id]):
            assert (start, total, crc) == (at, len(ids), zlib.crc32(ids[start:start + length].tobytes()))
            at += length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_shards_have_exact_sizes_and_every_slot(docs):
    rows = sharding.shuffle_into_shards(docs.select("doc_id", "key"), 5).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_places_are_drawn_as_by_a_uniform_shuffle():
    random_numbers = np.random.default_rng(4)
    for good, bad, draws in ((5, 7, 4), (1, 30, 9), (40, 2, 20)):
        found = np.bincount([sharding.hypergeometric(random_numbers, good, bad, draws) for _ in range(20_000)], minlength=draws + 1)
        chances = [math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws) for k in range(draws + 1)]
        assert np.abs(found / 20_000 - chances).max() < 0.02


def test_a_matrix_for_billions_of_rows_keeps_all_sizes():
    rows = np.array([2_000_000_000, 0, 1, 2_999_999_999, 3])
    matrix = sharding.communication_matrix(rows, 8, seed=1)
    assert matrix.min() >= 0 and (matrix.sum(axis=1) == rows).all() and np.ptp(matrix.sum(axis=0)) <= 1
    assert np.abs(matrix[0] - 250_000_000).max() < 100_000


def test_quality_model_learns_from_document_labels(spark):
    random.seed(9)
    prose = lambda: " ".join("".join(random.choices("aeiourst", k=random.randint(2, 8))) for _ in range(random.randint(20, 400)))
    rows = [(i, prose() if i % 2 else prose().replace(" ", "*** ").upper(), i % 2) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_model.train(table, table.where("doc_id < 160").select("doc_id", "label"))
    held_out = quality_model.score(table.where("doc_id >= 160"), model).collect()
    assert sum((row.quality_score > 0.5) == bool(row.label) for row in held_out) >= 0.95 * len(held_out)


def test_a_rare_line_end_after_a_space_is_a_word(spark):
    rows = [(1, "abc \u2028"), (2, "abc \x85"), (3, " abc \n"), (4, "abc \u2028 ")]
    found = by_id(quality_rules.measured(spark.createDataFrame(rows, "doc_id long, text string")), "n_words", "word_chars")
    assert found == {1: (2, 4), 2: (2, 4), 3: (1, 3), 4: (2, 4)}


def test_quality_depends_on_the_text_alone(spark, docs):
    bags = list(quality_model.passages(pa.array(["some words", "B!", "", "x" * 2500])))
    model = quality_model.fit(bags, np.array([1, 0, 0, 1]), steps=5)
    scores = lambda table: {(row.doc_id, row.text): row.quality_score for row in quality_model.score(table, model).collect()}
    assert scores(docs) == scores(docs.coalesce(1).orderBy(F.desc("text"))) == scores(docs.repartition(7, "text"))


def test_empty_tables_and_null_ids(spark, empty):
    odd = spark.createDataFrame([(None, "same text here"), (None, None), (1, "same text here"), (1, "same text here")], "doc_id long, text string")
    field, model = personal_data.SkipChainField().fit([]), quality_model.fit([], np.array([]))
    for table, rows in ((empty, 0), (odd, 4)):
        for found in (exact_duplicates.exact_duplicates(table), near_duplicates.near_duplicate_groups(table), quality_rules.judged(table),
                      repeated_passages.without_repeated_passages(table), bpe.encode(table, BYTES), packing.pack(table, WORDS),
                      sharding.shuffle_into_shards(table, 3), personal_data.redact(table, field), quality_model.score(table, model),
                      token_counts.edited_token_counts(table, BYTES, personal_data.masks)):
            assert found.count() == rows
