"""Stages of the corpus pipeline, on small texts made up for the tests."""

import corpus_pipeline


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(104)]
    edited = [*words[:50], "new", *words[51:97], "new", *words[98:]]  # 90 of 110 sequences are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert sorted(row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_exact_copies_are_told_apart_by_their_whole_text(spark):
    # "plumless" and "buckeroo" have the same CRC-32.
    rows = [(None, "plumless"), (None, "buckeroo"), (None, "Buckeroo"), (None, None), (None, ""), (1, "É one"), (2, "É ONE"), (2, "é one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, (row.text or "").lower()) for row in kept) == [(0, ""), (0, "buckeroo"), (0, "plumless"), (2, "é one"), (2, "é one")]


def test_a_text_that_is_not_valid_utf8_is_kept(spark):
    # The broken bytes are made up for the test.
    docs = spark.sql("select 1L as doc_id, cast(X'41FF62' as string) as text")
    assert corpus_pipeline.drop_exact_duplicates(spark, docs, "").count() == 1


def test_other_columns_of_any_name_stay_with_their_document(spark):
    rows = [(1, "Same text", "a", 1.0), (3, "same text", "b", 2.0), (2, "same TEXT", "c", 3.0), (4, "other", "d", 4.0), (4, "other", "d", 4.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string, quality_score double").repartition(4)
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[1], rows[3]]
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").columns == docs.columns
