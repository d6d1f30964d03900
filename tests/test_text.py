from pyspark.sql import functions as F

from seasonscope.functions.text import clean_words, effective_title
from seasonscope.plans import catalog


def test_clean_words_joins_punctuation(spark):
    # Made-up titles exercising punctuation, digits, accents and odd white space.
    df = spark.createDataFrame([("Re:Start 2nd World",), ("Gakuen Café",), ("Don't　Stop!!",),
                                ("  86  ",), ("A\x1cB",)], "t string")
    got = [r.w for r in df.select(clean_words(F.col("t")).alias("w")).collect()]
    assert got == [["restart", "nd", "world"], ["gakuen", "caf"], ["dont", "stop"], [], ["a", "b"]]


def test_effective_title_blank_rules(spark):
    df = spark.createDataFrame([(" \t", "T1"), ("　", "T2"), (None, "T3"), ("86", "T4"),
                                ("  Padded ", "T5"), ("\x1f", "T6")], "e string, t string")
    got = [r.x for r in df.select(effective_title(F.col("e"), F.col("t")).alias("x")).collect()]
    assert got == ["T1", "T2", "T3", "86", "  Padded ", "T6"]


def test_top_title_words(spark, small_source):
    words = [(r.rank, r.word, r["count"]) for r in catalog.top_title_words(spark, small_source).collect()]
    assert words == [(1, "sword", 2), (2, "world", 2), (3, "another", 1), (4, "restart", 1),
                     (5, "nd", 1), (6, "gakuen", 1), (7, "caf", 1), (8, "dont", 1), (9, "stop", 1)]
    eff = {r.mal_id: r.effective for r in catalog.effective_title(spark, small_source).collect()}
    assert eff[3] == "Gakuen Café" and eff[5] == "86"
