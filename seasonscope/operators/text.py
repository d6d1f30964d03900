"""Title word analytics: effective title, cleaned tokens and the most frequent words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.functions import text as T
from seasonscope.operators.sizing import small


def effective_title(anime: DataFrame) -> DataFrame:
    """English title unless NULL or blank, else the default; empty results are dropped."""
    eff = T.effective_title(F.col("title_english"), F.col("title"))
    return (anime.select("mal_id", eff.alias("effective"))
            .where(F.col("effective").isNotNull() & (F.col("effective") != "")))


def title_tokens(effective: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Cleaned words of each effective title, without stop words and one-letter words."""
    words = (effective.select("mal_id", F.posexplode(T.clean_words(F.col("effective")))
                              .alias("pos", "word"))
             .where(F.length("word") > 1))
    stops = small(stop_words.select(F.col("word")).distinct())
    return words.join(stops, "word", "left_anti").select(
        "mal_id", F.col("pos").cast("int").alias("pos"), "word")


def top_title_words(tokens: DataFrame, k: int = 30) -> DataFrame:
    """The k most frequent words; ties go to the word seen first (smallest mal_id, pos)."""
    counts = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("mal_id", "pos")).alias("first"))
    order = [F.desc("count"), F.col("first").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")
