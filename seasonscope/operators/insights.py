"""What the stored catalogue says about tags, companies and words: how titles are rated and who made them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES
from seasonscope.operators.reports import themed_titles


def tag_score_summary(cat: dict) -> DataFrame:
    """Titles, mean score and mean score weighted by votes of every tag of the four kinds.

    Means leave out titles without a score, the weighted one also those without
    votes; over no titles they are null. Tags missing from the vocabulary have no name.
    """
    tags = reduce(DataFrame.union, [cat[table].select(F.lit(kind).alias("kind"), F.col(column).alias("tag_id"), F.col("anime_id").alias("mal_id"))
                                    for kind, (table, column) in BRIDGES.items()])
    names = reduce(DataFrame.union, [cat[kind].select(F.lit(kind).alias("kind"), F.col("mal_id").alias("tag_id"), "name") for kind in BRIDGES])
    votes = F.when(F.col("score").isNotNull() & (F.col("scored_by") > 0), F.col("scored_by"))
    scores = (tags.join(cat["anime"].select("mal_id", "score", votes.alias("votes")), "mal_id").groupBy("kind", "tag_id")
              .agg(F.count("*").alias("titles"), F.count("score").alias("scored_titles"), F.avg("score").alias("mean_score"),
                   (F.sum(F.col("score") * F.col("votes")) / F.sum("votes")).alias("weighted_score")))
    return scores.join(names, ["kind", "tag_id"], "left").select(
        "kind", "tag_id", "name", "titles", "scored_titles", "mean_score", "weighted_score")


def company_profiles(cat: dict) -> DataFrame:
    """Titles, years, mean score and closest partner of every studio and producer.

    An id in both roles is one company, and a title that names it repeatedly
    counts once. The partner is the company that shares most titles with it, the
    smallest id among equals. Pairs are formed within a title and counted before
    the shuffle. Of several names of a company the first in order is shown.
    """
    roles = {"studio": ("anime_studios", "studio_id"), "producer": ("anime_producers", "producer_id")}
    credits = reduce(DataFrame.union, [cat[table].select(F.col("anime_id").alias("mal_id"), F.col(column).alias("company_id"), "name", F.lit(role).alias("role"))
                                       for role, (table, column) in roles.items()]).where("company_id is not null")
    named = lambda role: F.max(F.col("role") == role).alias(role)
    once = credits.groupBy("mal_id", "company_id").agg(F.min("name").alias("name"), *map(named, roles))
    year = F.floor(F.col("season_id") / 10).cast("int")
    profiles = (once.join(cat["anime"].select("mal_id", "score", year.alias("year")), "mal_id").groupBy("company_id")
                .agg(F.min("name").alias("name"), F.count("*").alias("titles"), F.count_if("studio").alias("studio_titles"),
                     F.count_if("producer").alias("producer_titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                     F.avg("score").alias("mean_score")))
    together = credits.groupBy("mal_id").agg(F.collect_set("company_id").alias("ids")).where(F.size("ids") > 1)
    shared = (together.select("ids", F.explode("ids").alias("company_id"))
              .select("company_id", F.explode(F.array_remove("ids", F.col("company_id"))).alias("partner_id"))
              .groupBy("company_id", "partner_id").agg(F.count("*").alias("shared_titles")))
    partners = (shared.groupBy("company_id").agg(F.min(F.struct((-F.col("shared_titles")).alias("fewer"), "partner_id")).alias("most"))
                .select("company_id", "most.partner_id", (-F.col("most.fewer")).alias("shared_titles")))
    return profiles.join(partners, "company_id", "left").na.fill(0, ["shared_titles"])


def theme_title_words(cat: dict, tokens: DataFrame, theme: str) -> DataFrame:
    """How much more common each word is in the titles of a theme than in all titles.

    ``tokens`` holds the words of each title. The lift is above 1 for words typical
    of the theme. Titles without words count as titles. An unknown theme gives no rows.
    """
    themed = themed_titles(cat, theme).distinct().select(F.col("anime_id").alias("mal_id"), F.lit(True).alias("themed"))
    titles = cat["anime"].select("mal_id").join(themed, "mal_id", "left")
    whole = titles.agg((F.count("themed") / F.count("*")).alias("share")).scalar()
    return (tokens.select("mal_id", "word").distinct().join(themed, "mal_id", "left")
            .groupBy("word").agg(F.count("themed").alias("theme_titles"), F.count("*").alias("all_titles")).where("theme_titles > 0")
            .withColumn("lift", F.col("theme_titles") / F.col("all_titles") / whole))


def title_documents(cat: dict) -> DataFrame:
    """One nested document per title: its texts, season, names of tags and companies, and air dates.

    Lists hold every name once in the order of its characters, and are empty
    where there are none. Tags missing from the vocabulary are left out.
    """
    parts = {kind: cat[table].join(cat[kind].select(F.col("mal_id").alias(column), "name"), column) for kind, (table, column) in BRIDGES.items()}
    parts |= {"studios": cat["anime_studios"], "producers": cat["anime_producers"]}
    named = reduce(DataFrame.union, [rows.select(F.col("anime_id").alias("mal_id"), F.lit(part).alias("part"), "name") for part, rows in parts.items()])
    lists = named.groupBy("mal_id").agg(*[F.sort_array(F.collect_set(F.when(F.col("part") == part, F.col("name")))).alias(part) for part in parts])
    seasons = cat["seasons"].select(F.col("id").alias("season_id"), "year", "season")
    aired = cat["anime_aired_schedule"].select(F.col("anime_id").alias("mal_id"), "aired_from")
    slots = cat["anime_broadcast"].select(F.col("anime_id").alias("mal_id"), F.col("string_text").alias("broadcast"))
    no_names = F.array().cast("array<string>")
    return (cat["anime"].select("mal_id", "season_id", "title", "title_english", "score").join(seasons, "season_id", "left")
            .join(lists, "mal_id", "left").join(aired, "mal_id", "left").join(slots, "mal_id", "left")
            .select("mal_id", "title", "title_english", "year", "season", "score",
                    *[F.coalesce(part, no_names).alias(part) for part in parts], "aired_from", "broadcast"))
