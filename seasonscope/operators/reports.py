"""Reports over the catalogue tables.

Every report takes the catalogue as a mapping of table name to DataFrame.
Tag dimensions are small, fixed-size vocabularies and are broadcast; the
bridge and title tables are joined by shuffle or by whatever AQE picks at
run time. Year filters are half-open UTC ranges that Parquet can push down.
"""

from functools import reduce
from typing import Mapping
from zoneinfo import available_timezones

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.config import SEASONS
from seasonscope.operators import text as W
from seasonscope.functions.timefmt import in_utc_year, utc_year, utc_year_text
from seasonscope.operators.runs import season_ordinal
from seasonscope.operators.sizing import small

Catalog = Mapping[str, DataFrame]


def top_genres(cat: Catalog) -> DataFrame:
    """Genres by number of title-genre pairs; ids missing from the dimension are left out."""
    dim = small(cat["genres"].select(F.col("mal_id").alias("genre_id"), "name"))
    counts = cat["anime_genres"].groupBy("genre_id").agg(F.count(F.lit(1)).alias("count"))
    return (counts.join(dim, "genre_id").select("genre_id", "name", "count")
            .orderBy(F.desc("count"), "name", "genre_id"))


def _aired_in_year(cat: Catalog, year: int) -> DataFrame:
    """Title x air-date rows whose start lies in the UTC year (one column: anime_id)."""
    aired = cat["anime_aired_schedule"].where(in_utc_year(F.col("aired_from"), year)) \
        .select("anime_id")
    titles = cat["anime"].select(F.col("mal_id").alias("anime_id"))
    return aired.join(titles, "anime_id")


def _tags_in_year(cat: Catalog, year: int, bridge: str, dim: str, id_col: str,
                  name_col: str) -> DataFrame:
    rows = _aired_in_year(cat, year).join(cat[bridge].select("anime_id", id_col), "anime_id")
    counts = rows.groupBy(id_col).agg(F.count(F.lit(1)).alias("total"))
    d = small(cat[dim].select(F.col("mal_id").alias(id_col), F.col("name").alias(name_col)))
    return (counts.join(d, id_col).select(id_col, name_col, "total")
            .orderBy(F.desc("total"), name_col, id_col))


def genres_in_year(cat: Catalog, year: int = 2024) -> DataFrame:
    return _tags_in_year(cat, year, "anime_genres", "genres", "genre_id", "genre_name")


def themes_in_year(cat: Catalog, year: int = 2024) -> DataFrame:
    return _tags_in_year(cat, year, "anime_themes", "themes", "theme_id", "theme_name")


def theme_count_in_year(cat: Catalog, theme: str = "Isekai", year: int = 2024) -> DataFrame:
    return themes_in_year(cat, year).where(F.col("theme_name") == F.lit(theme))


def titles_in_year(cat: Catalog, year: int = 2024) -> DataFrame:
    return _aired_in_year(cat, year).agg(F.count(F.lit(1)).alias("total"))


def theme_share_in_year(cat: Catalog, theme: str = "Isekai", year: int = 2024) -> DataFrame:
    theme_total = theme_count_in_year(cat, theme, year).agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("theme_total"))
    year_total = titles_in_year(cat, year).select(F.col("total").alias("year_total"))
    share = F.when(F.col("year_total") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("theme_total") / F.col("year_total"))
    return theme_total.crossJoin(year_total).select("theme_total", "year_total",
                                                    share.alias("share"))


def themed_titles(cat: Catalog, theme: str) -> DataFrame:
    """anime_ids with a theme row whose dimension name equals ``theme``.

    Callers use it only on the right of semi joins, where repeated ids change
    nothing, so it is not deduplicated (no extra shuffle).
    """
    ids = small(cat["themes"].where(F.col("name") == F.lit(theme))
                .select(F.col("mal_id").alias("theme_id")))
    return cat["anime_themes"].join(ids, "theme_id", "left_semi").select("anime_id")


def _trend_rows(cat: Catalog, theme: str, year_basis: str) -> DataFrame:
    if year_basis not in ("aired", "payload"):
        raise ValueError("year_basis must be 'aired' or 'payload'")
    titles = cat["anime"].join(themed_titles(cat, theme).withColumnRenamed("anime_id", "mal_id"),
                               "mal_id", "left_semi")
    rows = titles.select("mal_id", "year").join(
        cat["anime_aired_schedule"].select(F.col("anime_id").alias("mal_id"), "aired_from"),
        "mal_id")
    year = (utc_year_text(F.col("aired_from")) if year_basis == "aired"
            else F.col("year").cast("string"))
    return rows.select("mal_id", year.alias("year"))


def theme_trend_by_year(cat: Catalog, theme: str = "Isekai", year_basis: str = "aired") -> DataFrame:
    return (_trend_rows(cat, theme, year_basis).groupBy("year")
            .agg(F.count_distinct("mal_id").alias("title_count"))
            .orderBy(F.col("year").asc_nulls_first()))


def approx_distinct(df: DataFrame, keys, value: str, out: str, exact_below: int = 100,
                    rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts per group, exact for small groups.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) estimates every
    group without a shuffle of distinct values. Groups whose estimate is small
    are recounted exactly; their distinct values are few, so that pass is cheap.
    """
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    margin = int(exact_below * 1.5) + 10
    small_groups = est.where(F.col("_est") < margin).select(*keys)
    exact = (df.join(small_groups, list(keys), "left_semi").where(F.col(value).isNotNull())
             .select(*keys, value).distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, list(keys), "left")
            .select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out)))


def approx_theme_trend_by_year(cat: Catalog, theme: str = "Isekai",
                               year_basis: str = "aired") -> DataFrame:
    rows = _trend_rows(cat, theme, year_basis)
    return approx_distinct(rows, ["year"], "mal_id", "approx_title_count") \
        .orderBy(F.col("year").asc_nulls_first())


def theme_trend_by_season(cat: Catalog, theme: str = "Isekai") -> DataFrame:
    titles = cat["anime"].join(themed_titles(cat, theme).withColumnRenamed("anime_id", "mal_id"),
                               "mal_id", "left_semi").select("mal_id", "season_id")
    seasons = cat["seasons"].select(F.col("id").alias("season_id"), "year", "season")
    return (titles.join(seasons, "season_id").groupBy("year", "season")
            .agg(F.count_distinct("mal_id").alias("title_count"))
            .orderBy("year", "season"))


def genres_with_theme(cat: Catalog, theme: str = "Isekai") -> DataFrame:
    pairs = cat["anime_genres"].join(themed_titles(cat, theme), "anime_id", "left_semi")
    dim = small(cat["genres"].select(F.col("mal_id").alias("genre_id"),
                                     F.col("name").alias("genre_name")))
    return (pairs.join(dim, "genre_id").groupBy("genre_name")
            .agg(F.count_distinct("anime_id").alias("title_count"))
            .orderBy(F.desc("title_count"), "genre_name"))


def earliest_with_theme(cat: Catalog, theme: str = "Isekai", k: int = 10) -> DataFrame:
    """First k themed titles by the ``from`` text of their stored air JSON, missing first."""
    titles = cat["anime"].join(themed_titles(cat, theme).withColumnRenamed("anime_id", "mal_id"),
                               "mal_id", "left_semi")
    rows = titles.select("mal_id", "title",
                         F.get_json_object("aired_json", "$.from").alias("aired_from"))
    order = [F.col("aired_from").asc_nulls_first(), F.col("mal_id").asc()]
    top = rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "mal_id", "title", "aired_from")


def sample_titles(cat: Catalog, n: int = 20, seed: int = 0) -> DataFrame:
    """n titles ordered by md5('<seed>|<mal_id>'): reproducible, without replacement."""
    key = F.md5(F.concat(F.lit(f"{seed}|"), F.col("mal_id").cast("string")))
    return cat["anime"].orderBy(key, "mal_id").limit(n)


def tag_cooccurrence(cat: Catalog) -> DataFrame:
    """Titles carrying each unordered pair of distinct tags, across the four tag kinds.

    Tags are gathered per title (at most the size of the tag vocabularies) and
    pairs are formed inside that array; counts are combined map-side.
    """
    from seasonscope.config import BRIDGES
    tags = None
    for kind, (table, id_col) in BRIDGES.items():
        part = cat[table].select("anime_id", F.struct(F.lit(kind).alias("kind"),
                                                      F.col(id_col).alias("tag_id")).alias("t"))
        tags = part if tags is None else tags.unionByName(part)
    per_title = tags.groupBy("anime_id").agg(F.array_sort(F.collect_set("t")).alias("ts"))
    idx = F.sequence(F.lit(0), F.size("ts") - 1)
    pairs = per_title.where(F.size("ts") > 1).select(F.explode(F.flatten(F.transform(
        idx, lambda i: F.transform(F.slice("ts", i + 2, F.size("ts")),
                                   lambda b: F.struct(F.col("ts")[i].alias("a"), b.alias("b")))
    ))).alias("p"))
    return (pairs.groupBy("p").agg(F.count(F.lit(1)).alias("title_count"))
            .select(F.col("p.a.kind").alias("kind_a"), F.col("p.a.tag_id").alias("tag_id_a"),
                    F.col("p.b.kind").alias("kind_b"), F.col("p.b.tag_id").alias("tag_id_b"),
                    "title_count"))


def year_mismatches(cat: Catalog) -> DataFrame:
    """Titles whose requested, payload and UTC air years disagree (nulls alone do not)."""
    aired = cat["anime_aired_schedule"].select(F.col("anime_id").alias("mal_id"),
                                                utc_year(F.col("aired_from")).alias("aired_year"))
    rows = cat["anime"].select("mal_id", (F.col("season_id") / 10).cast("int")
                               .alias("requested_year"), F.col("year").alias("payload_year")) \
        .join(aired, "mal_id", "left")

    def differ(a, b):
        return F.coalesce(F.col(a) != F.col(b), F.lit(False))

    cond = (differ("requested_year", "payload_year") | differ("requested_year", "aired_year")
            | differ("payload_year", "aired_year"))
    return rows.where(cond).select("mal_id", "requested_year", "payload_year", "aired_year")


def bridge_json_mismatch(cat: Catalog) -> DataFrame:
    """Titles whose genre pairs differ from the genre ids in their stored genres JSON."""
    json_ids = F.array_distinct(F.transform(
        F.from_json("genres_json", "array<struct<mal_id:bigint>>"), lambda e: e["mal_id"]))
    titles = cat["anime"].select("mal_id", F.array_sort(json_ids).alias("j"))
    bridges = (cat["anime_genres"].groupBy(F.col("anime_id").alias("mal_id"))
               .agg(F.array_sort(F.collect_set("genre_id")).alias("b")))
    rows = titles.join(bridges, "mal_id", "left") \
        .withColumn("b", F.coalesce("b", F.array().cast("array<bigint>"))) \
        .withColumn("j", F.coalesce("j", F.array().cast("array<bigint>")))
    return rows.where(F.col("j") != F.col("b")).select(
        "mal_id", F.size("j").alias("json_genres"), F.size("b").alias("bridge_genres"),
        F.size(F.array_except("b", "j")).alias("extra"))


def studio_share(cat: Catalog) -> DataFrame:
    """Distinct stored titles per studio and their share of all stored titles."""
    total = cat["anime"].agg(F.count(F.lit(1)).alias("_total"))
    per = (cat["anime_studios"].where(F.col("studio_id").isNotNull())
           .groupBy("studio_id").agg(F.min("name").alias("name"),
                                     F.count_distinct("anime_id").alias("title_count")))
    return (per.crossJoin(total)
            .select("studio_id", "name", "title_count",
                    (F.col("title_count") / F.col("_total")).alias("share"))
            .orderBy(F.desc("title_count"), "studio_id"))


def score_drift(versions: DataFrame) -> DataFrame:
    """Titles with several accepted versions: versions, distinct scores, score range."""
    return (versions.where(F.col("mal_id").isNotNull()).groupBy("mal_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("score").alias("distinct_scores"),
                 F.min("score").alias("min_score"), F.max("score").alias("max_score"))
            .where(F.col("versions") > 1))


def season_turnover(listed: DataFrame, seasons: DataFrame) -> DataFrame:
    """Titles per season that are new, continue from the season before or return after a break.

    ``listed`` has a row (year, season, mal_id) for each title in a season, repeats
    allowed; ``seasons`` has the (year, season) to report, also those without titles.
    """
    number = F.col("year") * len(SEASONS) + season_ordinal(F.col("season"))
    places = listed.where("mal_id is not null").distinct().withColumn("_number", number)
    before = F.lag("_number").over(Window.partitionBy("mal_id").orderBy("_number"))
    placed = places.withColumn("_gap", F.col("_number") - before)
    counts = placed.groupBy("year", "season").agg(
        F.count("*").alias("titles"), F.count_if(F.col("_gap").isNull()).alias("new_titles"),
        F.count_if(F.col("_gap") == 1).alias("continuing_titles"), F.count_if(F.col("_gap") > 1).alias("returning_titles"))
    return seasons.select("year", "season").distinct().join(counts, ["year", "season"], "left").na.fill(0, counts.columns[2:])


def all_reports(cat: Catalog, stop_words: DataFrame, year: int = 2024, theme: str = "Isekai") -> DataFrame:
    """Every ranking and trend in one table: report, rank, label, total and aired_from.

    The reports are planned together, so Spark reads what they share once. Each is
    numbered in its own order; it has at most a row for each tag, season or year.
    """
    def listed(name: str, rows: DataFrame, label, total, order, aired_from=F.lit(None)) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*order)).cast("int")
        return rows.select(F.lit(name).alias("report"), rank.alias("rank"), label.cast("string").alias("label"),
                           total.cast("long").alias("total"), aired_from.cast("string").alias("aired_from"))

    c, nothing = F.col, F.lit(None)
    words = W.top_title_words(W.title_tokens(W.effective_title(cat["anime"]), stop_words))
    by_total = lambda name, key: [F.desc("total"), name, key]
    parts = [
        listed("top_genres", top_genres(cat), c("name"), c("count"), [F.desc("count"), "name", "genre_id"]),
        listed("genres_in_year", genres_in_year(cat, year), c("genre_name"), c("total"), by_total("genre_name", "genre_id")),
        listed("themes_in_year", themes_in_year(cat, year), c("theme_name"), c("total"), by_total("theme_name", "theme_id")),
        listed("theme_count_in_year", theme_count_in_year(cat, theme, year), c("theme_name"), c("total"),
               by_total("theme_name", "theme_id")),
        listed("titles_in_year", titles_in_year(cat, year), nothing, c("total"), ["total"]),
        listed("theme_trend_by_year", theme_trend_by_year(cat, theme), c("year"), c("title_count"), [c("year").asc_nulls_first()]),
        listed("theme_trend_by_season", theme_trend_by_season(cat, theme), F.concat_ws(" ", "year", "season"), c("title_count"),
               ["year", "season"]),
        listed("genres_with_theme", genres_with_theme(cat, theme), c("genre_name"), c("title_count"),
               [F.desc("title_count"), "genre_name"]),
        listed("earliest_with_theme", earliest_with_theme(cat, theme), c("title"), nothing, ["rank"], c("aired_from")),
        listed("top_title_words", words, c("word"), c("count"), ["rank"]),
    ]
    return reduce(DataFrame.unionByName, parts)


WEEKDAYS = ("Mondays", "Tuesdays", "Wednesdays", "Thursdays", "Fridays", "Saturdays", "Sundays")


def broadcast_schedule(cat: Catalog) -> DataFrame:
    """When each title first goes on air, and its weekly slot in UTC.

    The stored day, time and zone say what clocks in that zone show. The first
    broadcast is on the first such weekday on or after the UTC date of
    aired_from. Titles without a known day, time, zone or date give no row.
    """
    zones = sorted(available_timezones())
    slots = (cat["anime_broadcast"].where(F.col("day").isin(*WEEKDAYS) & F.col("timezone").isin(zones)
                                          & F.col("time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"))
             .join(cat["anime_aired_schedule"].where("aired_from is not null").select("anime_id", "aired_from"), "anime_id"))
    numbered = F.array(*map(F.lit, WEEKDAYS))
    weekday = lambda days: F.pmod(days + 3, F.lit(7))  # 1970-01-01 was a Thursday
    days = lambda instant: F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("long")
    aired = days(F.col("aired_from"))
    first_day = aired + F.pmod(F.array_position(numbered, F.col("day")) - 1 - weekday(aired), F.lit(7))
    minutes = F.substring("time", 1, 2).cast("long") * 60 + F.substring("time", 4, 2).cast("long")
    shown = F.timestamp_seconds(first_day * 86_400 + minutes * 60)
    slots = slots.select("anime_id", F.to_utc_timestamp(shown, F.col("timezone")).alias("first_broadcast"))
    minute = F.pmod(F.floor(F.unix_seconds("first_broadcast") / 60), F.lit(1440))
    return (cat["anime"].select("mal_id", "season_id").join(slots.withColumnRenamed("anime_id", "mal_id"), "mal_id")
            .select("mal_id", "season_id", "first_broadcast",
                    F.get(numbered, weekday(days(F.col("first_broadcast"))).cast("int")).alias("utc_day"),
                    F.format_string("%02d:%02d", F.floor(minute / 60).cast("int"), (minute % 60).cast("int")).alias("utc_time")))
