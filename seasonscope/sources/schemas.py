"""Declared schemas of the landed input tables and of the catalogue."""

from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_kind", T.StringType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("resumes_batch_id", T.LongType()),
    T.StructField("requested_paths", T.ArrayType(T.StringType())),
])

FAILURE_LEDGER = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("aiohttp_error", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("data", T.StringType()),
])

SEASON_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

TAG_LISTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("mal_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

INPUT_TABLES = {
    "listing_pages": LISTING_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "failure_ledger": FAILURE_LEDGER,
    "season_snapshots": SEASON_SNAPSHOTS,
    "tag_lists": TAG_LISTS,
    "stop_words": STOP_WORDS,
}

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*cols):
    return T.StructType([T.StructField(n, t) for n, t in cols])


_TAG_DIM = _struct(("mal_id", _L), ("name", _S), ("url", _S), ("count", _L))

# The fourteen catalogue tables. Every table also carries ``batch_id``, the
# load that stored the row; bridge and child tables carry a row ``id``.
CATALOG = {
    "seasons": _struct(("id", _L), ("year", _I), ("season", _S)),
    "anime": _struct(
        ("mal_id", _L), ("season_id", _L), ("url", _S), ("approved", _I), ("title", _S),
        ("title_english", _S), ("title_japanese", _S), ("aired_json", _S), ("rating", _S),
        ("season", _S), ("year", _I), ("broadcast_json", _S), ("studios_json", _S),
        ("genres_json", _S), ("explicit_genres_json", _S), ("themes_json", _S),
        ("demographics_json", _S), ("score", _D), ("scored_by", _L), ("source", _S)),
    "genres": _TAG_DIM,
    "explicit_genres": _TAG_DIM,
    "themes": _TAG_DIM,
    "demographics": _TAG_DIM,
    "anime_genres": _struct(("id", _L), ("anime_id", _L), ("genre_id", _L)),
    "anime_explicit_genres": _struct(("id", _L), ("anime_id", _L), ("explicit_genre_id", _L)),
    "anime_themes": _struct(("id", _L), ("anime_id", _L), ("theme_id", _L)),
    "anime_demographics": _struct(("id", _L), ("anime_id", _L), ("demographic_id", _L)),
    "anime_broadcast": _struct(("id", _L), ("anime_id", _L), ("day", _S), ("time", _S),
                               ("timezone", _S), ("string_text", _S)),
    "anime_studios": _struct(("id", _L), ("anime_id", _L), ("studio_id", _L), ("type", _S),
                             ("name", _S), ("url", _S)),
    "anime_producers": _struct(("id", _L), ("anime_id", _L), ("producer_id", _L), ("type", _S),
                               ("name", _S), ("url", _S)),
    "anime_aired_schedule": _struct(("id", _L), ("anime_id", _L), ("aired_from", _TS),
                                    ("aired_to", _TS), ("string_text", _S)),
}
