"""Constants shared by the jobs: season order, record keys and table names."""

# The four seasons of a year in calendar order; the ordinal is the position + 1.
SEASONS = ("winter", "spring", "summer", "fall")

# Media types a listing can be requested for.
MEDIA_TYPES = ("tv", "movie", "ova", "ona", "special")

# The twenty record keys that the catalogue keeps (in the source's order).
DEFAULT_KEYS = (
    "mal_id", "url", "approved", "title", "title_english", "title_japanese",
    "rating", "season", "year", "score", "scored_by", "source", "aired",
    "broadcast", "studios", "producers", "genres", "explicit_genres", "themes",
    "demographics",
)

# The four tag kinds; each has a dimension table and a bridge table.
TAG_KINDS = ("genres", "explicit_genres", "themes", "demographics")

# Bridge table and id column of each tag kind.
BRIDGES = {
    "genres": ("anime_genres", "genre_id"),
    "explicit_genres": ("anime_explicit_genres", "explicit_genre_id"),
    "themes": ("anime_themes", "theme_id"),
    "demographics": ("anime_demographics", "demographic_id"),
}

# Child tables: one row per record (broadcast, aired) or per array element.
CHILDREN = ("anime_broadcast", "anime_studios", "anime_producers", "anime_aired_schedule")

# The fourteen catalogue tables in creation order.
CATALOG_TABLES = (
    "seasons", "anime", "genres", "explicit_genres", "themes", "demographics",
    "anime_genres", "anime_explicit_genres", "anime_themes", "anime_demographics",
    "anime_broadcast", "anime_studios", "anime_producers", "anime_aired_schedule",
)

# Page URL of a listing request.
PAGE_URL = "https://catalog.example.net/v4/seasons/%d/%s?page=%d&filter=%s"

# Request path of a listing.
LISTING_PATH = "/seasons/%d/%s"

# Runs whose requested listings are crawled deliveries; replay runs re-fetch failures.
DELIVERY_RUN_KINDS = ("crawl", "poll")
