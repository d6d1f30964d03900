"""Jobs over the catalogue built from landed pages: loading steps and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES, CATALOG_TABLES, TAG_KINDS
from seasonscope.operators import load as L
from seasonscope.operators import reports as Q
from seasonscope.operators import text as T
from seasonscope.operators.runs import DELIVERY
from seasonscope.plans.build import Build
from seasonscope.plans.sqltext import CATALOGUE_SQL
from seasonscope.sources import tables

# DuckDB statements of catalogue results, built on catalogue.sql, used as tests.
LOAD_TITLES_KEYS_SQL = CATALOGUE_SQL + """;
SELECT mal_id, season_id, title, title_english, score, scored_by, year FROM titles"""
LOAD_BRIDGES_SQL = CATALOGUE_SQL + ";\nSELECT kind, anime_id, tag_id FROM pairs"
TOP_GENRES_SQL = CATALOGUE_SQL + """;
SELECT p.tag_id AS genre_id, d.name, count(*) AS count
FROM pairs p JOIN tag_dims d ON d.kind = 'genres' AND d.mal_id = p.tag_id
WHERE p.kind = 'genres' GROUP BY ALL"""
GENRES_IN_YEAR_SQL = CATALOGUE_SQL + """;
SELECT p.tag_id AS genre_id, d.name AS genre_name, count(*) AS total
FROM aired a JOIN pairs p ON p.kind = 'genres' AND p.anime_id = a.anime_id
     JOIN tag_dims d ON d.kind = 'genres' AND d.mal_id = p.tag_id
WHERE a.aired_from >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND a.aired_from < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL"""
TITLES_IN_YEAR_SQL = CATALOGUE_SQL + """;
SELECT count(*) AS total FROM aired
WHERE aired_from >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND aired_from < TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

_ISEKAI = """
CREATE OR REPLACE TEMP TABLE themed AS
SELECT DISTINCT p.anime_id FROM pairs p JOIN tag_dims d ON d.kind = 'themes' AND d.mal_id = p.tag_id
WHERE p.kind = 'themes' AND d.name = 'Isekai'"""
_IN_2024 = """a.aired_from >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND a.aired_from < TIMESTAMPTZ '2025-01-01 00:00:00+00'"""
THEMES_IN_YEAR_SQL = CATALOGUE_SQL + f""";
SELECT p.tag_id AS theme_id, d.name AS theme_name, count(*) AS total
FROM aired a JOIN pairs p ON p.kind = 'themes' AND p.anime_id = a.anime_id
     JOIN tag_dims d ON d.kind = 'themes' AND d.mal_id = p.tag_id
WHERE {_IN_2024}
GROUP BY ALL"""
THEME_COUNT_IN_YEAR_SQL = THEMES_IN_YEAR_SQL + "\nHAVING d.name = 'Isekai'"
THEME_SHARE_IN_YEAR_SQL = CATALOGUE_SQL + f""";
WITH t AS (
  SELECT count(*) AS n FROM aired a JOIN pairs p ON p.kind = 'themes' AND p.anime_id = a.anime_id
       JOIN tag_dims d ON d.kind = 'themes' AND d.mal_id = p.tag_id
  WHERE {_IN_2024} AND d.name = 'Isekai'),
y AS (SELECT count(*) AS n FROM aired a WHERE {_IN_2024})
SELECT t.n AS theme_total, y.n AS year_total,
       CASE WHEN y.n = 0 THEN NULL ELSE t.n / y.n END AS share
FROM t, y"""
THEME_TREND_BY_YEAR_SQL = CATALOGUE_SQL + ";" + _ISEKAI + """;
SELECT strftime(timezone('UTC', a.aired_from), '%Y') AS year, count(DISTINCT a.anime_id) AS title_count
FROM aired a JOIN themed t USING (anime_id)
GROUP BY ALL"""
THEME_TREND_BY_SEASON_SQL = CATALOGUE_SQL + ";" + _ISEKAI + """;
SELECT s.year, s.season, count(DISTINCT ti.mal_id) AS title_count
FROM titles ti JOIN themed t ON t.anime_id = ti.mal_id JOIN seasons s ON s.id = ti.season_id
GROUP BY ALL"""
GENRES_WITH_THEME_SQL = CATALOGUE_SQL + ";" + _ISEKAI + """;
SELECT d.name AS genre_name, count(DISTINCT p.anime_id) AS title_count
FROM pairs p JOIN themed t USING (anime_id)
     JOIN tag_dims d ON d.kind = 'genres' AND d.mal_id = p.tag_id
WHERE p.kind = 'genres'
GROUP BY ALL"""
EARLIEST_WITH_THEME_SQL = CATALOGUE_SQL + ";" + _ISEKAI + """;
SELECT CAST(row_number() OVER (ORDER BY aired_from NULLS FIRST, mal_id) AS INTEGER) AS rank,
       mal_id, title, aired_from
FROM (SELECT ti.mal_id, ti.title,
             CASE WHEN json_type(ti.rec, '$.aired.from') = 'VARCHAR'
                  THEN ti.rec ->> '$.aired.from' END AS aired_from
      FROM titles ti JOIN themed t ON t.anime_id = ti.mal_id)
ORDER BY rank LIMIT 10"""
SEASON_DIMENSION_SQL = CATALOGUE_SQL + ";\nSELECT id, year, season FROM seasons"
TAG_COOCCURRENCE_SQL = CATALOGUE_SQL + """;
SELECT a.kind AS kind_a, a.tag_id AS tag_id_a, b.kind AS kind_b, b.tag_id AS tag_id_b,
       count(*) AS title_count
FROM pairs a JOIN pairs b ON a.anime_id = b.anime_id
 AND (a.kind < b.kind OR (a.kind = b.kind AND a.tag_id < b.tag_id))
GROUP BY ALL"""
YEAR_MISMATCHES_SQL = CATALOGUE_SQL + """;
SELECT mal_id, requested_year, payload_year, aired_year FROM (
  SELECT ti.mal_id, CAST(ti.season_id // 10 AS INTEGER) AS requested_year, ti.year AS payload_year,
         CAST(year(timezone('UTC', a.aired_from)) AS INTEGER) AS aired_year
  FROM titles ti LEFT JOIN aired a ON a.anime_id = ti.mal_id)
WHERE coalesce(requested_year <> payload_year, false) OR coalesce(requested_year <> aired_year, false)
   OR coalesce(payload_year <> aired_year, false)"""

LOAD_BROADCAST_SQL = CATALOGUE_SQL + """;
SELECT mal_id AS anime_id,
       CASE WHEN json_type(rec, '$.broadcast.day') = 'VARCHAR' THEN rec ->> '$.broadcast.day' END AS day,
       CASE WHEN json_type(rec, '$.broadcast.time') = 'VARCHAR' THEN rec ->> '$.broadcast.time' END AS time,
       CASE WHEN json_type(rec, '$.broadcast.timezone') = 'VARCHAR'
            THEN rec ->> '$.broadcast.timezone' END AS timezone,
       CASE WHEN json_type(rec, '$.broadcast.string') = 'VARCHAR'
            THEN rec ->> '$.broadcast.string' END AS string_text
FROM titles"""


def _load_companies_sql(kind: str, id_col: str) -> str:
    return CATALOGUE_SQL + f""";
SELECT mal_id AS anime_id, CAST(i - 1 AS INTEGER) AS idx,
       CASE WHEN json_type(c, '$.mal_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(c ->> '$.mal_id' AS BIGINT) END AS {id_col},
       CASE WHEN json_type(c, '$.type') = 'VARCHAR' THEN c ->> '$.type' END AS type,
       CASE WHEN json_type(c, '$.name') = 'VARCHAR' THEN c ->> '$.name' END AS name,
       CASE WHEN json_type(c, '$.url') = 'VARCHAR' THEN c ->> '$.url' END AS url
FROM (SELECT *, unnest(CAST(json_extract(rec, '$.{kind}') AS JSON[])) AS c,
             unnest(generate_series(1, CAST(json_array_length(json_extract(rec, '$.{kind}')) AS BIGINT))) AS i
      FROM titles)"""


LOAD_STUDIOS_SQL = _load_companies_sql("studios", "studio_id")
LOAD_PRODUCERS_SQL = _load_companies_sql("producers", "producer_id")
SAMPLE_TITLES_SQL = CATALOGUE_SQL + """;
SELECT mal_id, title FROM titles ORDER BY md5('0|' || CAST(mal_id AS VARCHAR)), mal_id LIMIT 20"""

# White space as Python defines it: Unicode White_Space plus U+001C..U+001F.
_WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
       "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")
_EFFECTIVE = CATALOGUE_SQL + f""";
CREATE OR REPLACE TEMP TABLE effective AS
SELECT mal_id, CASE WHEN regexp_matches(coalesce(title_english, ''), '[^{_WS[1:-1]}]')
                    THEN title_english ELSE title END AS effective
FROM titles;
CREATE OR REPLACE TEMP TABLE tokens AS
SELECT mal_id, CAST(i - 1 AS INTEGER) AS pos, w AS word FROM (
  SELECT mal_id, unnest(ws) AS w, unnest(generate_series(1, CAST(len(ws) AS BIGINT))) AS i
  FROM (SELECT mal_id, CASE WHEN t = '' THEN [] ELSE regexp_split_to_array(t, '{_WS}+') END AS ws
        FROM (SELECT mal_id, regexp_replace(regexp_replace(lower(effective), '[^a-z{_WS[1:-1]}]', '', 'g'),
                                            '^{_WS}+|{_WS}+$', '', 'g') AS t
              FROM effective WHERE effective IS NOT NULL AND effective <> '')))
WHERE length(w) > 1 AND w NOT IN (SELECT word FROM stop_words)"""
EFFECTIVE_TITLE_SQL = _EFFECTIVE + """;
SELECT mal_id, effective FROM effective WHERE effective IS NOT NULL AND effective <> ''"""
TITLE_TOKENS_SQL = _EFFECTIVE + ";\nSELECT mal_id, pos, word FROM tokens"
TOP_TITLE_WORDS_SQL = _EFFECTIVE + """;
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_mal_id, first_pos) AS INTEGER) AS rank,
       word, n AS count
FROM (SELECT word, count(*) AS n, arg_min(mal_id, (mal_id, pos)) AS first_mal_id,
             arg_min(pos, (mal_id, pos)) AS first_pos
      FROM tokens GROUP BY word)
ORDER BY rank LIMIT 30"""
BRIDGE_JSON_MISMATCH_SQL = CATALOGUE_SQL + """;
WITH j AS (
  SELECT mal_id, list_sort(list_distinct(list_transform(CAST(json_extract(rec, '$.genres') AS JSON[]),
                                                        lambda x: CAST(x ->> '$.mal_id' AS BIGINT)))) AS js
  FROM titles),
b AS (SELECT anime_id AS mal_id, list_sort(list(DISTINCT tag_id)) AS bs
      FROM pairs WHERE kind = 'genres' GROUP BY anime_id)
SELECT j.mal_id, CAST(len(j.js) AS INTEGER) AS json_genres,
       CAST(len(coalesce(b.bs, [])) AS INTEGER) AS bridge_genres,
       CAST(len(list_filter(coalesce(b.bs, []), lambda x: NOT list_contains(j.js, x))) AS INTEGER) AS extra
FROM j LEFT JOIN b USING (mal_id)
WHERE j.js <> coalesce(b.bs, [])"""
ORPHAN_REFERENCES_SQL = CATALOGUE_SQL + """;
SELECT CASE p.kind WHEN 'genres' THEN 'anime_genres' WHEN 'themes' THEN 'anime_themes'
                   WHEN 'demographics' THEN 'anime_demographics'
                   ELSE 'anime_explicit_genres' END AS table_name,
       CASE p.kind WHEN 'genres' THEN 'genre_id' WHEN 'themes' THEN 'theme_id'
                   WHEN 'demographics' THEN 'demographic_id' ELSE 'explicit_genre_id' END AS column_name,
       p.tag_id AS value, count(*) AS rows
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM tag_dims d WHERE d.kind = p.kind AND d.mal_id = p.tag_id)
GROUP BY ALL
UNION ALL
SELECT 'anime', 'season_id', season_id, count(*) FROM titles
WHERE season_id IS NOT NULL AND season_id NOT IN (SELECT id FROM seasons) GROUP BY ALL"""
APPROX_THEME_TREND_BY_YEAR_SQL = THEME_TREND_BY_YEAR_SQL.replace(
    "count(DISTINCT a.anime_id) AS title_count", "CAST(count(DISTINCT a.anime_id) AS DOUBLE) AS approx_title_count")

LOAD_AIRED_SQL = CATALOGUE_SQL + """;
SELECT mal_id AS anime_id,
       CAST(timezone('UTC', CASE WHEN json_type(rec, '$.aired.from') <> 'VARCHAR' THEN NULL
            WHEN regexp_full_match(rec ->> '$.aired.from', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST((rec ->> '$.aired.from') || 'T00:00:00+00:00' AS TIMESTAMPTZ)
            ELSE TRY_CAST(rec ->> '$.aired.from' AS TIMESTAMPTZ) END) AS TIMESTAMP) AS aired_from,
       CAST(timezone('UTC', CASE WHEN json_type(rec, '$.aired.to') <> 'VARCHAR' THEN NULL
            WHEN regexp_full_match(rec ->> '$.aired.to', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST((rec ->> '$.aired.to') || 'T00:00:00+00:00' AS TIMESTAMPTZ)
            ELSE TRY_CAST(rec ->> '$.aired.to' AS TIMESTAMPTZ) END) AS TIMESTAMP) AS aired_to,
       CASE WHEN json_type(rec, '$.aired.string') = 'VARCHAR' THEN rec ->> '$.aired.string' END
         AS string_text
FROM titles"""
APPROX_DISTINCT_TITLES_PER_SEASON_SQL = CATALOGUE_SQL + """;
SELECT s.year, s.season,
       CAST(count(DISTINCT CASE WHEN json_type(r.rec, '$.mal_id') IN ('BIGINT', 'UBIGINT')
                                THEN CAST(r.rec ->> '$.mal_id' AS BIGINT) END) AS DOUBLE) AS approx_titles,
       s.deliveries
FROM (SELECT year, season, count(*) AS deliveries FROM status WHERE usable GROUP BY ALL) s
     LEFT JOIN records r USING (year, season)
GROUP BY ALL"""

# DuckDB statement of the tag dimensions (first fetch wins), used as a test.
TAG_DIMENSIONS_SQL = """
SELECT kind, mal_id, name, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, mal_id
                               ORDER BY fetched_at NULLS LAST, name NULLS LAST,
                                        url NULLS LAST) AS rn
  FROM tag_lists WHERE mal_id IS NOT NULL)
WHERE rn = 1
"""


def season_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One id per requested (year, season) of usable deliveries."""
    return L.season_rows(Build(spark, source_dir).usable)


def load_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first accepted version of each title by arrival (its key columns shown)."""
    return L.title_rows(Build(spark, source_dir).winners).select(
        "mal_id", "season_id", "title", "title_english", "score", "scored_by", "genres_json",
        "year")


def load_bridges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct title-tag pairs over all accepted versions, for the four tag kinds."""
    return Build(spark, source_dir).pairs


def load_tag_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag vocabularies per kind; the earliest fetch wins per id."""
    return L.tag_dimension_rows(tables.tag_lists(spark, source_dir))


def _child(spark, source_dir, table, children):
    return Build(spark, source_dir, children=children).child(table)


def load_broadcast(spark: SparkSession, source_dir: str, children: str = "once") -> DataFrame:
    return _child(spark, source_dir, "anime_broadcast", children)


def load_aired(spark: SparkSession, source_dir: str, children: str = "once") -> DataFrame:
    return _child(spark, source_dir, "anime_aired_schedule", children)


def _companies(spark, source_dir, kind, children):
    b = Build(spark, source_dir, children=children)
    source = b.winners if children == "once" else b.parsed
    from seasonscope.operators import normalize as N
    id_col = "studio_id" if kind == "studios" else "producer_id"
    return N.explode_companies(source, kind, []).select(
        "anime_id", "idx", id_col, "type", "name", "url")


def load_studios(spark: SparkSession, source_dir: str, children: str = "once") -> DataFrame:
    return _companies(spark, source_dir, "studios", children)


def load_producers(spark: SparkSession, source_dir: str, children: str = "once") -> DataFrame:
    return _companies(spark, source_dir, "producers", children)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null foreign keys without a parent row, with the number of referring rows."""
    cat = Build(spark, source_dir).tables
    checks = [("anime", "season_id", cat["seasons"].select(F.col("id").alias("_k")))]
    titles = cat["anime"].select(F.col("mal_id").alias("_k"))
    for table in [BRIDGES[k][0] for k in TAG_KINDS] + ["anime_broadcast", "anime_studios",
                                                        "anime_producers", "anime_aired_schedule"]:
        checks.append((table, "anime_id", titles))
    for kind in TAG_KINDS:
        table, id_col = BRIDGES[kind]
        checks.append((table, id_col, cat[kind].select(F.col("mal_id").alias("_k"))))
    out = None
    for table, column, parent in checks:
        refs = cat[table].select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        part = (refs.join(parent, "_k", "left_anti").groupBy("_k")
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.col("_k").alias("value"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def scan_catalog(spark: SparkSession, source_dir: str, table: str = "anime",
                 columns=("mal_id", "title_english", "title")) -> DataFrame:
    """Chosen columns of one catalogue table, also registered as a temp view."""
    if table not in CATALOG_TABLES:
        raise ValueError(f"unknown catalogue table {table!r}")
    df = Build(spark, source_dir).tables[table]
    missing = [c for c in (columns or []) if c not in df.columns]
    if missing:
        raise ValueError(f"table {table} has no column(s) {missing}")
    out = df.select(*columns) if columns else df
    out.createOrReplaceTempView(table)
    return out


# ---- reports -------------------------------------------------------------

def _cat(spark, source_dir):
    return Build(spark, source_dir).tables


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.top_genres(_cat(spark, source_dir))


def genres_in_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return Q.genres_in_year(_cat(spark, source_dir), year)


def themes_in_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return Q.themes_in_year(_cat(spark, source_dir), year)


def theme_count_in_year(spark: SparkSession, source_dir: str, theme: str = "Isekai",
                        year: int = 2024) -> DataFrame:
    return Q.theme_count_in_year(_cat(spark, source_dir), theme, year)


def titles_in_year(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    return Q.titles_in_year(_cat(spark, source_dir), year)


def theme_share_in_year(spark: SparkSession, source_dir: str, theme: str = "Isekai",
                        year: int = 2024) -> DataFrame:
    return Q.theme_share_in_year(_cat(spark, source_dir), theme, year)


def theme_trend_by_year(spark: SparkSession, source_dir: str, theme: str = "Isekai",
                        year_basis: str = "aired") -> DataFrame:
    return Q.theme_trend_by_year(_cat(spark, source_dir), theme, year_basis)


def approx_theme_trend_by_year(spark: SparkSession, source_dir: str,
                               theme: str = "Isekai") -> DataFrame:
    return Q.approx_theme_trend_by_year(_cat(spark, source_dir), theme)


def theme_trend_by_season(spark: SparkSession, source_dir: str, theme: str = "Isekai") -> DataFrame:
    return Q.theme_trend_by_season(_cat(spark, source_dir), theme)


def genres_with_theme(spark: SparkSession, source_dir: str, theme: str = "Isekai") -> DataFrame:
    return Q.genres_with_theme(_cat(spark, source_dir), theme)


def earliest_with_theme(spark: SparkSession, source_dir: str, theme: str = "Isekai",
                        k: int = 10) -> DataFrame:
    return Q.earliest_with_theme(_cat(spark, source_dir), theme, k)


def sample_titles(spark: SparkSession, source_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    return Q.sample_titles(_cat(spark, source_dir), n, seed).select("mal_id", "title")


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.tag_cooccurrence(_cat(spark, source_dir))


def year_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.year_mismatches(_cat(spark, source_dir))


def bridge_json_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.bridge_json_mismatch(_cat(spark, source_dir))


def approx_distinct_titles_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct titles delivered per requested year and season, all runs."""
    b = Build(spark, source_dir)
    from seasonscope.functions import variant as V
    recs = b.assembled.select("year", "season", V.as_long(F.col("record.mal_id")).alias("mal_id"))
    approx = Q.approx_distinct(recs, ["year", "season"], "mal_id", "approx_titles")
    deliveries = b.usable.groupBy("year", "season").agg(F.count(F.lit(1)).alias("deliveries"))
    return (deliveries.join(approx, ["year", "season"], "left")
            .select("year", "season", F.coalesce("approx_titles", F.lit(0.0)).alias("approx_titles"),
                    "deliveries"))


# ---- title words ---------------------------------------------------------

def effective_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.effective_title(_cat(spark, source_dir)["anime"])


def title_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    eff = T.effective_title(_cat(spark, source_dir)["anime"])
    return T.title_tokens(eff, tables.stop_words(spark, source_dir))


def top_title_words(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    return T.top_title_words(title_tokens(spark, source_dir), k)


def studio_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of stored titles per studio, largest first; one studio can hold a large share."""
    return Q.studio_share(_cat(spark, source_dir))


def poll_score_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per title delivered more than once, how its score moved across accepted versions."""
    from seasonscope.operators import normalize as N
    return Q.score_drift(N.flatten_titles(Build(spark, source_dir).parsed))


def season_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested season, how many titles are new, continue or return; rejected deliveries do not count."""
    build = Build(spark, source_dir)
    rejected = build.validated.where(~F.col("accepted")).select(*DELIVERY).distinct()
    listed = build.parsed.select(F.col("req_year").alias("year"), F.col("req_season").alias("season"), "mal_id")
    return Q.season_turnover(listed, build.usable.join(rejected, DELIVERY, "left_anti"))


def stored_catalog(spark: SparkSession, catalog_dir: str):
    """The committed tables of a stored catalogue, as the mapping reports take.

    ``operators.reports`` and ``operators.text`` functions accept it directly,
    so reports read the stored tables instead of re-deriving them from pages.
    """
    from seasonscope.sources.catalog import CatalogStore
    return CatalogStore(spark, catalog_dir).tables()
