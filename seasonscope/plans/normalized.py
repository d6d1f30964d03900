"""Jobs that fan accepted records out into the catalogue row sets."""

from pyspark.sql import DataFrame, SparkSession

from seasonscope.operators import normalize as N
from seasonscope.plans.build import Build
from seasonscope.plans.sqltext import CATALOGUE_SQL

# DuckDB statements of the row sets over the accepted records of catalogue.sql.
_KEYS = """r.batch_id, r.media_type, r.year AS req_year, r.season AS req_season,
CAST(r.page AS INTEGER) AS page, CAST(r.pos AS INTEGER) AS pos"""


def _explode_tags_sql(kind: str, id_col: str) -> str:
    return CATALOGUE_SQL + f""";
SELECT {_KEYS}, CAST(i - 1 AS INTEGER) AS idx, CAST(r.rec ->> '$.mal_id' AS BIGINT) AS anime_id,
       CAST(t ->> '$.mal_id' AS BIGINT) AS {id_col}
FROM (SELECT *, unnest(CAST(json_extract(rec, '$.{kind}') AS JSON[])) AS t,
             unnest(generate_series(1, CAST(json_array_length(json_extract(rec, '$.{kind}')) AS BIGINT))) AS i
      FROM records WHERE accepted) r"""


EXPLODE_GENRES_SQL = _explode_tags_sql("genres", "genre_id")
EXPLODE_THEMES_SQL = _explode_tags_sql("themes", "theme_id")
EXPLODE_DEMOGRAPHICS_SQL = _explode_tags_sql("demographics", "demographic_id")
EXPLODE_EXPLICIT_GENRES_SQL = _explode_tags_sql("explicit_genres", "explicit_genre_id")


def _text(path: str) -> str:
    return f"CASE WHEN json_type(rec, '{path}') = 'VARCHAR' THEN rec ->> '{path}' END"


def _instant(path: str) -> str:
    """ISO text read as an instant; a bare date is midnight UTC."""
    return (f"CASE WHEN json_type(rec, '{path}') <> 'VARCHAR' THEN NULL "
            f"WHEN regexp_full_match(rec ->> '{path}', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST((rec ->> '{path}') || 'T00:00:00+00:00' AS TIMESTAMPTZ) "
            f"ELSE TRY_CAST(rec ->> '{path}' AS TIMESTAMPTZ) END")


def _int(path: str) -> str:
    return (f"CASE WHEN json_type(rec, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(rec ->> '{path}' AS BIGINT) END")


EXTRACT_BROADCAST_SQL = CATALOGUE_SQL + f""";
SELECT {_KEYS}, CAST(r.rec ->> '$.mal_id' AS BIGINT) AS anime_id,
       {_text('$.broadcast.day')} AS day, {_text('$.broadcast.time')} AS time,
       {_text('$.broadcast.timezone')} AS timezone, {_text('$.broadcast.string')} AS string_text
FROM records r WHERE accepted"""


def _explode_companies_sql(kind: str, id_col: str) -> str:
    return CATALOGUE_SQL + f""";
SELECT {_KEYS}, CAST(i - 1 AS INTEGER) AS idx, CAST(r.rec ->> '$.mal_id' AS BIGINT) AS anime_id,
       CASE WHEN json_type(c, '$.mal_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(c ->> '$.mal_id' AS BIGINT) END AS {id_col},
       CASE WHEN json_type(c, '$.type') = 'VARCHAR' THEN c ->> '$.type' END AS type,
       CASE WHEN json_type(c, '$.name') = 'VARCHAR' THEN c ->> '$.name' END AS name,
       CASE WHEN json_type(c, '$.url') = 'VARCHAR' THEN c ->> '$.url' END AS url
FROM (SELECT *, unnest(CAST(json_extract(rec, '$.{kind}') AS JSON[])) AS c,
             unnest(generate_series(1, CAST(json_array_length(json_extract(rec, '$.{kind}')) AS BIGINT))) AS i
      FROM records WHERE accepted) r"""


EXPLODE_STUDIOS_SQL = _explode_companies_sql("studios", "studio_id")
EXPLODE_PRODUCERS_SQL = _explode_companies_sql("producers", "producer_id")
NORMALIZE_CATALOG_SQL = CATALOGUE_SQL + """;
WITH a AS (SELECT * FROM records WHERE accepted),
c AS (
  SELECT count(*) AS n,
         sum(json_array_length(json_extract(rec, '$.explicit_genres'))) AS eg,
         sum(json_array_length(json_extract(rec, '$.themes'))) AS th,
         sum(json_array_length(json_extract(rec, '$.genres'))) AS ge,
         sum(json_array_length(json_extract(rec, '$.demographics'))) AS de,
         sum(json_array_length(json_extract(rec, '$.studios'))) AS st,
         sum(json_array_length(json_extract(rec, '$.producers'))) AS pr
  FROM a)
SELECT row_set, CAST(coalesce(row_count, 0) AS BIGINT) AS row_count FROM (
  SELECT 'anime' AS row_set, n AS row_count FROM c UNION ALL
  SELECT 'anime_explicit_genres', eg FROM c UNION ALL SELECT 'anime_themes', th FROM c UNION ALL
  SELECT 'anime_genres', ge FROM c UNION ALL SELECT 'anime_demographics', de FROM c UNION ALL
  SELECT 'anime_broadcast', n FROM c UNION ALL SELECT 'anime_studios', st FROM c UNION ALL
  SELECT 'anime_producers', pr FROM c UNION ALL SELECT 'anime_aired', n FROM c)"""


def _cast_pos(df: DataFrame) -> DataFrame:
    return df.withColumn("pos", df["pos"].cast("int"))


def flatten_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One twenty-column title row per accepted record."""
    return _cast_pos(N.flatten_titles(Build(spark, source_dir).parsed))


def explode_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_tags(Build(spark, source_dir).parsed, "genres"))


def explode_themes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_tags(Build(spark, source_dir).parsed, "themes"))


def explode_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_tags(Build(spark, source_dir).parsed, "demographics"))


def explode_explicit_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_tags(Build(spark, source_dir).parsed, "explicit_genres"))


def extract_broadcast(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.extract_broadcast(Build(spark, source_dir).parsed))


def explode_studios(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_companies(Build(spark, source_dir).parsed, "studios"))


def explode_producers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.explode_companies(Build(spark, source_dir).parsed, "producers"))


def extract_aired(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cast_pos(N.extract_aired(Build(spark, source_dir).parsed))


def normalize_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the nine row sets, from one pass over the records."""
    return N.normalize_counts(Build(spark, source_dir).parsed)

EXTRACT_AIRED_SQL = CATALOGUE_SQL + f""";
SELECT {_KEYS}, CAST(r.rec ->> '$.mal_id' AS BIGINT) AS anime_id,
       CAST(timezone('UTC', {_instant("$.aired.from")}) AS TIMESTAMP) AS aired_from,
       CAST(timezone('UTC', {_instant("$.aired.to")}) AS TIMESTAMP) AS aired_to,
       {_text('$.aired.string')} AS string_text
FROM records r WHERE accepted"""
