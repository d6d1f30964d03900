-- The catalogue of accepted records in DuckDB SQL, after completeness.sql.
-- Builds: records (assembled records of usable deliveries with validation),
-- titles (first accepted version of each mal_id), pairs (title-tag pairs),
-- aired (air start of each stored title), seasons and tag_dims (first fetch wins).
CREATE OR REPLACE TEMP TABLE records AS
WITH chosen AS (
  SELECT f.*, s.n,
         row_number() OVER (PARTITION BY f.batch_id, f.media_type, f.year, f.season, f.page
                            ORDER BY f.fetched_at, f.page_id) AS rn
  FROM flags f JOIN status s USING (batch_id, media_type, year, season)
  WHERE NOT f.failed AND s.usable AND f.page BETWEEN 1 AND s.n
), elems AS (
  SELECT batch_id, media_type, year, season, page,
         unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec,
         unnest(generate_series(0, CAST(json_array_length(json_extract(body, '$.data')) AS BIGINT) - 1)) AS pos
  FROM chosen WHERE rn = 1 AND has_data
), checked AS (
  SELECT e.*,
    coalesce(json_type(rec, '$.mal_id') IN ('BIGINT', 'UBIGINT'), false) AS ok_mal_id,
    coalesce(json_type(rec, '$.genres') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.genres') AS JSON[]),
      lambda x: coalesce(json_type(x, '$.mal_id') IN ('BIGINT', 'UBIGINT'), false))), true), false) AS ok_genres,
    coalesce(json_type(rec, '$.explicit_genres') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.explicit_genres') AS JSON[]),
      lambda x: coalesce(json_type(x, '$.mal_id') IN ('BIGINT', 'UBIGINT'), false))), true), false)
      AS ok_explicit_genres,
    coalesce(json_type(rec, '$.themes') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.themes') AS JSON[]),
      lambda x: coalesce(json_type(x, '$.mal_id') IN ('BIGINT', 'UBIGINT'), false))), true), false) AS ok_themes,
    coalesce(json_type(rec, '$.demographics') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.demographics') AS JSON[]),
      lambda x: coalesce(json_type(x, '$.mal_id') IN ('BIGINT', 'UBIGINT'), false))), true), false)
      AS ok_demographics,
    coalesce(json_type(rec, '$.studios') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.studios') AS JSON[]), lambda x: coalesce(json_type(x) = 'OBJECT', false))),
      true), false) AS ok_studios,
    coalesce(json_type(rec, '$.producers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(rec, '$.producers') AS JSON[]), lambda x: coalesce(json_type(x) = 'OBJECT', false))),
      true), false) AS ok_producers,
    (json_extract(rec, '$.broadcast') IS NULL OR json_type(rec, '$.broadcast') = 'OBJECT') AS ok_broadcast,
    (json_extract(rec, '$.aired') IS NULL OR json_type(rec, '$.aired') = 'OBJECT') AS ok_aired
  FROM elems e
), flagged AS (
  SELECT *, (ok_mal_id AND ok_genres AND ok_explicit_genres AND ok_themes AND ok_demographics
             AND ok_studios AND ok_producers AND ok_broadcast AND ok_aired) AS valid
  FROM checked
)
SELECT f.*, r.started_at,
       CASE f.season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2 WHEN 'summer' THEN 3
                     WHEN 'fall' THEN 4 END AS season_ordinal,
       bool_and(valid) OVER (PARTITION BY f.batch_id, f.media_type, f.year, f.season) AS accepted
FROM flagged f JOIN crawl_runs r USING (batch_id);

CREATE OR REPLACE TEMP TABLE titles AS
SELECT * EXCLUDE (rn) FROM (
  SELECT CAST(rec ->> '$.mal_id' AS BIGINT) AS mal_id,
         CAST(year AS BIGINT) * 10 + season_ordinal AS season_id,
         CASE WHEN json_type(rec, '$.title') = 'VARCHAR' THEN rec ->> '$.title' END AS title,
         CASE WHEN json_type(rec, '$.title_english') = 'VARCHAR' THEN rec ->> '$.title_english' END
           AS title_english,
         CASE WHEN json_type(rec, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              THEN TRY_CAST(rec ->> '$.score' AS DOUBLE) END AS score,
         CASE WHEN json_type(rec, '$.scored_by') IN ('BIGINT', 'UBIGINT')
              THEN CAST(rec ->> '$.scored_by' AS BIGINT) END AS scored_by,
         CASE WHEN json_type(rec, '$.year') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(rec ->> '$.year' AS INTEGER) END AS year,
         rec,
         row_number() OVER (PARTITION BY CAST(rec ->> '$.mal_id' AS BIGINT)
                            ORDER BY started_at, batch_id, year, season_ordinal, media_type, page, pos)
           AS rn
  FROM records WHERE accepted)
WHERE rn = 1;

CREATE OR REPLACE TEMP TABLE pairs AS
SELECT DISTINCT k.kind, CAST(r.rec ->> '$.mal_id' AS BIGINT) AS anime_id,
       CAST(t ->> '$.mal_id' AS BIGINT) AS tag_id
FROM records r,
     (VALUES ('genres'), ('explicit_genres'), ('themes'), ('demographics')) AS k(kind),
     unnest(CAST(json_extract(r.rec, '$.' || k.kind) AS JSON[])) AS u(t)
WHERE r.accepted;

CREATE OR REPLACE TEMP TABLE aired AS
SELECT mal_id AS anime_id,
       CASE WHEN json_type(rec, '$.aired.from') <> 'VARCHAR' THEN NULL
            WHEN regexp_full_match(rec ->> '$.aired.from', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST((rec ->> '$.aired.from') || 'T00:00:00+00:00' AS TIMESTAMPTZ)
            ELSE TRY_CAST(rec ->> '$.aired.from' AS TIMESTAMPTZ) END AS aired_from
FROM titles;

CREATE OR REPLACE TEMP TABLE seasons AS
SELECT DISTINCT CAST(year AS BIGINT) * 10 + CASE season WHEN 'winter' THEN 1 WHEN 'spring' THEN 2
                WHEN 'summer' THEN 3 WHEN 'fall' THEN 4 END AS id, year, season
FROM status WHERE usable;

CREATE OR REPLACE TEMP TABLE tag_dims AS
SELECT kind, mal_id, name, url, count FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, mal_id
                               ORDER BY fetched_at NULLS LAST, name NULLS LAST, url NULLS LAST) AS rn
  FROM tag_lists WHERE mal_id IS NOT NULL)
WHERE rn = 1
