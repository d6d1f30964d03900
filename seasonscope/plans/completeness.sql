-- Usable deliveries and page manifests of landed listing pages, in DuckDB SQL.
-- A delivery is a listing requested by a crawl or poll run; its files are the
-- landed pages of that run and listing. Ends with four result tables:
-- manifest, status, record_counts and failures.
CREATE OR REPLACE TEMP TABLE deliveries AS
SELECT DISTINCT r.batch_id, r.media_type, r.status,
       CASE WHEN regexp_full_match(split_part(p, '/', 3), '[0-9]+')
            THEN TRY_CAST(split_part(p, '/', 3) AS INTEGER) END AS year,
       NULLIF(split_part(p, '/', 4), '') AS season
FROM crawl_runs r, unnest(r.requested_paths) AS t(p)
WHERE r.run_kind IN ('crawl', 'poll');

CREATE OR REPLACE TEMP TABLE flags AS
WITH files AS (
  SELECT page_id, batch_id, media_type, year, season, page, fetched_at,
         (http_status <> 200 OR doc IS NULL OR coalesce(json_type(doc), '') <> 'OBJECT') AS failed,
         doc AS body
  FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM listing_pages)
)
SELECT page_id, batch_id, media_type, year, season, page, fetched_at, failed,
       NOT failed AND coalesce(json_type(json_extract(body, '$.pagination')) = 'OBJECT', false)
         AS has_pagination,
       CASE WHEN NOT failed AND json_type(json_extract(body, '$.pagination.last_visible_page'))
                 IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(body, '$.pagination.last_visible_page') AS INTEGER) END
         AS last_visible_page,
       NOT failed AND coalesce(json_type(json_extract(body, '$.data')) = 'ARRAY', false) AS has_data,
       CASE WHEN NOT failed AND json_type(json_extract(body, '$.data')) = 'ARRAY'
            THEN json_array_length(json_extract(body, '$.data')) END AS records,
       body
FROM files;

CREATE OR REPLACE TEMP TABLE status AS
WITH heads AS (
  SELECT batch_id, media_type, year, season, last_visible_page,
         row_number() OVER (PARTITION BY batch_id, media_type, year, season
                            ORDER BY fetched_at, page_id) AS rn
  FROM flags WHERE page = 1 AND has_pagination
), sized AS (
  SELECT d.*, h.batch_id IS NOT NULL AS has_head,
         CASE WHEN h.batch_id IS NULL THEN 1 ELSE greatest(coalesce(h.last_visible_page, 1), 1) END AS n
  FROM deliveries d LEFT JOIN heads h
    ON h.rn = 1 AND d.batch_id = h.batch_id AND d.media_type = h.media_type
       AND d.year = h.year AND d.season = h.season
)
SELECT s.*,
       EXISTS (SELECT 1 FROM flags f WHERE f.batch_id = s.batch_id AND f.media_type = s.media_type
               AND f.year = s.year AND f.season = s.season AND f.page = 1 AND NOT f.failed)
         AS page1_landed,
       s.has_head AND NOT EXISTS (
         SELECT 1 FROM flags f WHERE f.batch_id = s.batch_id AND f.media_type = s.media_type
           AND f.year = s.year AND f.season = s.season AND NOT f.failed
           AND f.page BETWEEN 1 AND s.n AND NOT f.has_data) AS usable
FROM sized s;

CREATE OR REPLACE TEMP TABLE manifest AS
SELECT s.batch_id, s.media_type, s.year, s.season, CAST(g.page AS INTEGER) AS page,
       format('https://catalog.example.net/v4/seasons/{}/{}?page={}&filter={}',
              s.year, s.season, g.page, s.media_type) AS url,
       EXISTS (SELECT 1 FROM flags f WHERE f.batch_id = s.batch_id AND f.media_type = s.media_type
               AND f.year = s.year AND f.season = s.season AND f.page = g.page AND NOT f.failed)
         AS landed,
       s.status
FROM status s, generate_series(1, s.n) AS g(page);

CREATE OR REPLACE TEMP TABLE record_counts AS
WITH chosen AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.batch_id, f.media_type, f.year, f.season, f.page
                                 ORDER BY f.fetched_at, f.page_id) AS rn
  FROM flags f WHERE NOT f.failed
)
SELECT s.batch_id, s.media_type, s.year, s.season,
       CAST(coalesce(sum(c.records), 0) AS BIGINT) AS record_count
FROM status s LEFT JOIN chosen c
  ON c.rn = 1 AND c.batch_id = s.batch_id AND c.media_type = s.media_type AND c.year = s.year
     AND c.season = s.season AND c.page BETWEEN 1 AND s.n
WHERE s.usable
GROUP BY ALL;

CREATE OR REPLACE TEMP TABLE failures AS
SELECT batch_id, 'paginate' AS type, media_type, year, season, page, url, '' AS path
FROM manifest WHERE status = 'done' AND NOT landed
UNION ALL
SELECT batch_id, 'path', media_type, year, season, CAST(NULL AS INTEGER), '',
       format('/seasons/{}/{}', year, season)
FROM status s WHERE status = 'done' AND page1_landed
  AND (NOT usable OR EXISTS (
    SELECT 1 FROM flags f WHERE f.batch_id = s.batch_id AND f.media_type = s.media_type AND f.year = s.year
      AND f.season = s.season AND f.page = 1 AND NOT f.failed AND NOT f.has_pagination));
