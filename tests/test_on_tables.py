"""Jobs over the shared tables (sf0.01), checked against DuckDB statements and invariants."""

import os

import duckdb
import pytest

from seasonscope.plans import catalog, loading, normalized

TABLES = ["listing_pages", "crawl_runs", "tag_lists", "failure_ledger", "season_snapshots",
          "stop_words"]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def normal(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("job,sql", [
    (catalog.load_tag_dimensions, catalog.TAG_DIMENSIONS_SQL),
])
def test_matches_duckdb(spark, sf, duck, job, sql):
    df = job(spark, sf)
    expected = duck.execute(sql).fetchall()
    assert normal(tuple(r) for r in df.collect()) == normal(expected)


def run_script(con, script):
    """Run a multi-statement script and return the rows of its last statement."""
    text = "\n".join(line for line in script.splitlines() if not line.strip().startswith("--"))
    statements = [s for s in text.split(";") if s.strip()]
    for s in statements[:-1]:
        con.execute(s)
    return con.execute(statements[-1]).fetchall()


def project(job, cols):
    def run(spark, folder):
        return job(spark, folder).select(*cols)
    return run


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", [
    (project(catalog.load_titles, ["mal_id", "season_id", "title", "title_english", "score",
                                   "scored_by", "year"]), catalog.LOAD_TITLES_KEYS_SQL),
    (catalog.load_bridges, catalog.LOAD_BRIDGES_SQL),
    (catalog.top_genres, catalog.TOP_GENRES_SQL),
    (catalog.genres_in_year, catalog.GENRES_IN_YEAR_SQL),
    (catalog.titles_in_year, catalog.TITLES_IN_YEAR_SQL),
    (catalog.themes_in_year, catalog.THEMES_IN_YEAR_SQL),
    (catalog.theme_count_in_year, catalog.THEME_COUNT_IN_YEAR_SQL),
    (catalog.theme_share_in_year, catalog.THEME_SHARE_IN_YEAR_SQL),
    (catalog.theme_trend_by_year, catalog.THEME_TREND_BY_YEAR_SQL),
    (catalog.theme_trend_by_season, catalog.THEME_TREND_BY_SEASON_SQL),
    (catalog.genres_with_theme, catalog.GENRES_WITH_THEME_SQL),
    (catalog.earliest_with_theme, catalog.EARLIEST_WITH_THEME_SQL),
    (catalog.season_dimension, catalog.SEASON_DIMENSION_SQL),
    (catalog.tag_cooccurrence, catalog.TAG_COOCCURRENCE_SQL),
    (catalog.year_mismatches, catalog.YEAR_MISMATCHES_SQL),
    (catalog.load_broadcast, catalog.LOAD_BROADCAST_SQL),
    (catalog.load_aired, catalog.LOAD_AIRED_SQL),
    (normalized.extract_aired, normalized.EXTRACT_AIRED_SQL),
    (catalog.approx_distinct_titles_per_season, catalog.APPROX_DISTINCT_TITLES_PER_SEASON_SQL),
    (catalog.effective_title, catalog.EFFECTIVE_TITLE_SQL),
    (catalog.title_tokens, catalog.TITLE_TOKENS_SQL),
    (catalog.top_title_words, catalog.TOP_TITLE_WORDS_SQL),
    (catalog.bridge_json_mismatch, catalog.BRIDGE_JSON_MISMATCH_SQL),
    (catalog.orphan_references, catalog.ORPHAN_REFERENCES_SQL),
    (catalog.approx_theme_trend_by_year, catalog.APPROX_THEME_TREND_BY_YEAR_SQL),
    (catalog.load_studios, catalog.LOAD_STUDIOS_SQL),
    (catalog.load_producers, catalog.LOAD_PRODUCERS_SQL),
    (catalog.sample_titles, catalog.SAMPLE_TITLES_SQL),
    (normalized.explode_genres, normalized.EXPLODE_GENRES_SQL),
    (normalized.explode_themes, normalized.EXPLODE_THEMES_SQL),
    (normalized.explode_demographics, normalized.EXPLODE_DEMOGRAPHICS_SQL),
    (normalized.explode_explicit_genres, normalized.EXPLODE_EXPLICIT_GENRES_SQL),
    (normalized.extract_broadcast, normalized.EXTRACT_BROADCAST_SQL),
    (normalized.explode_studios, normalized.EXPLODE_STUDIOS_SQL),
    (normalized.explode_producers, normalized.EXPLODE_PRODUCERS_SQL),
    (normalized.normalize_catalog, normalized.NORMALIZE_CATALOG_SQL),
])
def test_completeness_matches_duckdb(spark, data_dir, job, sql, tables):
    folder = os.path.join(data_dir, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = run_script(con, sql) if ";" in sql else con.execute(sql).fetchall()
    assert normal(tuple(r) for r in job(spark, folder).collect()) == normal(expected)


def test_row_sets_agree(spark, sf):
    counts = {r.row_set: r.row_count for r in normalized.normalize_catalog(spark, sf).collect()}
    assert counts["anime"] == counts["anime_aired"] == counts["anime_broadcast"]
    assert counts["anime_themes"] == normalized.explode_themes(spark, sf).count()


def test_titles_unique_and_equal_to_load(spark, sf, tmp_path):
    lazy = catalog.load_titles(spark, sf)
    assert lazy.count() == lazy.select("mal_id").distinct().count()
    stored = loading.crawl_catalog_load(spark, sf, str(tmp_path / "cat"))
    assert {(r.mal_id, r.season_id) for r in lazy.collect()} == \
        {(r.mal_id, r.season_id) for r in stored.collect()}
