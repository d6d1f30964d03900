from seasonscope.operators import reports as Q
from seasonscope.plans import catalog


def pairs(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_genres(spark, small_source):
    assert pairs(catalog.top_genres(spark, small_source), "name", "count") == [
        ("Fantasy", 3), ("Action", 2), ("Comedy", 2)]


def test_year_reports_use_utc(spark, small_source):
    assert pairs(catalog.genres_in_year(spark, small_source, 2024), "genre_name", "total") == [
        ("Comedy", 2), ("Action", 1), ("Fantasy", 1)]
    assert pairs(catalog.themes_in_year(spark, small_source), "theme_name", "total") == [
        ("School", 2), ("Isekai", 1)]
    assert pairs(catalog.theme_count_in_year(spark, small_source), "theme_name", "total") == [
        ("Isekai", 1)]
    assert catalog.theme_count_in_year(spark, small_source, "isekai").count() == 0
    assert pairs(catalog.titles_in_year(spark, small_source), "total") == [(2,)]
    assert pairs(catalog.titles_in_year(spark, small_source, 1990), "total") == [(0,)]
    share = catalog.theme_share_in_year(spark, small_source).first()
    assert (share.theme_total, share.year_total, share.share) == (1, 2, 0.5)


def test_theme_trends(spark, small_source):
    assert pairs(catalog.theme_trend_by_year(spark, small_source), "year", "title_count") == [
        (None, 1), ("2023", 2), ("2024", 1)]
    assert pairs(catalog.theme_trend_by_year(spark, small_source, year_basis="payload"),
                 "year", "title_count") == [(None, 1), ("2023", 1), ("2024", 2)]
    assert pairs(catalog.theme_trend_by_season(spark, small_source), "year", "season",
                 "title_count") == [(2023, "fall", 1), (2024, "spring", 2), (2024, "winter", 1)]
    approx = pairs(catalog.approx_theme_trend_by_year(spark, small_source), "year",
                   "approx_title_count")
    assert approx == [(None, 1.0), ("2023", 2.0), ("2024", 1.0)]


def test_genres_with_theme_and_earliest(spark, small_source):
    assert pairs(catalog.genres_with_theme(spark, small_source), "genre_name", "title_count") == [
        ("Fantasy", 3), ("Action", 2), ("Comedy", 1)]
    assert pairs(catalog.earliest_with_theme(spark, small_source), "rank", "title") == [
        (1, "X World"), (2, "Tensei Ken"), (3, "Re:Start 2nd World"), (4, "Maou")]


def test_sample_is_reproducible(spark, small_source):
    a = pairs(catalog.sample_titles(spark, small_source, n=3, seed=7), "mal_id")
    assert a == pairs(catalog.sample_titles(spark, small_source, n=3, seed=7), "mal_id")
    assert len(a) == 3 and len(set(a)) == 3
    assert len(pairs(catalog.sample_titles(spark, small_source, n=50), "mal_id")) == 5


def test_cooccurrence_matches_brute_force(spark, small_source):
    bridges = catalog.load_bridges(spark, small_source).collect()
    tags = {}
    for r in bridges:
        tags.setdefault(r.anime_id, set()).add((r.kind, r.tag_id))
    expected = {}
    for ts in tags.values():
        for a in ts:
            for b in ts:
                if a < b:
                    expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {((r.kind_a, r.tag_id_a), (r.kind_b, r.tag_id_b)): r.title_count
           for r in catalog.tag_cooccurrence(spark, small_source).collect()}
    assert got == expected


def test_mismatch_reports(spark, small_source):
    years = {r.mal_id: r for r in catalog.year_mismatches(spark, small_source).collect()}
    assert set(years) == {2}
    assert (years[2].requested_year, years[2].payload_year, years[2].aired_year) == (2024, 2024, 2023)
    mism = pairs(catalog.bridge_json_mismatch(spark, small_source), "mal_id", "json_genres",
                 "bridge_genres", "extra")
    assert mism == [(4, 2, 3, 1)]


def test_orphans(spark, small_source):
    assert catalog.orphan_references(spark, small_source).count() == 0


def test_season_turnover_tells_new_continuing_and_returning_titles(spark, small_source):
    found = {tuple(r) for r in catalog.season_turnover(spark, small_source).collect()}
    assert found == {(2023, "fall", 1, 1, 0, 0), (2024, "winter", 2, 2, 0, 0),
                     (2024, "spring", 2, 2, 0, 0), (2024, "summer", 1, 0, 1, 0)}
    listed = spark.createDataFrame([(2020, "fall", 1), (2020, "fall", 1), (2021, "winter", 1), (2021, "winter", 2),
                                    (2021, "fall", 2), (2021, "fall", 3)], "year int, season string, mal_id long")
    seasons = spark.createDataFrame([(2020, "fall"), (2021, "winter"), (2021, "fall"), (2022, "winter")], "year int, season string")
    assert {tuple(r) for r in Q.season_turnover(listed, seasons).collect()} == {
        (2020, "fall", 1, 1, 0, 0), (2021, "winter", 2, 1, 1, 0), (2021, "fall", 2, 1, 0, 1), (2022, "winter", 0, 0, 0, 0)}
