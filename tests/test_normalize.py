import datetime as dt
import json

from pyspark.sql import functions as F

from seasonscope.operators import load as L
from seasonscope.operators import normalize as N
from seasonscope.plans import catalog, normalized
from seasonscope.plans.build import Build


def test_flatten_types_and_json(spark, small_source):
    t = normalized.flatten_titles(spark, small_source)
    rows = {(r.mal_id, r.req_season): r for r in t.collect()}
    assert 7 not in {k[0] for k in rows}
    d2 = rows[(4, "summer")]
    assert d2.score == 8.25 and d2.season_id == 20243 and d2.approved == 1
    assert json.loads(rows[(5, "spring")].aired_json) == {}
    assert [g["mal_id"] for g in json.loads(d2.genres_json)] == [2, 3]


def test_aired_is_read_in_utc(spark, small_source):
    aired = {r.anime_id: r for r in normalized.extract_aired(spark, small_source).collect()}
    assert aired[2].aired_from == dt.datetime(2023, 12, 31, 15, 30)
    assert aired[5].aired_from is None and aired[5].string_text is None


def test_row_set_counts_match_single_operators(spark, small_source):
    counts = {r.row_set: r.row_count for r in normalized.normalize_catalog(spark, small_source).collect()}
    assert counts["anime"] == normalized.flatten_titles(spark, small_source).count() == 6
    assert counts["anime_genres"] == normalized.explode_genres(spark, small_source).count() == 8
    assert counts["anime_studios"] == normalized.explode_studios(spark, small_source).count()
    assert counts["anime_broadcast"] == counts["anime_aired"] == 6


def test_first_version_wins_and_bridges_union(spark, small_source):
    titles = {r.mal_id: r for r in catalog.load_titles(spark, small_source).collect()}
    assert sorted(titles) == [1, 2, 3, 4, 5]
    assert titles[4].title == "Maou" and titles[4].season_id == 20242
    pairs = {(r.kind, r.anime_id, r.tag_id) for r in catalog.load_bridges(spark, small_source).collect()}
    assert {("genres", 4, 1), ("genres", 4, 2), ("genres", 4, 3)} <= pairs
    assert len([p for p in pairs if p[0] == "genres"]) == 7
    assert len([p for p in pairs if p[0] == "themes"]) == 6


def test_children_once_or_append(spark, small_source):
    assert catalog.load_aired(spark, small_source).count() == 5
    assert catalog.load_aired(spark, small_source, children="append").count() == 6


def test_tag_dimensions_first_fetch_wins(spark, small_source):
    dims = {(r.kind, r.mal_id): r for r in catalog.load_tag_dimensions(spark, small_source).collect()}
    assert dims[("genres", 1)].name == "Action" and dims[("genres", 1)]["count"] == 900
    assert dims[("themes", 23)].url is None


def test_season_dimension_includes_rejected_deliveries(spark, small_source):
    ids = sorted(r.id for r in catalog.season_dimension(spark, small_source).collect())
    assert ids == [20234, 20241, 20242, 20243, 20244]


def test_titles_are_parsed_for_winning_versions_only(spark, small_source):
    build = Build(spark, small_source)
    assert "title" not in build.records.columns
    winners = N.with_titles(L.winning_versions(build.records.where("accepted")))
    assert sorted(winners.select(*L.TITLE_KEEP).collect()) == sorted(L.title_rows(build.winners).collect())
