"""Refreshing a stored catalogue, reports on it and its changes. All titles and times are made up for the tests."""

import datetime as dt

from seasonscope.operators import history as H
from seasonscope.operators import records as R
from seasonscope.operators import reports as Q
from seasonscope.sources import tables
from tests.fixtures import ts


def test_versions_begin_with_every_change(spark):
    def seen(day, batch, score, page=1, genres="[]"):
        values = {"mal_id": 1, "title": "T", "score": score, "genres_json": genres}
        return (batch, ts(day), 2025, 1, "tv", page, 0, *(values.get(c) for c in R.TITLE_COLUMNS))
    rows = [seen(1, 10, 7.0), seen(1, 10, 9.0, page=2), seen(2, 11, 7.0), seen(3, 12, 8.0), seen(4, 13, 7.0), seen(5, 14, 7.0, genres="[1]")]
    kinds = {"mal_id": "long", "score": "double", "scored_by": "long", "year": "int", "approved": "int"}
    parsed = spark.createDataFrame(rows, "batch_id long, started_at timestamp, req_year int, season_ordinal int, media_type string, page int, pos int, "
                                   + ", ".join(f"{c} {kinds.get(c, 'string')}" for c in R.TITLE_COLUMNS))
    found = sorted((r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.observations, r.score) for r in H.title_versions(parsed).collect())
    assert found == [(1, 1, 3, 2, 7.0), (2, 3, 4, 1, 8.0), (3, 4, 5, 1, 7.0), (4, 5, None, 1, 7.0)]


def test_polls_are_compared_across_an_unusable_one(spark):
    delivery = "batch_id long, media_type string, year int, season string"
    listing = ("tv", 2026, "fall")
    polls = spark.createDataFrame([(b, *listing, ts(b)) for b in (1, 2, 3, 4)], f"{delivery}, started_at timestamp")
    usable = spark.createDataFrame([(b, *listing) for b in (1, 3, 4)], delivery)
    shown = {1: {7: "a", 8: "a", 9: "a"}, 3: {7: "a", 8: "b", 5: "a"}, 4: {}}
    rows = [(b, *listing, 1, at, mal_id, state) for b, titles in shown.items() for at, (mal_id, state) in enumerate(titles.items())]
    rows += [(3, *listing, 2, 0, 7, "repeat with another score"), (3, *listing, 2, 1, None, "x")]
    records = spark.createDataFrame(rows, f"{delivery}, page int, pos int, mal_id long, state string")
    late = lambda seconds: ts(1) + dt.timedelta(seconds=seconds)
    files = spark.createDataFrame([(1, 1, *listing, ts(1), late(1.5)), (1, 1, *listing, ts(1), late(1.5)), (2, 1, *listing, ts(1), late(4.5))],
                                  f"page_id long, {delivery}, fetched_at timestamp, landed_at timestamp")
    found = sorted(tuple(r)[0:1] + tuple(r)[4:] for r in H.poll_changes(polls, usable, records, files).collect())
    assert found == [(1, 3.0, 4.5, None, None, None, None), (2, None, None, None, None, None, None),
                     (3, None, None, 1, 1, 1, 1), (4, None, None, 3, 0, 3, 0)]


def test_weekly_slots_in_utc(spark):
    slots = [(1, "Mondays", "01:00", "Asia/Tokyo"), (2, "Fridays", "23:30", "America/New_York"), (3, "Sundays", "10:00", "UTC"),
             (4, "Mondays", "24:00", "UTC"), (5, "Mondays", "10:00", "Mars/Olympus"), (6, None, "10:00", "UTC"), (7, "Mondays", "10:00\n", "UTC"),
             (8, "Mondays", "10:00", "UTC")]
    aired = [(n, dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc) if n < 8 else None) for n in range(1, 9)]  # a Wednesday
    aired[2] = (3, dt.datetime(1969, 12, 28, 23, tzinfo=dt.timezone.utc))  # a Sunday
    cat = {"anime": spark.createDataFrame([(n, 20241) for n in range(1, 9)], "mal_id long, season_id long"),
           "anime_broadcast": spark.createDataFrame(slots, "anime_id long, day string, time string, timezone string"),
           "anime_aired_schedule": spark.createDataFrame(aired, "anime_id long, aired_from timestamp")}
    found = Q.broadcast_schedule(cat).selectExpr("mal_id", "unix_seconds(first_broadcast)", "utc_day", "utc_time").collect()
    at = lambda *when: int(dt.datetime(*when, tzinfo=dt.timezone.utc).timestamp())
    assert sorted(map(tuple, found)) == [(1, at(2024, 1, 7, 16), "Sundays", "16:00"), (2, at(2024, 1, 6, 4, 30), "Saturdays", "04:30"),
                                         (3, at(1969, 12, 28, 10), "Sundays", "10:00")]
