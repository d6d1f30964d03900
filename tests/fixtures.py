"""A small hand-built source directory with the awkward cases of real crawls.

All titles, URLs and ids here are made up for the tests.

Runs (in start order):
  1 crawl tv: 2023 fall, 2024 winter (page 1 of 2023 fall lands twice)
  2 crawl tv: 2024 spring (2 pages, a 429 file for page 2), summer, fall
  4 crawl tv: 2024 winter (page 1 without pagination), 2022 fall (never lands)
  5 replay: re-fetches 2022 fall of run 4
Titles: 1 A; 2 B airs 2024-01-01T00:30+09:00 (2023 in UTC); 3 C has a blank
English title; 4 D arrives twice, the second time with one more genre; 5 E has
no air date and English title "86"; 6 F is valid but shares a delivery with
7 G, whose genres are null, so both are rejected.
"""

import datetime as dt
import json

from pyspark.sql import SparkSession

from seasonscope.sources import schemas

UTC = dt.timezone.utc


def ts(day: int, month: int = 1, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, 12, 0, tzinfo=UTC)


def record(mal_id, title, english, year, aired_from, genres, themes, **extra):
    rec = {
        "mal_id": mal_id, "url": f"https://catalog.example.net/anime/{mal_id}", "approved": True,
        "title": title, "title_english": english, "title_japanese": None, "rating": "PG-13",
        "season": None, "year": year, "score": 7.5, "scored_by": 100, "source": "Original",
        "aired": {"from": aired_from, "to": None, "string": "some day"},
        "studios": [{"mal_id": 11, "type": "anime", "name": "Studio X", "url": "u"}],
        "producers": [],
        "genres": [{"mal_id": g, "name": str(g)} for g in genres] if genres is not None else None,
        "explicit_genres": [], "themes": [{"mal_id": t} for t in themes], "demographics": [],
        "images": {"jpg": "ignored"}, "synopsis": "unused text",
    }
    rec.update(extra)
    return rec


A = record(1, "Tensei Ken", "The Sword of Another World", 2023, "2023-10-05T00:00:00+00:00",
           [1, 2], [62])
B = record(2, "Re:Start 2nd World", None, 2024, "2024-01-01T00:30:00+09:00", [2], [62])
C = record(3, "Gakuen Café", " \t", 2024, "2024-01-10T00:00:00+00:00", [3], [23])
D = record(4, "Maou", "Don't Stop the Sword", 2024, "2024-04-06T00:00:00+00:00", [1, 2], [62, 23])
E = record(5, "X World", "86", None, None, [], [62])
E.pop("aired")
D2 = record(4, "Maou (repeat)", None, 2024, "2024-04-06T00:00:00+00:00", [2, 3], [62],
            score="8.25")
F = record(6, "Good Record", None, 2024, "2024-10-01T00:00:00+00:00", [1], [23])
G = record(7, "Bad Record", None, 2024, "2024-10-02T00:00:00+00:00", None, [23])


def body(records, last_page=1):
    return json.dumps({"pagination": {"last_visible_page": last_page, "has_next_page": False},
                       "data": records})


def url(year, season, page, media="tv"):
    return f"https://catalog.example.net/v4/seasons/{year}/{season}?page={page}&filter={media}"


def page_row(page_id, batch, year, season, page, text, status=200, fetched=1, landed=1):
    return (page_id, batch, "tv", year, season, page, url(year, season, page), ts(fetched),
            ts(landed), status, text)


PAGES = [
    page_row(1, 1, 2023, "fall", 1, body([A])),
    page_row(1, 1, 2023, "fall", 1, body([A])),
    page_row(2, 1, 2024, "winter", 1, body([B, C])),
    page_row(3, 2, 2024, "spring", 1, body([D], 2), fetched=3, landed=3),
    page_row(4, 2, 2024, "spring", 2, '{"status": 429}', status=429, fetched=3, landed=3),
    page_row(5, 2, 2024, "spring", 2, body([E], 2), fetched=4, landed=4),
    page_row(6, 2, 2024, "summer", 1, body([D2]), fetched=4, landed=4),
    page_row(7, 2, 2024, "fall", 1, body([F, G]), fetched=4, landed=20),
    page_row(8, 4, 2024, "winter", 1, json.dumps({"data": [A]}), fetched=6, landed=6),
    page_row(9, 5, 2022, "fall", 1, body([record(8, "Late", None, 2022,
                                                     "2022-10-01T00:00:00+00:00", [1], [])]),
             fetched=8, landed=8),
    page_row(10, 2, 2024, "spring", 3, '{"data": [', fetched=4, landed=4),
]

RUNS = [
    (1, "crawl", "tv", 2023, 2024, ts(1), ts(2), "done", None,
     ["/seasons/2023/fall", "/seasons/2024/winter"]),
    (2, "crawl", "tv", 2024, 2024, ts(3), ts(5), "done", None,
     ["/seasons/2024/spring", "/seasons/2024/summer", "/seasons/2024/fall"]),
    (4, "crawl", "tv", 2022, 2024, ts(6), ts(7), "done", None,
     ["/seasons/2024/winter", "/seasons/2022/fall"]),
    (5, "replay", None, 2022, 2022, ts(8), ts(9), "done", None, []),
]

TAGS = [
    ("genres", 1, "Action", "u1", 900, ts(1)), ("genres", 2, "Fantasy", "u2", 10, ts(1)),
    ("genres", 3, "Comedy", "u3", 500, ts(1)), ("genres", 1, "Action!", "u1", 901, ts(2)),
    ("themes", 62, "Isekai", "u62", 5, ts(1)), ("themes", 23, "School", None, 7, ts(1)),
]

STOP_WORDS = [("the",), ("of",), ("a",), ("an",), ("and",)]

LEDGER = [
    (4, ts(7), "paginate", "", url(2022, "fall", 1), "Server disconnected", "None", None, None,
     None),
    (4, ts(7), "paginate", "", url(2022, "fall", 1), "Server disconnected", "None", None, None,
     None),
    (4, ts(7), "path", "/seasons/2024/winter", "", "'pagination'", "None", None, None, None),
    (2, ts(5), "DB_HANDLER", None, None, "bad record", None, None, None, "{}"),
    (2, ts(5), None, "", "", "Cannot connect", "None", None, "2021", None),
]

SNAPSHOTS = [
    (100, 1, ts(3), json.dumps({"2023": {"fall": {"data": [A],
                                                  "pagination_info": {"last_visible_page": 1}}}})),
    (101, 2, ts(4), '{"2024": {"spring": '),
]


def write_small_source(spark: SparkSession, root: str, **more: list) -> str:
    """Write the tables under ``root``; ``more`` adds rows to the tables it names."""
    tables = {
        "listing_pages": PAGES, "crawl_runs": RUNS, "tag_lists": TAGS,
        "stop_words": STOP_WORDS, "failure_ledger": LEDGER, "season_snapshots": SNAPSHOTS,
    }
    for name, rows in tables.items():
        (spark.createDataFrame(rows + more.get(name, []), schemas.INPUT_TABLES[name]).coalesce(1)
         .write.mode("overwrite").parquet(f"{root}/{name}.parquet"))
    return root
