"""Tags, companies, words, exported documents and the crawl plan. All titles are made up for the tests."""

import pytest
from seasonscope.operators import pages as P
from tests.fixtures import ts


SCORES = {1: (20011, 8.0, 30), 2: (20024, 6.0, 10), 3: (19994, None, 50), 4: (20101, 4.0, None)}


def test_pages_to_crawl_next(spark):
    listing = ("tv", 2024, "fall")
    wanted = spark.createDataFrame([(1, *listing), (2, *listing), (1, "tv", 2023, "fall"), (1, None, 2023, "fall")],
                                   "batch_id long, media_type string, year int, season string")
    files = [  # page_id, page, day fetched, failed, has_pagination, last_visible_page, has_data
        (1, 1, 1, False, True, 9, True), (2, 1, 12, False, True, 4, True), (3, 1, 13, True, False, None, False),
        (4, 2, 5, False, False, None, True), (5, 2, 12, False, False, None, False), (6, 3, 12, False, False, None, True)]
    landed = spark.createDataFrame([(i, *listing, page, ts(day), *flags) for i, page, day, *flags in files],
                                   "page_id long, media_type string, year int, season string, page int, fetched_at timestamp, failed boolean, "
                                   "has_pagination boolean, last_visible_page int, has_data boolean")
    plan = P.recrawl_plan(landed, wanted, "2025-01-10").selectExpr("year", "page", "day(last_fetched_at)")
    assert sorted(map(tuple, plan.collect())) == [(2023, 1, None), (2024, 2, 5), (2024, 4, None)]
