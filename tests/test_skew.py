"""A hot listing polled by many runs: results stay whole and first-wins stays exact."""

import datetime as dt

from seasonscope.plans import catalog
from seasonscope.sources import schemas
from tests.fixtures import body, record, url

UTC = dt.timezone.utc
POLLS = 120


def hot_source(spark, root):
    # Made-up titles: the same three titles come back from every poll with a new score.
    pages, runs = [], []
    for b in range(1, POLLS + 1):
        start = dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=b)
        recs = [record(m, f"Hot {m}", None, 2026, "2026-10-01T00:00:00+00:00",
                       [1, 2] if b % 2 else [2, 3], [62], score=float(b)) for m in (1, 2, 3)]
        pages.append((b, b, "tv", 2026, "fall", 1, url(2026, "fall", 1), start, start, 200,
                      body(recs)))
        runs.append((b, "poll", "tv", 2026, 2026, start, start, "done", None, ["/seasons/2026/fall"]))
    tags = [("genres", g, f"G{g}", None, 1, dt.datetime(2026, 1, 1, tzinfo=UTC)) for g in (1, 2, 3)]
    tags.append(("themes", 62, "Isekai", None, 1, dt.datetime(2026, 1, 1, tzinfo=UTC)))
    for name, rows in (("listing_pages", pages), ("crawl_runs", runs), ("tag_lists", tags),
                       ("stop_words", [("the",)])):
        spark.createDataFrame(rows, schemas.INPUT_TABLES[name]).repartition(4) \
            .write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_hot_listing(spark, tmp_path):
    src = hot_source(spark, str(tmp_path))
    titles = {r.mal_id: r for r in catalog.load_titles(spark, src).collect()}
    assert sorted(titles) == [1, 2, 3] and all(t.score == 1.0 for t in titles.values())
    pairs = catalog.load_bridges(spark, src).where("kind = 'genres'").collect()
    assert len(pairs) == 9
    assert catalog.load_aired(spark, src).count() == 3
    assert catalog.load_aired(spark, src, children="append").count() == 3 * POLLS
    assert [(r.name, r["count"]) for r in catalog.top_genres(spark, src).collect()] == [
        ("G1", 3), ("G2", 3), ("G3", 3)]
