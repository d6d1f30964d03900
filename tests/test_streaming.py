from pyspark.sql import functions as F

from seasonscope.plans import catalog, loading
from seasonscope.sources import tables
from seasonscope.streaming import load as S
from tests.test_loading import _source_with_runs


def land(spark, source, path, files):
    (tables.listing_pages(spark, source).repartitionByRange(files, F.col("landed_at"))
     .write.mode("overwrite").parquet(path))
    return path


def test_streaming_load_equals_batch(spark, small_source, tmp_path):
    landing = land(spark, small_source, str(tmp_path / "landing"), 4)
    streamed = S.streaming_catalog_load(spark, landing, small_source, str(tmp_path / "work"))
    batch = loading.crawl_catalog_load(spark, small_source, str(tmp_path / "batch"))
    assert {tuple(r)[:4] for r in streamed.collect()} == {tuple(r[c] for c in ("mal_id", "season_id", "title", "score")) for r in batch.collect()}


def test_streaming_genre_counts_equal_batch(spark, small_source, tmp_path):
    landing = land(spark, small_source, str(tmp_path / "landing"), 2)
    got = S.streaming_genre_counts(spark, landing, small_source, str(tmp_path / "work"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in catalog.top_genres(spark, small_source).collect()]


def test_streams_without_runs_or_files_give_no_rows(spark, small_source, tmp_path):
    source = _source_with_runs(spark, small_source, str(tmp_path / "source"), [])
    landing = str(tmp_path / "landing")
    tables.listing_pages(spark, small_source).limit(0).write.parquet(landing)
    for number, job in enumerate((S.streaming_page_failures, S.streaming_genre_counts, S.streaming_catalog_load)):
        assert job(spark, landing, source, str(tmp_path / str(number))).isEmpty()


def test_streams_stage_parsed_files_without_page_bodies(spark, small_source, tmp_path):
    landing = land(spark, small_source, str(tmp_path / "landing"), 3)
    for job in (S.streaming_page_failures, S.streaming_catalog_load):
        work = tmp_path / job.__name__
        job(spark, landing, small_source, str(work)).collect()
        staged = spark.read.parquet(str(work / "staged_files"))
        assert "body" not in staged.columns and staged.count() == tables.listing_pages(spark, small_source).count()
