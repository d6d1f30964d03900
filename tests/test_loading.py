import os

import pytest
from pyspark.sql import functions as F

from seasonscope.plans import loading
from seasonscope.sources import ledger
from seasonscope.sources.catalog import CatalogStore


def counts(store):
    return {t: df.count() for t, df in store.tables().items()}


def test_crawl_load_writes_fourteen_tables_and_is_idempotent(spark, small_source, tmp_path):
    root = str(tmp_path / "cat")
    store = loading.crawl_load(spark, small_source, root)
    first = counts(store)
    assert first["anime"] == 5 and first["seasons"] == 5 and first["anime_genres"] == 7
    assert first["anime_aired_schedule"] == 5 and first["genres"] == 3
    loading.crawl_load(spark, small_source, root)
    assert counts(CatalogStore(spark, root)) == first
    ids = [r.id for r in store.read("anime_genres").collect()]
    assert sorted(ids) == list(range(1, 8))
    failures = ledger.scan_failure_ledger(spark, os.path.join(root, "_ledger"))
    types = sorted(r.type for r in failures.collect())
    assert types == ["DB_HANDLER", "paginate", "path"]


def test_uncommitted_load_is_invisible(spark, small_source, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "cat"))
    rows = {"seasons": spark.createDataFrame([(1, 2000, "winter")], "id long, year int, season string")}
    store.write_load(rows, 9, [9])
    assert store.read("seasons").count() == 1
    rows_b = {"seasons": spark.createDataFrame([(2, 2001, "winter")], "id long, year int, season string")}
    rows_b["seasons"].withColumn("batch_id", F.lit(10)).withColumn("load_id", F.lit(10).cast("long")) \
        .write.mode("append").partitionBy("load_id").parquet(store.table_path("seasons"))
    assert store.read("seasons").count() == 1


def test_a_stop_before_the_marker_neither_loses_nor_repeats_failures(spark, small_source, tmp_path, monkeypatch):
    store = CatalogStore(spark, str(tmp_path / "cat"))
    with monkeypatch.context() as patch:
        patch.setattr(CatalogStore, "commit", lambda *_: 1 / 0)  # stops after all tables and the ledger are written
        with pytest.raises(ZeroDivisionError):
            loading.crawl_load(spark, small_source, store.root)
    assert store.ledger().count() == 0 and store.read("anime").count() == 0
    for _ in range(2):
        loading.crawl_load(spark, small_source, store.root)
        assert sorted(row.type for row in store.ledger().collect()) == ["DB_HANDLER", "paginate", "path"]
    assert store.read("anime").count() == 5


def test_each_run_has_its_marker_and_a_failing_one_is_logged(spark, small_source, tmp_path, monkeypatch):
    whole, load = loading.crawl_load(spark, small_source, str(tmp_path / "whole")), loading.load_runs

    def fails_on_run_4(build, store, runs, scratch):
        if 4 in runs:
            raise ValueError("made up for the test")
        load(build, store, runs, scratch)

    monkeypatch.setattr(loading, "load_runs", fails_on_run_4)
    store = loading.incremental_load(spark, small_source, str(tmp_path / "cat"))
    assert sorted(row.batch_id for row in store.commits().where("batch_id is not null").collect()) == [1, 2, 5]
    assert store.ledger().where("batch_id = 4 and type = 'DB_HANDLER' and error like 'load failed%'").count() == 1
    monkeypatch.setattr(loading, "load_runs", load)
    loading.incremental_load(spark, small_source, store.root)
    assert _contents(store) == _contents(whole)


def test_incremental_equals_one_shot(spark, small_source, tmp_path):
    one = loading.crawl_catalog_load(spark, small_source, str(tmp_path / "one"))
    inc = loading.incremental_catalog_load(spark, small_source, str(tmp_path / "inc"),
                                           runs_per_load=1)
    a = {(r.mal_id, r.season_id, r.title, r.score) for r in one.collect()}
    b = {(r.mal_id, r.season_id, r.title, r.score) for r in inc.collect()}
    assert a == b
    again = loading.incremental_catalog_load(spark, small_source, str(tmp_path / "inc"))
    assert again.count() == inc.count()
    ids = loading.assign_row_ids(spark, small_source, str(tmp_path / "inc"))
    for r in ids.collect():
        assert (r.min_id, r.max_id) == (1, r.rows)


def test_a_backlog_takes_few_loads(spark, small_source, tmp_path):
    assert [len(load) for load in loading._growing_loads(list(range(1000)), 8)] == [8, 8, 16, 32, 64, 128, 256, 488]
    store = loading.incremental_load(spark, small_source, str(tmp_path / "cat"), runs_per_load=1)
    loads = store.committed()
    assert len(loads) < sum(map(len, loads.values()))
    for table in loading.NUMBERED:
        ends = store.read(table).groupBy("load_id").agg(F.min("id").alias("low"), F.max("id").alias("high")).orderBy("load_id").collect()
        assert all(earlier.high < later.low for earlier, later in zip(ends, ends[1:]))


def test_ledger_with_one_corrupt_file_is_reported(spark, tmp_path):
    path = str(tmp_path / "ledger")
    for batch_id in (1, 2):
        ledger.append(spark, path, spark.createDataFrame([(batch_id, "path")], "batch_id long, type string").coalesce(1))
    assert ledger.scan_failure_ledger(spark, path).count() == 2
    # Deliberately corrupted file, made up for the test.
    damaged = spark.createDataFrame([("not parquet",)], "value string").coalesce(1)
    damaged.write.mode("append").text(path)
    with pytest.raises(Exception, match="(?i)parquet"):
        ledger.scan_failure_ledger(spark, path).collect()


def test_ledger_scan_tolerates_missing_and_corrupt(spark, tmp_path):
    assert ledger.scan_failure_ledger(spark, str(tmp_path / "absent")).count() == 0
    bad = tmp_path / "bad"
    bad.mkdir()
    # Deliberately corrupted file, made up for the test.
    (bad / "part-0.parquet").write_bytes(b"not a parquet file")
    df = ledger.scan_failure_ledger(spark, str(bad))
    assert df.count() == 0 and "aiohttp_error" in df.columns


def test_reports_over_stored_catalogue_equal_lazy_ones(spark, small_source, tmp_path):
    from seasonscope.operators import reports as Q
    from seasonscope.plans import catalog
    root = str(tmp_path / "cat")
    loading.crawl_load(spark, small_source, root)
    stored = catalog.stored_catalog(spark, root)
    assert [tuple(r) for r in Q.top_genres(stored).collect()] == \
        [tuple(r) for r in catalog.top_genres(spark, small_source).collect()]
    assert [tuple(r) for r in Q.theme_trend_by_season(stored).collect()] == \
        [tuple(r) for r in catalog.theme_trend_by_season(spark, small_source).collect()]


def test_load_options_reach_the_stored_tables(spark, small_source, tmp_path):
    append = loading.crawl_load(spark, small_source, str(tmp_path / "append"), children="append")
    assert append.read("anime_aired_schedule").count() == 6
    per_record = loading.crawl_load(spark, small_source, str(tmp_path / "record"), reject="record")
    assert sorted(r.mal_id for r in per_record.read("anime").collect()) == [1, 2, 3, 4, 5, 6]


def _source_with_runs(spark, source, target, keep):
    """The source folder with only some of its runs."""
    for name in os.listdir(source):
        os.makedirs(target, exist_ok=True)
        if name != "crawl_runs.parquet":
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    runs = spark.read.parquet(os.path.join(source, "crawl_runs.parquet"))
    runs.where(F.col("batch_id").isin(keep)).write.parquet(os.path.join(target, "crawl_runs.parquet"))
    return target


def _contents(store):
    """Rows of every table without load, run and row ids, which depend on how the load was split."""
    return {name: sorted(map(str, df.drop("id", "load_id", "batch_id").collect())) if name != "seasons"
            else sorted((r.id, r.year, r.season) for r in df.collect()) for name, df in store.tables().items()}


def test_a_later_load_adds_to_what_is_stored(spark, small_source, tmp_path):
    runs = [r.batch_id for r in spark.read.parquet(os.path.join(small_source, "crawl_runs.parquet"))
            .where("run_kind <> 'replay'").orderBy("started_at", "batch_id").collect()]
    early = _source_with_runs(spark, small_source, str(tmp_path / "early"), runs[:len(runs) // 2])
    whole = loading.crawl_load(spark, small_source, str(tmp_path / "whole"))
    grown = loading.crawl_load(spark, early, str(tmp_path / "grown"))
    before = grown.read("anime").count()
    loading.crawl_load(spark, small_source, str(tmp_path / "grown"))
    assert 0 < before < grown.read("anime").count()
    assert _contents(grown) == _contents(whole)


def test_a_second_tag_fetch_keeps_stored_tags(spark, small_source, tmp_path):
    root = str(tmp_path / "cat")
    first = loading.tag_vocabulary_load(spark, small_source, root).count()
    assert first and loading.tag_vocabulary_load(spark, small_source, root).count() == first


def test_row_ids_are_dense_with_columns_beside_the_sort_key(spark):
    from seasonscope.operators.load import dense_ids
    rows = spark.range(0, 200_000, 1, 9).select((F.col("id") * 7919 % 200_003).alias("key"), F.repeat(F.lit("x"), 40).alias("more"))
    found = dense_ids(rows, ["key"], base=10).agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(found) == (200_000, 200_000, 11, 200_010)


def test_row_ids_of_groups_start_from_their_own_base(spark):
    from seasonscope.operators.load import dense_ids
    rows = spark.range(0, 10_000, 1, 5).select((F.col("id") % 3).alias("part"), (-F.col("id")).alias("key"))
    found = dense_ids(rows, ["key"], F.col("part") * 100_000, within=["part"])
    ends = found.groupBy("part").agg(F.count_distinct("id"), F.min("id"), F.max("id"), F.max_by("key", "id")).orderBy("part").collect()
    assert [tuple(row) for row in ends] == [(0, 3334, 1, 3334, 0), (1, 3333, 100_001, 103_333, -1), (2, 3333, 200_001, 203_333, -2)]


def test_an_empty_marker_commits_nothing(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path / "cat"))
    store.commit(1, [5])
    store.commit(1, [5, 6])  # replaced in one step
    (tmp_path / "cat" / "_committed" / "load_id=2").write_text("")
    assert store.committed() == {1: [5, 6]} and store.next_load_id() == 3


def test_a_backlog_is_parsed_and_judged_once(spark, small_source, tmp_path, monkeypatch):
    from seasonscope.operators import normalize
    calls, parse = [], normalize.parse_records
    monkeypatch.setattr(normalize, "parse_records", lambda validated: calls.append(1) or parse(validated))
    store = loading.incremental_load(spark, small_source, str(tmp_path / "cat"), runs_per_load=1)
    assert len(store.committed()) > 1 and len(calls) == 1


def test_a_backlog_that_cannot_be_staged_is_loaded_all_the_same(spark, small_source, tmp_path, monkeypatch):
    whole = loading.crawl_load(spark, small_source, str(tmp_path / "whole"))
    stage = loading.stage

    def fails_on_backlog_records(df, path, partition_by=None):
        if "/backlog-" in path and path.endswith("/records"):
            raise ValueError("made up for the test")
        return stage(df, path, partition_by)

    monkeypatch.setattr(loading, "stage", fails_on_backlog_records)
    store = loading.incremental_load(spark, small_source, str(tmp_path / "cat"), runs_per_load=2)
    assert _contents(store) == _contents(whole)
