"""Streaming loads over a directory of landed page files.

Files are read with ``readStream`` and a declared schema. Each micro-batch is
parsed once and staged under its epoch id (a replayed epoch overwrites itself,
so a restart from the checkpoint neither loses nor repeats files). No later step
reads or moves a page body again. After staging, the
job loads every run that is complete and whose earlier runs are all loaded:
loading strictly in run order keeps first-wins exact whatever order the files
land in. When the stream has drained, the remaining runs load as they are.
The stored catalogue tables are the state; no unbounded streaming state is kept.
"""

from itertools import takewhile
from typing import Callable, List, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.operators import pages as P
from seasonscope.plans.build import Build
from seasonscope.plans.loading import load_runs, ordered_runs, stage, stage_deliveries
from seasonscope.session import checkpoint_dir
from seasonscope.sources import schemas, tables
from seasonscope.sources.catalog import CatalogStore, path_exists


def landed_page_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.LISTING_PAGES)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir))


def parsed_files(pages: DataFrame, with_records: bool = True) -> DataFrame:
    """What later steps need of landed pages: their flags and, for loads, the kept keys of their records."""
    build = Build(pages.sparkSession, "", pages=pages)
    return build.files_kept if with_records else build.file_flags


def read_staged(spark: SparkSession, path: str, with_records: bool = True) -> DataFrame:
    """The parsed files of all micro-batches so far, none before the first."""
    schema = parsed_files(spark.createDataFrame([], schemas.LISTING_PAGES), with_records).schema
    return spark.read.schema(schema).parquet(f"{path}/epoch=*") if path_exists(spark, path) else spark.createDataFrame([], schema)


class StreamingLoad:
    """Streaming catalogue load: landed files in, the fourteen tables out."""

    def __init__(self, spark: SparkSession, landing_dir: str, source_dir: str, work_dir: str,
                 on_commit: Optional[Callable[["StreamingLoad"], None]] = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.source_dir = source_dir
        self.work = work_dir.rstrip("/")
        self.store = CatalogStore(spark, f"{self.work}/catalog")
        self.on_commit = on_commit
        self.runs = tables.crawl_runs(spark, source_dir)

    @property
    def staged_dir(self) -> str:
        return f"{self.work}/staged_files"

    def _part(self, runs: DataFrame) -> Build:
        """The given runs with what has landed of them."""
        files = read_staged(self.spark, self.staged_dir).join(runs.select("batch_id"), "batch_id", "left_semi")
        return Build(self.spark, self.source_dir, runs=runs, files=files)

    def _ready_runs(self, final: bool) -> List[int]:
        """Runs to load now: the longest run-ordered prefix of complete runs not yet loaded."""
        open_runs = self.store.pending(self.runs)
        pending = ordered_runs(open_runs)
        if final or not pending:
            return pending
        # Only runs not loaded yet are checked, so the check shrinks as runs commit.
        build = self._part(open_runs)
        incomplete = (P.incomplete_runs(build.file_flags, build.wanted)
                      .unionByName(open_runs.where(F.col("ended_at").isNull()).select("batch_id")))
        blocked = {r.batch_id for r in incomplete.collect()}
        return list(takewhile(lambda run: run not in blocked, pending))

    def load_ready(self, final: bool = False) -> None:
        ready = self._ready_runs(final)
        if not ready:
            return
        folder = f"{self.work}/_staging/load-{ready[0]}"
        ids = self.spark.createDataFrame([(run,) for run in ready], "batch_id bigint")
        part = self._part(stage(self.runs.join(ids, "batch_id", "left_semi"), f"{folder}/runs"))
        stage_deliveries(part, folder)
        load_runs(part, self.store, ready, folder)
        if self.on_commit:
            self.on_commit(self)

    def _batch(self, batch: DataFrame, epoch_id: int) -> None:
        parsed_files(batch).write.mode("overwrite").parquet(f"{self.staged_dir}/epoch={epoch_id}")
        self.load_ready(final=False)

    def run(self, files_per_trigger: int = 1) -> CatalogStore:
        query = (landed_page_stream(self.spark, self.landing_dir, files_per_trigger)
                 .writeStream.foreachBatch(self._batch)
                 .option("checkpointLocation", f"{self.work}/stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        self.load_ready(final=True)
        return self.store


def streaming_catalog_load(spark: SparkSession, landing_dir: str, source_dir: str,
                           work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream landed files into the catalogue; the final anime table."""
    store = StreamingLoad(spark, landing_dir, source_dir, work_dir).run(files_per_trigger)
    return store.read("anime").select("mal_id", "season_id", "title", "score",
                                      F.col("batch_id").alias("loaded_batch_id"))


def streaming_genre_counts(spark: SparkSession, landing_dir: str, source_dir: str,
                           work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Genre ranking rewritten after every committed micro-batch load, and once at the end.

    The last writing makes up for a stop between a commit and its ranking.
    """
    from seasonscope.operators import reports as Q
    target = f"{work_dir.rstrip('/')}/genre_counts"

    def refresh(job: StreamingLoad) -> None:
        Q.top_genres(job.store.tables()).write.mode("overwrite").parquet(target)

    job = StreamingLoad(spark, landing_dir, source_dir, work_dir, refresh)
    job.run(files_per_trigger)
    refresh(job)
    return spark.read.schema("genre_id bigint, name string, count bigint").parquet(target).orderBy(F.desc("count"), "name", "genre_id")


class StreamingFailures:
    """Completeness check kept current per run as landed files stream in.

    A micro-batch recomputes the failures only of the runs it touched and
    replaces those runs' partitions of the failure table, so a failure cured
    by a late file disappears and work per batch follows the batch's runs. Runs
    without any file are checked once, when the stream has drained.
    """

    COLUMNS = "batch_id bigint, type string, media_type string, year int, season string, page int, url string, path string"

    def __init__(self, spark: SparkSession, landing_dir: str, source_dir: str, work_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.runs = tables.crawl_runs(spark, source_dir)
        self.work = work_dir.rstrip("/")
        self.staged_dir = f"{self.work}/staged_files"
        self.failures_dir = f"{self.work}/page_failures"
        checkpoint_dir(spark)

    def stored(self) -> DataFrame:
        """Rows of all runs checked so far, with one row without a type for each of them."""
        columns = f"{self.COLUMNS}, run bigint"
        if not path_exists(self.spark, self.failures_dir):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(self.failures_dir)

    def _recompute(self, batch_ids: DataFrame) -> None:
        files = read_staged(self.spark, self.staged_dir, with_records=False).join(batch_ids, "batch_id", "left_semi")
        runs = self.runs.join(batch_ids, "batch_id", "left_semi")
        build = Build(self.spark, "", files=files, runs=runs)
        failures = P.page_failures(build.file_flags, build.wanted)
        # One placeholder row per recomputed run, so that a run whose failures
        # were all cured still has its partition replaced.
        placeholders = runs.select("batch_id").distinct().select(
            "batch_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                          for f in failures.schema.fields if f.name != "batch_id"])
        rows = failures.unionByName(placeholders)
        (rows.withColumn("run", F.col("batch_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(self.failures_dir))

    def _batch(self, batch: DataFrame, epoch_id: int) -> None:
        files = stage(parsed_files(batch, with_records=False), f"{self.staged_dir}/epoch={epoch_id}")
        self._recompute(files.select("batch_id").distinct())

    def run(self, files_per_trigger: int = 1) -> DataFrame:
        query = (landed_page_stream(self.spark, self.landing_dir, files_per_trigger)
                 .writeStream.foreachBatch(self._batch)
                 .option("checkpointLocation", f"{self.work}/stream_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        checked = self.stored().select(F.col("run").alias("batch_id")).distinct()
        unchecked = self.runs.select("batch_id").join(checked, "batch_id", "left_anti").checkpoint()
        self._recompute(unchecked)
        return self.stored().drop("run").where(F.col("type").isNotNull())


def streaming_page_failures(spark: SparkSession, landing_dir: str, source_dir: str,
                            work_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return StreamingFailures(spark, landing_dir, source_dir, work_dir).run(files_per_trigger) \
        .select("batch_id", "type", "media_type", "year", "season", "page", "url", "path")
