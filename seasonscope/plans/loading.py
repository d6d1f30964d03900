"""Catalogue loads that write: one-shot crawl load, incremental loads and row ids.

A load stages the parsed page files once (one parse of every body), stages
the validated records once, and derives all fourteen tables from those staged
copies, so no table write repeats the parse or the delivery shuffle. Title columns
are parsed only for the version of a title that is stored. A backlog
of many loads is staged in one go, and each load reads its own part. Staged
copies live in the load's own folder and cut the lineage for later steps.
"""

from functools import partial
from typing import Dict, Iterable, List, Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES, CHILDREN, TAG_KINDS
from seasonscope.operators import load as L
from seasonscope.operators import normalize as N
from seasonscope.plans.build import Build
from seasonscope.session import side_by_side, workspace
from seasonscope.sources import ledger as LG
from seasonscope.sources import tables
from seasonscope.sources.catalog import CatalogStore

# Order that numbers new child rows: run arrival, then position.
ID_ORDER = ["started_at", "batch_id", "req_year", "season_ordinal", "media_type", "page", "pos", "idx"]
NUMBERED = [*(BRIDGES[kind][0] for kind in TAG_KINDS), *CHILDREN]


def stage(df: DataFrame, path: str, partition_by: Optional[List[str]] = None) -> DataFrame:
    """Write a frame to ``path`` and return the stored copy."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_pairs(stored: Dict[str, DataFrame]) -> DataFrame:
    out = None
    for kind in TAG_KINDS:
        table, id_col = BRIDGES[kind]
        part = stored[table].select(F.lit(kind).alias("kind"), "anime_id",
                                    F.col(id_col).alias("tag_id"))
        out = part if out is None else out.unionByName(part)
    return out


def _numbered_rows(pairs: DataFrame, source: DataFrame, largest: Dict[str, int]) -> Dict[str, DataFrame]:
    """New rows of the bridge and child tables, with ids above the ``largest`` stored ones.

    All eight tables are sorted and numbered in one pass, each from its own start.
    """
    literal_map = lambda items: F.create_map(*[F.lit(part) for item in items for part in item])
    names = literal_map((kind, BRIDGES[kind][0]) for kind in TAG_KINDS)
    rows = pairs.select(names[F.col("kind")].alias("table"), "anime_id", "tag_id", "batch_id")
    for table in CHILDREN:
        child = L.child_rows(source, table)
        if "idx" not in child.columns:
            child = child.withColumn("idx", F.lit(None).cast("int"))
        rows = rows.unionByName(child.select(F.lit(table).alias("table"), F.struct(*ID_ORDER).alias("place"),
                                             *L.CHILD_COLUMNS[table]), allowMissingColumns=True)
    above = literal_map(largest.items())[F.col("table")]
    rows = L.dense_ids(rows, ["place", "anime_id", "tag_id"], above, within=["table"])
    of = lambda table: rows.where(F.col("table") == table)
    bridges = {table: of(table).select("id", "anime_id", F.col("tag_id").alias(id_col), "batch_id")
               for table, id_col in BRIDGES.values()}
    return bridges | {table: of(table).select("id", *L.CHILD_COLUMNS[table]) for table in CHILDREN}


def load_validated(spark: SparkSession, store: CatalogStore, validated: DataFrame,
                   usable: DataFrame, tag_dims: DataFrame, children: str,
                   runs: Iterable[int], scratch: str, failures: Optional[DataFrame] = None) -> None:
    """Stage validated records and add them to ``store`` as one load, see ``load_records``."""
    staged, usable = side_by_side(spark, [partial(stage, N.parse_records(validated), f"{scratch}/records"),
                                          partial(stage, usable, f"{scratch}/usable")])
    load_records(spark, store, staged, usable, tag_dims, children, runs, scratch, failures)


def load_records(spark: SparkSession, store: CatalogStore, staged: DataFrame, usable: DataFrame, tag_dims: DataFrame,
                 children: str, runs: Iterable[int], scratch: str, failures: Optional[DataFrame] = None) -> None:
    """Add one load of staged records (``parse_records``) to ``store``.

    Titles already stored are never replaced, bridge pairs only grow, and
    children follow ``children``. Quarantined deliveries and the given failure
    rows go to the ledger and are committed with the load. Rows of the load get ids
    above those stored.
    """
    stored = store.tables()
    parsed = staged.where("accepted")
    winners, pairs, largest = side_by_side(spark, [
        partial(stage, N.with_titles(L.winning_versions(parsed, stored["anime"])), f"{scratch}/winners"),
        partial(stage, L.first_pairs(parsed, stored_pairs(stored)), f"{scratch}/pairs"),
        partial(store.max_ids, NUMBERED)])
    rows: Dict[str, DataFrame] = {
        "seasons": L.insert_if_absent(L.season_rows(usable), stored["seasons"], ["id"]),
        "anime": winners.select(*L.TITLE_KEEP, "batch_id"),
    }
    for kind in TAG_KINDS:
        new = tag_dims.where(F.col("kind") == kind).drop("kind")
        rows[kind] = L.insert_if_absent(new, stored[kind], ["mal_id"])
    rows |= _numbered_rows(pairs, winners if children == "once" else N.with_titles(parsed), largest)
    ledger_rows = LG.quarantine_rows(N.rejected_deliveries(staged))
    if failures is not None:
        ledger_rows = failures.unionByName(ledger_rows)
    growth = L.growth_rows(staged, usable, winners, pairs) if runs else None
    store.write_load(rows, store.next_load_id(), runs, ledger_rows, growth)


def stage_deliveries(build: Build, path: str, loads: Optional[DataFrame] = None) -> None:
    """Store the records, usable deliveries and page failures of ``build``, which then reads the stored copies.

    With ``loads`` (batch_id, load) they are partitioned by load and carry that column.
    """
    names = ["records", "usable", "failures"]
    if loads is not None:
        for name in names:
            setattr(build, name, getattr(build, name).join(loads, "batch_id"))
    copies = side_by_side(build.spark, [partial(stage, getattr(build, name), f"{path}/{name}", None if loads is None else ["load"])
                                        for name in names])
    for name, copy in zip(names, copies):
        setattr(build, name, copy)


def load_runs(build: Build, store: CatalogStore, runs: Iterable[int], scratch: str) -> None:
    """Load the deliveries of ``build`` into ``store``, logging page failures."""
    load_records(build.spark, store, build.records, build.usable, build.tag_dimensions,
                 build.children, runs, scratch, LG.page_failure_rows(build.failures))


def ordered_runs(runs: DataFrame) -> List[int]:
    """Run ids in run order (started_at, batch_id): metadata only, one id per run."""
    return [r.batch_id for r in runs.select("batch_id", "started_at")
            .orderBy(F.col("started_at").asc_nulls_last(), "batch_id").collect()]


def _growing_loads(runs: List[int], first: int) -> List[List[int]]:
    """``runs`` in order, cut after ``first``; each further part is as long as all before it together."""
    loads, end = [], 0
    while end < len(runs):
        start, end = end, max(2 * end, first)
        loads.append(runs[start:end])
    return loads


def crawl_load(spark: SparkSession, source_dir: str, catalog_dir: Optional[str] = None,
               children: str = "once", reject: str = "season", pages: Optional[DataFrame] = None) -> CatalogStore:
    """Load every crawl and poll run that is not stored yet in one batch; returns the store.

    ``pages`` may replace the landed pages, for example by a compacted copy.
    """
    root = catalog_dir or workspace(spark, "catalog")
    store = CatalogStore(spark, root)
    build = Build(spark, source_dir, children=children, reject=reject)
    pending = store.pending(build.runs)
    if pending.isEmpty():
        return store
    load = f"{root}/_staging/load-{store.next_load_id()}"
    runs = stage(pending, f"{load}/runs")
    part = Build(spark, source_dir, children=children, reject=reject, runs=runs, pages=pages)
    files = stage(part.requested_files, f"{load}/files")
    staged = Build(spark, source_dir, children=children, reject=reject, runs=runs, files=files)
    stage_deliveries(staged, load)
    load_runs(staged, store, ordered_runs(runs), load)
    return store


def incremental_load(spark: SparkSession, source_dir: str, catalog_dir: Optional[str] = None,
                     runs_per_load: int = 8, children: str = "once") -> CatalogStore:
    """Apply runs in run order, commit after commit, skipping runs already committed.

    Each load anti-joins against what earlier loads stored, so loading run by
    run ends in the same tables as one load of everything. The first load takes
    ``runs_per_load`` runs and each further one as many as all before it, so a
    long backlog does not read what is stored again for every few runs. When a
    load fails, its halves are loaded one after the other, and only the run that
    fails alone is written to the ledger.
    """
    root = catalog_dir or workspace(spark, "catalog")
    store = CatalogStore(spark, root)
    build = Build(spark, source_dir, children=children)
    loads = _growing_loads(list(dict.fromkeys(ordered_runs(store.pending(build.runs)))), runs_per_load)
    if not loads:
        return store
    staging = f"{root}/_staging/backlog-{store.next_load_id()}"
    place = spark.createDataFrame([(run, load) for load, runs in enumerate(loads) for run in runs], "batch_id bigint, load int")
    place = stage(place.coalesce(1), f"{staging}/loads")
    runs = stage(build.runs.join(place, "batch_id"), f"{staging}/runs")
    pending = Build(spark, source_dir, children=children, runs=runs)
    files = stage(pending.requested_files, f"{staging}/files")
    backlog = Build(spark, source_dir, children=children, runs=runs, files=files)
    backlog.tag_dimensions = stage(backlog.tag_dimensions, f"{staging}/tags")
    try:
        stage_deliveries(backlog, staging, place)
    except Exception:
        pass  # each load then works out its own deliveries, so that a run that can't be read fails alone

    def apply(chunk: List[int], own: Column) -> None:
        part = backlog.restricted(runs.where(own))
        part.tag_dimensions = backlog.tag_dimensions
        for name in ("records", "usable", "failures"):
            setattr(part, name, getattr(backlog, name).where(own).drop("load"))
        try:
            load_runs(part, store, chunk, f"{root}/_staging/load-{store.next_load_id()}")
        except Exception as err:
            if len(chunk) > 1:
                for half in (chunk[:len(chunk) // 2], chunk[len(chunk) // 2:]):
                    apply(half, own & F.col("batch_id").isin(half))
                return
            failure = spark.createDataFrame(
                [(chunk[0], "DB_HANDLER", "", "", f"load failed: {type(err).__name__}: {err}", "None")],
                "batch_id bigint, type string, path string, url string, error string, "
                "aiohttp_error string").withColumn("logged_at", F.current_timestamp())
            store.write_load({}, store.next_load_id(), [], LG.conform(failure))

    for load, chunk in enumerate(loads):
        apply(chunk, F.col("load") == load)
    return store


def crawl_catalog_load(spark: SparkSession, source_dir: str, catalog_dir: Optional[str] = None,
                       children: str = "once", reject: str = "season") -> DataFrame:
    """Whole crawl job; returns the stored anime table."""
    store = crawl_load(spark, source_dir, catalog_dir, children, reject)
    return store.read("anime").select("mal_id", "season_id", "title", "title_english", "year",
                                      "season", "score", "scored_by", "approved")


def write_catalog(spark: SparkSession, source_dir: str, catalog_dir: Optional[str] = None) -> DataFrame:
    """Row count of each of the fourteen tables after the crawl load."""
    store = crawl_load(spark, source_dir, catalog_dir)
    counts = None
    for table, df in store.tables().items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def incremental_catalog_load(spark: SparkSession, source_dir: str,
                             catalog_dir: Optional[str] = None,
                             runs_per_load: int = 8) -> DataFrame:
    """Runs applied one commit after another; the final anime table."""
    store = incremental_load(spark, source_dir, catalog_dir, runs_per_load)
    return store.read("anime").select("mal_id", "season_id", "title", "score",
                                      F.col("batch_id").alias("loaded_batch_id"))


def assign_row_ids(spark: SparkSession, source_dir: str, catalog_dir: Optional[str] = None,
                   runs_per_load: int = 8) -> DataFrame:
    """Rows and id range of each bridge and child table after loading all runs in order."""
    store = incremental_load(spark, source_dir, catalog_dir, runs_per_load)
    out = None
    for table in NUMBERED:
        part = store.read(table).agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"),
                                     F.max("id").alias("max_id")) \
            .select(F.lit(table).alias("table_name"), "rows", "min_id", "max_id")
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("rows") > 0)


def tag_vocabulary_load(spark: SparkSession, source_dir: str,
                        catalog_dir: Optional[str] = None) -> DataFrame:
    """Write the four tag dimension tables (first fetch wins) and return their rows."""
    root = catalog_dir or workspace(spark, "catalog")
    store = CatalogStore(spark, root)
    stored = store.tables()
    dims = L.tag_dimension_rows(tables.tag_lists(spark, source_dir))
    rows = {k: L.insert_if_absent(dims.where(F.col("kind") == k).drop("kind"), stored[k], ["mal_id"])
            for k in TAG_KINDS}
    store.write_load(rows, store.next_load_id(), [])
    out = None
    for kind in TAG_KINDS:
        part = store.read(kind).select(F.lit(kind).alias("kind"), "mal_id", "name", "url", "count")
        out = part if out is None else out.unionByName(part)
    return out
