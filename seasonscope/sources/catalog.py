"""The stored catalogue: fourteen Parquet tables and a failure ledger, partitioned by load.

Each load writes its rows under ``<table>/load_id=<n>`` with an id that no
earlier load has used, so it adds to what is stored and never replaces it. Its
failures go to the ledger under the same id. A marker with one line for each run
of the load is written last, in one step; readers only see loads with a marker.
So a load that stops half-way leaves neither rows nor failures behind, and its
repetition gives both once.
"""

import json
import uuid
from functools import partial, reduce
from operator import and_
from typing import Dict, Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonscope.config import CATALOG_TABLES
from seasonscope.session import side_by_side
from seasonscope.sources import schemas

MARKERS = "_committed"
LEDGER = "_ledger"
GROWTH = "_growth"
GROWTH_ROWS = T.StructType([T.StructField(name, T.LongType()) for name in (
    "batch_id", "accepted", "rejected", "titles_seen", "titles_added", "pairs_added")])
COMMITS = "load_id bigint, batch_id bigint"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write or replace one small file (a marker or pointer) in a single step.

    The text goes to a new file first, which is then renamed over the old one,
    so readers see the old text or the new one and never a part.
    """
    jvm = spark.sparkContext._jvm
    target, fs = _jvm_path(spark, path)
    fresh = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(fresh), fs.makeQualified(target), options)


def read_small_file(spark: SparkSession, path: str) -> Optional[str]:
    """Text of one small file (a marker or pointer), None when it does not exist."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("load_id", T.LongType())])


def table_schema(table: str) -> T.StructType:
    return _with_load(T.StructType([*schemas.CATALOG[table].fields, T.StructField("batch_id", T.LongType())]))


class CatalogStore:
    """Fourteen catalogue tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commits(self) -> DataFrame:
        """The markers as a table: load_id and batch_id of every run applied, null for a load without runs."""
        path = f"{self.root}/{MARKERS}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).json(path)

    def committed(self) -> Dict[int, list]:
        """load_id -> the run batch_ids it applied, for every committed load; an empty marker commits nothing."""
        loads = self.commits().groupBy("load_id").agg(F.sort_array(F.collect_list("batch_id")).alias("runs"))
        return {row.load_id: row.runs for row in loads.collect()}

    def committed_loads(self) -> list:
        """Ids of the loads with a marker, from the folder's listing alone; an empty marker commits nothing."""
        p, fs = _jvm_path(self.spark, f"{self.root}/{MARKERS}")
        markers = fs.listStatus(p) if fs.exists(p) else []
        return [int(m.getPath().getName().split("=", 1)[1]) for m in markers
                if m.getLen() > 0 and m.getPath().getName().startswith("load_id=")]

    def pending(self, runs: DataFrame) -> DataFrame:
        """The runs that no committed load has applied."""
        return runs.join(self.commits().select("batch_id"), "batch_id", "left_anti")

    def next_load_id(self) -> int:
        """An id above that of every load that has written rows or a marker."""
        folders = [f"{self.root}/{MARKERS}", *map(self.table_path, [*CATALOG_TABLES, LEDGER, GROWTH])]
        used = [int(name.split("=", 1)[1]) for folder in folders for name in list_names(self.spark, folder)
                if name.startswith("load_id=")]
        return max(used, default=0) + 1

    def read(self, table: str, committed_only: bool = True) -> DataFrame:
        """Rows of committed loads, or an empty typed frame when nothing is stored."""
        return self._rows(table, table_schema(table), committed_only)

    def ledger(self) -> DataFrame:
        """Failures that committed loads have logged."""
        return self._rows(LEDGER, _with_load(schemas.FAILURE_LEDGER))

    def growth(self) -> DataFrame:
        """What each run added when it was loaded."""
        return self._rows(GROWTH, _with_load(GROWTH_ROWS))

    def _rows(self, table: str, schema: T.StructType, committed_only: bool = True) -> DataFrame:
        if not path_exists(self.spark, self.table_path(table)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.table_path(table))
        return df.where(F.col("load_id").isin(self.committed_loads())) if committed_only else df

    def tables(self) -> Dict[str, DataFrame]:
        return {t: self.read(t) for t in CATALOG_TABLES}

    def write_load(self, rows: Dict[str, DataFrame], load_id: int, runs: Iterable[int],
                   failures: Optional[DataFrame] = None, growth: Optional[DataFrame] = None) -> None:
        """Write load ``load_id`` of every given table, its failures and its growth, then commit it with its runs.

        Rows carry their own ``batch_id`` (the run that delivered them); a
        missing one is the load id. Tables are written side by side.
        """
        writes = []
        for table in CATALOG_TABLES:
            if table in rows:
                df = rows[table]
                if "batch_id" not in df.columns:
                    df = df.withColumn("batch_id", F.lit(load_id).cast("long"))
                writes.append((table, df, table_schema(table), load_id))
        if failures is not None:
            writes.append((LEDGER, self._unlogged(failures), _with_load(schemas.FAILURE_LEDGER), load_id))
        if growth is not None:
            writes.append((GROWTH, growth, _with_load(GROWTH_ROWS), load_id))
        side_by_side(self.spark, [partial(self._write, *write) for write in writes])
        self.commit(load_id, runs)

    def log(self, failures: DataFrame) -> None:
        """Commit failures alone, as a load without rows; those logged before are not repeated."""
        self.write_load({}, self.next_load_id(), [], failures)

    def _unlogged(self, failures: DataFrame) -> DataFrame:
        """The failures that the ledger does not hold yet; when they were logged does not count."""
        what = [name for name in schemas.FAILURE_LEDGER.fieldNames() if name != "logged_at"]
        new, old = failures.alias("new"), self.ledger().select(what).alias("old")
        same = [F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}")) for name in what]
        return new.join(old, reduce(and_, same), "left_anti")

    def _write(self, table: str, df: DataFrame, schema: T.StructType, load_id: int) -> None:
        df = df.withColumn("load_id", F.lit(load_id).cast("long"))
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(self.table_path(table)))

    def commit(self, load_id: int, runs: Iterable[int]) -> None:
        lines = [json.dumps({"load_id": int(load_id), "batch_id": run}) for run in sorted(map(int, runs)) or [None]]
        write_small_file(self.spark, f"{self.root}/{MARKERS}/load_id={int(load_id)}", "\n".join(lines) + "\n")

    def max_ids(self, names: Iterable[str]) -> Dict[str, int]:
        """The largest stored id of each of the given tables, 0 for an empty one."""
        ids = reduce(DataFrame.union, [self.read(name).select(F.lit(name).alias("name"), "id") for name in names])
        return dict.fromkeys(names, 0) | {row.name: row.id for row in ids.groupBy("name").agg(F.max("id").alias("id")).collect()}
