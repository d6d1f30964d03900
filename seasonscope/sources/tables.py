"""Access to the landed input tables of one source directory.

Each table is one Parquet dataset ``<root>/<name>.parquet`` and is always read
with its declared schema, never inferred.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonscope.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def crawl_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_runs")


def tag_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_lists")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def season_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "season_snapshots")
