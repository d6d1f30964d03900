"""The failure ledger: one schema for fetch, load, year and replay failures.

Reading never fails on a missing or corrupt ledger: it gives an empty typed
frame, because a repair job must still run when there is nothing to repair. A
ledger of which only some files are corrupt is an error: its other rows alone
would leave failures unrepaired.
Writing appends, and write errors propagate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonscope.sources import schemas
from seasonscope.sources.catalog import path_exists

LEDGER_COLUMNS = [f.name for f in schemas.FAILURE_LEDGER.fields]


def scan_failure_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All ledger rows with the fixed schema; missing or corrupt as a whole gives no rows.

    Where some rows can be read and others not, reading the result fails.
    """
    empty = spark.createDataFrame([], schemas.FAILURE_LEDGER)
    try:
        if not path_exists(spark, path):
            return empty
        reader = spark.read.schema(schemas.FAILURE_LEDGER)
        readable = reader.option("ignoreCorruptFiles", "true").parquet(path)
        if readable.limit(1).count() == 0:
            return empty
        return reader.option("ignoreCorruptFiles", "false").parquet(path)
    except Exception as err:
        if "AnalysisException" in type(err).__name__ or "Parquet" in str(err) or "corrupt" in str(err).lower():
            return empty
        raise


def conform(df: DataFrame) -> DataFrame:
    """Project any failure rows onto the ledger schema; unused text fields get defaults."""
    cols = []
    for f in schemas.FAILURE_LEDGER.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def page_failure_rows(failures: DataFrame) -> DataFrame:
    """Ledger rows of page_failures output."""
    error = F.when(F.col("type") == "paginate", F.lit("page did not arrive usable")) \
        .otherwise(F.lit("'pagination' or 'data' missing"))
    return conform(failures.select("batch_id", F.current_timestamp().alias("logged_at"), "type",
                                   "path", "url", error.alias("error"),
                                   F.lit("None").alias("aiohttp_error")))


def quarantine_rows(rejected: DataFrame) -> DataFrame:
    """DB_HANDLER ledger rows of rejected deliveries, with their records as data."""
    return conform(rejected.select(
        "batch_id", F.current_timestamp().alias("logged_at"), F.lit("DB_HANDLER").alias("type"),
        F.lit("").alias("path"), F.lit("").alias("url"),
        F.format_string("%d invalid record(s) in /seasons/%d/%s %s", F.col("invalid_records"),
                        F.col("year"), F.col("season"), F.col("media_type")).alias("error"),
        F.lit("None").alias("aiohttp_error"), "data"))


def append(spark: SparkSession, path: str, rows: DataFrame) -> None:
    conform(rows).write.mode("append").parquet(path)
