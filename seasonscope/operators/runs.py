"""Requested listings of crawler runs and the order in which runs arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.config import DELIVERY_RUN_KINDS, SEASONS

DELIVERY = ["batch_id", "media_type", "year", "season"]


def season_ordinal(season: Column) -> Column:
    """1..4 for winter..fall, NULL for any other text."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), season)
    return F.when(pos > 0, pos.cast("int"))


def path_segment(path: Column, index: int) -> Column:
    """Zero-based segment of a '/'-separated path, NULL when missing."""
    return F.get(F.split(path, "/"), index)


def digits_to_int(text: Column) -> Column:
    """An int when the text is all digits, else NULL."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))


def season_grid(runs: DataFrame) -> DataFrame:
    """One row per listing a crawl or poll run requested, in request order."""
    listed = (runs.where(F.col("run_kind").isin(*DELIVERY_RUN_KINDS))
              .select("batch_id", "media_type",
                      F.posexplode("requested_paths").alias("request_pos", "path")))
    return listed.select(
        "batch_id", F.col("request_pos").cast("int").alias("request_pos"), "media_type",
        digits_to_int(path_segment(F.col("path"), 2)).alias("year"),
        path_segment(F.col("path"), 3).alias("season"),
        season_ordinal(path_segment(F.col("path"), 3)).alias("season_ordinal"),
        "path")


def deliveries(runs: DataFrame) -> DataFrame:
    """Distinct listing deliveries (batch, media type, year, season) with their run.

    A listing requested twice by one run is one delivery. Run attributes ride
    along with the exploded paths, so no join back to the runs is needed.
    """
    listed = (runs.where(F.col("run_kind").isin(*DELIVERY_RUN_KINDS))
              .select("batch_id", "media_type", "run_kind", "status", "started_at", "ended_at",
                      "resumes_batch_id", F.explode("requested_paths").alias("path")))
    return (listed.select(
        "batch_id", "media_type",
        digits_to_int(path_segment(F.col("path"), 2)).alias("year"),
        path_segment(F.col("path"), 3).alias("season"),
        season_ordinal(path_segment(F.col("path"), 3)).alias("season_ordinal"),
        "run_kind", "status", "started_at", "ended_at", "resumes_batch_id")
        .dropDuplicates(DELIVERY))
