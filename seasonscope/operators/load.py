"""Keyed loading: first-wins titles, union bridges, children, dimensions and row ids.

Parquet tables have no unique keys, so insert-if-absent is an anti join
against what is already stored. First-wins picks are ``row_number() = 1``
windows, which Spark plans as a partial group limit before the shuffle, so a
title delivered thousands of times sends only one row per map task.
"""

from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES, SEASONS, TAG_KINDS
from seasonscope.operators import normalize as N
from seasonscope.operators.runs import DELIVERY, season_ordinal
from seasonscope.session import checkpoint_dir

TITLE_KEEP = ["mal_id", "season_id", "url", "approved", "title", "title_english",
              "title_japanese", "aired_json", "rating", "season", "year", "broadcast_json",
              "studios_json", "genres_json", "explicit_genres_json", "themes_json",
              "demographics_json", "score", "scored_by", "source"]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each key under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def insert_if_absent(new: DataFrame, existing: Optional[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet.

    An anti join is unaffected by repeated keys on its right side, so the
    stored keys are not deduplicated first (that would be one more shuffle).
    """
    if existing is None:
        return new
    return new.join(existing.select(*keys), list(keys), "left_anti")


def season_rows(usable: DataFrame) -> DataFrame:
    """One seasons row per requested (year, season) of usable deliveries; id = year*10 + ordinal."""
    return (usable.select("year", "season").distinct()
            .select((F.col("year").cast("long") * 10 + season_ordinal(F.col("season"))).alias("id"),
                    "year", "season"))


def winning_versions(parsed: DataFrame, stored: Optional[DataFrame] = None) -> DataFrame:
    """The first accepted version of each mal_id by arrival, skipping stored titles."""
    cands = parsed.where(F.col("mal_id").isNotNull())
    winners = first_by(cands, ["mal_id"], N.ARRIVAL)
    return insert_if_absent(winners, stored, ["mal_id"])


def title_rows(winners: DataFrame) -> DataFrame:
    return winners.select(*TITLE_KEEP)


def bridge_pairs(parsed: DataFrame, stored: Optional[DataFrame] = None) -> DataFrame:
    """Distinct (kind, anime_id, tag_id) over every accepted version of every title."""
    pairs = None
    for kind in TAG_KINDS:
        part = parsed.select(F.lit(kind).alias("kind"), F.col("mal_id").alias("anime_id"),
                             F.explode(F.col("tags")[kind]).alias("tag_id"))
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs = pairs.distinct()
    return insert_if_absent(pairs, stored, ["kind", "anime_id", "tag_id"])


def first_pairs(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """The pairs of ``bridge_pairs`` that are not stored yet, each with the run that delivered it first."""
    tags = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col("tags")[kind].alias("ids")) for kind in TAG_KINDS]))
    return (parsed.select("started_at", "batch_id", F.col("mal_id").alias("anime_id"), tags.alias("tag"))
            .select("started_at", "batch_id", "anime_id", "tag.kind", F.explode("tag.ids").alias("tag_id"))
            .groupBy("kind", "anime_id", "tag_id").agg(F.min(F.struct("started_at", "batch_id")).alias("first"))
            .join(stored, ["kind", "anime_id", "tag_id"], "left_anti")
            .select("kind", "anime_id", "tag_id", F.col("first.batch_id").alias("batch_id")))


def growth_rows(staged: DataFrame, usable: DataFrame, winners: DataFrame, pairs: DataFrame) -> DataFrame:
    """What each run of a load adds: deliveries by outcome, titles it shows and adds, pairs it adds."""
    names = ["accepted", "rejected", "titles_seen", "titles_added", "pairs_added"]
    refused = staged.where(~F.col("accepted")).select(*DELIVERY[:2], F.col("req_year").alias("year"), F.col("req_season").alias("season"),
                                                      "accepted").distinct()
    outcome = usable.select(*DELIVERY).join(refused, DELIVERY, "left")
    counted = {
        "accepted": outcome.where("accepted is null"), "rejected": outcome.where("not accepted"),
        "titles_seen": staged.where("accepted").select("batch_id", "mal_id").distinct(),
        "titles_added": winners, "pairs_added": pairs,
    }
    parts = None
    for name, rows in counted.items():
        part = rows.select("batch_id", *[F.lit(int(name == other)).alias(other) for other in names])
        parts = part if parts is None else parts.union(part)
    return parts.groupBy("batch_id").agg(*[F.sum(name).alias(name) for name in names])


def bridge_table(pairs: DataFrame, kind: str) -> DataFrame:
    table, id_col = BRIDGES[kind]
    return pairs.where(F.col("kind") == kind).select("anime_id", F.col("tag_id").alias(id_col))


def child_rows(source: DataFrame, table: str) -> DataFrame:
    """Rows of one child table from parsed records (winners for once, all for append)."""
    keys = ["batch_id", "req_year", "season_ordinal", "page", "pos", "started_at", "media_type"]
    if table == "anime_broadcast":
        return N.extract_broadcast(source, keys)
    if table == "anime_aired_schedule":
        return N.extract_aired(source, keys)
    kind = "studios" if table == "anime_studios" else "producers"
    return N.explode_companies(source, kind, keys)


CHILD_COLUMNS = {
    "anime_broadcast": ["anime_id", "day", "time", "timezone", "string_text"],
    "anime_aired_schedule": ["anime_id", "aired_from", "aired_to", "string_text"],
    "anime_studios": ["anime_id", "studio_id", "type", "name", "url"],
    "anime_producers": ["anime_id", "producer_id", "type", "name", "url"],
}


def tag_dimension_rows(tag_lists: DataFrame, stored: Optional[DataFrame] = None) -> DataFrame:
    """One row per (kind, mal_id): the earliest fetch wins (ties: name, then url)."""
    firsts = first_by(tag_lists.where(F.col("mal_id").isNotNull()), ["kind", "mal_id"],
                      [F.col("fetched_at").asc_nulls_last(), F.col("name").asc_nulls_last(),
                       F.col("url").asc_nulls_last()])
    rows = firsts.select("kind", "mal_id", "name", "url", "count")
    return insert_if_absent(rows, stored, ["kind", "mal_id"])


def dense_ids(df: DataFrame, order: Sequence, base: Union[int, Column] = 0, id_col: str = "id",
              within: Sequence[str] = ()) -> DataFrame:
    """Number rows ``base+1 ..`` in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted, so partition i holds earlier rows
    than partition i+1. Per-partition counts (one small row per partition) give
    each partition's offset; inside a partition the position comes from
    ``monotonically_increasing_id``. The sorted rows are checkpointed with their
    partition and position, so the counts and the ids refer to the same copy.
    With ``within``, columns without nulls, each of their groups has its own numbers.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*within, *order).withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)).checkpoint())
    sizes = ordered.groupBy("_pid", *within).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = F.sum("_n").over(Window.partitionBy(*within).orderBy("_pid")) - F.col("_n")
    offsets = sizes.select("_pid", *within, (earlier - F.col("_first")).alias("_off"))
    return (ordered.join(F.broadcast(offsets), ["_pid", *within])
            .withColumn(id_col, F.lit(base) + F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))
