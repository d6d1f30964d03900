"""Validation, quarantine and the fan-out of records into catalogue row sets.

Input is the output of ``pages.assemble_records``. Records are reduced to the
kept keys, validated, and the accepted ones parsed once into a wide row that
carries the title columns plus every nested array; each row set is then a
cheap projection or explode of that row.
"""

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.config import BRIDGES, DEFAULT_KEYS, TAG_KINDS
from seasonscope.functions import variant as V
from seasonscope.operators import records as R
from seasonscope.operators.runs import DELIVERY

# Key of one assembled record, with the requested year and season renamed.
RECORD_KEY = ["batch_id", "media_type", "req_year", "req_season", "page", "pos"]
ARRIVAL = ["started_at", "batch_id", "req_year", "season_ordinal", "media_type", "page", "pos"]


def reduce_records(assembled: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Replace each variant record by a struct of the kept keys."""
    return assembled.withColumn("record", R.keep_keys(F.col("record"), keys))


def validate(reduced: DataFrame, reject: str = "season") -> DataFrame:
    """Add ``reason``, the delivery's ``invalid_records`` and ``accepted``.

    ``reject="season"`` rejects a whole delivery holding any invalid record;
    ``reject="record"`` rejects only the invalid record.
    """
    if reject not in ("season", "record"):
        raise ValueError(f"reject must be 'season' or 'record', not {reject!r}")
    out = reduced.withColumn("reason", R.invalid_reason(F.col("record")))
    bad = F.sum(F.col("reason").isNotNull().cast("long")).over(Window.partitionBy(*DELIVERY))
    out = out.withColumn("invalid_records", bad)
    ok = (F.col("invalid_records") == 0) if reject == "season" else F.col("reason").isNull()
    return out.withColumn("accepted", ok)


def invalid_records(validated: DataFrame) -> DataFrame:
    """Each invalid record with the first rule it breaks."""
    return (validated.where(F.col("reason").isNotNull())
            .select(*DELIVERY, "page", "pos", V.as_long(F.col("record.mal_id")).alias("mal_id"),
                    "reason"))


def rejected_deliveries(staged: DataFrame) -> DataFrame:
    """Rejected deliveries with their records as one JSON array, in page order.

    ``staged`` is the output of ``parse_records``, where the requested
    year and season are ``req_year`` and ``req_season``.
    """
    rows = staged.where(~F.col("accepted"))
    return (rows.groupBy("batch_id", "media_type", F.col("req_year").alias("year"),
                         F.col("req_season").alias("season"))
            .agg(F.sort_array(F.collect_set(F.struct("page", "pos", F.col("record_json")
                                                      .alias("r")))).alias("recs"),
                 F.max("invalid_records").alias("invalid_records"))
            .select(*DELIVERY, "invalid_records",
                    F.concat(F.lit("["), F.array_join(F.transform("recs", lambda x: x["r"]), ","),
                             F.lit("]")).alias("data")))


def parse_accepted(validated: DataFrame) -> DataFrame:
    """One wide row per accepted record: keys, arrival, title columns and nested arrays."""
    return with_titles(parse_records(validated.where("accepted")))


def parse_records(validated: DataFrame) -> DataFrame:
    """Every validated record with its arrival, outcome, title id and tags; the rest stays in ``record``.

    That is all a load needs to pick the first version of each title, so only
    those versions are parsed further, see ``with_titles``.
    """
    rec = F.col("record")
    extra = [c for c in ("accepted", "reason", "invalid_records") if c in validated.columns]
    if "accepted" in validated.columns:
        extra.append(F.when(~F.col("accepted"), R.kept_json(rec)).alias("record_json"))
    return validated.select(
        *extra,
        "batch_id", "media_type", F.col("year").alias("req_year"),
        F.col("season").alias("req_season"), "season_ordinal", "started_at", "page", "pos",
        (F.col("year").cast("long") * 10 + F.col("season_ordinal")).alias("season_id"),
        R.title_columns(rec)[0],
        F.struct(*[R.tag_ids(rec, k).alias(k) for k in TAG_KINDS]).alias("tags"),
        "record")


def with_titles(rows: DataFrame) -> DataFrame:
    """The wide rows of ``parse_records``: title columns and nested arrays in place of ``record``."""
    rec = F.col("record")
    return rows.select(
        *[c for c in rows.columns if c not in ("tags", "record")],
        *R.title_columns(rec)[1:],
        "tags",
        R.companies(rec, "studios").alias("studios"),
        R.companies(rec, "producers").alias("producers"),
        R.broadcast(rec).alias("broadcast"),
        R.aired(rec).alias("aired"))


def flatten_titles(parsed: DataFrame) -> DataFrame:
    return parsed.select(*RECORD_KEY, "mal_id", "season_id", *R.TITLE_COLUMNS[1:])


def explode_tags(parsed: DataFrame, kind: str, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One (anime_id, tag id) row per element of one tag array, with its index."""
    id_col = BRIDGES[kind][1]
    return parsed.select(*keys, F.col("mal_id").alias("anime_id"),
                         F.posexplode(F.col("tags")[kind]).alias("idx", id_col)) \
        .select(*keys, F.col("idx").cast("int").alias("idx"), "anime_id", id_col)


def extract_broadcast(parsed: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    return parsed.select(*keys, F.col("mal_id").alias("anime_id"), "broadcast.*")


def extract_aired(parsed: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    return parsed.select(*keys, F.col("mal_id").alias("anime_id"), "aired.*")


def explode_companies(parsed: DataFrame, kind: str, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per studio or producer element with its 0-based index."""
    id_col = "studio_id" if kind == "studios" else "producer_id"
    return (parsed.select(*keys, F.col("mal_id").alias("anime_id"),
                          F.posexplode(kind).alias("idx", "c"))
            .select(*keys, F.col("idx").cast("int").alias("idx"), "anime_id",
                    F.col("c.id").alias(id_col), "c.type", "c.name", "c.url"))


def normalize_counts(parsed: DataFrame) -> DataFrame:
    """Row count of each of the nine row sets, from one pass over the records."""
    sizes = {
        "anime": F.count(F.lit(1)),
        "anime_explicit_genres": F.sum(F.size(F.col("tags.explicit_genres"))),
        "anime_themes": F.sum(F.size(F.col("tags.themes"))),
        "anime_genres": F.sum(F.size(F.col("tags.genres"))),
        "anime_demographics": F.sum(F.size(F.col("tags.demographics"))),
        "anime_broadcast": F.count(F.lit(1)),
        "anime_studios": F.sum(F.size("studios")),
        "anime_producers": F.sum(F.size("producers")),
        "anime_aired": F.count(F.lit(1)),
    }
    one = parsed.agg(*[F.coalesce(v.cast("long"), F.lit(0)).alias(k) for k, v in sizes.items()])
    stacked = ", ".join(f"'{k}', `{k}`" for k in sizes)
    return one.selectExpr(f"stack({len(sizes)}, {stacked}) as (row_set, row_count)")


def select_attributes(assembled: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each assembled record reduced to the listed keys it has, as JSON text."""
    return assembled.select(*DELIVERY, "page", "pos",
                            R.kept_json(R.keep_keys(F.col("record"), keys)).alias("record_kept"))
