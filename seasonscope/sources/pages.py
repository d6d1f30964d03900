"""Landed listing page files parsed into typed envelopes.

A page body is parsed once into a variant. The envelope flags the completeness
check needs (failed, has_pagination, last_visible_page, has_data) and the array
of raw records are read from it by path.
"""

from typing import Iterable, Optional

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.functions import variant as V

PAGE_KEYS = ("page_id", "batch_id", "media_type", "year", "season", "page")
# Stands after the body while it is parsed, to show that the body is one whole value.
BODY_END = "end of page"


def parse_files(pages: DataFrame, with_records: bool = True, as_text: bool = False) -> DataFrame:
    """One row per landed file row, with its envelope flags (copies kept).

    The body is parsed once; the parsed value is a column of its own so that
    the flags below read it instead of parsing the text again. It is parsed as the
    first of two array elements, since the parser ignores text after a whole value.
    Records are variants or, with ``as_text``, JSON text with keys and numbers as landed.
    """
    keep = [c for c in ("page_id", "batch_id", "media_type", "year", "season", "page",
                        "fetched_at", "landed_at") if c in pages.columns]
    status, body = F.col("http_status"), F.col("body")
    parsed = pages.select(
        *keep,
        ((status != 200) | ~body.rlike(r"^\s*\{")).alias("_bad"),
        F.when(status == 200, F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]')))).alias("_env"),
        *([F.from_json(body, "data array<string>")["data"].alias("_text")] if as_text else []))
    env = F.col("_env")
    staged = parsed.select(
        *keep,
        (F.col("_bad") | ~F.try_variant_get(env, "$[1]", "string").eqNullSafe(BODY_END)).alias("failed"),
        F.variant_get(env, "$[0].pagination", "variant").alias("_pag"),
        V.as_array(F.variant_get(env, "$[0].data", "variant")).alias("_data"),
        *(["_text"] if as_text else []))
    ok = ~F.col("failed")
    has_pag = ok & V.is_object(F.col("_pag"))
    cols = [
        "failed",
        has_pag.alias("has_pagination"),
        F.when(has_pag, V.as_int(V.field(F.col("_pag"), "last_visible_page")))
        .alias("last_visible_page"),
        (ok & F.col("_data").isNotNull()).alias("has_data"),
    ]
    if as_text:
        # Only objects keep their text in the second reading.
        landed = F.transform("_data", lambda record, at: F.coalesce(
            F.when(V.is_object(record), F.get("_text", at)), F.to_json(record)))
        cols.append(F.when(ok, landed).alias("records"))
    elif with_records:
        cols.append(F.when(ok, F.col("_data")).alias("records"))
    return staged.select(*keep, *cols)


def filter_listings(pages: DataFrame, media_type: Optional[str] = None,
                    years: Optional[Iterable[int]] = None,
                    seasons: Optional[Iterable[str]] = None) -> DataFrame:
    """Prune landed files by request; the predicates reach the Parquet scan."""
    if media_type is not None:
        pages = pages.where(F.col("media_type") == media_type)
    if years is not None:
        pages = pages.where(F.col("year").isin(list(years)))
    if seasons is not None:
        pages = pages.where(F.col("season").isin(list(seasons)))
    return pages


def scan_season_pages(pages: DataFrame, media_type: Optional[str] = "tv",
                      years: Optional[Iterable[int]] = None,
                      seasons: Optional[Iterable[str]] = None) -> DataFrame:
    """Typed envelopes of the landed files of one media type, years and seasons.

    Repeated landings of one ``page_id`` are identical and count once. Each
    record is kept as its raw JSON text, in array order.
    """
    pruned = filter_listings(pages, media_type, years, seasons)
    files = parse_files(pruned.dropDuplicates(["page_id"]), as_text=True)
    return files.select(*PAGE_KEYS, "failed", "has_pagination", "last_visible_page", "has_data", "records")
