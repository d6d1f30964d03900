"""Completeness of listing deliveries and assembly of their pages into records.

A delivery is one listing (media type, year, season) requested by one run.
Its files are the landed pages of that run and listing. Every rule about a
delivery is computed with windows partitioned by the delivery key, so the
landed files are shuffled once and never gathered in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.config import PAGE_URL
from seasonscope.operators.runs import DELIVERY



def with_delivery_status(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Files of wanted deliveries, each row carrying its delivery's status.

    Adds ``n`` (pages in the manifest), ``page1_landed``, ``usable`` and
    ``chosen`` (the file that counts for its page: earliest fetched, then
    smallest page_id, among non-failed files).
    """
    attrs = wanted.select(*DELIVERY, "season_ordinal", "started_at").dropDuplicates(DELIVERY)
    j = files.join(attrs, DELIVERY, "inner")
    delivery_w = Window.partitionBy(*DELIVERY)
    page_w = Window.partitionBy(*DELIVERY, "page")
    ok = ~F.col("failed")
    head = F.min(F.when((F.col("page") == 1) & F.col("has_pagination"),
                        F.struct("fetched_at", "page_id", "last_visible_page"))).over(delivery_w)
    j = j.withColumn("_head", head)
    j = j.withColumn("n", F.when(F.col("_head").isNotNull(),
                                 F.greatest(F.coalesce(F.col("_head.last_visible_page"), F.lit(1)),
                                            F.lit(1))).otherwise(F.lit(1)))
    in_manifest = F.col("page").between(F.lit(1), F.col("n"))
    j = j.withColumn("_data_ok", F.min(F.when(ok & in_manifest, F.col("has_data"))
                                       .otherwise(F.lit(True))).over(delivery_w))
    j = j.withColumn("page1_landed", F.max((F.col("page") == 1) & ok).over(delivery_w))
    j = j.withColumn("usable", F.col("_head").isNotNull() & F.col("_data_ok"))
    rank = F.row_number().over(page_w.orderBy(F.col("failed"), "fetched_at", "page_id"))
    j = j.withColumn("chosen", ok & (rank == 1) & in_manifest)
    return j.drop("_head", "_data_ok")


def delivery_status(files: DataFrame, wanted: DataFrame, *more: Column) -> DataFrame:
    """One row per wanted delivery: n, page1_landed, usable; no files gives n=1, unusable.

    ``more`` are further aggregates over its files, null where there are none.
    """
    status = (with_delivery_status(files, wanted)
              .groupBy(*DELIVERY)
              .agg(F.max("n").alias("n"), F.max("page1_landed").alias("page1_landed"),
                   F.max("usable").alias("usable"), *more))
    return (wanted.join(status, DELIVERY, "left")
            .withColumn("n", F.coalesce("n", F.lit(1)))
            .withColumn("page1_landed", F.coalesce("page1_landed", F.lit(False)))
            .withColumn("usable", F.coalesce("usable", F.lit(False))))


def page_manifest(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pages 1..n of every wanted delivery with URL and whether a usable file landed."""
    status = delivery_status(files, wanted)
    landed = (files.where(~F.col("failed")).select(*DELIVERY, "page").distinct()
              .withColumn("landed", F.lit(True)))
    pages = status.select(*DELIVERY, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("page"))
    return (pages.join(landed, DELIVERY + ["page"], "left")
            .select(*DELIVERY, "page",
                    F.format_string(PAGE_URL, F.col("year"), F.col("season"), F.col("page"),
                                    F.col("media_type")).alias("url"),
                    F.coalesce("landed", F.lit(False)).alias("landed")))


def incomplete_runs(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Runs with a requested delivery that is unusable or lacks a page of its manifest."""
    status = delivery_status(files, wanted, F.collect_set(F.when(~F.col("failed") & F.col("page").between(1, F.col("n")), F.col("page"))).alias("landed"))
    return status.where(~F.col("usable") | (F.size("landed") < F.col("n"))).select("batch_id").distinct()


def page_failures(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pages that never arrived usable (paginate) and malformed deliveries (path).

    Only deliveries of finished runs are checked. A delivery is malformed when a
    file of page 1 has no pagination, also beside another that has one, or when a
    page has no data. If page 1 did not land, that page is reported, never a path
    failure as well. Both kinds come from one row per delivery.
    """
    ok = ~F.col("failed")
    status = delivery_status(
        files, wanted.where(F.col("status") == "done"),
        F.collect_set(F.when(ok, F.col("page"))).alias("landed"),
        F.max(ok & (F.col("page") == 1) & ~F.coalesce("has_pagination", F.lit(False))).alias("headless"))
    landed = F.coalesce("landed", F.array().cast("array<int>"))
    missing = F.filter(F.sequence(F.lit(1), F.col("n")), lambda page: ~F.array_contains(landed, page))
    malformed = F.col("page1_landed") & (~F.col("usable") | F.col("headless"))
    listing = F.array(F.lit(None).cast("int"))  # a failure of the whole listing names no page
    found = status.select(*DELIVERY, F.explode(F.when(malformed, F.concat(missing, listing)).otherwise(missing)).alias("page"))
    url = F.format_string(PAGE_URL, F.col("year"), F.col("season"), F.col("page"), F.col("media_type"))
    path = F.format_string("/seasons/%d/%s", F.col("year"), F.col("season"))
    whole = F.col("page").isNull()
    return found.select("batch_id", F.when(whole, "path").otherwise("paginate").alias("type"), "media_type", "year", "season", "page",
                        F.when(whole, "").otherwise(url).alias("url"), F.when(whole, path).otherwise("").alias("path"))


def recrawl_plan(files: DataFrame, wanted: DataFrame, fresh_since: str) -> DataFrame:
    """Pages of requested listings that no file has delivered since a time (UTC), with their last delivery.

    ``files`` are those of all runs. A listing has as many pages as its newest
    readable first page says, or one.
    """
    listing = ["media_type", "year", "season"]
    ok, first = ~F.col("failed"), F.col("page") == 1
    newest = F.max(F.when(ok & first & (F.col("last_visible_page") >= 1), F.struct("fetched_at", "page_id", "last_visible_page")))
    sizes = files.groupBy(*listing).agg(newest["last_visible_page"].alias("n"))
    delivered = (files.where(ok & F.col("has_data") & (~first | F.col("has_pagination")))
                 .groupBy(*listing, "page").agg(F.max("fetched_at").alias("last_fetched_at")))
    pages = (wanted.where("media_type is not null").select(*listing).distinct().join(sizes, listing, "left")
             .select(*listing, F.explode(F.sequence(F.lit(1), F.coalesce("n", F.lit(1)))).alias("page")))
    since = F.to_timestamp(F.lit(f"{fresh_since} 00:00:00+00:00"))
    url = F.format_string(PAGE_URL, F.col("year"), F.col("season"), F.col("page"), F.col("media_type"))
    return (pages.join(delivered, [*listing, "page"], "left").where(F.coalesce(F.col("last_fetched_at") < since, F.lit(True)))
            .select(*listing, "page", url.alias("url"), "last_fetched_at"))


def assemble_records(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Records of usable deliveries: one row per data element of each counted page.

    ``record`` stays a variant. Duplicates within a listing are kept.
    """
    rows = with_delivery_status(files, wanted).where(F.col("usable") & F.col("chosen"))
    return rows.select(*DELIVERY, "season_ordinal", "started_at", "page",
                       F.posexplode("records").alias("pos", "record"))


def usable_deliveries(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Usable deliveries with the number of pages in their manifest."""
    return delivery_status(files, wanted).where("usable")


def season_record_counts(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Records per usable delivery, repeats included, zero for an empty listing."""
    counts = (with_delivery_status(files, wanted).where(F.col("usable") & F.col("chosen"))
              .groupBy(*DELIVERY).agg(F.sum(F.size("records")).alias("record_count")))
    return (usable_deliveries(files, wanted).select(*DELIVERY)
            .join(counts, DELIVERY, "left")
            .select(*DELIVERY, F.coalesce("record_count", F.lit(0)).cast("bigint")
                    .alias("record_count")))


def duplicate_landings(pages: DataFrame) -> DataFrame:
    """page_ids landed more than once, with their number of rows."""
    return (pages.groupBy("page_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_landings(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Files that landed after their run ended, with whole seconds of lateness."""
    ended = runs.where(F.col("ended_at").isNotNull()).select("batch_id", "ended_at")
    late = (pages.select("page_id", "batch_id", "landed_at").dropDuplicates(["page_id"])
            .join(ended, "batch_id").where(F.col("landed_at") > F.col("ended_at")))
    seconds = F.floor((F.unix_micros("landed_at") - F.unix_micros("ended_at")) / F.lit(1_000_000))
    return late.select("page_id", "batch_id", "landed_at",
                       seconds.cast("bigint").alias("lateness_seconds"))
