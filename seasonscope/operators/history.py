"""How titles and listings change from one delivery to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonscope.operators import records as R
from seasonscope.operators.load import first_by
from seasonscope.operators.runs import DELIVERY

LISTING = DELIVERY[1:]


def title_versions(parsed: DataFrame) -> DataFrame:
    """Every version of each title with the time it was valid.

    A run observes a title once, in its first record of it. A version begins with
    the first observation and whenever any title column differs from the
    observation before. ``parsed`` holds nested values as JSON text written by
    Spark, which is equal for equal values. Only a digest of the columns is
    shuffled, not the columns.
    """
    state = F.sha2(F.to_json(F.struct(*[c for c in R.TITLE_COLUMNS if c != "mal_id"]), {"ignoreNullFields": "false"}), 256)
    seen = first_by(parsed.select("mal_id", "batch_id", "started_at", "req_year", "season_ordinal", "media_type", "page", "pos",
                                  state.alias("state"), "title", "score", "scored_by"),
                    ["mal_id", "batch_id"], ["req_year", "season_ordinal", "media_type", "page", "pos"])
    in_time = Window.partitionBy("mal_id").orderBy("started_at", "batch_id")
    changed = (~F.lag("state").over(in_time).eqNullSafe(F.col("state"))).cast("int")
    versions = (seen.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_time).cast("int"))
                .groupBy("mal_id", "version")
                .agg(F.count("*").alias("observations"),
                     F.min(F.struct("started_at", "batch_id", "title", "score", "scored_by")).alias("first")))
    following = F.lead("first.started_at").over(Window.partitionBy("mal_id").orderBy("version"))
    return versions.select("mal_id", "version", F.col("first.started_at").alias("valid_from"), following.alias("valid_to"),
                           "observations", "first.title", "first.score", "first.scored_by")


def poll_changes(polls: DataFrame, usable: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    """Per poll and listing: how late its files landed, and which titles changed since the poll before.

    ``polls`` are the requested deliveries of polling runs, ``usable`` those of
    them that arrived whole, ``records`` their records (mal_id, state, page, pos)
    and ``files`` every landed file. A poll is compared with the latest earlier
    usable one. Each title goes to its own poll and to the next one, so that both
    sides meet in one grouping and no poll is joined with another.
    """
    in_time = Window.partitionBy(*LISTING).orderBy("started_at", "batch_id")
    order = (polls.join(usable.select(*DELIVERY), DELIVERY, "left_semi")
             .select(*DELIVERY, F.lag("batch_id").over(in_time).alias("previous_batch_id"),
                     F.lead("batch_id").over(in_time).alias("next_batch_id")))
    titles = first_by(records.where("mal_id is not null"), [*DELIVERY, "mal_id"], ["page", "pos"]).join(order, DELIVERY)
    own = titles.where("previous_batch_id is not null").select(*DELIVERY, "mal_id", F.col("state").alias("now"), F.lit(None).cast("string").alias("then"))
    earlier = titles.where("next_batch_id is not null").select(
        F.col("next_batch_id").alias("batch_id"), *LISTING, "mal_id", F.lit(None).cast("string").alias("now"), F.col("state").alias("then"))
    count = lambda condition, name: F.count(F.when(F.expr(condition), 1)).alias(name)
    changes = (own.union(earlier).groupBy(*DELIVERY, "mal_id").agg(F.max("now").alias("now"), F.max("then").alias("then"))
               .groupBy(*DELIVERY).agg(count("then is null", "new_titles"), count("now is null", "gone_titles"),
                                       count("now <> then", "changed_titles")))
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1e6
    delays = (files.select("page_id", *DELIVERY, delay.alias("delay")).dropDuplicates(["page_id"])
              .groupBy(*DELIVERY).agg(F.avg("delay").alias("mean_delay_seconds"), F.max("delay").alias("max_delay_seconds")))
    counted = lambda name: F.when(F.col("previous_batch_id").isNotNull(), F.coalesce(name, F.lit(0))).alias(name)
    return (polls.select(*DELIVERY).join(delays, DELIVERY, "left").join(order, DELIVERY, "left").join(changes, DELIVERY, "left")
            .select(*DELIVERY, "mean_delay_seconds", "max_delay_seconds", "previous_batch_id",
                    *map(counted, ("new_titles", "gone_titles", "changed_titles"))))
