"""Connected components of a link table by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the least node it knows; as many rows as links at most."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either links to one other node or is only linked to."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(links.select("b", F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node, as (node, component).

    ``links`` has integer columns a and b. Nodes without a link to another node
    are not returned. The steps repeat until every component is a star around
    its least node; each round is checkpointed, so a lost executor costs one
    round at most.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _are_stars(links):
        links = _small_star(_large_star(links)).checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b")).distinct()))
