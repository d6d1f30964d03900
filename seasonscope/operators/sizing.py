"""Broadcast only what is proven small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size under which a side is broadcast. Tag vocabularies and stop words are
# fixed-size lists of a few kilobytes, far below it.
BROADCAST_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a frame's analyzed plan; no job is run.

    The estimate starts from the sizes of the files scanned and never shrinks
    through filters, so it is an upper bound of what a broadcast would ship.
    """
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a side whose estimated size is at most ``max_bytes``.

    Estimates come from file sizes and only grow through joins and windows,
    so they bound the real size from above. A larger side is returned
    unhinted and Spark plans a shuffle join, or AQE broadcasts it at run time
    if its measured size turns out small.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
