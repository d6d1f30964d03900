"""Where jobs keep their output when the caller names no location.

Jobs that write (catalogue, ledger, snapshots) take an explicit directory. When
none is given they use a fresh folder under the session's checkpoint
directory, the shared location a cluster names in ``spark.checkpoint.dir``.
Only a local session without one gets a temporary folder of its own.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOBS_AT_ONCE = 16
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, creating a local one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output path")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="seasonscope-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the checkpoint directory."""
    return os.path.join(checkpoint_dir(spark), "seasonscope", f"{name}-{uuid.uuid4().hex[:12]}")


def side_by_side(spark: SparkSession, jobs: list[Callable]) -> list:
    """Run Spark jobs that don't depend on each other at the same time; their results in order.

    Most steps of a load are too small to keep a cluster busy alone.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Bound the bytes that the jobs run inside send to Python at once, unless the session has a bound of its own.

    By default a batch holds up to 10,000 rows or 64 MB, once in the JVM and
    once in the Python worker of every task.
    """
    if BATCH_BYTES in spark.conf.getAll:
        yield
        return
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)
