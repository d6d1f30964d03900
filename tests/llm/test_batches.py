"""Texts reach Python in small parts, however many rows a batch has; the texts are made up for the tests."""

import pyarrow as pa

from seasonscope.llm import exact_duplicates
from seasonscope.session import BATCH_BYTES, small_batches


def _bytes_of(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])


def test_batches_are_bounded_by_bytes_while_a_job_runs(spark):
    texts = spark.range(0, 6000, 1, 1).selectExpr("repeat('some word ', 200) AS text")
    with small_batches(spark, "1m"):
        sizes = [row.size for row in texts.mapInArrow(_bytes_of, "size long").collect()]
    assert sum(sizes) >= 12_000_000 and max(sizes) < 1_100_000
    assert BATCH_BYTES not in spark.conf.getAll


def test_a_bound_of_the_session_stays(spark):
    spark.conf.set(BATCH_BYTES, "2m")
    try:
        with small_batches(spark, "1m"):
            assert spark.conf.get(BATCH_BYTES) == "2m"
        assert spark.conf.get(BATCH_BYTES) == "2m"
    finally:
        spark.conf.unset(BATCH_BYTES)


def test_exact_duplicates_hold_a_part_of_a_batch_at_once():
    rows = 2 * exact_duplicates.ROWS_AT_ONCE + 5
    batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array([f"text {i % 1500}" for i in range(rows)])], names=["doc_id", "text"])
    parts = list(exact_duplicates._merged([0], 0, 32)(iter([batch])))
    assert len(parts) == 3 and max(len(part) for part in parts) <= exact_duplicates.ROWS_AT_ONCE
    assert sorted(row["doc_id"] for part in parts for rows_ in part.column("rows").to_pylist() for row in rows_) == list(range(rows))
