"""Starting streaming queries against stored tables."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries inside this block with ``partitions`` shuffle (state) partitions.

    A stateful query fixes its number of state partitions when it first starts
    and keeps it in its checkpoint.  Sized for batch jobs (often hundreds or
    thousands), that number would make every micro-batch run as many
    state-store tasks; by default the cluster's core count is used instead.
    The session setting is restored on leaving the block; a started query keeps
    the value it started with.
    """
    wanted = partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a Parquet table; the checkpoint makes restarts exactly-once.

    The file sink commits a batch's files in its own log only after they are
    written, and readers of the table see committed files only, so a batch cut
    short by a failure is rewritten, never doubled.  The default trigger works
    off everything available and stops; pass ``{"processingTime": "10 seconds"}``
    to run continuously.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    with state_partitions(stream.sparkSession):
        return _with_trigger(writer, trigger).start(path)


def keep_current(
    aggregate: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Keep a streaming aggregate's full current result stored at ``path``.

    Runs in complete mode: the state store (checkpointed) carries the running
    figures across micro-batches and restarts, and each micro-batch replaces
    the stored result whole, so replaying a batch rewrites the same table.
    Meant for aggregates keyed by a bounded domain (hours, countries,
    products, one global row).
    """

    def replace(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    if name:
        writer = writer.queryName(name)
    with state_partitions(aggregate.sparkSession):
        return _with_trigger(writer, trigger).start()


def stop_after_first_commit(query: StreamingQuery, poll_seconds: float = 0.02) -> int:
    """Stop a running query as soon as one micro-batch has committed; returns batches seen."""
    while query.isActive:
        if query.lastProgress is not None:
            break
        time.sleep(poll_seconds)
    query.stop()
    return len(query.recentProgress)
