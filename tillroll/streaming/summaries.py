"""Keeping the day-partitioned customer-day table current from a stream of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.jobs import refresh_touched_days
from tillroll.schema import SALES_COLUMNS, SALES_SCHEMA


def start_summaries(
    sales_stream: DataFrame,
    sales_location: str,
    summary_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """After each micro-batch, recompute every day it touched and replace those partitions.

    Exact distinct counts cannot be kept as streaming state, so each touched
    day is recomputed from the stored sales of that day instead; only those
    day partitions are rewritten.  The sales table at ``sales_location`` is
    read afresh in every micro-batch, so rows appended since the stream
    started are included.  Replaying a micro-batch after a failure rewrites
    the same partitions with the same rows.
    """

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        sales = batch.sparkSession.read.format(fmt).schema(SALES_SCHEMA).load(sales_location).select(*SALES_COLUMNS)
        refresh_touched_days(sales, batch, summary_path)

    writer = sales_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
