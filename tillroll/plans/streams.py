"""Streaming jobs over a warehouse folder, run to completion on what is available.

Each job gets its own run folder under the session's shared checkpoint
location, holding the offline topic (a landing folder of segment files), the
stream checkpoint and the output table, and returns the output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.jobs import read_customer_days
from tillroll.schema import MESSAGE_SCHEMA, SALES_SCHEMA
from tillroll.session import run_folder
from tillroll.sources import tables, topic
from tillroll.streaming import aggregates, closing, ingest, sinks
from tillroll.streaming.summaries import start_summaries


# Topic records taken in by one micro-batch of the streams that follow arrival order.
STEP = 1_000_000
# Bytes of the stored topic taken in by one micro-batch of the plain ingest.
INTAKE = 16 * 1024**3


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every topic record into the day-partitioned sales table and read it back."""
    run = run_folder(spark, "stream-ingest")
    messages = tables.stream_table(spark, tables.table_location(folder, "sale_messages"), MESSAGE_SCHEMA, maxBytesPerTrigger=INTAKE)
    ingest.start_ingest(messages, f"{run}/sales", f"{run}/checkpoint").awaitTermination()
    return tables.read_partitioned_sales(spark, f"{run}/sales")


def stream_resume(spark: SparkSession, folder: str, records_per_file: int = 1_000_000) -> DataFrame:
    """Stop the ingest after its first committed micro-batch, restart from the checkpoint, finish.

    The table read back holds every record once per delivery: the restart
    resumes after the last committed batch and a batch cut short is redone,
    not doubled.  The backlog lands in one segment per core at least, and the
    first run takes one segment a day, so it stops with the others unread.
    """
    run = run_folder(spark, "stream-resume")
    landing, table, checkpoint = f"{run}/landing", f"{run}/sales", f"{run}/checkpoint"
    topic.land_messages(tables.load(spark, folder, "sale_messages"), landing, records_per_file)
    slow = {"processingTime": "1 day"}
    first = ingest.start_ingest(topic.read_topic_stream(spark, landing, max_per_trigger=1), table, checkpoint, slow)
    sinks.stop_after_first_commit(first)
    second = ingest.start_ingest(topic.read_topic_stream(spark, landing, max_per_trigger=2), table, checkpoint)
    second.awaitTermination()
    return tables.read_partitioned_sales(spark, table)


def _capped_ingest(spark: SparkSession, folder: str, cap: int, name: str):
    """Ingest with at most ``cap`` records of any topic partition per micro-batch.

    The backlog is landed in per-partition segments of ``cap`` records and read
    one segment per micro-batch.
    """
    run = run_folder(spark, name)
    landing = f"{run}/landing"
    topic.land_partition_segments(tables.load(spark, folder, "sale_messages"), landing, cap)
    query = ingest.start_ingest(topic.read_topic_stream(spark, landing, max_per_trigger=1), f"{run}/sales", f"{run}/checkpoint")
    query.awaitTermination()
    return run, query


def stream_rate_limit(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """Ingest with at most ``cap`` records of any topic partition per micro-batch."""
    run, _ = _capped_ingest(spark, folder, cap, "stream-rate-limit")
    return tables.read_partitioned_sales(spark, f"{run}/sales")


def stream_metrics(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """Rows read, rows written and write time of each micro-batch of a capped ingest."""
    log = ingest.BatchLog()
    spark.streams.addListener(log)
    try:
        _, query = _capped_ingest(spark, folder, cap, "stream-metrics")
        return ingest.batch_metrics(spark, log.reports(query))
    finally:
        spark.streams.removeListener(log)


def stream_dedup(spark: SparkSession, folder: str, step: int = STEP) -> DataFrame:
    """Ingest in arrival order, ``step`` records at a time, dropping redelivered copies within the 10-minute bound."""
    run = run_folder(spark, "stream-dedup")
    for _ in topic.land_in_steps(tables.load(spark, folder, "sale_messages"), f"{run}/landing", step):
        kept = ingest.ingest_without_redeliveries(topic.read_topic_stream(spark, f"{run}/landing"))
        sinks.append_to_table(kept, f"{run}/sales", f"{run}/checkpoint", ["sale_date"]).awaitTermination()
    return tables.read_partitioned_sales(spark, f"{run}/sales")


def stream_late_data(spark: SparkSession, folder: str, step: int = STEP) -> DataFrame:
    """Hourly sales counts of the ingest stream, closed at the 10-minute watermark.

    The topic is read in arrival order, ``step`` records at a time.  A sale is left out when its hour had closed by the
    time it arrived; the result is the same for every ``step``.  Hours still open at the end are not returned.
    """
    run = run_folder(spark, "stream-late-data")
    for _ in topic.land_in_steps(tables.load(spark, folder, "sale_messages"), f"{run}/landing", step):
        closing.start_hourly_counts(topic.read_topic_stream(spark, f"{run}/landing"), f"{run}/hourly", f"{run}/checkpoint").awaitTermination()
    return closing.closed_hours(spark, f"{run}/hourly")


def _sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stored sales table read as a stream (its files in order of arrival)."""
    return tables.stream_table(spark, tables.table_location(folder, "sale_records"), SALES_SCHEMA)


def _live(spark: SparkSession, folder: str, aggregate: DataFrame, name: str) -> DataFrame:
    run = run_folder(spark, name)
    sinks.keep_current(aggregate, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/result")


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue kept current from the sales stream."""
    return _live(spark, folder, aggregates.hourly_revenue(_sales_stream(spark, folder)), "stream-hourly-revenue")


def stream_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per country kept current from the sales stream."""
    return _live(spark, folder, aggregates.country_revenue(_sales_stream(spark, folder)), "stream-country-revenue")


def stream_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and priced sales per product name kept current from the sales stream."""
    return _live(spark, folder, aggregates.product_revenue(_sales_stream(spark, folder)), "stream-product-revenue")


def stream_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Live headline figures with sketched distinct customers and products."""
    return _live(spark, folder, aggregates.live_kpis(_sales_stream(spark, folder)), "stream-kpis")


def stream_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-day table kept current from the sales stream, touched days recomputed."""
    run = run_folder(spark, "stream-summaries")
    location = tables.table_location(folder, "sale_records")
    query = start_summaries(_sales_stream(spark, folder), location, f"{run}/customer_day", f"{run}/checkpoint")
    query.awaitTermination()
    return read_customer_days(spark, f"{run}/customer_day")


# ---- the same final results in SQL ----------------------------------------

STREAM_HOURLY_REVENUE_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600 + 3600) AS window_end,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
FROM sale_records WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_COUNTRY_REVENUE_SQL = """
SELECT country, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue, count(*) AS transactions
FROM sale_records WHERE country IS NOT NULL GROUP BY country
"""

STREAM_PRODUCT_REVENUE_SQL = """
SELECT product_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue, count(amount) AS transactions
FROM sale_records WHERE product_name IS NOT NULL GROUP BY product_name
"""
