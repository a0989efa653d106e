"""Table jobs: summary refresh, incremental refresh, compaction, retention, replay,
export, validation and publishing.  Each writes to locations it is given and
returns the written table as read back, so callers see exactly what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import enrich as enrich_ops
from tillroll.operators import messages as message_ops
from tillroll.operators import summaries, upkeep
from tillroll.schema import CUSTOMER_DAY_COLUMNS, CUSTOMER_DAY_SCHEMA, SALES_SCHEMA, TEXT_COLUMNS
from tillroll.sources import tables, topic


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_customer_days(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned customer-day table with its stored types."""
    return spark.read.schema(CUSTOMER_DAY_SCHEMA).parquet(path).select(*CUSTOMER_DAY_COLUMNS)


def refresh_summaries(
    spark: SparkSession, sales: DataFrame, customer_day_path: str, country_path: str, segment_path: str,
    processed_at: dt.datetime | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Rebuild the three summary tables from one read of sales, replacing each whole.

    Sales are grouped once, to customer-days; all three tables are rolled up
    from that stored grouping, so they reflect the same snapshot even while
    ingest keeps appending.  Every row carries the same ``processed_at``.
    """
    stamp = F.lit(processed_at or _utc_now()).cast("timestamp").alias("processed_at")
    grouped = tables.staged(summaries.grouped_customer_days(sales), "customer-day-groups")
    for summary, path in zip(summaries.summaries_of(grouped), (customer_day_path, country_path, segment_path)):
        tables.replace_table(summary.select("*", stamp), path, fmt)
    return tables.read_table(spark, customer_day_path, fmt)


def refresh_touched_days(sales: DataFrame, changed: DataFrame, table_path: str) -> None:
    """Recompute the customer-days of every day present in ``changed`` from ``sales``.

    Only those day partitions are read and replaced (dynamic partition
    overwrite); a NULL day is a day of its own.  The days are listed first, at
    most one per calendar day, so the scan of a day-partitioned table skips all
    others.  Rerunning with the same input rewrites the same partitions with
    the same rows.
    """
    touched = [r.sale_date for r in changed.select("sale_date").distinct().collect()]
    if not touched:
        return
    in_days = F.col("sale_date").isin([d for d in touched if d is not None])
    day_sales = sales.where(in_days | F.col("sale_date").isNull() if None in touched else in_days)
    (
        _clustered_by_day(summaries.customer_day_summary(day_sales))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sale_date")
        .parquet(table_path)
    )


def write_customer_days(customer_days: DataFrame, table_path: str) -> None:
    """Store a new customer-day table partitioned by day (an existing table is never replaced)."""
    _clustered_by_day(customer_days).write.mode("errorifexists").partitionBy("sale_date").parquet(table_path)


def _clustered_by_day(customer_days: DataFrame) -> DataFrame:
    """Gather each day's rows in one task, so that a day is written to one file instead of one per task.

    Rebalancing lets adaptive execution join small days and split a day with
    very many customers over several tasks by the sizes it has just shuffled,
    so the summary is not computed once more to sample it for ranges.
    """
    return customer_days.hint("rebalance", "sale_date")


def compact(spark: SparkSession, sales: DataFrame, out_path: str, target_rows: int = 1_000_000) -> DataFrame:
    """Rewrite sales into at most ceil(rows / target) files per day, at a new location.

    Rows are numbered into file groups of ``target_rows`` within their day
    (see :func:`tillroll.operators.upkeep.file_numbers`) and each group is sent
    to one writer task, so a very large day is written by many tasks in
    parallel.  The original table is left as it is.
    """
    numbered = upkeep.file_numbers(sales, target_rows)
    (
        numbered.repartition("sale_date", "file_no")
        .drop("file_no")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", str(target_rows))
        .partitionBy("sale_date")
        .parquet(out_path)
    )
    return tables.read_partitioned_sales(spark, out_path)


def retention(spark: SparkSession, sales: DataFrame, today, out_path: str, days: int = 90) -> DataFrame:
    """Move days at or before ``today - days`` to an archive; the rest is the new sales table.

    One pass over sales writes both parts, partitioned by (archived, sale_date):
    ``<out_path>/archived=false`` is the new sales table and
    ``<out_path>/archived=true`` the archive, each a day-partitioned table of
    its own.  Returns both parts read back, with ``archived`` telling them apart.
    """
    marked = upkeep.mark_archived(sales, today, days)
    (
        marked.repartitionByRange(F.col("archived"), F.col("sale_date"), F.col("event_time"))
        .write.mode("errorifexists")
        .partitionBy("archived", "sale_date")
        .parquet(out_path)
    )
    kept = tables.optional_scan(spark, kept_location(out_path)).withColumn("archived", F.lit(False))
    archived = tables.optional_scan(spark, archive_location(out_path)).withColumn("archived", F.lit(True))
    return kept.unionByName(archived)


def kept_location(retention_path: str) -> str:
    """The new sales table written by :func:`retention`."""
    return f"{retention_path}/archived=false"


def archive_location(retention_path: str) -> str:
    """The archive written by :func:`retention`."""
    return f"{retention_path}/archived=true"


def replay_days(
    spark: SparkSession, sales: DataFrame, messages: DataFrame, days: list, out_path: str, replay_time=None
) -> DataFrame:
    """Rebuild the chosen days from replayed topic records into a new table location.

    Rows of other days are copied unchanged; rows of the chosen days are
    decoded from the messages, all stamped with one replay time.  The
    original table is left as it is.  Messages are decoded once, into a stored
    table, since writing by day reads its input twice.
    """
    replayed = tables.staged(upkeep.replayed_days(messages, days, replay_time or _utc_now()), "replayed-days")
    rebuilt = upkeep.outside_days(sales, days).unionByName(replayed)
    tables.write_sales_by_day(rebuilt, out_path)
    return tables.read_partitioned_sales(spark, out_path)


def file_layout(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day partition of a stored table: rows, data files and bytes on storage.

    Reads only the file metadata columns next to the day, so no data column is
    decoded.
    """
    files = (
        spark.read.schema(SALES_SCHEMA).parquet(table_path)
        .select("sale_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy("sale_date", "file", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return files.groupBy("sale_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
    )


def export_csv(spark: SparkSession, sales: DataFrame, out_path: str, n: int = 10_000) -> DataFrame:
    """Export the n sales with the lowest ids as CSV with a header; returns the export read back."""
    tables.export_csv(sales, out_path, n)
    return tables.read_csv_export(spark, out_path)


# Stored verdicts: message position, reason and raw payload of rejects, decoded
# sales columns, partitioned by ``is_valid``.
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        *SALES_SCHEMA.fields,
        T.StructField("is_valid", T.BooleanType()),
    ]
)


def validate_and_route(spark: SparkSession, messages: DataFrame, sales_path: str, verdict_path: str) -> DataFrame:
    """Check every message; append valid ones as sales rows and quarantine the rest.

    One pass checks and decodes every message and writes the verdicts,
    partitioned by ``is_valid``: the rejected half (``<verdict_path>/is_valid=false``,
    see :func:`quarantine_location`) is the quarantine table, with the reason and
    the raw payload so rejected messages can be inspected and replayed; the
    valid half carries the decoded sales columns, which are then appended to
    ``sales_path`` without parsing anything again.  Returns the verdict per message.
    """
    checked = message_ops.with_rejection_reason(messages.select("msg_partition", "msg_offset", "payload"))
    decoded = message_ops.decode_messages(checked, keep=["msg_partition", "msg_offset", "reason", "payload"])
    is_valid = F.col("reason").isNull()
    (
        decoded.withColumn("payload", F.when(~is_valid, F.col("payload")))
        .withColumn("is_valid", is_valid)
        .write.mode("errorifexists")
        .partitionBy("is_valid")
        .parquet(verdict_path)
    )
    verdict = spark.read.schema(VERDICT_SCHEMA).parquet(verdict_path)
    tables.write_sales_by_day(verdict.where(F.col("is_valid")).select(*SALES_SCHEMA.fieldNames()), sales_path, mode="append")
    return verdict.select("msg_partition", "msg_offset", "is_valid", "reason")


def clean_daily_sales(
    spark: SparkSession, messages: DataFrame, customers: DataFrame, products: DataFrame,
    sales_path: str, quarantine_path: str, totals_path: str, fmt: str = "parquet",
) -> DataFrame:
    """Topic records to clean sales and their totals per day, country and category; returns the totals read back.

    Rejected records go to ``quarantine_path`` with reason and payload.  Of the valid ones the first delivery of each
    sale remains, names and categories come from the dimensions, and the result is stored by day at ``sales_path``.
    All three tables are replaced whole, so a rerun adds nothing.  Each payload is checked and decoded in one pass.
    """
    position = ["msg_partition", "msg_offset", "arrived_at"]
    checked = message_ops.with_rejection_reason(messages.select(*position, "payload"))
    decoded = message_ops.decode_messages(checked, keep=[*position, "reason", "payload"])
    kept = decoded.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).drop(*TEXT_COLUMNS)
    kept = tables.staged(kept, "checked-messages")
    tables.replace_table(kept.where("reason IS NOT NULL").select(*position, "reason", "payload"), quarantine_path, fmt)

    first = message_ops.first_deliveries(kept.where("reason IS NULL"))
    clean = enrich_ops.with_dimensions(first, customers, products)
    tables.write_sales_by_day(clean.select(*SALES_SCHEMA.fieldNames()), sales_path, "overwrite", fmt)
    tables.replace_table(summaries.daily_totals(tables.read_partitioned_sales(spark, sales_path, fmt)), totals_path, fmt)
    return tables.read_table(spark, totals_path, fmt)


def quarantine_location(verdict_path: str) -> str:
    """The quarantine table written by :func:`validate_and_route`: rejected messages with reason and payload."""
    return f"{verdict_path}/is_valid=false"


def publish_sales(
    spark: SparkSession, facts: DataFrame, customers: DataFrame, products: DataFrame, out_folder: str
) -> DataFrame:
    """Turn checkout facts into sale messages and publish them offline to a folder of text files.

    Returns the published messages read back as (sale_id, payload).
    """
    payloads = enrich_ops.sale_payloads(enrich_ops.enrich_sales(facts, customers, products))
    topic.publish_text(payloads, out_folder)
    published = spark.read.text(out_folder)
    return published.select(
        F.get_json_object("value", "$.vente_id").cast("bigint").alias("sale_id"), F.col("value").alias("payload")
    )


def register_sales_views(spark: SparkSession, sales: DataFrame) -> list[str]:
    """Register sales and its three summaries as temporary views for ad-hoc SQL."""
    return tables.register_views(
        {
            "sales": sales,
            "customer_day": summaries.customer_day_summary(sales),
            "country": summaries.country_summary(sales),
            "segment": summaries.segment_summary(sales),
        }
    )


