"""Upkeep, export, message and checkout jobs over a warehouse folder.

Jobs that write get a fresh run folder under the session's shared checkpoint
location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import anomalies, enrich, messages, summaries, upkeep
from tillroll.plans import jobs
from tillroll.session import run_folder
from tillroll.sources import tables


def _topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The stored topic records."""
    return tables.load(spark, folder, "sale_messages")


def dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table without redelivered copies, first ingested copy kept."""
    return upkeep.dedup_sales(tables.load_sales(spark, folder))


def sales_as_of(spark: SparkSession, folder: str, moment: str = "2026-10-15T12:00:00Z") -> DataFrame:
    """The sales table as it stood at ``moment`` (an instant), by ingestion time."""
    return upkeep.sales_as_of(tables.load_sales(spark, folder), moment)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and event-time range of each ingest batch."""
    return upkeep.load_history(tables.load_sales(spark, folder))


def optional_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table, or an empty table of the sales schema when none exists yet."""
    return tables.optional_scan(spark, tables.table_location(folder, "sale_records"))


def summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the customer-day, country and segment tables; returns the customer-day table."""
    run = run_folder(spark, "summary-refresh")
    return jobs.refresh_summaries(
        spark, tables.load_sales(spark, folder), f"{run}/customer_day", f"{run}/country", f"{run}/segment"
    )


def compact(spark: SparkSession, folder: str, target_rows: int = 1_000_000) -> DataFrame:
    """The sales table rewritten into few large files per day, read back."""
    run = run_folder(spark, "compact")
    return jobs.compact(spark, tables.load_sales(spark, folder), f"{run}/sales", target_rows)


def retention(spark: SparkSession, folder: str, today: str = "2026-11-30", days: int = 90) -> DataFrame:
    """Every sale with ``archived`` set for days at or before ``today - days``."""
    run = run_folder(spark, "retention")
    return jobs.retention(spark, tables.load_sales(spark, folder), today, f"{run}/sales", days)


def replay_days(spark: SparkSession, folder: str, days: tuple = ("2026-10-03", "2026-10-04")) -> DataFrame:
    """The sales table with ``days`` rebuilt from the topic records."""
    run = run_folder(spark, "replay-days")
    return jobs.replay_days(
        spark,
        tables.load_sales(spark, folder),
        _topic_records(spark, folder),
        list(days),
        f"{run}/sales",
        dt.datetime.now(dt.timezone.utc),
    )


def csv_export(spark: SparkSession, folder: str, n: int = 10_000) -> DataFrame:
    """The n sales with the lowest ids exported as CSV, read back."""
    run = run_folder(spark, "csv-export")
    return jobs.export_csv(spark, tables.load_sales(spark, folder), f"{run}/export", n)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register sales and summary views, then answer an ad-hoc question with SQL over them.

    The example joins the customer-day view back to the country view:
    revenue per country and how much of it came from loyal customer-days.
    """
    jobs.register_sales_views(spark, tables.load_sales(spark, folder))
    return spark.sql(
        """
        SELECT c.country, c.revenue, c.transactions,
               sum(CASE WHEN d.is_loyal THEN d.spend END) AS loyal_spend
        FROM country c LEFT JOIN customer_day d ON c.country <=> d.country
        GROUP BY c.country, c.revenue, c.transactions
        """
    )


def encode_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored sale as a wire payload, ready to republish."""
    return messages.encode_sales(tables.load_sales(spark, folder))


def _checkout_inputs(spark: SparkSession, folder: str):
    return (
        tables.load(spark, folder, "checkout_events"),
        tables.load(spark, folder, "customer_accounts"),
        tables.load(spark, folder, "products"),
    )


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout facts with customer and product attributes and line amounts."""
    return enrich.enrich_sales(*_checkout_inputs(spark, folder))


def checkout_customer_days(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout facts enriched and summarised per customer and local day."""
    facts, customers, products = _checkout_inputs(spark, folder)
    sales = enrich.priced(facts, products).withColumn("sale_date", F.to_date("event_time"))
    return summaries.checkout_customer_days(sales, customers)


def publish_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout facts published as sale messages to an offline topic folder, read back."""
    run = run_folder(spark, "publish-sales")
    return jobs.publish_sales(spark, *_checkout_inputs(spark, folder), f"{run}/topic")


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per topic record; valid ones appended as sales, rejects quarantined."""
    run = run_folder(spark, "validate-messages")
    return jobs.validate_and_route(
        spark, _topic_records(spark, folder), f"{run}/sales", f"{run}/verdict"
    )


def batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every stored topic record in one batch, as the ingest stream would (backfill).

    All rows share one ``ingested_at``: the time of this run.
    """
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return messages.decode_messages(_topic_records(spark, folder), ingested_at=stamp)


def late_messages(spark: SparkSession, folder: str, delay_minutes: int = 10) -> DataFrame:
    """Topic records arriving more than the lateness bound behind the newest event seen."""
    return messages.late_messages(_topic_records(spark, folder), delay_minutes)


def amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with an amount unusual for their product or customer."""
    return anomalies.amount_anomalies(tables.load_sales(spark, folder))


# ---- the same results in SQL ----------------------------------------------

DEDUP_SALES_SQL = """
SELECT sale_id, customer_id, product_id, event_time, quantity, amount, customer_name, product_name,
       category, country, segment, ingested_at, sale_date
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id, event_time ORDER BY ingested_at,
             customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST,
             customer_name NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, country NULLS FIRST,
             segment NULLS FIRST, sale_date NULLS FIRST) AS copy
      FROM sale_records WHERE sale_id IS NOT NULL AND event_time IS NOT NULL)
WHERE copy = 1
UNION ALL
SELECT * FROM sale_records WHERE sale_id IS NULL OR event_time IS NULL
"""

SALES_AS_OF_SQL = """
SELECT * FROM sale_records WHERE ingested_at <= TIMESTAMPTZ '2026-10-15 12:00:00+00'
"""

LOAD_HISTORY_SQL = """
SELECT ingested_at, count(*) AS rows, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT sale_date) AS days
FROM sale_records GROUP BY ingested_at
"""

OPTIONAL_SCAN_SQL = "SELECT * FROM sale_records"

COMPACT_SQL = "SELECT * FROM sale_records"

RETENTION_SQL = """
SELECT *, coalesce(sale_date <= DATE '2026-11-30' - 90, false) AS archived FROM sale_records
"""

ENRICH_SALES_SQL = """
SELECT e.sale_id, e.customer_id, e.product_id, e.event_time, e.quantity,
       CAST(round(e.quantity * p.unit_price, 2) AS DECIMAL(18,2)) AS amount,
       c.customer_name, p.product_name, p.category, c.country, c.segment
FROM checkout_events e
LEFT JOIN customer_accounts c ON e.customer_id = c.customer_id
LEFT JOIN products p ON e.product_id = p.product_id
"""

CHECKOUT_CUSTOMER_DAYS_SQL = f"""
SELECT customer_id, customer_name, country, segment, sale_date,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       count(*) AS purchases,
       CASE WHEN count(amount) > 0 THEN CAST(sign(sum(amount))
            * ((2 * CAST(abs(sum(amount)) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount))) / 100
            AS DECIMAL(18,2)) END AS avg_basket,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       count(DISTINCT product_id) AS products,
       count(*) >= 2 AS is_loyal,
       CASE WHEN sum(amount) >= 500 THEN 'Premium' WHEN sum(amount) >= 100 THEN 'Standard'
            ELSE 'Economy' END AS spend_tier
FROM (SELECT *, CAST(event_time AS DATE) AS sale_date FROM ({ENRICH_SALES_SQL}))
GROUP BY customer_id, customer_name, country, segment, sale_date
"""
