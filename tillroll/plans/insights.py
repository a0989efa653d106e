"""Jobs on customers and baskets, and job chains from the topic or the sales table to stored results.

Jobs that write put their tables into a fresh run folder; ``fmt`` names the storage format of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, customers, quality, reports, summaries
from tillroll.plans import jobs
from tillroll.plans.reports import COUNTRY_SUMMARY_SQL, CUSTOMER_DAY_SUMMARY_SQL, SEGMENT_SUMMARY_SQL
from tillroll.session import run_folder
from tillroll.sources import tables


def clean_daily_sales(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Totals per day, country and category of valid sales without redeliveries, described by the dimensions."""
    run = run_folder(spark, "clean-daily-sales")
    messages, accounts, products = (tables.load(spark, folder, t) for t in ("sale_messages", "customer_accounts", "products"))
    return jobs.clean_daily_sales(spark, messages, accounts, products, f"{run}/sales", f"{run}/quarantine", f"{run}/totals", fmt)


def stored_summary_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Refresh the summary tables, then answer the top, country, segment, loyalty and tier reports from them alone."""
    run = run_folder(spark, "stored-summary-report")
    paths = [f"{run}/{name}" for name in ("customer_day", "country", "segment")]
    jobs.refresh_summaries(spark, tables.load_sales(spark, folder), *paths, fmt=fmt)
    return reports.summary_lines(*(tables.read_table(spark, path, fmt) for path in paths))


def sales_quality_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Failures of each data quality rule per day; the failing sales are stored with the rules they break."""
    path = f"{run_folder(spark, 'sales-quality')}/failing"
    sales = tables.load_sales(spark, folder)
    failing = quality.failing_sales(sales, tables.load(spark, folder, "customer_accounts"), tables.load(spark, folder, "products"))
    tables.replace_table(failing, path, fmt)
    return quality.quality_report(sales, tables.read_table(spark, path, fmt))


def active_customers(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Distinct customers of the last 7 and 30 days, from one stored sketch per day."""
    path = f"{run_folder(spark, 'active-customers')}/days"
    tables.replace_table(summaries.active_customer_sketches(tables.load_sales(spark, folder)), path, fmt)
    return summaries.active_customers(tables.read_table(spark, path, fmt))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each customer's name, country and segment with the time they were valid."""
    return customers.customer_history(tables.load_sales(spark, folder))


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores of every customer."""
    return customers.customer_scores(tables.load_sales(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers buy on the same day, with how often and how much more than by chance."""
    return baskets.products_bought_together(tables.load_sales(spark, folder))


# ---- the same results in SQL ----------------------------------------------

CUSTOMER_HISTORY_SQL = """
WITH events AS (
  SELECT customer_id, event_time, customer_name, country, segment,
         row_number() OVER (PARTITION BY customer_id, event_time ORDER BY ingested_at DESC,
             customer_name DESC NULLS LAST, country DESC NULLS LAST, segment DESC NULLS LAST) AS place
  FROM sale_records WHERE customer_id IS NOT NULL AND event_time IS NOT NULL),
changes AS (
  SELECT *, lag(event_time) OVER w IS NULL OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w AS begins
  FROM events WHERE place = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY event_time))
SELECT customer_id, event_time AS valid_from, lead(event_time) OVER w AS valid_to, customer_name, country, segment,
       lead(event_time) OVER w IS NULL AS is_current
FROM changes WHERE begins WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)
"""

CUSTOMER_SCORES_SQL = """
WITH measures AS (
  SELECT customer_id, (SELECT max(sale_date) FROM sale_records) - max(sale_date) AS recency_days,
         count(DISTINCT sale_date) AS active_days, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS spend
  FROM sale_records WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(recency_days AS INT) AS recency_days, active_days, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM measures
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT customer_id, sale_date, product_id FROM sale_records
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL AND product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.customer_id = b.customer_id AND a.sale_date = b.sale_date AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, baskets,
       CAST(baskets * (SELECT count(*) FROM (SELECT DISTINCT customer_id, sale_date FROM lines)) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN held x ON product_a = x.product_id JOIN held y ON product_b = y.product_id
"""

SALES_QUALITY_REPORT_SQL = """
WITH rows AS (SELECT row_number() OVER () AS row, * FROM sale_records),
copies AS (
  SELECT row, row_number() OVER (PARTITION BY sale_id, event_time ORDER BY ingested_at,
         customer_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST, amount NULLS FIRST, customer_name NULLS FIRST,
         product_name NULLS FIRST, category NULLS FIRST, country NULLS FIRST, segment NULLS FIRST, sale_date NULLS FIRST) AS copy
  FROM rows WHERE sale_id IS NOT NULL AND event_time IS NOT NULL),
judged AS (
  SELECT s.sale_date, [
    s.sale_id IS NULL OR s.product_id IS NULL OR quantity IS NULL OR amount IS NULL,
    event_time IS NULL,
    coalesce(copy > 1, false),
    s.customer_id IS NOT NULL AND c.customer_id IS NULL,
    s.product_id IS NOT NULL AND p.product_id IS NULL,
    c.customer_id IS NOT NULL AND (s.customer_name IS DISTINCT FROM c.customer_name OR s.country IS DISTINCT FROM c.country
                                   OR s.segment IS DISTINCT FROM c.segment),
    p.product_id IS NOT NULL AND (s.product_name IS DISTINCT FROM p.product_name OR s.category IS DISTINCT FROM p.category),
    coalesce(amount <> quantity * unit_price, false)] AS broken
  FROM rows s LEFT JOIN copies USING (row)
  LEFT JOIN customer_accounts c ON s.customer_id = c.customer_id LEFT JOIN products p ON s.product_id = p.product_id)
SELECT sale_date, unnest(['missing_value', 'bad_timestamp', 'repeated', 'unknown_customer', 'unknown_product', 'customer_text',
                          'product_text', 'wrong_amount']) AS rule, checked, unnest(failed) AS failed
FROM (SELECT sale_date, count(*) AS checked, [count(*) FILTER (broken[1]), count(*) FILTER (broken[2]), count(*) FILTER (broken[3]),
             count(*) FILTER (broken[4]), count(*) FILTER (broken[5]), count(*) FILTER (broken[6]), count(*) FILTER (broken[7]),
             count(*) FILTER (broken[8])] AS failed
      FROM judged GROUP BY sale_date)
"""

STORED_SUMMARY_REPORT_SQL = f"""
WITH customer_day AS ({CUSTOMER_DAY_SUMMARY_SQL}), country AS ({COUNTRY_SUMMARY_SQL}), segment AS ({SEGMENT_SUMMARY_SQL}),
lines AS (
  SELECT 'top_customer_days' AS report, customer_name AS label, purchases AS entries, spend AS revenue, row_number() OVER (
    ORDER BY spend DESC NULLS LAST, customer_id NULLS LAST, sale_date NULLS LAST, customer_name NULLS LAST, country NULLS LAST, segment NULLS LAST) AS position
  FROM customer_day
  UNION ALL SELECT 'countries', country, transactions, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, country NULLS LAST) FROM country
  UNION ALL SELECT 'segments', segment, transactions, revenue, row_number() OVER (ORDER BY revenue DESC NULLS LAST, segment NULLS LAST) FROM segment
  UNION ALL SELECT 'loyalty', CASE WHEN is_loyal THEN 'loyal' ELSE 'other' END, count(*), sum(spend), row_number() OVER (ORDER BY is_loyal DESC)
  FROM customer_day GROUP BY is_loyal
  UNION ALL SELECT 'tiers', spend_tier, count(*), sum(spend), row_number() OVER (ORDER BY sum(spend) DESC NULLS LAST, spend_tier)
  FROM customer_day GROUP BY spend_tier)
SELECT report, CAST(position AS INT) AS position, label, entries, CAST(revenue AS DECIMAL(28,2)) AS revenue
FROM lines WHERE report <> 'top_customer_days' OR position <= 10
"""
