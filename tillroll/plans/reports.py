"""Report jobs over the stored sales table of a warehouse folder.

Each job scans ``sale_records`` (only the columns it needs reach the scan),
runs one operator and returns the result lazily.  The ``*_SQL`` constants state
the same results in plain SQL over the stored tables; the test suite runs them
in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports, summaries, timeline
from tillroll.sources.tables import load_sales


class EmptySalesError(RuntimeError):
    """Raised instead of refreshing a summary from an empty sales table."""


def customer_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and day: units, spend, purchases, baskets, products, loyalty and tier."""
    return summaries.customer_day_summary(load_sales(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: transactions, revenue, rounded mean amount, units and customers."""
    return summaries.country_summary(load_sales(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: transactions, revenue, rounded mean amount, customers and countries."""
    return summaries.segment_summary(load_sales(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer over all days: basket measures, active days, first and last purchase."""
    return summaries.customer_lifetime(load_sales(spark, folder))


def non_null_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-days with known spend; refuses to run on an empty sales table.

    The emptiness check reads at most one row, so a refresh scheduled before
    any sale was ingested fails instead of replacing a summary with nothing.
    """
    sales = load_sales(spark, folder)
    if sales.isEmpty():
        raise EmptySalesError("the sales table is empty; the summary is left as it is")
    return summaries.known_spend(summaries.customer_day_summary(sales))


def loyalty_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-days and total spend per loyalty flag."""
    return reports.loyalty_totals(customer_day_summary(spark, folder))


def loyalty_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-days, spend and mean rounded basket per loyalty flag."""
    return reports.loyalty_report(customer_day_summary(spark, folder))


def tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-days and spend per spend tier, highest spend first."""
    return reports.tier_report(customer_day_summary(spark, folder))


def customer_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, segment and spend tier: customer-days, spend and share of the day's spend."""
    return reports.segment_mix(customer_day_summary(spark, folder))


def top_customer_days(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customer-days with the highest spend."""
    return reports.top_customer_days(customer_day_summary(spark, folder), k)


def country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Countries of the country summary ranked by revenue."""
    return reports.country_ranking(country_summary(spark, folder))


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of the segment summary ranked by revenue."""
    return reports.segment_ranking(segment_summary(spark, folder))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: transactions, revenue, customers, countries and mean amount."""
    return reports.overall_metrics(load_sales(spark, folder))


def overall_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """One row: transactions, revenue, mean amount, units, customers and countries."""
    return reports.overall_statistics(load_sales(spark, folder))


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline figures, zeros for an empty table."""
    return reports.kpis(load_sales(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values, NULL counted once, of each descriptive column."""
    return reports.distinct_counts(load_sales(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per known country, highest first."""
    return reports.country_revenue(load_sales(spark, folder))


def country_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Top country, its revenue, the number of countries and their total revenue."""
    return reports.country_headline(country_revenue(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and priced sales per product name."""
    return reports.product_revenue(load_sales(spark, folder))


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue."""
    return reports.top_products(product_revenue(spark, folder), k)


def top_products_by_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k product names with the most units sold."""
    return reports.top_products_by_units(load_sales(spark, folder), k)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per product category."""
    return reports.category_revenue(load_sales(spark, folder))


def latest_sales(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most recent sales by event time."""
    return reports.latest_sales(load_sales(spark, folder), k)


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few sales rows with the table's total row count."""
    return reports.preview(load_sales(spark, folder), n)


def day_filter(spark: SparkSession, folder: str, first_day: str = "2026-10-01", last_day: str = "2026-10-07") -> DataFrame:
    """Sales of the inclusive day range."""
    return reports.day_filter(load_sales(spark, folder), first_day, last_day)


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless revenue per UTC hour."""
    return timeline.hourly_revenue(load_sales(spark, folder))


def country_hourly_revenue(spark: SparkSession, folder: str, country: str = "Sénégal") -> DataFrame:
    """Gapless revenue per UTC hour of one country."""
    return timeline.country_hourly_revenue(load_sales(spark, folder), country)


def cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per UTC hour and their running total."""
    return timeline.cumulative_sales(load_sales(spark, folder))


def approx_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact transactions and revenue, sketched distinct customers and products."""
    return reports.daily_kpis(load_sales(spark, folder))


# ---- the same results in SQL ----------------------------------------------

CUSTOMER_DAY_SUMMARY_SQL = """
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
FROM sale_records
GROUP BY customer_id, customer_name, country, segment, sale_date
"""

COUNTRY_SUMMARY_SQL = """
SELECT country,
       count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN count(amount) > 0 THEN CAST(sign(sum(amount))
            * ((2 * CAST(abs(sum(amount)) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount))) / 100
            AS DECIMAL(18,2)) END AS avg_amount,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS customers
FROM sale_records
GROUP BY country
"""

SEGMENT_SUMMARY_SQL = """
SELECT segment,
       count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN count(amount) > 0 THEN CAST(sign(sum(amount))
            * ((2 * CAST(abs(sum(amount)) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount))) / 100
            AS DECIMAL(18,2)) END AS avg_amount,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT country) AS countries
FROM sale_records
GROUP BY segment
"""

CUSTOMER_LIFETIME_SQL = """
SELECT customer_id,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       count(*) AS purchases,
       CASE WHEN count(amount) > 0 THEN CAST(sign(sum(amount))
            * ((2 * CAST(abs(sum(amount)) * 100 AS HUGEINT) + count(amount)) // (2 * count(amount))) / 100
            AS DECIMAL(18,2)) END AS avg_basket,
       min(amount) AS min_amount,
       max(amount) AS max_amount,
       count(DISTINCT product_id) AS products,
       count(DISTINCT sale_date) AS active_days,
       min(event_time) AS first_purchase,
       max(event_time) AS last_purchase
FROM sale_records
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

NON_NULL_SPEND_SQL = f"SELECT * FROM ({CUSTOMER_DAY_SUMMARY_SQL}) WHERE spend IS NOT NULL"

LOYALTY_TOTALS_SQL = f"""
SELECT is_loyal, count(*) AS customer_days, CAST(sum(spend) AS DECIMAL(28,2)) AS spend
FROM ({CUSTOMER_DAY_SUMMARY_SQL}) GROUP BY is_loyal
"""

LOYALTY_REPORT_SQL = f"""
SELECT is_loyal, count(*) AS customer_days, CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
       CAST(sum(avg_basket) AS DOUBLE) / count(avg_basket) AS mean_basket
FROM ({CUSTOMER_DAY_SUMMARY_SQL}) GROUP BY is_loyal
"""

TIER_REPORT_SQL = f"""
SELECT spend_tier, count(*) AS customer_days, CAST(sum(spend) AS DECIMAL(28,2)) AS spend
FROM ({CUSTOMER_DAY_SUMMARY_SQL}) GROUP BY spend_tier
ORDER BY spend DESC NULLS LAST, spend_tier
"""

CUSTOMER_SEGMENT_MIX_SQL = f"""
WITH grouped AS (
    SELECT sale_date, segment, spend_tier, count(*) AS customer_days, CAST(sum(spend) AS DECIMAL(28,2)) AS spend
    FROM ({CUSTOMER_DAY_SUMMARY_SQL}) GROUP BY sale_date, segment, spend_tier)
SELECT sale_date, segment, spend_tier, customer_days, spend,
       CAST(spend AS DOUBLE) / nullif(CAST(sum(spend) OVER (PARTITION BY sale_date) AS DOUBLE), 0) AS spend_share
FROM grouped
"""

TOP_CUSTOMER_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, customer_id NULLS LAST, sale_date NULLS LAST,
              customer_name NULLS LAST, country NULLS LAST, segment NULLS LAST) AS INTEGER) AS rank,
       customer_id, sale_date, customer_name, country, spend_tier, spend, purchases, avg_basket
FROM ({CUSTOMER_DAY_SUMMARY_SQL})
ORDER BY rank LIMIT 10
"""

COUNTRY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, country NULLS LAST) AS INTEGER) AS rank,
       country, revenue, customers, transactions
FROM ({COUNTRY_SUMMARY_SQL})
"""

SEGMENT_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, segment NULLS LAST) AS INTEGER) AS rank,
       segment, revenue, customers, avg_amount
FROM ({SEGMENT_SUMMARY_SQL})
"""

OVERALL_METRICS_SQL = """
SELECT count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount
FROM sale_records
"""

OVERALL_STATISTICS_SQL = """
SELECT count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS mean_amount,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries
FROM sale_records
"""

KPIS_SQL = """
SELECT count(*) AS total_records,
       CAST(coalesce(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS customers,
       CAST(coalesce(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS products,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue,
       coalesce(CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0), 0.0) AS mean_amount
FROM sale_records
"""

DISTINCT_COUNTS_SQL = """
SELECT 'customer_id' AS column_name, CAST(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM sale_records
UNION ALL SELECT 'product_id', CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
UNION ALL SELECT 'customer_name', CAST(count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
UNION ALL SELECT 'product_name', CAST(count(DISTINCT product_name) + max(CASE WHEN product_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
UNION ALL SELECT 'category', CAST(count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
UNION ALL SELECT 'country', CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
UNION ALL SELECT 'segment', CAST(count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM sale_records
"""

COUNTRY_REVENUE_SQL = """
SELECT country, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
FROM sale_records WHERE country IS NOT NULL
GROUP BY country ORDER BY revenue DESC, country
"""

COUNTRY_HEADLINE_SQL = f"""
SELECT arg_min(country, (-revenue, country)) AS top_country,
       CAST(max(revenue) AS DECIMAL(28,2)) AS top_revenue,
       count(*) AS countries,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue
FROM ({COUNTRY_REVENUE_SQL})
"""

PRODUCT_REVENUE_SQL = """
SELECT product_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue, count(amount) AS transactions
FROM sale_records WHERE product_name IS NOT NULL GROUP BY product_name
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
       product_name, revenue, transactions
FROM ({PRODUCT_REVENUE_SQL}) ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_BY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_name) AS INTEGER) AS rank, product_name, units
FROM (SELECT product_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
      FROM sale_records WHERE product_name IS NOT NULL GROUP BY product_name)
ORDER BY rank LIMIT 10
"""

LATEST_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, sale_id DESC NULLS LAST,
              customer_name NULLS LAST, product_name NULLS LAST, quantity NULLS LAST, amount NULLS LAST,
              country NULLS LAST) AS INTEGER) AS rank,
       sale_id, event_time, customer_name, product_name, quantity, amount, country
FROM sale_records ORDER BY rank LIMIT 10
"""

CATEGORY_REVENUE_SQL = """
SELECT category, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM sale_records GROUP BY category
"""

DAY_FILTER_SQL = """
SELECT * FROM sale_records WHERE sale_date BETWEEN DATE '2026-10-01' AND DATE '2026-10-07'
"""

HOURLY_REVENUE_SQL = """
WITH hourly AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
    FROM sale_records WHERE event_time IS NOT NULL GROUP BY 1),
hours AS (
    SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM hourly)
SELECT hours.hour, CAST(coalesce(hourly.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM hours LEFT JOIN hourly USING (hour)
"""

COUNTRY_HOURLY_REVENUE_SQL = """
WITH hourly AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS revenue
    FROM sale_records WHERE event_time IS NOT NULL AND country = 'Sénégal' GROUP BY 1),
hours AS (
    SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM hourly)
SELECT hours.hour, CAST(coalesce(hourly.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM hours LEFT JOIN hourly USING (hour)
"""

CUMULATIVE_SALES_SQL = """
WITH hourly AS (
    SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour, count(*) AS sales
    FROM sale_records WHERE event_time IS NOT NULL GROUP BY 1),
hours AS (
    SELECT unnest(range(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM hourly)
SELECT hours.hour, CAST(coalesce(hourly.sales, 0) AS BIGINT) AS sales,
       CAST(sum(coalesce(hourly.sales, 0)) OVER (ORDER BY hours.hour) AS BIGINT) AS cumulative_sales
FROM hours LEFT JOIN hourly USING (hour)
"""
