"""Every report job against the same result stated in SQL and run by DuckDB."""

import os

import pytest

from tests.oracle import assert_same, duckdb_over
from tillroll.plans import reports, streams, upkeep

CASES = [
    (reports.customer_day_summary, reports.CUSTOMER_DAY_SUMMARY_SQL),
    (reports.country_summary, reports.COUNTRY_SUMMARY_SQL),
    (reports.segment_summary, reports.SEGMENT_SUMMARY_SQL),
    (reports.customer_lifetime, reports.CUSTOMER_LIFETIME_SQL),
    (reports.non_null_spend, reports.NON_NULL_SPEND_SQL),
    (reports.loyalty_totals, reports.LOYALTY_TOTALS_SQL),
    (reports.loyalty_report, reports.LOYALTY_REPORT_SQL),
    (reports.tier_report, reports.TIER_REPORT_SQL),
    (reports.top_customer_days, reports.TOP_CUSTOMER_DAYS_SQL),
    (reports.customer_segment_mix, reports.CUSTOMER_SEGMENT_MIX_SQL),
    (reports.country_ranking, reports.COUNTRY_RANKING_SQL),
    (reports.segment_ranking, reports.SEGMENT_RANKING_SQL),
    (reports.overall_metrics, reports.OVERALL_METRICS_SQL),
    (reports.overall_statistics, reports.OVERALL_STATISTICS_SQL),
    (reports.kpis, reports.KPIS_SQL),
    (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL),
    (reports.country_revenue, reports.COUNTRY_REVENUE_SQL),
    (reports.country_headline, reports.COUNTRY_HEADLINE_SQL),
    (reports.product_revenue, reports.PRODUCT_REVENUE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.top_products_by_units, reports.TOP_PRODUCTS_BY_UNITS_SQL),
    (reports.category_revenue, reports.CATEGORY_REVENUE_SQL),
    (reports.latest_sales, reports.LATEST_SALES_SQL),
    (reports.day_filter, reports.DAY_FILTER_SQL),
    (reports.hourly_revenue, reports.HOURLY_REVENUE_SQL),
    (reports.country_hourly_revenue, reports.COUNTRY_HOURLY_REVENUE_SQL),
    (reports.cumulative_sales, reports.CUMULATIVE_SALES_SQL),
    (upkeep.dedup_sales, upkeep.DEDUP_SALES_SQL),
    (upkeep.sales_as_of, upkeep.SALES_AS_OF_SQL),
    (upkeep.load_history, upkeep.LOAD_HISTORY_SQL),
    (upkeep.optional_scan, upkeep.OPTIONAL_SCAN_SQL),
    (upkeep.compact, upkeep.COMPACT_SQL),
    (upkeep.retention, upkeep.RETENTION_SQL),
    (upkeep.enrich_sales, upkeep.ENRICH_SALES_SQL),
    (upkeep.checkout_customer_days, upkeep.CHECKOUT_CUSTOMER_DAYS_SQL),
    (streams.stream_hourly_revenue, streams.STREAM_HOURLY_REVENUE_SQL),
    (streams.stream_country_revenue, streams.STREAM_COUNTRY_REVENUE_SQL),
    (streams.stream_product_revenue, streams.STREAM_PRODUCT_REVENUE_SQL),
    (streams.stream_summaries, reports.CUSTOMER_DAY_SUMMARY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


def test_ordered_reports_are_ordered(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb_over(folder)
    assert_same(reports.tier_report(spark, folder), con, reports.TIER_REPORT_SQL, ordered=True)
    assert_same(reports.country_revenue(spark, folder), con, reports.COUNTRY_REVENUE_SQL, ordered=True)
