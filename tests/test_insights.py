"""Customer, basket and job-chain results against the same results in SQL or counted plainly."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_over, rows_of, spark_rows
from tillroll.operators import baskets, customers, messages, summaries
from tillroll.plans import insights, jobs
from tillroll.schema import SALES_SCHEMA
from tillroll.session import run_folder
from tillroll.sources import tables

CASES = [
    (insights.customer_history, insights.CUSTOMER_HISTORY_SQL),
    (insights.customer_scores, insights.CUSTOMER_SCORES_SQL),
    (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (insights.stored_summary_report, insights.STORED_SUMMARY_REPORT_SQL),
    (insights.sales_quality_report, insights.SALES_QUALITY_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duckdb_over(folder), sql)


CLEAN_TOTALS_SQL = """
WITH first AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id, event_time ORDER BY arrived_at, msg_partition, msg_offset) AS delivery FROM valid)
SELECT sale_date, c.country, p.category, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM first LEFT JOIN customer_accounts c USING (customer_id) LEFT JOIN products p USING (product_id)
WHERE delivery = 1 GROUP BY ALL
"""


def test_clean_daily_sales(spark, folder):
    topic = tables.load(spark, folder, "sale_messages")
    verdict = messages.validate_messages(topic)
    valid = verdict.where("is_valid").select("msg_partition", "msg_offset")
    decoded = messages.decode_messages(topic, keep=["msg_partition", "msg_offset", "arrived_at"]).join(valid, ["msg_partition", "msg_offset"])
    path = run_folder(spark, "valid")
    decoded.drop("country", "category", "segment", "customer_name", "product_name").write.parquet(path)
    con = duckdb_over(folder)
    con.execute(f"CREATE VIEW valid AS SELECT * FROM read_parquet('{path}/*.parquet')")

    out = run_folder(spark, "test-clean")
    inputs = [topic, tables.load(spark, folder, "customer_accounts"), tables.load(spark, folder, "products")]
    locations = [f"{out}/{name}" for name in ("sales", "quarantine", "totals")]
    totals = jobs.clean_daily_sales(spark, *inputs, *locations, fmt="orc")
    want = rows_of(con.execute(CLEAN_TOTALS_SQL).fetchall())
    assert spark_rows(totals) == want
    rejected = spark.read.orc(locations[1])
    assert spark_rows(rejected.select("msg_partition", "msg_offset", "reason", "payload")) == spark_rows(
        verdict.where("NOT is_valid").select("msg_partition", "msg_offset", "reason", "payload")
    )
    # Every record once more, a day later: nothing changes, in the same tables.
    again = topic.select("msg_partition", (F.col("msg_offset") + 10**9).alias("msg_offset"), (F.col("arrived_at") + F.expr("INTERVAL 1 DAY")).alias("arrived_at"), "payload")
    assert spark_rows(jobs.clean_daily_sales(spark, topic.unionByName(again), *inputs[1:], *locations, fmt="orc")) == want
    assert spark.read.orc(locations[0]).count() == sum(n * row[3] for row, n in want.items())


def test_summary_refresh_reads_sales_once_and_keeps_its_format(spark, folder):
    sales = tables.load_sales(spark, folder)
    out = run_folder(spark, "test-refresh")
    paths = [f"{out}/{name}" for name in "abc"]
    for _ in range(2):
        jobs.refresh_summaries(spark, sales, *paths, fmt="orc")
    for path, direct in zip(paths, (summaries.customer_day_summary, summaries.country_summary, summaries.segment_summary)):
        stored = spark.read.orc(path)
        assert stored.select("processed_at").distinct().count() == 1
        assert spark_rows(stored.drop("processed_at")) == spark_rows(direct(sales))
        assert [(f.name, f.dataType) for f in stored.drop("processed_at").schema] == [(f.name, f.dataType) for f in direct(sales).schema]


def test_stored_reports_do_not_read_sales(spark, folder):
    report = insights.stored_summary_report(spark, folder)
    assert not any("sale_records" in f for f in report.inputFiles())


def sale(customer, when, name="Ann", country="France", product=1, amount="1.00", ingested=0):
    """A made-up sale."""
    time = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=when)
    stamp = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=ingested)
    return (1, customer, product, time, 1, D(amount), name, "p", "c", country, "s", stamp, time.date())


def test_versions_across_hours_and_returns(spark):
    rows = [sale(1, m) for m in (0, 10, 70, 200)] + [sale(1, 300, "Bea"), sale(1, 310), sale(1, 900), sale(1, 900, "Cy", ingested=1)]
    rows += [sale(2, 5, None), sale(2, 65, None), sale(2, 66, "x"), sale(None, 1)]
    got = customers.customer_history(spark.createDataFrame(rows, SALES_SCHEMA)).orderBy("customer_id", "valid_from").collect()
    minute = lambda t: t and int((t.replace(tzinfo=None) - dt.datetime(2026, 9, 1)).total_seconds() // 60)
    assert [(r.customer_id, minute(r.valid_from), minute(r.valid_to), r.customer_name, r.is_current) for r in got] == [
        (1, 0, 300, "Ann", False), (1, 300, 310, "Bea", False), (1, 310, 900, "Ann", False), (1, 900, None, "Cy", True),
        (2, 5, 66, None, False), (2, 66, None, "x", True),
    ]


def test_empty_sales(spark):
    none = spark.createDataFrame([], SALES_SCHEMA)
    assert customers.customer_history(none).count() == customers.customer_scores(none).count() == 0
    assert baskets.products_bought_together(none).count() == 0
    assert summaries.active_customers(summaries.active_customer_sketches(none)).count() == 0


ACTIVE_SQL = """
SELECT d.sale_date, count(DISTINCT CASE WHEN s.sale_date > d.sale_date - 7 THEN customer_id END), count(DISTINCT customer_id)
FROM (SELECT DISTINCT sale_date FROM sale_records WHERE sale_date IS NOT NULL) d
JOIN sale_records s ON s.sale_date BETWEEN d.sale_date - 29 AND d.sale_date GROUP BY d.sale_date
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_active_customers_are_within_two_per_cent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r[0]: r[1:] for r in insights.active_customers(spark, folder).collect()}
    want = {r[0]: r[1:] for r in duckdb_over(folder).execute(ACTIVE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for day, counts in want.items():
        for estimate, exact in zip(got[day], counts):
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.02 * exact
