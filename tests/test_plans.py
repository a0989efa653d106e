"""Physical plans: pruning, top-k, pushdown, and no Python evaluation."""

import os

import pytest

from tillroll.operators import reports, upkeep
from tillroll.plans import reports as report_jobs
from tillroll.schema import SALES_COLUMNS
from tillroll.session import run_folder
from tillroll.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffled(df):
    """Column types of the rows that each shuffle of the plan moves."""

    def walk(node):
        found = [node.schema().simpleString()] if node.nodeName() == "Exchange" else []
        return found + [x for i in range(node.children().size()) for x in walk(node.children().apply(i))]

    return walk(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_day_filter_prunes_partitions(spark, folder):
    path = run_folder(spark, "test-pruning")
    tables.load_sales(spark, folder).write.partitionBy("sale_date").parquet(path)
    plan = _plan(reports.day_filter(tables.read_partitioned_sales(spark, path), "2026-10-01", "2026-10-07"))
    assert "PartitionFilters: [isnotnull(sale_date" in plan


def test_top_k_is_planned_as_top_k(spark, folder):
    plan = _plan(report_jobs.top_customer_days(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(report_jobs.category_revenue(spark, folder))
    assert "ReadSchema: struct<amount:decimal(18,2),category:string>" in plan


def test_deduplication_shuffles_each_column_once(spark, folder):
    (moved,) = _shuffled(upkeep.dedup_sales(tables.load_sales(spark, folder)))
    assert all(moved.count(f"{c}:") == 1 for c in SALES_COLUMNS)


def test_customer_days_shuffle_no_wide_decimals(spark, folder):
    moved = _shuffled(report_jobs.customer_day_summary(spark, folder))
    assert moved and not any("decimal(28,2)" in x for x in moved)


@pytest.mark.parametrize("job", [report_jobs.customer_day_summary, report_jobs.kpis, report_jobs.hourly_revenue, report_jobs.distinct_counts])
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def _types(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def test_output_types(spark, folder):
    from tillroll.schema import CUSTOMER_DAY_SCHEMA, SALES_SCHEMA

    assert _types(report_jobs.customer_day_summary(spark, folder)) == [
        (f.name, f.dataType.simpleString()) for f in CUSTOMER_DAY_SCHEMA.fields
    ]
    assert _types(report_jobs.day_filter(spark, folder)) == [(f.name, f.dataType.simpleString()) for f in SALES_SCHEMA.fields]
    for job in (report_jobs.loyalty_totals, report_jobs.tier_report):
        assert ("spend", "decimal(28,2)") in _types(job(spark, folder))
    assert _types(report_jobs.country_headline(spark, folder)) == [
        ("top_country", "string"), ("top_revenue", "decimal(28,2)"), ("countries", "bigint"), ("total_revenue", "decimal(28,2)"),
    ]
    assert ("rank", "int") in _types(report_jobs.country_ranking(spark, folder))
