"""Laws of the table jobs: rows preserved, bounds respected, round trips exact."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.golden import golden_sales
from tillroll.operators import messages, reports, summaries
from tillroll.operators import upkeep as upkeep_ops
from tillroll.plans import jobs, upkeep
from tillroll.plans.reports import EmptySalesError, non_null_spend
from tillroll.schema import SALES_SCHEMA
from tillroll.session import run_folder
from tillroll.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_compact_bounds_files_per_day(spark, folder):
    sales = tables.load_sales(spark, folder)
    out = run_folder(spark, "test-compact")
    back = jobs.compact(spark, sales, out, target_rows=40)
    assert _multiset(back.select(*sales.columns)) == _multiset(sales)
    layout = jobs.file_layout(spark, out).collect()
    for r in layout:
        assert r.files <= -(-r.rows // 40), r


def test_retention_partitions_the_input(spark, folder):
    sales = tables.load_sales(spark, folder)
    back = upkeep.retention(spark, folder, today="2026-11-30", days=30)
    assert _multiset(back.drop("archived")) == _multiset(sales)
    archived = back.where("archived")
    assert archived.where(F.col("sale_date") > F.lit("2026-10-31").cast("date")).count() == 0
    assert back.where(F.col("sale_date").isNull() & F.col("archived")).count() == 0


def test_replay_days_law(spark, folder):
    days = ["2026-10-03", "2026-10-04"]
    stamp = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    sales = tables.load_sales(spark, folder)
    msgs = tables.load(spark, folder, "sale_messages")
    back = jobs.replay_days(spark, sales, msgs, days, run_folder(spark, "test-replay"), stamp)
    chosen = F.col("sale_date").isin(*[F.lit(d).cast("date") for d in days])
    outside = ~F.coalesce(chosen, F.lit(False))
    assert _multiset(back.where(outside)) == _multiset(sales.where(outside))
    replayed = messages.decode_messages(msgs, ingested_at=F.lit(stamp).cast("timestamp")).where(chosen)
    assert _multiset(back.where(chosen)) == _multiset(replayed)
    assert replayed.count() > 0


def test_csv_export_round_trip(spark):
    # Rows made up for the test: separators, quotes, line breaks, spaces, empty text and NULLs.
    rows = [
        (i, None if i == 3 else i, 7, dt.datetime(2026, 10, 1, 12, 0, 0, i, tzinfo=dt.timezone.utc), 1, D("1.50"),
         text, " lead", "trail ", "", None, dt.datetime(2026, 10, 2, tzinfo=dt.timezone.utc), dt.date(2026, 10, 1))
        for i, text in enumerate(['a,b', 'say "hi"', "two\nlines", "Côte d'Ivoire", "«x»"])
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    back = jobs.export_csv(spark, sales, run_folder(spark, "test-csv"), n=4)
    assert _multiset(back) == _multiset(sales.where("sale_id < 4"))


def test_optional_scan_of_missing_table(spark):
    empty = tables.optional_scan(spark, run_folder(spark, "nothing-here"))
    assert empty.count() == 0 and empty.schema == SALES_SCHEMA


def test_non_null_spend_refuses_empty_sales(spark, data_dir, tmp_path):
    sales_path = tables.table_location(str(tmp_path), "sale_records")
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(sales_path)
    with pytest.raises(EmptySalesError):
        non_null_spend(spark, str(tmp_path))


def test_late_messages_matches_brute_force(spark, folder):
    msgs = tables.load(spark, folder, "sale_messages")
    got = {(r.msg_partition, r.msg_offset) for r in messages.late_messages(msgs).collect()}
    decoded = messages.decode_messages(msgs, keep=["msg_partition", "msg_offset", "arrived_at"])
    pdf = decoded.select("msg_partition", "msg_offset", "arrived_at", "event_time").toPandas()
    pdf = pdf.sort_values(["arrived_at", "msg_partition", "msg_offset"]).reset_index(drop=True)
    seen = pdf["event_time"].cummax().shift(1)
    seen = pd.Series(pd.to_datetime(seen)).ffill()
    late = pdf[pdf["event_time"].notna() & seen.notna() & (pdf["event_time"] < seen - pd.Timedelta(minutes=10))]
    want = set(zip(late["msg_partition"], late["msg_offset"]))
    assert got == want and len(want) > 0


def test_daily_kpis_estimates(spark, folder):
    sales = tables.load_sales(spark, folder)
    approx = {r.sale_date: r for r in reports.daily_kpis(sales).collect()}
    exact = sales.groupBy("sale_date").agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct("product_id").alias("p")
    ).collect()
    for r in exact:
        got = approx[r.sale_date]
        for est, true in ((got.customers, r.c), (got.products, r.p)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_dedup_keeps_first_ingested_copy(spark):
    sales = golden_sales(spark)
    later = sales.where("sale_id in (1, 2)").withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 HOUR")).withColumn("quantity", F.lit(9))
    keyless = sales.where("sale_id = 9").withColumn("event_time", F.lit(None).cast("timestamp"))
    deduped = upkeep_ops.dedup_sales(sales.unionByName(later).unionByName(keyless).unionByName(keyless))
    assert deduped.count() == 9 + 2
    assert deduped.where("quantity = 9").count() == 0


def test_dedup_tells_copies_of_one_moment_apart(spark):
    sale = golden_sales(spark).where("sale_id = 1")
    unnamed = sale.withColumn("customer_name", F.lit(None).cast("string"))
    unknown = unnamed.withColumn("customer_id", F.lit(None).cast("bigint")).withColumn("country", F.lit("zz"))
    kept = upkeep_ops.dedup_sales(sale.unionByName(unnamed).unionByName(unknown).unionByName(unknown))
    assert _multiset(kept) == _multiset(unknown)
    assert upkeep_ops.dedup_sales(sale.limit(0)).count() == 0


def test_sales_as_of_is_monotone(spark, folder):
    early = upkeep.sales_as_of(spark, folder, "2026-10-01T00:00:00Z")
    late = upkeep.sales_as_of(spark, folder, "2026-11-01T00:00:00Z")
    assert early.subtract(late).count() == 0
    assert early.count() < late.count()


def test_summary_refresh_is_consistent_and_repeatable(spark, folder):
    sales = tables.load_sales(spark, folder)
    paths = [run_folder(spark, f"test-refresh-{n}") for n in ("day", "country", "segment")]
    first = jobs.refresh_summaries(spark, sales, *paths)
    assert first.select("processed_at").distinct().count() == 1
    spend = first.agg(F.sum("spend")).first()[0]
    for path in paths[1:]:
        assert spark.read.parquet(path).agg(F.sum("revenue")).first()[0] == spend
    rows = _multiset(first.drop("processed_at"))
    again = jobs.refresh_summaries(spark, sales, *paths)
    assert _multiset(again.drop("processed_at")) == rows


def test_storing_customer_days_computes_them_once(spark, folder):
    seen = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            seen.add(1)
            yield row

    days = summaries.customer_day_summary(tables.load_sales(spark, folder))
    out = run_folder(spark, "test-customer-days")
    jobs.write_customer_days(spark.createDataFrame(days.rdd.mapPartitions(counted), days.schema), out)
    stored = jobs.read_customer_days(spark, out)
    assert _multiset(stored) == _multiset(days)
    assert seen.value == stored.count()
    files = stored.select("sale_date", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("sale_date").count().where("count > 1").count() == 0


def test_touched_days_are_replaced_unknown_day_included(spark):
    sales = golden_sales(spark)
    undated = sales.withColumn("sale_date", F.lit(None).cast("date"))
    unnamed = sales.withColumn("customer_id", F.lit(None).cast("bigint")).withColumn("country", F.lit(None).cast("string"))
    every = sales.unionByName(sales).unionByName(undated).unionByName(unnamed)
    out = run_folder(spark, "test-touched-days")
    jobs.refresh_touched_days(every, every.limit(0), out)
    assert not tables.table_exists(spark, out)
    jobs.refresh_touched_days(sales, sales, out)
    for _ in range(2):
        jobs.refresh_touched_days(every, every, out)
        assert _multiset(jobs.read_customer_days(spark, out)) == _multiset(summaries.customer_day_summary(every))


def test_validation_routes_messages(spark, folder):
    msgs = tables.load(spark, folder, "sale_messages")
    run = run_folder(spark, "test-route")
    verdict = jobs.validate_and_route(spark, msgs, f"{run}/sales", f"{run}/verdict")
    counts = {r.is_valid: r["count"] for r in verdict.groupBy("is_valid").count().collect()}
    assert counts[True] + counts[False] == msgs.count()
    quarantine = spark.read.parquet(jobs.quarantine_location(f"{run}/verdict"))
    assert quarantine.count() == counts[False]
    assert quarantine.where("reason IS NULL OR payload IS NULL").count() == 0
    stored = tables.read_partitioned_sales(spark, f"{run}/sales").drop("ingested_at")
    valid = messages.validate_messages(msgs).where("is_valid").select("payload")
    assert _multiset(stored) == _multiset(messages.decode_messages(valid).drop("ingested_at"))


def test_preview_shows_rows_with_the_total(spark, folder):
    sales = tables.load_sales(spark, folder)
    rows = reports.preview(sales, 7).collect()
    known = _multiset(sales)
    assert len(rows) == 7 and all(r[-1] == sales.count() for r in rows)
    assert all(tuple(r)[: len(SALES_SCHEMA)] in known for r in rows)


def test_published_checkouts_decode_to_the_enriched_facts(spark, folder):
    published = upkeep.publish_sales(spark, folder)
    back = messages.decode_messages(published.select(F.col("payload").cast("binary").alias("payload")))
    enriched = upkeep.enrich_sales(spark, folder).withColumn("event_time", F.col("event_time").cast("timestamp"))
    assert _multiset(back.select(*enriched.columns)) == _multiset(enriched)
