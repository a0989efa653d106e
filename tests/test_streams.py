"""Streams end as their batch counterparts, across restarts and rate caps."""

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators import messages
from tillroll.plans import streams
from tillroll.schema import CHECKOUT_SCHEMA, MESSAGE_SCHEMA
from tillroll.sources import tables
from tillroll.streaming import enrichment


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _wire_rows(df):
    return Counter(tuple(r) for r in df.drop("ingested_at").collect())


def _batch_decode(spark, folder):
    return messages.decode_messages(tables.load(spark, folder, "sale_messages"))


def test_stream_ingest_equals_batch_decode(spark, folder):
    assert _wire_rows(streams.stream_ingest(spark, folder)) == _wire_rows(_batch_decode(spark, folder))


def test_batch_backfill_equals_stream(spark, folder):
    from tillroll.plans import upkeep

    backfill = upkeep.batch_ingest(spark, folder)
    assert _wire_rows(backfill) == _wire_rows(_batch_decode(spark, folder))
    assert backfill.select("ingested_at").distinct().count() == 1


def test_restart_neither_loses_nor_doubles(spark, folder):
    resumed = streams.stream_resume(spark, folder, records_per_file=100)
    assert _wire_rows(resumed) == _wire_rows(_batch_decode(spark, folder))
    assert resumed.select("ingested_at").distinct().count() >= 2


def test_rate_cap_bounds_every_batch(spark, folder):
    from tillroll.session import run_folder
    from tillroll.sources import topic

    metrics = streams.stream_metrics(spark, folder, cap=200).collect()
    msgs = tables.load(spark, folder, "sale_messages")
    total = msgs.count()
    largest = msgs.groupBy("msg_partition").count().agg(F.max("count")).first()[0]
    assert sum(m.rows_read for m in metrics) == total
    assert all(m.rows_read == m.rows_written for m in metrics)
    assert len([m for m in metrics if m.rows_read > 0]) == -(-largest // 200)
    # Each micro-batch reads one segment; no segment holds more than the cap of one partition.
    landing = run_folder(spark, "test-segments")
    topic.land_partition_segments(msgs, landing, 200)
    stored = spark.read.parquet(landing)
    assert stored.groupBy("segment", "msg_partition").count().agg(F.max("count")).first()[0] <= 200
    assert stored.select(F.input_file_name(), "segment").distinct().groupBy("segment").count().where("count > 1").count() == 0


def test_stream_dedup_drops_only_copies(spark, folder):
    deduped = streams.stream_dedup(spark, folder, step=250)
    wire = [c for c in deduped.columns if c != "ingested_at"]
    batch = _batch_decode(spark, folder)
    assert deduped.count() < batch.count()
    assert batch.select(wire).subtract(deduped.select(wire)).count() == 0


def test_metrics_report_every_batch_of_a_long_run(spark, folder):
    metrics = streams.stream_metrics(spark, folder, cap=2).collect()
    assert len(metrics) > 100
    assert sum(m.rows_read for m in metrics) == tables.load(spark, folder, "sale_messages").count()


def test_stream_kpis_close_to_exact(spark, folder):
    live = streams.stream_kpis(spark, folder).first()
    sales = tables.load_sales(spark, folder)
    exact = sales.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"), F.count_distinct("product_id").alias("p")
    ).first()
    assert live.total_records == exact.n
    for est, true in ((live.customers, exact.c), (live.products, exact.p)):
        assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def replayed_hours(records):
    """Closed hours and their counts, judging (event_time, position) one by one in arrival order."""
    delay, hour = dt.timedelta(minutes=10), dt.timedelta(hours=1)
    newest, counts = None, Counter()
    for event in records:
        if event is None:
            continue
        start = event.replace(minute=0, second=0, microsecond=0)
        if newest is None or start + hour > newest - delay:
            counts[start] += 1
        newest = event if newest is None else max(newest, event)
    return {h: n for h, n in counts.items() if h + hour <= newest - delay}


@pytest.mark.parametrize("scale,step", [("sf0.01", 1_000_000), ("sf0.01", 3000), ("odd", 5000)])
def test_late_data_equals_a_replay_of_single_records(spark, data_dir, scale, step):
    folder = os.path.join(data_dir, scale)
    decoded = messages.decode_messages(tables.load(spark, folder, "sale_messages"), keep=["arrived_at", "msg_partition", "msg_offset"])
    records = decoded.orderBy("arrived_at", "msg_partition", "msg_offset").select("event_time").collect()
    got = {r.window_start: r.sales for r in streams.stream_late_data(spark, folder, step).collect()}
    assert got == replayed_hours([r.event_time for r in records])
    assert sum(got.values()) < decoded.where("event_time IS NOT NULL").count()


def test_sales_are_late_by_the_sales_before_them(spark, tmp_path):
    """Made-up sales: a late one counts while no newer sale has closed its hour, however long it took to arrive."""
    day = lambda n: dt.datetime(2026, 9, n, 12, tzinfo=dt.timezone.utc)
    times = [(day(1), day(1))] * 1000 + [(day(1) + dt.timedelta(hours=3), day(1))] + [(day(n), day(n)) for n in range(2, 7)] + [(day(6), day(1))]
    rows = [(0, i, at, bytearray(json.dumps({"vente_id": i, "timestamp": f"{event:%Y-%m-%dT%H:%M:%S}"}).encode())) for i, (at, event) in enumerate(times)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/sale_messages.parquet")
    closed = {r.window_start.day: r.sales for r in streams.stream_late_data(spark, str(tmp_path)).collect()}
    assert closed == {1: 1001, 2: 1, 3: 1, 4: 1, 5: 1}


def test_customers_added_between_batches_are_found(spark, tmp_path):
    """Made-up checkouts: the second batch meets a customer who was not in the table before, and a changed name."""
    day = lambda n, h=0, tz=dt.timezone.utc: dt.datetime(2026, 9, n, h, tzinfo=tz)
    customers = "customer_id long, valid_from timestamp, valid_to timestamp, customer_name string, country string, segment string"
    spark.createDataFrame([(9, "desk", "office", D("2.50"))], "product_id long, product_name string, category string, unit_price decimal(18,2)").write.parquet(f"{tmp_path}/products")

    def run(facts, versions):
        tables.replace_table(spark.createDataFrame(versions, customers), f"{tmp_path}/customers")
        spark.createDataFrame(facts, CHECKOUT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/facts")
        stream = tables.stream_table(spark, f"{tmp_path}/facts", CHECKOUT_SCHEMA)
        enrichment.start_enrichment(stream, f"{tmp_path}/customers", f"{tmp_path}/products", f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()

    run([(1, 1, 9, day(3, 5, None), 2), (2, 2, 9, day(3, 5, None), 1)], [(1, day(1, 7), None, "Ann", "FR", "s")])
    changed = [(1, day(1, 7), day(4), "Ann", "FR", "s"), (1, day(4), day(5, 1), "Bea", "FR", "s"), (1, day(5, 1), day(5, 2), "Cy", "FR", "s"), (1, day(5, 2), None, "Di", "FR", "s")]
    run([(3, 1, 8, day(4, 1, None), 1), (4, 2, 9, day(5, 1, None), 1), (5, 1, 9, day(5, 9, None), None), (6, 1, 9, day(6, 0, None), 1), (7, None, 9, day(6, 0, None), 1)], [*changed, (2, day(4, 1), None, "New", None, None)])
    got = {r.sale_id: (r.customer_name, r.product_name, r.amount) for r in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert got == {
        1: ("Ann", "desk", D("5.00")), 2: (None, "desk", D("2.50")), 3: ("Bea", None, None), 4: ("New", "desk", D("2.50")),
        5: ("Bea", "desk", None), 6: ("Di", "desk", D("2.50")), 7: (None, "desk", D("2.50")),
    }


def test_stream_summaries_follow_appends(spark, data_dir):
    """Sales appended while the summary stream runs are folded into the touched days."""
    from tillroll.operators import summaries
    from tillroll.plans.jobs import read_customer_days
    from tillroll.schema import SALES_SCHEMA
    from tillroll.session import run_folder
    from tillroll.streaming.summaries import start_summaries

    source = tables.load_sales(spark, os.path.join(data_dir, "sf0.001"))
    run = run_folder(spark, "test-summaries-appends")
    first, second = source.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{run}/sales")
    stream = spark.readStream.schema(SALES_SCHEMA).parquet(f"{run}/sales")
    start_summaries(stream, f"{run}/sales", f"{run}/days", f"{run}/ck").awaitTermination()
    second.write.mode("append").parquet(f"{run}/sales")
    start_summaries(stream, f"{run}/sales", f"{run}/days", f"{run}/ck").awaitTermination()
    got = Counter(tuple(r) for r in read_customer_days(spark, f"{run}/days").collect())
    want = Counter(tuple(r) for r in summaries.customer_day_summary(spark.read.parquet(f"{run}/sales")).collect())
    assert got == want


def test_stateful_streams_start_with_core_sized_state(spark, folder):
    import glob
    import json

    from tillroll.session import run_folder
    from tillroll.streaming import aggregates, sinks

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        run = run_folder(spark, "test-state-partitions")
        stream = tables.stream_table(spark, tables.table_location(folder, "sale_records"))
        sinks.keep_current(aggregates.country_revenue(stream), f"{run}/out", f"{run}/ck").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
        offsets = glob.glob(f"{run.removeprefix('file:')}/ck/offsets/0")[0]
        meta = json.loads(open(offsets).read().splitlines()[1])
        assert meta["conf"]["spark.sql.shuffle.partitions"] == str(spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
