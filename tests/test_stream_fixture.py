"""Watermark behaviour over a fixed arrival order of four (then six) landing files.

Sales made up for the test, all on one day; each file is one micro-batch.
"""

import datetime as dt
import json
import time

import pytest

from tillroll.operators.messages import decode_messages
from tillroll.schema import MESSAGE_SCHEMA
from tillroll.session import run_folder
from tillroll.sources import topic
from tillroll.streaming import aggregates, ingest, sinks

BATCHES = [
    [(1, "10:00"), (2, "11:00")],
    [(3, "10:05"), (2, "11:00")],
    [(4, "10:06"), (5, "10:55")],
    [(6, "12:30")],
]
MORE = [[(7, "12:31")], [(8, "10:30")]]


def _payload(sale_id, clock):
    return json.dumps(
        {"vente_id": sale_id, "client_id": 1, "produit_id": 11, "timestamp": f"2024-03-01T{clock}:00", "quantite": 1,
         "montant": 10.0, "client_nom": "Ada", "produit_nom": "desk", "categorie": "furniture", "pays": "FR", "segment": "consumer"}
    ).encode()


def _land(spark, folder, batches, start_offset=0):
    offset = start_offset
    for batch in batches:
        rows = []
        for sale_id, clock in batch:
            rows.append((0, offset, dt.datetime(2024, 3, 1, 13, 0, tzinfo=dt.timezone.utc), _payload(sale_id, clock)))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)
    return offset


@pytest.fixture()
def landing(spark):
    folder = run_folder(spark, "test-fixture") + "/landing"
    _land(spark, folder, BATCHES)
    return folder


def _ids(df):
    return sorted(r.sale_id for r in df.select("sale_id").collect())


def test_watermark_alone_drops_nothing(spark, landing):
    run = run_folder(spark, "test-fixture-ingest")
    q = ingest.start_ingest(topic.read_topic_stream(spark, landing, max_per_trigger=1), f"{run}/sales", f"{run}/ck")
    q.awaitTermination()
    assert _ids(spark.read.parquet(f"{run}/sales")) == [1, 2, 2, 3, 4, 5, 6]
    extra = _land(spark, landing, [[(7, "12:40")]], start_offset=100)
    assert extra == 101
    q = ingest.start_ingest(topic.read_topic_stream(spark, landing, max_per_trigger=1), f"{run}/sales", f"{run}/ck")
    q.awaitTermination()
    assert _ids(spark.read.parquet(f"{run}/sales")) == [1, 2, 2, 3, 4, 5, 6, 7]


def test_dedup_within_watermark(spark, landing):
    run = run_folder(spark, "test-fixture-dedup")
    stream = topic.read_topic_stream(spark, landing, max_per_trigger=1)
    q = sinks.append_to_table(ingest.ingest_without_redeliveries(stream), f"{run}/sales", f"{run}/ck")
    q.awaitTermination()
    # The copy of 2 is dropped; late sales stay.
    assert _ids(spark.read.parquet(f"{run}/sales")) == [1, 2, 3, 4, 5, 6]


def test_closed_hourly_counts(spark, landing):
    run = run_folder(spark, "test-fixture-hourly")
    _land(spark, landing, MORE, start_offset=200)
    sales = decode_messages(topic.read_topic_stream(spark, landing, max_per_trigger=1))
    q = sinks.append_to_table(aggregates.closed_hourly_counts(sales), f"{run}/hourly", f"{run}/ck")
    q.awaitTermination()
    got = {r.window_start.hour: r.sales for r in spark.read.parquet(f"{run}/hourly").collect()}
    assert got[10] == 4 and got[11] == 2
    assert 12 not in got
