"""Decoding, validating and encoding sale messages."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.golden import golden_sales
from tillroll.functions import wire
from tillroll.operators import messages, versions
from tillroll.schema import MESSAGE_SCHEMA


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, payload binary")
    return {r.msg_offset: r for r in messages.decode_messages(df, keep=["msg_offset"]).collect()}


GOOD = b'{"vente_id": 1, "client_id": 2, "produit_id": 3, "timestamp": "2026-09-01T00:52:41.700898", "quantite": 2, "montant": 25.8, "client_nom": "A\\u00e9", "produit_nom": "x", "categorie": "c", "pays": "p", "segment": "s"}'


def test_decode_good_message(spark):
    r = _decode(spark, [GOOD])[0]
    assert (r.sale_id, r.customer_id, r.product_id, r.quantity, r.amount, r.customer_name) == (1, 2, 3, 2, D("25.80"), "Aé")
    assert r.event_time == dt.datetime(2026, 9, 1, 0, 52, 41, 700898)
    assert str(r.sale_date) == "2026-09-01"


def test_bad_messages_become_rows(spark):
    # Malformed payloads made up for the test.
    bad = [b"", b"{}", b"garbage", b'[{"vente_id": 1}]', b'{"vente_id": 1', b'{"vente_id": 1} junk']
    bad += [b'{"vente_id": 1} {"vente_id": 2}', b'{"vente_id": 1}, {"vente_id": 2}', b'{"vente_id": 1}junk}', b"{'vente_id': 1}"]
    rows = _decode(spark, bad)
    assert len(rows) == len(bad)
    for r in rows.values():
        assert r.sale_id is None and r.event_time is None and r.ingested_at is not None


def test_mistyped_fields_are_null_on_their_own(spark):
    r = _decode(spark, [b'{"vente_id": "7", "client_id": 1.5, "produit_id": 3000000000, "quantite": 2, "montant": "2.5", "extra": 1, "timestamp": "2024-03-01T23:30:00-05:00"}'])[0]
    assert (r.sale_id, r.customer_id, r.product_id, r.quantity, r.amount) == (None, None, None, 2, D("2.50"))
    assert r.event_time == dt.datetime(2024, 3, 2, 4, 30)
    assert str(r.sale_date) == "2024-03-01"


def test_amount_text_is_a_plain_number(spark):
    rows = _decode(spark, [b'{"montant": "25,80"}', b'{"montant": 25.805}', b'{"montant": true}', b'{"montant": 1e2}'])
    assert [rows[i].amount for i in range(4)] == [None, D("25.81"), None, D("100.00")]


def test_validation_wants_exactly_one_object(spark):
    # Malformed payloads made up for the test.
    bad = [GOOD + b" " + GOOD, GOOD + b", " + GOOD, GOOD + b"junk}", b"{'vente_id': 1}"]
    rows = spark.createDataFrame(list(enumerate([*bad, GOOD])), "msg_offset long, payload binary")
    reasons = {r.msg_offset: r.reason for r in messages.with_rejection_reason(rows).collect()}
    assert reasons == {0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: None}


def test_timestamps_and_day_keys(spark):
    payloads = [
        b'{"timestamp": "2026-10-01 10:00:00Z"}',
        b'{"timestamp": "2026-10-01T10:00:00+0530"}',
        b'{"timestamp": "2026-10-01xx"}',
        b'{"timestamp": "2026-13-01T10:00:00"}',
        b'{"timestamp": "2026-10-01T10:00:00.1234567"}',
        b'{"timestamp": "2026-10-01T10:00:00\\n"}',
    ]
    rows = _decode(spark, payloads)
    assert rows[0].event_time == dt.datetime(2026, 10, 1, 10, 0)
    assert rows[1].event_time == dt.datetime(2026, 10, 1, 4, 30)
    assert rows[2].event_time is None and str(rows[2].sale_date) == "2026-10-01"
    assert rows[3].event_time is None and rows[3].sale_date is None
    assert rows[4].event_time is None
    assert rows[5].event_time is None and str(rows[5].sale_date) == "2026-10-01"


def test_invalid_utf8_is_replaced(spark):
    r = _decode(spark, [b'{"client_nom": "\xff\xfeab"}'])[0]
    assert r.customer_name == "��ab"


def test_validation_reasons(spark):
    # Payloads made up for the test, one per rejection reason.
    full = '"vente_id": 1, "client_id": 2, "produit_id": 3, "timestamp": "2026-09-01T00:00:00", "quantite": 1, "montant": 1.5, "client_nom": "a", "produit_nom": "b", "categorie": "c", "pays": "d", "segment": "e"'
    cases = {
        "bad_encoding": ("{" + full.replace('"a"', '"\xff"') + "}").encode("latin-1"),
        "not_json": b'[1, 2]',
        "missing_key": ("{" + full.replace('"segment": "e"', '"x": 1') + "}").encode(),
        "bad_type": ("{" + full.replace('"quantite": 1', '"quantite": "1"') + "}").encode(),
        "bad_timestamp": ("{" + full.replace("2026-09-01T00:00:00", "soon") + "}").encode(),
        "missing_value": ("{" + full.replace('"montant": 1.5', '"montant": null') + "}").encode(),
        None: ("{" + full + ', "unknown": true}').encode(),
        "bad_type ": ("{" + full.replace('"vente_id": 1', '"vente_id": 3000000000') + "}").encode(),
    }
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(cases.values())], "msg_partition int, msg_offset long, payload binary")
    got = {r.msg_offset: (r.is_valid, r.reason) for r in messages.validate_messages(df).collect()}
    for i, reason in enumerate(cases):
        want = reason.strip() if reason else None
        assert got[i] == (want is None, want), (i, reason)


def test_encode_then_decode_is_identity(spark):
    sales = golden_sales(spark)
    payloads = messages.encode_sales(sales).withColumn("msg_offset", F.monotonically_increasing_id())
    decoded = messages.decode_messages(payloads.select(F.col("payload").cast("binary").alias("payload")))
    wire_cols = sales.columns[:11]
    before = sorted(tuple(r) for r in sales.select(*wire_cols).collect())
    after = sorted(tuple(r) for r in decoded.select(*wire_cols).collect())
    assert before == after


def test_renamed_and_moved_keys_fill_the_same_columns(spark):
    """Made-up messages: a version with the amount in cents, then one with the customer's name in an object."""
    at = lambda h: dt.datetime(2026, 9, 1, h, tzinfo=dt.timezone.utc)
    names = {"sale_id": "vente_id", "amount": "montant", "customer_name": "client_nom"}
    later = {2: {"amount": ("cents", 100)}, 3: {"amount": ("cents", 100), "customer_name": ("client.nom", None)}}
    registry = [(v, at(v), c, *later.get(v, {}).get(c, (k, None))) for v in (1, 2, 3) for c, k in names.items()]
    sent = [(0, '{"vente_id": 1}'), (1, '{"vente_id": 1, "montant": 2.5, "client_nom": "Ann"}'), (2, '{"vente_id": 2, "cents": 250, "client_nom": "Ann", "montant": 9}'),
            (3, '{"vente_id": 3, "cents": "x", "client": {"nom": "Ann"}}'), (4, '{"vente_id": 4, "cents": 1, "client": 7}'), (5, "junk")]
    messages = spark.createDataFrame([(0, h, at(h), bytearray(text.encode())) for h, text in sent], MESSAGE_SCHEMA)
    rows = versions.decode_versions(messages, spark.createDataFrame(registry, versions.REGISTRY_SCHEMA)).orderBy("msg_offset").collect()
    assert [(r.schema_version, r.sale_id, r.amount and str(r.amount), r.customer_name) for r in rows] == [
        (None, None, None, None), (1, 1, "2.50", "Ann"), (2, 2, "2.50", "Ann"), (3, 3, None, "Ann"), (3, 4, "0.01", None), (3, None, None, None),
    ]


def test_an_object_is_told_by_its_ends_alone(spark, capsys):
    objects = ["{}", " {a} ", "\n\x0b{x}\f\r\t", "{a}\n{b}"]
    others = ["", " ", "{", "}", "}{", "{}x", "x{}", "\x1c{}", "{}\x00", "{}\x85", None]
    texts = spark.createDataFrame([(t,) for t in objects + others], "text string")
    told = texts.select("text", wire.is_object_text(F.col("text")).alias("is_object"))
    told.explain()
    assert "RLIKE" not in capsys.readouterr().out
    assert [r.is_object for r in told.collect()] == [True] * len(objects) + [False] * len(others)
