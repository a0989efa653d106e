"""Enriching checkout facts and turning them into wire payloads (rows made up for the test)."""

import datetime as dt
import json
from decimal import Decimal as D

from tillroll.operators.enrich import enrich_sales, sale_payloads
from tillroll.schema import CHECKOUT_SCHEMA

CUSTOMERS = "customer_id bigint, customer_name string, city string, country string, segment string"
PRODUCTS = "product_id bigint, product_name string, category string, unit_price decimal(18,2)"


def _inputs(spark):
    facts = spark.createDataFrame(
        [
            (1, 10, 100, dt.datetime(2026, 10, 1, 9, 30, 0, 123456), 3),
            (2, None, 100, dt.datetime(2026, 10, 1, 9, 31), 1),
            (3, 99, 101, dt.datetime(2026, 10, 1, 23, 59, 59), None),
            (4, 10, 999, dt.datetime(2026, 10, 2, 0, 0), 2),
            (5, 11, 102, dt.datetime(2026, 10, 2, 0, 0, 0, 1), 2),
        ],
        CHECKOUT_SCHEMA,
    )
    customers = spark.createDataFrame(
        [(10, "Zoé « L'Aîné »", "Lyon", "Côte d'Ivoire", "Particulier"), (11, "B-2", None, None, "Entreprise")], CUSTOMERS
    )
    products = spark.createDataFrame(
        [(100, "Lampe", "Maison", D("0.34")), (101, "Stylo", None, D("1.00")), (102, "Gratuit", "Divers", None)],
        PRODUCTS,
    )
    return facts, customers, products


def test_enrichment_keeps_every_fact(spark):
    rows = {r.sale_id: r for r in enrich_sales(*_inputs(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1].amount == D("1.02") and rows[1].customer_name == "Zoé « L'Aîné »" and rows[1].country == "Côte d'Ivoire"
    assert rows[2].amount == D("0.34") and rows[2].customer_name is None
    assert rows[3].amount is None and rows[3].customer_name is None and rows[3].category is None
    assert rows[4].amount is None and rows[4].product_name is None and rows[4].segment == "Particulier"
    assert rows[5].amount is None and rows[5].country is None


def test_payloads_carry_all_wire_keys(spark):
    payloads = {r.sale_id: json.loads(r.payload) for r in sale_payloads(enrich_sales(*_inputs(spark))).collect()}
    assert all(len(p) == 11 for p in payloads.values())
    assert payloads[1]["timestamp"] == "2026-10-01T09:30:00.123456"
    assert payloads[4]["timestamp"] == "2026-10-02T00:00:00"
    assert payloads[5]["timestamp"] == "2026-10-02T00:00:00.000001"
    assert payloads[1]["montant"] == 1.02 and payloads[1]["quantite"] == 3 and payloads[1]["client_id"] == 10
    assert payloads[2]["client_id"] is None and payloads[2]["client_nom"] is None
    assert payloads[3]["quantite"] is None and payloads[3]["montant"] is None
    assert payloads[1]["client_nom"] == "Zoé « L'Aîné »"
