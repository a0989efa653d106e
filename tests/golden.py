"""Nine hand-made sales covering the tier thresholds, a tie, a half-cent mean,
midnight, an empty hour and NULL customer fields (made up for the tests)."""

import datetime as dt
from decimal import Decimal

from tillroll.schema import SALES_SCHEMA

CUSTOMERS = {1: ("Ada", "FR", "consumer"), 2: ("Bo", "ES", "consumer"), 3: ("Cy", "UK", "business"), 4: ("Di", "FR", "consumer")}
PRODUCTS = {11: ("desk", "furniture"), 12: ("lamp", "furniture"), 13: ("atlas", "books"), 14: ("pen", "office"), 15: ("clip", "office"), 16: ("chair", "furniture")}

SALES = [
    (1, 1, 11, "2024-03-01 09:15:00", 1, "250.00"),
    (2, 1, 11, "2024-03-01 09:45:00", 1, "250.00"),
    (3, 2, 12, "2024-03-01 10:00:00", 2, "100.00"),
    (4, 3, 13, "2024-03-01 12:30:00", 3, "99.99"),
    (5, 4, 14, "2024-03-01 12:40:00", 1, "1.00"),
    (6, 4, 15, "2024-03-01 23:59:59.999999", 1, "1.01"),
    (7, 1, 16, "2024-03-02 00:00:00", 1, "499.99"),
    (8, 3, 12, "2024-03-02 01:10:00", 2, "100.00"),
    (9, None, 12, "2024-03-02 01:20:00", 1, "50.00"),
]


def golden_rows():
    rows = []
    for sale_id, cust, prod, ts, qty, amount in SALES:
        name, country, segment = CUSTOMERS.get(cust, (None, None, None))
        pname, category = PRODUCTS[prod]
        when = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
        rows.append(
            (sale_id, cust, prod, when, qty, Decimal(amount), name, pname, category, country, segment,
             dt.datetime(2024, 3, 2, 2, 0, tzinfo=dt.timezone.utc), when.date())
        )
    return rows


def golden_sales(spark):
    return spark.createDataFrame(golden_rows(), SALES_SCHEMA)
