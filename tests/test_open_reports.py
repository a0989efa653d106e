"""Reports without a fixed expected output, checked against plain pandas computations."""

import os
from collections import Counter

import numpy as np
import pytest

from tillroll.operators.anomalies import amount_anomalies
from tillroll.plans import upkeep
from tillroll.sources import tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _profile(pdf, key):
    priced = pdf[pdf[key].notna() & pdf["amount"].notna()]
    grouped = priced.groupby(key)["amount"]
    return grouped.count(), grouped.mean(), grouped.std(ddof=1)


def test_amount_anomalies_match_pandas(spark, folder):
    sales = tables.load_sales(spark, folder)
    pdf = sales.select("sale_id", "customer_id", "product_id", "amount").toPandas()
    pdf["amount"] = pdf["amount"].astype(float)
    flags = Counter()
    profiles = {key: _profile(pdf, key) for key in ("product_id", "customer_id")}
    for row in pdf[pdf["amount"].notna()].itertuples():
        unusual = []
        for key in ("product_id", "customer_id"):
            value = getattr(row, key)
            count, mean, std = profiles[key]
            if value is None or (isinstance(value, float) and np.isnan(value)) or value not in count.index:
                unusual.append(False)
                continue
            n, m, s = count[value], mean[value], std[value]
            unusual.append(bool(n >= 5 and s > 0 and abs(row.amount - m) / s > 3.0))
        if any(unusual):
            reason = "product_and_customer" if all(unusual) else ("product" if unusual[0] else "customer")
            flags[(row.sale_id, reason)] += 1
    got = Counter((r.sale_id, r.reason) for r in amount_anomalies(sales).collect())
    assert got == flags and len(got) > 0


def test_sql_views_answer_ad_hoc_questions(spark, folder):
    answer = {r.country: (r.revenue, r.transactions, r.loyal_spend) for r in upkeep.sql_views(spark, folder).collect()}
    sales = tables.load_sales(spark, folder).toPandas()
    assert set(answer) == set(sales["country"].where(sales["country"].notna(), None).unique())
    for name in ("sales", "customer_day", "country", "segment"):
        assert spark.catalog.tableExists(name)
    assert spark.sql("SELECT count(*) FROM sales").first()[0] == len(sales)
