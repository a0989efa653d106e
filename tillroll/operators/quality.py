"""Data quality rules on stored sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.operators.upkeep import copy_order

RULES = [
    "missing_value", "bad_timestamp", "repeated", "unknown_customer", "unknown_product", "customer_text", "product_text", "wrong_amount"
]


def failing_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The sales that break a rule, with ``rules``, the names of all they break.

    A required value or the event time is missing; the row is a redelivered copy, as deduplication judges it; an id
    is in no dimension; text differs from the dimension's, compared exactly and with NULL equal only to NULL; or the
    amount is not quantity times unit price.
    """
    unkeyed = F.col("sale_id").isNull() | F.col("event_time").isNull()
    # Rows without a key are no copies of each other; each gets a group of its own.
    copies = Window.partitionBy("sale_id", "event_time", F.when(unkeyed, F.monotonically_increasing_id())).orderBy(*copy_order())
    rows = sales.withColumn("copy", F.row_number().over(copies))
    account = customers.select("customer_id", F.struct("customer_name", "country", "segment").alias("account"))
    product = products.select("product_id", F.struct("product_name", "category", "unit_price").alias("item"))
    rows = rows.join(account, "customer_id", "left").join(product, "product_id", "left")

    def differs(side: str, names: list[str]) -> Column:
        same = [F.col(n).eqNullSafe(F.col(f"{side}.{n}")) for n in names]
        return F.col(side).isNotNull() & ~F.forall(F.array(*same), lambda s: s)

    tests = [
        F.array_contains(F.transform(F.array("sale_id", "product_id", "quantity", "amount"), lambda c: c.isNull()), True),
        F.col("event_time").isNull(),
        F.col("copy") > 1,
        F.col("customer_id").isNotNull() & F.col("account").isNull(),
        F.col("product_id").isNotNull() & F.col("item").isNull(),
        differs("account", ["customer_name", "country", "segment"]),
        differs("item", ["product_name", "category"]),
        F.col("amount") != line_amount(F.col("quantity"), F.col("item.unit_price")),
    ]
    broken = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in zip(RULES, tests)]))
    return rows.withColumn("rules", broken).where(F.size("rules") > 0).select(*sales.columns, "rules")


def quality_report(sales: DataFrame, failing: DataFrame) -> DataFrame:
    """Per day (NULL included) and rule: sales ``checked`` and ``failed``, also where nothing failed."""
    days = sales.groupBy("sale_date").agg(F.count(F.lit(1)).alias("checked"))
    days = days.withColumn("rule", F.explode(F.array(*map(F.lit, RULES))))
    failed = failing.select(F.col("sale_date").alias("day"), F.explode("rules").alias("broken")).groupBy("day", "broken")
    failed = failed.agg(F.count(F.lit(1)).alias("failed"))
    matched = days.join(failed, F.col("sale_date").eqNullSafe(F.col("day")) & (F.col("rule") == F.col("broken")), "left")
    return matched.select("sale_date", "rule", "checked", F.coalesce("failed", F.lit(0)).alias("failed"))
