"""Flagging sale amounts that are unusual for their product or their customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _profile(sales: DataFrame, key: str, prefix: str) -> DataFrame:
    amount = F.col("amount").cast("double")
    return sales.where(F.col(key).isNotNull() & F.col("amount").isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(f"{prefix}_sales"),
        F.avg(amount).alias(f"{prefix}_mean"),
        F.stddev_samp(amount).alias(f"{prefix}_stddev"),
    )


def _score(prefix: str, min_sales: int) -> F.Column:
    usable = (F.col(f"{prefix}_sales") >= min_sales) & (F.col(f"{prefix}_stddev") > 0)
    return F.when(usable, (F.col("amount").cast("double") - F.col(f"{prefix}_mean")) / F.col(f"{prefix}_stddev"))


def amount_anomalies(sales: DataFrame, threshold: float = 3.0, min_sales: int = 5) -> DataFrame:
    """Sales whose amount lies more than ``threshold`` standard deviations from the mean
    amount of their product, or of their customer.

    Profiles are aggregated per product and per customer (partial aggregation in
    every task, so a very busy customer is reduced before the shuffle) and joined
    back on their key; profiles built from fewer than ``min_sales`` priced sales
    are not used.  One row per flagged sale, with both scores.
    """
    by_product = _profile(sales, "product_id", "product")
    by_customer = _profile(sales, "customer_id", "customer")
    scored = (
        sales.where(F.col("amount").isNotNull())
        .join(by_product, "product_id", "left")
        .join(by_customer, "customer_id", "left")
        .select(
            "sale_id", "customer_id", "product_id", "event_time", "amount",
            F.round("product_mean", 2).alias("product_mean"),
            _score("product", min_sales).alias("product_score"),
            F.round("customer_mean", 2).alias("customer_mean"),
            _score("customer", min_sales).alias("customer_score"),
        )
    )
    unusual_product = F.coalesce(F.abs("product_score") > threshold, F.lit(False))
    unusual_customer = F.coalesce(F.abs("customer_score") > threshold, F.lit(False))
    return scored.where(unusual_product | unusual_customer).withColumn(
        "reason",
        F.when(unusual_product & unusual_customer, F.lit("product_and_customer"))
        .when(unusual_product, F.lit("product"))
        .otherwise(F.lit("customer")),
    )
