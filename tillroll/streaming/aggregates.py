"""Live aggregates over a stream of sales rows, and stream-side deduplication.

The stateful operators here keep one state row per key of a bounded domain
(hour, country, product name, or a single global row), so state does not grow
with the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, money_or_zero

HOUR = "1 hour"


def hourly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per one-hour tumbling window of event time (UTC-aligned), NULL amounts as 0."""
    return (
        sales.where(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", HOUR))
        .agg(money_or_zero(F.sum("amount")).alias("revenue"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "revenue")
    )


def country_revenue(sales: DataFrame) -> DataFrame:
    """Revenue (NULL amounts as 0) and transactions per known country."""
    return (
        sales.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(money_or_zero(F.sum("amount")).alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )


def product_revenue(sales: DataFrame) -> DataFrame:
    """Revenue (NULL amounts as 0) and priced sales per product name."""
    return (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_or_zero(F.sum("amount")).alias("revenue"), F.count("amount").alias("transactions"))
    )


def live_kpis(sales: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Headline figures with sketched distinct customers and products.

    Exact distinct counts cannot run on a stream; HLL sketches can, and their
    state is a fixed-size buffer however many sales arrive.
    """
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        money_or_zero(F.sum("amount")).alias("revenue"),
        F.coalesce(exact_mean(F.sum("amount"), F.count("amount")), F.lit(0.0)).alias("mean_amount"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("products"),
    )


def closed_hourly_counts(sales: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Sales per hour, emitted once the watermark closes the hour (append mode).

    Events whose hour is already closed when they arrive are excluded: this is
    the view that honours the lateness bound, unlike the lossless sales table.
    The watermark moves only between micro-batches; for counts that do not
    depend on them see :mod:`tillroll.streaming.closing`.
    """
    return (
        sales.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", HOUR))
        .agg(F.count(F.lit(1)).alias("sales"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "sales")
    )

