"""Summary tables: customer-day, country, segment and customer lifetime.

All of them aggregate the sales table with built-in aggregates only, so Spark
combines partial aggregates in every task before the shuffle; a hot key (one
reseller account can hold a large share of all sales) is reduced map-side
instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_sum, rounded_mean
from tillroll.functions.tiers import (
    LOYAL_PURCHASES,
    PREMIUM_SPEND,
    STANDARD_SPEND,
    loyalty_flag,
    spend_tier,
)
from tillroll.schema import CUSTOMER_DAY_COLUMNS, CUSTOMER_DAY_KEYS, MONEY_SUM

# Binary logarithm of a distinct-count sketch's buckets; its standard error is then below 0.5%.
SKETCH_SIZE = 16


def _basket_measures() -> list[Column]:
    """Measures shared by the customer-day and lifetime summaries.

    Small numbers stand first and amounts side by side: like values next to each other compress best in a shuffle.
    """
    return [
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("purchases"),
        F.count("amount").alias("_priced"),
        money_sum(F.col("amount")).alias("spend"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.count_distinct("product_id").alias("products"),
    ]


def customer_day_summary(
    sales: DataFrame,
    loyal_purchases: int = LOYAL_PURCHASES,
    standard_spend: int = STANDARD_SPEND,
    premium_spend: int = PREMIUM_SPEND,
) -> DataFrame:
    """One row per customer, name, country, segment and day.

    NULL is a value of its own in every key and text is compared exactly.
    ``avg_basket`` is the mean of known amounts rounded half up to the cent;
    ``is_loyal`` and ``spend_tier`` apply the given thresholds to that day.
    """
    return _customer_days(grouped_customer_days(sales), loyal_purchases, standard_spend, premium_spend)


def grouped_customer_days(sales: DataFrame) -> DataFrame:
    """Basket measures per customer, name, country, segment and day, with ``_priced``, the number of known amounts.

    Enough to derive all three summaries without reading sales again (see :func:`summaries_of`).
    """
    return sales.groupBy(*CUSTOMER_DAY_KEYS).agg(*_basket_measures())


def _customer_days(grouped: DataFrame, loyal_purchases: int, standard_spend: int, premium_spend: int) -> DataFrame:
    return grouped.select(
        *CUSTOMER_DAY_KEYS,
        "units",
        "spend",
        "purchases",
        rounded_mean(F.col("spend"), F.col("_priced")).alias("avg_basket"),
        "min_amount",
        "max_amount",
        "products",
        loyalty_flag(F.col("purchases"), loyal_purchases).alias("is_loyal"),
        spend_tier(F.col("spend"), standard_spend, premium_spend).alias("spend_tier"),
    ).select(*CUSTOMER_DAY_COLUMNS)


def checkout_customer_days(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer-day summary of sales that only name their customer by id.

    An id has one name, country and segment, so sales are grouped by id and day first and described afterwards: a
    customer with a large share of all sales is reduced in every task before any join.
    """
    grouped = sales.groupBy("customer_id", "sale_date").agg(*_basket_measures())
    named = grouped.join(customers.select("customer_id", "customer_name", "country", "segment"), "customer_id", "left")
    return _customer_days(named, LOYAL_PURCHASES, STANDARD_SPEND, PREMIUM_SPEND)


def summaries_of(grouped: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The customer-day, country and segment summaries from one grouping of the sales.

    Every sale is in exactly one group, so sums of the groups' sums are the same figures as over all sales, and a
    country's or segment's customers are those of its groups.
    """
    revenue = F.sum("spend").cast(MONEY_SUM)
    common = [F.sum("purchases").alias("transactions"), revenue.alias("revenue"), rounded_mean(revenue, F.sum("_priced")).alias("avg_amount")]
    customers = F.count_distinct("customer_id").alias("customers")
    countries = grouped.groupBy("country").agg(*common, F.sum("units").alias("units"), customers)
    segments = grouped.groupBy("segment").agg(*common, customers, F.count_distinct("country").alias("countries"))
    return _customer_days(grouped, LOYAL_PURCHASES, STANDARD_SPEND, PREMIUM_SPEND), countries, segments


def country_summary(sales: DataFrame) -> DataFrame:
    """Per country (NULL included): transactions, revenue, rounded mean, units, customers."""
    grouped = sales.groupBy("country").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("_priced"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return grouped.select(
        "country",
        "transactions",
        "revenue",
        rounded_mean(F.col("revenue"), F.col("_priced")).alias("avg_amount"),
        "units",
        "customers",
    )


def segment_summary(sales: DataFrame) -> DataFrame:
    """Per segment (NULL included): transactions, revenue, rounded mean, customers, countries."""
    grouped = sales.groupBy("segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("_priced"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
    )
    return grouped.select(
        "segment",
        "transactions",
        "revenue",
        rounded_mean(F.col("revenue"), F.col("_priced")).alias("avg_amount"),
        "customers",
        "countries",
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    """Sales, units, revenue and distinct customers per day, country and category, NULL being a value of its own."""
    return sales.groupBy("sale_date", "country", "category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def active_customer_sketches(sales: DataFrame) -> DataFrame:
    """One row per day: a sketch of the distinct customers of that day, which can be merged with other days' sketches."""
    known = sales.where(F.col("sale_date").isNotNull())
    return known.groupBy("sale_date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def active_customers(sketches: DataFrame, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day: distinct customers of the last 7 and 30 days up to it, from the daily sketches alone.

    Estimates are exact for small numbers and within 2% otherwise.  The window orders one row per day.
    """
    day = F.unix_date("sale_date")

    def within(n: int) -> Column:
        merged = F.hll_union_agg("customers").over(Window.orderBy(day).rangeBetween(1 - n, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"customers_{n}d")

    return sketches.select("sale_date", *map(within, days))


def customer_lifetime(sales: DataFrame) -> DataFrame:
    """Per known customer over all days: basket measures, active days, first and last purchase.

    Names, country and segment are left out of the key because one customer's
    rows may spell them differently.
    """
    grouped = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *_basket_measures(),
            F.count_distinct("sale_date").alias("active_days"),
            F.min("event_time").alias("first_purchase"),
            F.max("event_time").alias("last_purchase"),
        )
    )
    return grouped.select(
        "customer_id",
        "units",
        "spend",
        "purchases",
        rounded_mean(F.col("spend"), F.col("_priced")).alias("avg_basket"),
        "min_amount",
        "max_amount",
        "products",
        "active_days",
        "first_purchase",
        "last_purchase",
    )


def known_spend(customer_days: DataFrame) -> DataFrame:
    """Customer-days whose spend is known (at least one priced sale)."""
    return customer_days.where(F.col("spend").isNotNull())
