"""Denormalising checkout facts into sale rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import wire
from tillroll.functions.money import line_amount
from tillroll.functions.wire import DAY_MICROS
from tillroll.schema import TEXT_COLUMNS


def enrich_sales(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Attach customer name, country, segment and product name, category and line amount.

    Left joins keep every fact exactly once (the dimension ids are unique);
    an unknown or NULL id leaves the attributes NULL.  Spark picks the join
    strategy from the sizes it measures: the product catalogue is small and is
    broadcast once its size is known to be under the threshold, while a large
    customer table is joined by a shuffle, with adaptive execution splitting the
    partition of a customer who holds many facts.
    """
    cust = customers.select("customer_id", "customer_name", "country", "segment")
    prod = products.select("product_id", "product_name", "category", "unit_price")
    joined = facts.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return joined.select(
        "sale_id",
        "customer_id",
        "product_id",
        "event_time",
        "quantity",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        "customer_name",
        "product_name",
        "category",
        "country",
        "segment",
    )


def priced(facts: DataFrame, products: DataFrame) -> DataFrame:
    """``facts`` with the line amount at the product's price; NULL for an unknown product or price."""
    prices = products.select("product_id", "unit_price")
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    return facts.join(prices, "product_id", "left").withColumn("amount", amount).drop("unit_price")


def enrich_as_of_day(facts: DataFrame, versions: DataFrame, products: DataFrame) -> DataFrame:
    """As :func:`enrich_sales`, with the customer's version in force at the start of the fact's day.

    ``versions`` has customer_id, valid_from, valid_to (NULL while current) and the attributes; ``event_time`` is UTC
    wall-clock time.  A version counts if it was valid at some midnight, so a customer keeps at most one per day.
    Those travel as one list per customer, which joins each fact once however often the customer changed.
    """

    def next_midnight(time: str) -> Column:
        """Number of the first day that starts at or after ``time``."""
        return F.ceil(F.unix_micros(time) / DAY_MICROS)

    spans = versions.select(
        "customer_id",
        F.struct(
            next_midnight("valid_from").alias("first"), next_midnight("valid_to").alias("end"), "customer_name", "country", "segment"
        ).alias("version"),
    )
    held = spans.where("version.end IS NULL OR version.first < version.end").groupBy("customer_id").agg(F.collect_list("version").alias("versions"))
    day = F.unix_date(F.to_date("event_time"))
    of_day = F.filter("versions", lambda v: (v["first"] <= day) & (v["end"].isNull() | (day < v["end"])))
    found = facts.join(held, "customer_id", "left").withColumn("version", F.get(of_day, F.lit(0))).drop("versions")
    joined = found.join(products.select("product_id", "product_name", "category", "unit_price"), "product_id", "left")
    return joined.select(
        "sale_id", "customer_id", "product_id", "event_time", "quantity", line_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        "version.customer_name", "product_name", "category", "version.country", "version.segment",
    )


def with_dimensions(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``sales`` with the dimensions' name, country and segment of the customer and name and category of the product.

    Nothing of the text sent with a sale remains: without a match, or where the dimension holds NULL, it is NULL.
    """
    sales = sales.drop(*TEXT_COLUMNS)
    cust = customers.select("customer_id", "customer_name", "country", "segment")
    prod = products.select("product_id", "product_name", "category")
    return sales.join(cust, "customer_id", "left").join(prod, "product_id", "left")


def sale_payloads(enriched: DataFrame) -> DataFrame:
    """Enriched facts -> (sale_id, JSON payload) with the local event time written zoneless."""
    values = {
        "sale_id": F.col("sale_id"),
        "customer_id": F.col("customer_id"),
        "product_id": F.col("product_id"),
        "event_time": wire.iso_text(F.col("event_time")),
        "quantity": F.col("quantity"),
        "amount": F.col("amount"),
        "customer_name": F.col("customer_name"),
        "product_name": F.col("product_name"),
        "category": F.col("category"),
        "country": F.col("country"),
        "segment": F.col("segment"),
    }
    return enriched.select("sale_id", wire.encode_json(values).alias("payload"))
