"""Reports over the sales table and its customer-day summary.

Global figures are single aggregations (one pass, partial aggregation in every
task); rankings put ``limit`` right after ``orderBy`` so Spark keeps only the
top k rows per task; ranks are numbered over those k rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, money_or_zero
from tillroll.operators.ranking import number_rows
from tillroll.schema import MONEY_SUM

# Descriptive columns of the sales table whose distinct values are reported.
DESCRIPTIVE_COLUMNS = ["customer_id", "product_id", "customer_name", "product_name", "category", "country", "segment"]


def distinct_with_null(c: Column) -> Column:
    """Distinct values of a column where NULL counts as one value if it occurs."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def ranked(df: DataFrame, order: list[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Rows in ``order`` numbered 1, 2, ...; with ``k``, only the first k rows.

    With ``k`` the limit is applied before numbering, so Spark plans a
    per-task top-k and the numbering sees at most k rows.  Without it every
    row is numbered by :func:`tillroll.operators.ranking.number_rows`, which
    never gathers the rows in one task.
    """
    if k is None:
        return number_rows(df, order, name)
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(name, *df.columns)


# ---- customer-day reports -------------------------------------------------


def loyalty_totals(customer_days: DataFrame) -> DataFrame:
    """Per loyalty flag: number of customer-days and their exact total spend."""
    return customer_days.groupBy("is_loyal").agg(
        F.count(F.lit(1)).alias("customer_days"), F.sum("spend").cast(MONEY_SUM).alias("spend")
    )


def loyalty_report(customer_days: DataFrame) -> DataFrame:
    """Per loyalty flag: customer-days, spend and the plain mean of rounded baskets.

    Each customer-day weighs the same in ``mean_basket``; it is deliberately not
    revenue divided by transactions.
    """
    return customer_days.groupBy("is_loyal").agg(
        F.count(F.lit(1)).alias("customer_days"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        exact_mean(F.sum("avg_basket"), F.count("avg_basket")).alias("mean_basket"),
    )


def tier_report(customer_days: DataFrame) -> DataFrame:
    """Per spend tier: customer-days and their spend, highest spend first."""
    return (
        customer_days.groupBy("spend_tier")
        .agg(F.count(F.lit(1)).alias("customer_days"), F.sum("spend").cast(MONEY_SUM).alias("spend"))
        .orderBy(F.col("spend").desc_nulls_last(), F.col("spend_tier").asc())
    )


def top_customer_days(customer_days: DataFrame, k: int = 10) -> DataFrame:
    """The k customer-days with the highest spend, ties broken on the key."""
    order = [
        F.col("spend").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("sale_date").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("segment").asc_nulls_last(),
    ]
    chosen = customer_days.select(
        "customer_id", "sale_date", "customer_name", "country", "segment",
        "spend_tier", "spend", "purchases", "avg_basket",
    )
    return ranked(chosen, order, k).drop("segment")


# ---- summary rankings -----------------------------------------------------


def country_ranking(countries: DataFrame) -> DataFrame:
    """Countries of the country summary ranked by revenue (one row per country)."""
    order = [F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last()]
    return ranked(countries.select("country", "revenue", "customers", "transactions"), order)


def segment_ranking(segments: DataFrame) -> DataFrame:
    """Segments of the segment summary ranked by revenue."""
    order = [F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_last()]
    return ranked(segments.select("segment", "revenue", "customers", "avg_amount"), order)


def summary_lines(customer_days: DataFrame, countries: DataFrame, segments: DataFrame, k: int = 10) -> DataFrame:
    """The lines of the five summary reports, in one shape: report, position, label, entries and revenue.

    Top customer-days, country and segment rankings, loyalty and tier reports, all from the summary tables.
    """
    top = top_customer_days(customer_days, k).withColumnsRenamed({"rank": "position"})
    by_revenue = lambda label: [F.col("revenue").desc_nulls_last(), F.col(label).asc_nulls_last()]
    loyal = F.when(F.col("is_loyal"), F.lit("loyal")).otherwise(F.lit("other"))
    by_spend = [F.col("spend").desc_nulls_last(), F.col("spend_tier").asc()]
    lines = {
        "top_customer_days": (top, "customer_name", "purchases", "spend"),
        "countries": (ranked(countries, by_revenue("country"), name="position"), "country", "transactions", "revenue"),
        "segments": (ranked(segments, by_revenue("segment"), name="position"), "segment", "transactions", "revenue"),
        "loyalty": (ranked(loyalty_totals(customer_days), [F.col("is_loyal").desc()], 2, "position").withColumn("label", loyal), "label", "customer_days", "spend"),
        "tiers": (ranked(tier_report(customer_days), by_spend, 3, "position"), "spend_tier", "customer_days", "spend"),
    }
    parts = [
        df.select(F.lit(name).alias("report"), "position", F.col(label).alias("label"), F.col(entries).alias("entries"), F.col(revenue).cast(MONEY_SUM).alias("revenue"))
        for name, (df, label, entries, revenue) in lines.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# ---- whole-table figures --------------------------------------------------


def overall_metrics(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, customers and countries (NULL counted once) and the mean amount."""
    return sales.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.coalesce(distinct_with_null(F.col("customer_id")), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(distinct_with_null(F.col("country")), F.lit(0)).cast("bigint").alias("countries"),
        exact_mean(F.sum("amount"), F.count("amount")).alias("mean_amount"),
    )


def overall_statistics(sales: DataFrame) -> DataFrame:
    """The statistics report: transactions, revenue, mean amount, units, customers, countries."""
    return sales.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        exact_mean(F.sum("amount"), F.count("amount")).alias("mean_amount"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.coalesce(distinct_with_null(F.col("customer_id")), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(distinct_with_null(F.col("country")), F.lit(0)).cast("bigint").alias("countries"),
    )


def kpis(sales: DataFrame) -> DataFrame:
    """Dashboard headline figures in one pass; every figure is 0 on an empty table."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(distinct_with_null(F.col("customer_id")), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(distinct_with_null(F.col("product_id")), F.lit(0)).cast("bigint").alias("products"),
        money_or_zero(F.sum("amount")).alias("revenue"),
        F.coalesce(exact_mean(F.sum("amount"), F.count("amount")), F.lit(0.0)).alias("mean_amount"),
    )


def distinct_counts(sales: DataFrame, columns: list[str] = DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Distinct values, NULL counted once, of each descriptive column.

    The columns are unpivoted into (column, value) pairs and deduplicated with
    one aggregation, instead of one distinct-count expansion per column; every
    task removes its own duplicates before the shuffle.  An empty table has 0
    distinct values in every column.
    """
    pairs = sales.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("pair")
    ).select("pair.column_name", "pair.value")
    counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = sales.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")
    )


# ---- dashboard views ------------------------------------------------------


def country_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per known country (NULL amounts as 0), highest first."""
    return (
        sales.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(money_or_zero(F.sum("amount")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("country").asc())
    )


def country_headline(revenue_by_country: DataFrame) -> DataFrame:
    """Top country (ties: smallest name), its revenue, number of countries and their total."""
    top = F.min_by(F.struct(F.col("country"), F.col("revenue")), F.struct(-F.col("revenue"), F.col("country")))
    return revenue_by_country.agg(top.alias("top"), F.count(F.lit(1)).alias("countries"), F.sum("revenue").alias("total")).select(
        F.col("top.country").alias("top_country"),
        F.col("top.revenue").alias("top_revenue"),
        F.col("countries"),
        money_or_zero(F.col("total")).cast(MONEY_SUM).alias("total_revenue"),
    )


def product_revenue(sales: DataFrame) -> DataFrame:
    """Revenue (NULL amounts as 0) and priced sales per product name."""
    return (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(money_or_zero(F.sum("amount")).alias("revenue"), F.count("amount").alias("transactions"))
    )


def top_products(revenue_by_product: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue."""
    order = [F.col("revenue").desc(), F.col("product_name").asc()]
    return ranked(revenue_by_product.select("product_name", "revenue", "transactions"), order, k)


def top_products_by_units(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the most units sold (NULL quantity as 0)."""
    units = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    return ranked(units, [F.col("units").desc(), F.col("product_name").asc()], k)


def category_revenue(sales: DataFrame) -> DataFrame:
    """Number of sales and revenue per category, NULL category included."""
    return sales.groupBy("category").agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue"))


def latest_sales(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k most recent sales by event time, then by sale id.

    Copies of one sale that differ in another column are ordered by those
    columns too, so the report is repeatable.
    """
    order = [F.col("event_time").desc_nulls_last(), F.col("sale_id").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("customer_name", "product_name", "quantity", "amount", "country")
    ]
    chosen = sales.select("sale_id", "event_time", "customer_name", "product_name", "quantity", "amount", "country")
    return ranked(chosen, order, k)


def preview(sales: DataFrame, n: int = 10) -> DataFrame:
    """Up to n rows of the table, each carrying the table's total row count.

    The count is a scalar subquery: computed once and attached to the n rows.
    """
    total = sales.select(F.count(F.lit(1))).scalar()
    return sales.limit(n).withColumn("total_rows", total)


def day_filter(sales: DataFrame, first_day, last_day) -> DataFrame:
    """Sales whose stored day lies in ``[first_day, last_day]``.

    On a table partitioned by ``sale_date`` this predicate prunes partitions.
    """
    return sales.where(F.col("sale_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def daily_kpis(sales: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per day: exact transactions and revenue, sketched distinct customers and products.

    Distinct counts use mergeable HLL sketches (``lg_config_k`` 16 keeps the
    relative error near 0.4%), so no per-day set of ids is ever materialised.
    """
    return sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("revenue"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k)).alias("products"),
    )



def segment_mix(customer_days: DataFrame) -> DataFrame:
    """Per day, segment and spend tier: customer-days, spend, and share of the day's spend.

    The day total comes from a window over the grouped rows (a few per day:
    segments times tiers), never over raw sales.  The share is NULL when the
    day's spend is unknown or zero.
    """
    grouped = customer_days.groupBy("sale_date", "segment", "spend_tier").agg(
        F.count(F.lit(1)).alias("customer_days"), F.sum("spend").cast(MONEY_SUM).alias("spend")
    )
    day_total = F.sum("spend").over(Window.partitionBy("sale_date")).cast("double")
    share = F.col("spend").cast("double") / F.when(day_total != 0, day_total)
    return grouped.withColumn("spend_share", share)
