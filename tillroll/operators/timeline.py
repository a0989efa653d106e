"""Hourly time series over the sales table, with empty hours filled.

Sales are first reduced to one row per UTC hour (partial aggregation in every
task), and only that hourly series is gap-filled and, for running totals,
ordered.  Its size is bounded by the time span covered, never by the number
of sales, so the single ordered pass over it stays small at any data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_or_zero
from tillroll.functions.timeutil import hour_range, utc_hour


def _gap_filled(hourly: DataFrame, value: str, zero, first_hour=None, last_hour=None) -> DataFrame:
    """Left-join an hourly series onto every hour of its range; missing hours get ``zero``.

    The range runs from the first to the last hour of the series; a given
    ``first_hour`` or ``last_hour`` (truncated to its UTC hour) replaces that end.
    """
    lo = F.min("hour")
    hi = F.max("hour")
    if first_hour is not None:
        start = utc_hour(F.lit(first_hour).cast("timestamp"))
        hourly = hourly.where(F.col("hour") >= start)
        lo = start
    if last_hour is not None:
        end = utc_hour(F.lit(last_hour).cast("timestamp"))
        hourly = hourly.where(F.col("hour") <= end)
        hi = end
    bounds = hourly.agg(lo.alias("lo"), hi.alias("hi"), F.count(F.lit(1)).alias("_hours"))
    if first_hour is None or last_hour is None:
        bounds = bounds.where(F.col("_hours") > 0)
    hours = bounds.where(F.col("lo") <= F.col("hi")).select(F.explode(hour_range(F.col("lo"), F.col("hi"))).alias("hour"))
    return hours.join(hourly, "hour", "left").select("hour", F.coalesce(F.col(value), zero).alias(value))


def hourly_revenue(sales: DataFrame, first_hour=None, last_hour=None) -> DataFrame:
    """Revenue per UTC hour (NULL amounts as 0) from the first to the last hour, gaps as 0.00.

    ``first_hour`` / ``last_hour`` optionally bound the range, guarding against
    one stray timestamp stretching the series.
    """
    hourly = (
        sales.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour(F.col("event_time")).alias("hour"))
        .agg(money_or_zero(F.sum("amount")).alias("revenue"))
    )
    return _gap_filled(hourly, "revenue", F.lit(0).cast("decimal(28,2)"), first_hour, last_hour)


def country_hourly_revenue(sales: DataFrame, country: str) -> DataFrame:
    """Gapless hourly revenue of one country, matched exactly."""
    return hourly_revenue(sales.where(F.col("country") == F.lit(country)))


def cumulative_sales(sales: DataFrame) -> DataFrame:
    """Sales per UTC hour and their running total, hour by hour with no gaps."""
    hourly = (
        sales.where(F.col("event_time").isNotNull())
        .groupBy(utc_hour(F.col("event_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    filled = _gap_filled(hourly, "sales", F.lit(0).cast("bigint"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_sales", F.sum("sales").over(running).cast("bigint"))
