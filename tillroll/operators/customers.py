"""Customers over time and against each other: versions of their attributes, scores, groups of similar customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money_or_zero
from tillroll.functions.timeutil import utc_hour
from tillroll.operators.ranking import running_total
from tillroll.schema import MONEY_SUM
from tillroll.sources.tables import staged

ATTRIBUTES = ["customer_name", "country", "segment"]


def customer_history(sales: DataFrame) -> DataFrame:
    """Versions of each customer's name, country and segment, as a slowly changing dimension of type 2.

    At each event time the row ingested last counts (then the greatest text, NULL lowest).  A version begins at the
    first event and wherever an attribute differs from the event before, compared exactly; a return to earlier
    attributes is a new version.  Rows without a customer or an event time take no part.

    Neighbours are compared within a customer's hours first, so one customer with a large share of all sales is worked
    on by many tasks.  Across hours only one row per hour is compared: its first and last attributes.
    """
    known = sales.where(F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    latest = F.max(F.struct("ingested_at", *ATTRIBUTES))
    events = known.groupBy("customer_id", "event_time").agg(latest.alias("row")).withColumn("hour", utc_hour(F.col("event_time")))
    events = events.select("customer_id", "hour", "event_time", F.struct(*(F.col(f"row.{a}") for a in ATTRIBUTES)).alias("now"))

    in_hour = Window.partitionBy("customer_id", "hour").orderBy("event_time")
    before = events.withColumn("before", F.lag("now").over(in_hour))
    changes = staged(before.where(~F.col("before").eqNullSafe(F.col("now"))), "customer-changes")

    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    hours = changes.groupBy("customer_id", "hour").agg(F.max_by("now", "event_time").alias("last"))
    hours = hours.withColumn("earlier", F.lag("last").over(by_hour)).drop("last")
    starts = changes.join(hours, ["customer_id", "hour"]).where(F.col("before").isNotNull() | ~F.col("earlier").eqNullSafe(F.col("now")))
    starts = staged(starts.select("customer_id", "hour", "event_time", "now"), "customer-versions")

    following = starts.groupBy("customer_id", "hour").agg(F.min("event_time").alias("first"))
    following = following.withColumn("following", F.lead("first").over(by_hour)).drop("first")
    versions = starts.withColumn("next", F.lead("event_time").over(in_hour)).join(following, ["customer_id", "hour"])
    valid_to = F.coalesce("next", "following")
    return versions.select(
        "customer_id", F.col("event_time").alias("valid_from"), valid_to.alias("valid_to"), "now.*", valid_to.isNull().alias("is_current")
    )


# What customers are scored on, each with the order from worst to best.
MEASURES = {
    "recency_days": lambda c: c.desc_nulls_first(),
    "active_days": lambda c: c.asc(),
    "spend": lambda c: c.asc(),
}


def customer_measures(sales: DataFrame) -> DataFrame:
    """Per known customer: days since the last active day (NULL without one), active days and spend.

    Days count back from the latest day of the whole table; NULL amounts are 0.
    """
    latest = sales.agg(F.max("sale_date")).first()[0]
    known = sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_day"),
        F.count_distinct("sale_date").alias("active_days"),
        money_or_zero(F.sum("amount")).cast(MONEY_SUM).alias("spend"),
    )
    recency = F.date_diff(F.lit(latest).cast("date"), F.col("last_day"))
    return known.select("customer_id", recency.alias("recency_days"), "active_days", "spend")


def count_worse(customers: DataFrame) -> tuple[DataFrame, int]:
    """Customers with ``worse_<measure>``: how many are strictly worse in each measure; and the number of customers.

    Customers are counted per value first.  A running sum over the sorted values, divided over many tasks, then gives
    the number before each value.
    """
    customers = staged(customers, "customer-measures")
    ranked = customers
    for name, order in MEASURES.items():
        values = customers.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("held"))
        worse = running_total(values, [order(F.col("value"))], "held").select("value", (F.col("total") - F.col("held")).alias(f"worse_{name}"))
        ranked = ranked.join(worse, F.col(name).eqNullSafe(F.col("value"))).drop("value")
    return ranked, customers.count()


def customer_scores(sales: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each known customer, each scored from 1 to 5 (best).

    A score is 1 plus the whole part of five times the share of customers who are strictly worse, so equal values get
    equal scores.  No active day is worse than any number of days.
    """
    ranked, n = count_worse(customer_measures(sales))

    def score(measure: str, name: str) -> Column:
        return F.expr(f"int(1 + 5 * worse_{measure} DIV {max(n, 1)})").alias(name)

    return ranked.select(
        "customer_id", *MEASURES,
        score("recency_days", "recency_score"), score("active_days", "frequency_score"), score("spend", "spend_score"),
    )
