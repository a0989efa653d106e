"""URL filter with dated block lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import join_groups


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes (host, category, listed, changed_at) into intervals during which a host is listed.

    A change holds until the next one for the same host and category; ``valid_to`` is NULL while it still holds.
    Of changes at one instant, a listing wins.  Rows without host or time are ignored.
    """
    changes = (
        entries.where("host IS NOT NULL AND changed_at IS NOT NULL")
        .groupBy(F.lower("host").alias("host"), "category", "changed_at")
        .agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed"))
    )
    order = Window.partitionBy("host", "category").orderBy("changed_at")
    dated = changes.withColumn("valid_to", F.lead("changed_at").over(order))
    return dated.where("listed").select("host", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge each capture (page_id, url, fetched_at) by the list as it stood when the page was fetched.

    An entry covers its host and all hosts below it.  Adds ``blocked`` and the most specific active entry's
    ``listed_host``, ``category`` and ``listed_since``.  Captures without a host or time are not blocked.  The list is
    matched against the distinct hosts and months of the captures, so a frequent host is looked up once a month.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    rows = captures.select("page_id", "url", "fetched_at", host.alias("host"), F.trunc("fetched_at", "month").alias("month"))
    labels = F.split("capture_host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    wanted = rows.where("host <> '' AND month IS NOT NULL").select(F.col("host").alias("capture_host"), "month").distinct()
    wanted = wanted.select("capture_host", "month", F.explode(above).alias("host"))
    active = (F.col("valid_from") < F.add_months("month", 1)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("month")))
    entry = F.struct(F.length("host").alias("depth"), "valid_from", "valid_to", F.col("host").alias("listed_host"), "category")
    listed = wanted.join(validity_intervals(entries), "host").where(active)
    listed = listed.groupBy(F.col("capture_host").alias("host"), "month").agg(F.collect_list(entry).alias("entries"))
    now = F.filter(
        "entries",
        lambda e: (e.valid_from <= F.col("fetched_at")) & (e.valid_to.isNull() | (F.col("fetched_at") < e.valid_to)),
    )
    judged = join_groups(rows, listed, ["host", "month"], F.col("page_id")).withColumn("entry", F.array_max(now))
    return judged.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("entry").isNotNull().alias("blocked"),
        "entry.listed_host",
        "entry.category",
        F.col("entry.valid_from").alias("listed_since"),
    )
