"""Table upkeep on the sales table: deduplication, snapshots, load history, compaction
layout, retention split and replay, all as ordinary Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.messages import decode_messages
from tillroll.schema import SALES_COLUMNS


def copy_order() -> list[str]:
    """Columns that order the copies of one sale: first ingested first, then by the others, NULL first."""
    return ["ingested_at", *(c for c in SALES_COLUMNS if c not in ("sale_id", "event_time", "ingested_at"))]


def dedup_sales(sales: DataFrame) -> DataFrame:
    """Keep the first ingested copy of each sale, identified by (sale_id, event_time).

    Rows missing either key are kept, every copy.  The survivor is picked by
    an aggregate (the least row in :func:`copy_order`), which Spark combines
    partially in every task, so even a key with very many copies is reduced
    before the shuffle.  Copies ingested at the same moment are told apart by
    their remaining columns (NULL first), so the choice is repeatable.
    """
    keyed = sales.where(F.col("sale_id").isNotNull() & F.col("event_time").isNotNull())
    unkeyed = sales.where(F.col("sale_id").isNull() | F.col("event_time").isNull())
    first = keyed.groupBy("sale_id", "event_time").agg(F.min(F.struct(*copy_order())).alias("row"))
    return first.select("sale_id", "event_time", "row.*").select(*SALES_COLUMNS).unionByName(unkeyed.select(*SALES_COLUMNS))


def sales_as_of(sales: DataFrame, moment) -> DataFrame:
    """The table as it stood at ``moment``: rows ingested at or before it.

    Valid because the sales table is append-only.
    """
    return sales.where(F.col("ingested_at") <= F.lit(moment).cast("timestamp"))


def load_history(sales: DataFrame) -> DataFrame:
    """Per ingest batch (one ``ingested_at``): rows, event-time range and days touched."""
    return sales.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("sale_date").alias("days"),
    )


def mark_archived(sales: DataFrame, today, days: int = 90) -> DataFrame:
    """Add ``archived``: true for days at or before ``today - days``; unknown days stay."""
    cutoff = F.date_sub(F.lit(today).cast("date"), days)
    return sales.withColumn("archived", F.coalesce(F.col("sale_date") <= cutoff, F.lit(False)))


def outside_days(sales: DataFrame, days: list) -> DataFrame:
    """Sales whose day is not one of ``days`` (unknown days included)."""
    chosen = [F.lit(d).cast("date") for d in days]
    return sales.where(~F.coalesce(F.col("sale_date").isin(*chosen), F.lit(False)))


def replayed_days(messages: DataFrame, days: list, replay_time) -> DataFrame:
    """Decode replayed topic records and keep those of ``days``, stamped with one replay time."""
    chosen = [F.lit(d).cast("date") for d in days]
    decoded = decode_messages(messages, ingested_at=F.lit(replay_time).cast("timestamp"))
    return decoded.where(F.col("sale_date").isin(*chosen))


def file_numbers(sales: DataFrame, target_rows: int) -> DataFrame:
    """Number each row's output file within its day so no file exceeds ``target_rows``.

    A row's position within its day is computed without gathering the day in
    one task: rows are sorted by day inside their input partition and counted
    per (day, partition); a running sum of those counts (one row per day and
    partition) gives each partition's starting position within the day.  A
    day of any size is thus cut into ceil(rows / target) groups that writer
    tasks can share.
    """
    mask = (1 << 33) - 1
    indexed = (
        sales.sortWithinPartitions("sale_date")
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit(mask)))
    )
    runs = indexed.groupBy(F.col("sale_date").alias("_day"), F.col("_part").alias("_run_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy("_day").orderBy("_run_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = indexed.join(
        runs, F.col("sale_date").eqNullSafe(F.col("_day")) & (F.col("_part") == F.col("_run_part"))
    )
    position = F.col("_start") + F.col("_local") - F.col("_first")
    return joined.select(*sales.columns, F.floor(position / F.lit(target_rows)).alias("file_no"))
