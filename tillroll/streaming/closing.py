"""Hourly counts that close at the watermark as it stands after every single record, not after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.timeutil import HOUR_MICROS, utc_hour
from tillroll.operators.messages import event_times, with_newest_seen
from tillroll.sources.tables import replace_table
from tillroll.streaming.ingest import LATENESS_MINUTES

MINUTE_MICROS = 60_000_000


def start_hourly_counts(messages: DataFrame, path: str, checkpoint: str, lateness_minutes: int = LATENESS_MINUTES) -> StreamingQuery:
    """Count the sales of each hour, leaving out those that arrive when their hour has closed.

    An hour closes once a sale stamped ``lateness_minutes`` after its end, or later, has arrived.  Arrival order is
    (arrived_at, msg_partition, msg_offset), and micro-batches follow it.  Within one, every record is judged by the
    newest event time before it, starting from the newest of all earlier micro-batches; so the counts do not depend on
    where the stream is cut.  Each micro-batch stores its counts and the newest event time under its own number, and
    replaces just those when it is repeated after a failure.  Read the result with :func:`closed_hours`.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _newest(spark, path, batch_id - 1) if batch_id else None
        events = event_times(batch).persist()
        seen = with_newest_seen(events, None if earlier is None else F.timestamp_micros(F.lit(earlier)))
        closed_up_to = F.unix_micros("max_seen") - lateness_minutes * MINUTE_MICROS
        hour = utc_hour(F.col("event_time"))
        in_time = F.coalesce(F.unix_micros(hour) + HOUR_MICROS > closed_up_to, F.lit(True))
        counts = seen.where(F.col("event_time").isNotNull() & in_time).groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("sales"))
        replace_table(counts, f"{path}/counts/batch={batch_id}")
        newest = events.agg(F.greatest(F.max(F.unix_micros("event_time")), F.lit(earlier).cast("long")).alias("newest"))
        replace_table(newest, f"{path}/newest/batch={batch_id}")
        events.unpersist()

    return messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count).trigger(availableNow=True).start()


def _newest(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The newest event time, in microseconds, up to the end of a micro-batch."""
    return spark.read.schema("newest long").parquet(f"{path}/newest/batch={batch_id}").first()[0]


def closed_hours(spark: SparkSession, path: str, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Hours that have closed so far, with their number of sales."""
    newest = spark.read.schema("newest long").parquet(f"{path}/newest").agg(F.max("newest")).first()[0]
    counts = spark.read.schema("window_start timestamp, sales long").parquet(f"{path}/counts")
    end = F.unix_micros("window_start") + HOUR_MICROS
    closed = counts.where(end <= F.lit(newest).cast("long") - lateness_minutes * MINUTE_MICROS)
    totals = closed.groupBy("window_start").agg(F.sum("sales").alias("sales"))
    return totals.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "sales")
