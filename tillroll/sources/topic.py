"""The sale topic as a stream source, and its offline form: a landing folder.

Online, records come from Kafka (``partition``, ``offset``, ``timestamp`` and
``value`` of each record).  Offline, a landing folder stands in for the topic:
Parquet segment files that each hold consecutive records of the topic, at
most ``records_per_file`` of any one partition, read with the file stream
source one or more segments per micro-batch.  Both give the same four columns
of :data:`tillroll.schema.MESSAGE_SCHEMA`.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import MESSAGE_SCHEMA
from tillroll.session import run_folder

#: Bytes of a row group in segment files: tasks share a file by its row groups, so even one segment keeps many busy.
ROW_GROUP = 8 * 1024**2


def kafka_messages(df: DataFrame) -> DataFrame:
    """Kafka records renamed to the message columns."""
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def read_topic_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the sale topic.

    ``fmt="kafka"``: ``location`` is the topic name and ``options`` carry
    ``kafka.bootstrap.servers`` and friends; ``max_per_trigger`` becomes
    ``maxOffsetsPerTrigger``, and lost offsets are tolerated.  Any file format:
    ``location`` is a landing folder and ``max_per_trigger`` caps the segment
    files per micro-batch.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("subscribe", location)
            .option("startingOffsets", "latest")
            .option("failOnDataLoss", "false")
            .options(**options)
        )
        if max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return kafka_messages(reader.load())
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**options)
    if max_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(location).select(*MESSAGE_SCHEMA.fieldNames())


def land_messages(messages: DataFrame, folder: str, records_per_file: int = 1_000_000) -> None:
    """Append topic records to a landing folder as segment files of consecutive records.

    Records are range-partitioned on arrival order (arrival time, then
    partition and offset) over the cluster's cores and written with at most
    ``records_per_file`` per file, so a backlog lands in several segments and
    no segment holds more than that many records.
    """
    order = ["arrived_at", "msg_partition", "msg_offset"]
    writers = messages.sparkSession.sparkContext.defaultParallelism
    ordered = messages.select(*MESSAGE_SCHEMA.fieldNames()).repartitionByRange(writers, *order)
    (
        ordered.sortWithinPartitions(*order)
        .write.mode("append")
        .option("maxRecordsPerFile", str(records_per_file))
        .option("parquet.block.size", str(ROW_GROUP))
        .parquet(folder)
    )


def land_in_steps(messages: DataFrame, folder: str, records: int) -> Iterator[int]:
    """Append topic records to a landing folder in steps of about ``records``, oldest first; yields after each step.

    Work off what has landed before taking the next step: the stream then meets the records in arrival order, while
    every step is written by many tasks.  Steps end at quantiles of the arrival time, so records that arrived together
    stay together.  The records are first stored by step, so each step reads its own records only.
    """
    arrived = F.unix_micros("arrived_at")
    steps = max(1, -(-messages.count() // records))
    shares = [i / steps for i in range(1, steps)]
    ends = messages.agg(F.percentile_approx(arrived, shares, 100 * steps)).first()[0] if shares else []
    ends = F.array(*map(F.lit, sorted(set(ends or [])))).cast("array<long>")
    by_step = run_folder(messages.sparkSession, "topic-steps")
    numbered = messages.select(*MESSAGE_SCHEMA.fieldNames(), F.size(F.filter(ends, lambda end: end < arrived)).alias("step"))
    numbered.write.partitionBy("step").parquet(by_step)
    stored = messages.sparkSession.read.schema(numbered.schema).parquet(by_step)
    for (step,) in sorted(stored.select("step").distinct().collect()):
        stored.where(F.col("step") == step).drop("step").write.mode("append").parquet(folder)
        yield step


def land_partition_segments(messages: DataFrame, folder: str, records_per_partition: int) -> None:
    """Append topic records as segments of at most ``records_per_partition`` consecutive records per partition.

    Segment ``n`` holds, for every topic partition, the records whose offset is
    ``n * records_per_partition`` to ``(n + 1) * records_per_partition - 1``
    past that partition's first offset in this batch of records, and is stored
    as one file in ``segment=<n>/``.  Read one segment per micro-batch, a
    backlog is consumed in ceil(largest partition / records_per_partition)
    batches without any batch taking more than that many records of one
    partition.  The first offsets come from a one-row-per-partition aggregate,
    and every segment is bounded by partitions x records_per_partition rows.
    """
    first = messages.groupBy("msg_partition").agg(F.min("msg_offset").alias("_first"))
    segment = F.floor((F.col("msg_offset") - F.col("_first")) / F.lit(records_per_partition))
    segmented = messages.select(*MESSAGE_SCHEMA.fieldNames()).join(first, "msg_partition").withColumn("segment", segment)
    (
        segmented.drop("_first")
        .repartition("segment")
        .write.mode("append")
        .partitionBy("segment")
        .option("parquet.block.size", str(ROW_GROUP))
        .parquet(folder)
    )


def publish_text(payloads: DataFrame, folder: str) -> None:
    """Publish JSON payloads offline: one text line per message in a folder of files."""
    payloads.select(F.col("payload").cast("string").alias("value")).write.mode("append").text(folder)


def publish_kafka(payloads: DataFrame, topic: str, options: dict[str, str]) -> None:
    """Publish JSON payloads to a Kafka topic as unkeyed records, all replicas acknowledging."""
    (
        payloads.select(F.col("payload").cast("binary").alias("value"))
        .write.format("kafka")
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.retries", "3")
        .option("kafka.max.in.flight.requests.per.connection", "1")
        .options(**options)
        .save()
    )
