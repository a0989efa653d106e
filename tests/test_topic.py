"""Landing the topic: segments that many tasks can share, and steps that read the topic a fixed number of times."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.schema import MESSAGE_SCHEMA, SALES_SCHEMA
from tillroll.session import run_folder
from tillroll.sources import topic


def _messages(spark, n):
    """Made-up records of one partition, one a second, with payloads of about 500 bytes."""
    text = F.concat(F.lit('{"timestamp": "2026-10-03 10:00:00", "pays": "'), *[F.sha2((F.col("id") * 9 + i).cast("string"), 256) for i in range(7)], F.lit('"}'))
    columns = [F.lit(0), F.col("id"), F.timestamp_seconds(F.col("id") + 1_790_000_000), text.cast("binary")]
    return spark.range(n).select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, MESSAGE_SCHEMA.fields)])


def _counted(spark, df):
    """``df`` and a counter of the rows read from it."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return df.mapInPandas(count, df.schema), read


@pytest.mark.parametrize("land", [topic.land_messages, topic.land_partition_segments])
def test_tasks_can_share_a_segment(spark, land):
    folder = run_folder(spark, "test-row-groups").removeprefix("file:")
    land(_messages(spark, 200_000), folder, 200_000)
    files = [f.removeprefix("file://") for f in spark.read.parquet(folder).inputFiles()]
    assert all(pq.ParquetFile(f).num_row_groups > 1 for f in files)


def test_steps_do_not_read_the_whole_topic_again(spark):
    messages, read = _counted(spark, _messages(spark, 1000))
    folder = run_folder(spark, "test-steps")
    landed = [spark.read.parquet(folder).agg(F.count("*"), F.max("msg_offset")).first() for _ in topic.land_in_steps(messages, folder, 100)]
    assert len(landed) == 10 and landed[-1][0] == 1000
    assert all(count == newest + 1 for count, newest in landed)
    assert read.value <= 3 * 1000


def test_replay_decodes_messages_once(spark):
    messages, read = _counted(spark, _messages(spark, 1000))
    rebuilt = jobs.replay_days(spark, spark.createDataFrame([], SALES_SCHEMA), messages, ["2026-10-03"], run_folder(spark, "test-replay"), dt.datetime(2026, 12, 1))
    assert rebuilt.count() == 1000
    assert read.value == 1000
