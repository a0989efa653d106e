"""Continuous ingest: sale topic -> decoded, lossless, day-partitioned sales table."""

from __future__ import annotations

from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillroll.operators.messages import decode_messages
from tillroll.schema import WIRE_COLUMNS
from tillroll.streaming.sinks import append_to_table

# Event-time lateness bound declared on the ingest stream.
LATENESS_MINUTES = 10
LATENESS = f"{LATENESS_MINUTES} minutes"


def ingest(messages: DataFrame, lateness: str = LATENESS, observe: bool = True) -> DataFrame:
    """Decode topic records into sales rows, declaring the event-time watermark.

    No stateful operator follows the watermark, so it drops nothing: late
    sales are stored like any other.  With ``observe``, each micro-batch
    reports the rows it hands to the sink under the metric name ``ingest``.
    """
    sales = decode_messages(messages).withWatermark("event_time", lateness)
    if observe:
        sales = sales.observe("ingest", F.count(F.lit(1)).alias("rows_written"))
    return sales


def ingest_without_redeliveries(messages: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Decode topic records, dropping redelivered copies that arrive within the lateness bound.

    A redelivery carries the same bytes, so the key is a digest of the payload
    (not ``sale_id``, which restarts with the producer).  Messages without any
    wire field may look alike without being copies, so each keeps its position
    as key.  The watermark follows the time of arrival: a sale that arrives
    long after its event is still new.
    """
    position = ["arrived_at", "msg_partition", "msg_offset"]
    keyed = messages.withColumn("payload_digest", F.sha2(F.col("payload"), 256))
    decoded = decode_messages(keyed, keep=[*position, "payload_digest"])
    known = F.coalesce(*[F.col(c).cast("string") for c in WIRE_COLUMNS]).isNotNull()
    place = F.concat_ws("-", "msg_partition", "msg_offset")
    return (
        decoded.withColumn("payload_digest", F.when(known, F.col("payload_digest")).otherwise(place))
        .withWatermark("arrived_at", lateness)
        .dropDuplicatesWithinWatermark(["payload_digest"])
        .drop(*position, "payload_digest")
    )


def start_ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Start the ingest stream appending to ``table``, partitioned by ``sale_date``."""
    return append_to_table(ingest(messages, lateness), table, checkpoint, ["sale_date"], trigger)


class BatchLog(StreamingQueryListener):
    """Keeps the progress report of every micro-batch; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self.progress: list = []
        self.ended: SimpleQueue = SimpleQueue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.progress.append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.put(str(event.runId))

    def reports(self, query: StreamingQuery) -> list:
        """All reports of ``query``, once it has ended."""
        while self.ended.get() != query.runId:
            pass
        return [p for p in self.progress if str(p.runId) == query.runId]


def batch_metrics(spark: SparkSession, progress: list) -> DataFrame:
    """Per micro-batch of an ingest run: rows read, rows written and write duration.

    Built from the query's progress reports (one small record per batch);
    rows written come from the ``ingest`` observation, since the file sink
    does not report its own row count.
    """
    rows = []
    for p in progress:
        observed = (p.observedMetrics or {}).get("ingest")
        written = observed["rows_written"] if observed is not None else 0
        rows.append((p.batchId, p.numInputRows, int(written), int(p.durationMs.get("addBatch", 0))))
    return spark.createDataFrame(rows, "batch_id long, rows_read long, rows_written long, write_ms long")
