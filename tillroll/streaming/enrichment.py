"""Enriching checkout facts on a stream while the customer table changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.enrich import enrich_as_of_day
from tillroll.sources.tables import read_table, replace_table


def start_enrichment(facts: DataFrame, customers_path: str, products_path: str, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Attach customer and product attributes to each micro-batch of facts and store it below ``path``.

    A static table joined to a stream would stay as it was when the stream started.  Here both dimensions are read
    afresh in every micro-batch, so customers added or changed since the last one are found.  The customer table holds
    versions with the time they are valid; a fact gets the one in force when its day began, so a later change never
    alters an earlier fact.  A micro-batch repeated after a failure replaces its own rows only.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        enriched = enrich_as_of_day(batch, read_table(spark, customers_path, fmt), read_table(spark, products_path, fmt))
        replace_table(enriched, f"{path}/batch={batch_id}", fmt)

    return facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(enrich).trigger(availableNow=True).start()
