"""Numbering and adding up rows in a total order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_root

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rows in ``order`` numbered 1, 2, ... as an int column ``name``, computed distributedly.

    The rows are sorted globally (range-partitioned, so each task holds one
    contiguous slice of the order) and tagged with their task and position in
    it; that sorted copy is checkpointed to the session's shared folder so
    every later use sees the same slices.  A running sum over one row per task
    gives each slice's first number.  ``order`` must be total (end it with a
    key) for the numbering to be repeatable.
    """
    tagged, starts = _slices(df, order, F.lit(1))
    numbered = tagged.join(starts, "_slice").withColumn(name, (F.col("_start") + F.col("_pos") + 1).cast("int"))
    return numbered.select(name, *df.columns)


def running_total(df: DataFrame, order: list[Column], amount: str, name: str = "total") -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows up to this one in ``order``, computed like :func:`number_rows`."""
    tagged, starts = _slices(df, order, F.col(amount))
    so_far = F.sum(amount).over(Window.partitionBy("_slice").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn("_sum", so_far).join(starts, "_slice").select(*df.columns, (F.col("_start") + F.col("_sum")).alias(name))


def _slices(df: DataFrame, order: list[Column], amount: Column) -> tuple[DataFrame, DataFrame]:
    """The rows in order, each with its task's slice and place in it, and per slice the sum of ``amount`` before it."""
    shared_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_id", _LOCAL_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = tagged.groupBy("_slice").agg(F.sum(amount).alias("_n"))
    return tagged, slices.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
