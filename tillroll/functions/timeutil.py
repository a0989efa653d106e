"""Time helpers that do not depend on the session time zone.

Hour buckets are computed on the UTC epoch, so a session set to any zone
(including ones with half-hour offsets) buckets the same instants together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def floor_micros(micros: Column, unit: int) -> Column:
    """Round epoch microseconds down to a multiple of ``unit``, in exact integer arithmetic."""
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), HOUR_MICROS))


def hour_range(lo: Column, hi: Column) -> Column:
    """Every hour start from ``lo`` to ``hi`` inclusive, as an array."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))
