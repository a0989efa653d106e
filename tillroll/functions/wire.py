"""Sale messages on the wire: decoding JSON payloads and encoding sales rows.

Decoding is lenient, so an ingest never fails on a bad message: invalid UTF-8
becomes U+FFFD, a field of the wrong type is NULL on its own, and a payload
that is not a JSON object yields a row of NULL wire fields.  Every expression
is a built-in Spark function and runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import MONEY, WIRE_KEYS, WIRE_SCHEMA

# Timestamp text accepted on the wire: ISO-8601 date, 'T' or space, time with up
# to 6 fraction digits, then optionally 'Z' or a +HH:MM / +HHMM offset, and
# nothing after it (\z, unlike $, admits no trailing line break).
TIMESTAMP_TEXT = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})?\z"
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
DAY_MICROS = 86_400_000_000


def payload_text(payload: Column) -> Column:
    """The payload bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


# White space that may surround a JSON object.
SPACE = " \t\n\x0b\f\r"


def is_object_text(text: Column) -> Column:
    """Whether the text is shaped as one JSON object: braces first and last, only white space around them.

    Looks at both ends only; a pattern over the whole text took most of the time of decoding a message.
    """
    inner = F.btrim(text, F.lit(SPACE))
    return F.coalesce(inner.startswith("{") & inner.endswith("}"), F.lit(False))


def as_array(text: Column) -> Column:
    """The text between brackets: a JSON array of one element when the text is one JSON value."""
    return F.concat(F.lit("["), text, F.lit("]"))


def decode_json(text: Column, schema: T.StructType = WIRE_SCHEMA) -> Column:
    """Parse a sale object against the fixed wire schema (unknown keys ignored).

    Text that is not exactly one JSON object (an array, a bare value, a second
    object, trailing junk) gives NULL, so every wire field of that message is
    NULL.  The text is read as the only element of an array, which shows what
    follows the object.
    """
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    records = F.from_json(as_array(text), T.ArrayType(schema), options)
    single = F.get(F.filter(F.array(records), lambda r: F.size(r) == 1), F.lit(0))
    return F.when(is_object_text(text), F.get(single, F.lit(0)))


def parse_event_time(raw: Column) -> Column:
    """Parse wire timestamp text into an instant; zoneless text is read as UTC.

    Anything that is not ISO-8601 as described by :data:`TIMESTAMP_TEXT`, or
    that names an impossible date or time, gives NULL instead of an error.
    ``raw`` is read several times, so pass a plain column reference rather
    than an expression to be recomputed.
    """
    date = F.regexp_extract(raw, TIMESTAMP_TEXT, 1)
    time = F.regexp_extract(raw, TIMESTAMP_TEXT, 2)
    fraction = F.regexp_extract(raw, TIMESTAMP_TEXT, 3)
    zone = F.regexp_extract(raw, TIMESTAMP_TEXT, 4)
    offset = F.regexp_replace(zone, r"^([+-]\d{2}):?(\d{2})$", "$1:$2")
    normalised = F.concat(date, F.lit("T"), time, fraction, F.when(zone == "", F.lit("Z")).otherwise(offset))
    return F.when(raw.rlike(TIMESTAMP_TEXT), normalised.try_cast("timestamp"))


def day_key(raw: Column) -> Column:
    """The day a sale is filed under: the first 10 characters of the raw timestamp text.

    The day is textual on purpose: a sale stamped 23:30 with a -05:00 offset stays
    on its local day even though it is the next day in UTC.  NULL unless those
    characters are a valid date.
    """
    head = F.substring(raw, 1, 10)
    return F.when(head.rlike(DAY_TEXT), head.try_cast("date"))


def record_column(payload: Column) -> Column:
    """The payload parsed into the wire struct (NULL when it is not one JSON object)."""
    return decode_json(payload_text(payload))


def record_fields(rec: Column) -> list[Column]:
    """The 11 wire fields of a parsed record as typed sales columns, plus ``sale_date``.

    Apply to a column holding :func:`record_column` in a later projection, so
    each payload is parsed once.
    """
    raw_time = rec["timestamp"]
    columns = []
    for key, name in WIRE_KEYS:
        if name == "event_time":
            columns.append(parse_event_time(raw_time).alias(name))
        elif name in ("sale_id", "customer_id", "product_id"):
            columns.append(rec[key].cast("bigint").alias(name))
        elif name == "amount":
            columns.append(rec[key].try_cast(MONEY).alias(name))
        else:
            columns.append(rec[key].alias(name))
    columns.append(day_key(raw_time).alias("sale_date"))
    return columns


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(DAY_MICROS))
    day = F.date_from_unix_date(((micros - of_day) / F.lit(DAY_MICROS)).cast("int"))
    seconds = (of_day % F.lit(60_000_000)).cast("decimal(16,0)") / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.floor(of_day / F.lit(3_600_000_000)).cast("int"),
        (F.floor(of_day / F.lit(60_000_000)) % 60).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def iso_text(wall_clock: Column) -> Column:
    """Zoneless ISO-8601 text of a ``timestamp_ntz``; six fraction digits only when not zero."""
    micros = F.date_format(wall_clock, "SSSSSS")
    return F.concat(
        F.date_format(wall_clock, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
    )


def encode_json(values: dict[str, Column]) -> Column:
    """A sale as a JSON object with all 11 wire keys; missing values become JSON null.

    ``values`` maps sales column names to Columns; ``event_time`` must already be
    the wire text.
    """
    fields = [values[name].alias(key) for key, name in WIRE_KEYS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
