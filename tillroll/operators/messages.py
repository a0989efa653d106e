"""Operators on sale messages: decode, validate, encode, and find late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import wire
from tillroll.functions.timeutil import floor_micros
from tillroll.schema import SALES_COLUMNS, WIRE_KEYS
from tillroll.sources.tables import staged


def decode_messages(messages: DataFrame, ingested_at: Column | None = None, keep: list[str] = ()) -> DataFrame:
    """Topic records -> sales rows with the 13 stored columns.

    Lossless: every record gives one row, undecodable ones a row of NULL wire
    fields.  ``ingested_at`` defaults to the write time, which Spark holds
    constant within one batch or micro-batch.  ``keep`` names message columns
    to carry along in front of the sales columns.
    """
    stamp = F.current_timestamp() if ingested_at is None else ingested_at
    parsed = messages.select(*keep, wire.record_column(F.col("payload")).alias("_rec"))
    decoded = parsed.select(*keep, *wire.record_fields(F.col("_rec")), stamp.alias("ingested_at"))
    return decoded.select(*keep, *SALES_COLUMNS)


# Wire keys by the kind of value they must hold.
INTEGER_KEYS = ["vente_id", "client_id", "produit_id", "quantite"]
TEXT_KEYS = ["timestamp", "client_nom", "produit_nom", "categorie", "pays", "segment"]
REQUIRED_KEYS = ["vente_id", "produit_id", "quantite", "montant"]
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _fits_integer(value: Column, kind: Column) -> Column:
    as_long = F.try_variant_get(value, "$", "bigint")
    return kind.isin(INTEGER_TYPES) & as_long.between(-(2**31), 2**31 - 1)


def _fits_amount(value: Column, kind: Column) -> Column:
    numeric_text = (kind == "STRING") & F.try_variant_get(value, "$", "string").try_cast("decimal(38,10)").isNotNull()
    return kind.startswith("DECIMAL") | (kind == "DOUBLE") | kind.isin(INTEGER_TYPES) | numeric_text


def _all(conditions: list[Column]) -> Column:
    result = conditions[0]
    for c in conditions[1:]:
        result = result & c
    return result


def _any(conditions: list[Column]) -> Column:
    result = conditions[0]
    for c in conditions[1:]:
        result = result | c
    return result


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``: why a message fails the wire schema, or NULL when it is valid.

    Checks run in order and the first failure is reported: ``bad_encoding``,
    ``not_json``, ``missing_key``, ``bad_type``, ``bad_timestamp``,
    ``missing_value``.  Unknown extra keys are allowed.  The payload is parsed
    once into a variant; each key is extracted once and its JSON type read
    once, in successive projections.
    """
    keys = [key for key, _ in WIRE_KEYS]
    texts = messages.select(
        "*",
        F.is_valid_utf8(F.col("payload").cast("string")).alias("_utf8"),
        wire.payload_text(F.col("payload")).alias("_text"),
    )
    parsed = texts.withColumn("_all", F.when(wire.is_object_text(F.col("_text")), F.try_parse_json(wire.as_array(F.col("_text")))))
    single = F.variant_get("_all", "$[1]", "variant").isNull()
    parsed = parsed.withColumn("_doc", F.when(single, F.variant_get("_all", "$[0]", "variant")))
    extracted = parsed.select(
        "*",
        F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[F.variant_get("_doc", f"$.{k}", "variant").alias(f"_v_{k}") for k in keys],
    )
    typed = extracted.select(
        "*",
        *[F.schema_of_variant(f"_v_{k}").alias(f"_t_{k}") for k in keys],
        F.try_variant_get("_v_timestamp", "$", "string").alias("_ts_text"),
    ).withColumn("_time", wire.parse_event_time(F.col("_ts_text")))

    def type_ok(k: str) -> Column:
        value, kind = F.col(f"_v_{k}"), F.col(f"_t_{k}")
        if k in INTEGER_KEYS:
            ok = _fits_integer(value, kind)
        elif k in TEXT_KEYS:
            ok = kind == "STRING"
        else:
            ok = _fits_amount(value, kind)
        return (kind == "VOID") | F.coalesce(ok, F.lit(False))

    missing_key = ~_all([F.col(f"_v_{k}").isNotNull() for k in keys])
    bad_type = ~_all([type_ok(k) for k in keys])
    bad_timestamp = (F.col("_t_timestamp") == "VOID") | F.col("_time").isNull()
    missing_value = _any([F.col(f"_t_{k}") == "VOID" for k in REQUIRED_KEYS])
    reason = (
        F.when(~F.col("_utf8"), F.lit("bad_encoding"))
        .when(~F.col("_object"), F.lit("not_json"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_type, F.lit("bad_type"))
        .when(bad_timestamp, F.lit("bad_timestamp"))
        .when(missing_value, F.lit("missing_value"))
    )
    return typed.select(*messages.columns, reason.alias("reason"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``is_valid`` and, for rejects, the first ``reason`` that applies."""
    checked = with_rejection_reason(messages.select("msg_partition", "msg_offset", "payload"))
    return checked.select(
        "msg_partition", "msg_offset", F.col("reason").isNull().alias("is_valid"), "reason", "payload"
    )


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """The first delivery of each sale (sale_id, event_time) in arrival order, however far apart its copies arrive.

    ``decoded`` has the position columns msg_partition, msg_offset and arrived_at.  The choice is an aggregate, which
    every task applies before the shuffle, so a sale delivered very often costs no more than others.
    """
    key, order = ["sale_id", "event_time"], ["arrived_at", "msg_partition", "msg_offset"]
    rest = [c for c in decoded.columns if c not in key + order]
    first = decoded.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_row"))
    return first.select(*key, "_row.*")


def encode_sales(sales: DataFrame) -> DataFrame:
    """Sales rows -> wire payloads (JSON text), one per row; event time is written in UTC."""
    values = {name: F.col(name) for _, name in WIRE_KEYS}
    values["event_time"] = wire.iso_text(wire.utc_wall_clock(F.col("event_time")))
    return sales.select(wire.encode_json(values).alias("payload"))


def event_times(messages: DataFrame) -> DataFrame:
    """Position, arrival and event time of every record; the event time is NULL where it cannot be read."""
    position = ["msg_partition", "msg_offset", "arrived_at"]
    parsed = messages.select(*position, wire.record_column(F.col("payload"))["timestamp"].alias("_raw"))
    return parsed.select(*position, wire.parse_event_time(F.col("_raw")).alias("event_time"))


def with_newest_seen(events: DataFrame, earlier: Column | None = None) -> DataFrame:
    """``events`` with ``max_seen``: the newest event time among the records before each one, or ``earlier`` if newer.

    Arrival order is (arrived_at, msg_partition, msg_offset).  The running maximum is computed in three levels instead
    of one global ordered pass: per record within its arrival second, per second within its day, and per day.  No
    window spans more than one day of seconds or one second of records, whatever the data volume.  ``events`` is read
    twice, so pass a stored or cached table.
    """
    events = events.withColumn("second", floor_micros(F.unix_micros("arrived_at"), 1_000_000))
    in_second = Window.partitionBy("second").orderBy("arrived_at", "msg_partition", "msg_offset")
    windowed = events.withColumn("earlier", F.max("event_time").over(in_second.rowsBetween(Window.unboundedPreceding, -1)))

    per_second = events.groupBy("second").agg(F.max("event_time").alias("second_max"))
    per_second = per_second.withColumn("day", floor_micros(F.col("second"), 86_400_000_000))
    per_day = per_second.groupBy("day").agg(F.max("second_max").alias("day_max"))
    before_day = per_day.select(
        "day",
        F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("prior_days"),
    )
    earlier_seconds = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before_second = (
        per_second.withColumn("prior_seconds", F.max("second_max").over(earlier_seconds))
        .join(before_day, "day")
        .select("second", F.greatest("prior_days", "prior_seconds").alias("prior_max"))
    )
    start = F.lit(None).cast("timestamp") if earlier is None else earlier
    seen = windowed.join(before_second, "second").withColumn("max_seen", F.greatest("prior_max", "earlier", start))
    return seen.drop("second", "earlier", "prior_max")


def late_messages(messages: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Records whose event time is more than ``delay_minutes`` behind the newest seen before them.

    Payloads are parsed once, into a stored table of positions and times.
    """
    seen = with_newest_seen(staged(event_times(messages), "event-times"))
    late = F.col("event_time") < F.col("max_seen") - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    return seen.where(late).select("msg_partition", "msg_offset", "event_time", "max_seen")
