"""Sale messages under successive versions of the wire schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import wire
from tillroll.schema import WIRE_KEYS, WIRE_SCHEMA

# A registry row tells where one version keeps one sales column: a key, or keys joined by dots, and for amounts sent in
# smaller units how many of them make one.
REGISTRY_SCHEMA = "version int, valid_from timestamp, column_name string, path string, divisor int"


def _schema(types: dict[str, T.DataType]) -> T.StructType:
    """The JSON schema that holds the given paths."""
    inner: dict[str, dict[str, T.DataType]] = {}
    for path, kind in types.items():
        head, _, rest = path.partition(".")
        inner.setdefault(head, {})[rest] = kind
    return T.StructType([T.StructField(head, kinds[""] if "" in kinds else _schema(kinds)) for head, kinds in inner.items()])


def decode_versions(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Every record decoded by the version of the wire schema in force when it arrived.

    ``registry`` has one row per version and sales column (see :data:`REGISTRY_SCHEMA`); a version holds from its
    ``valid_from`` until the next one.  Result: position, ``schema_version`` and the sale, with the rules and types of
    the plain decoder, so a key that was renamed, moved or sent in cents fills the same column as before.  Records from
    before the first version have no version and no fields.
    """
    rows = registry.orderBy("valid_from", "version").collect()
    versions = sorted({(r.valid_from, r.version) for r in rows})
    in_force = F.lit(None).cast("int")
    for since, version in versions:
        in_force = F.when(F.col("arrived_at") >= F.lit(since), F.lit(version)).otherwise(in_force)
    texts = messages.select("msg_partition", "msg_offset", in_force.alias("schema_version"), wire.payload_text(F.col("payload")).alias("_text"))

    keys = {column: key for key, column in WIRE_KEYS}
    parsed, records = texts, []
    for _, version in versions:
        places = {keys[r.column_name]: (r.path, r.divisor) for r in rows if r.version == version}
        schema = _schema({path: WIRE_SCHEMA[key].dataType for key, (path, _) in places.items()})
        name, mine = f"_v{version}", F.col("schema_version") == version
        parsed = parsed.withColumn(name, wire.decode_json(F.when(mine, F.col("_text")), schema))
        fields = [_field(F.col(name), *places.get(field.name, (None, None)), field) for field in WIRE_SCHEMA]
        records.append(F.when(mine, F.struct(*fields)))
    record = reduce(lambda a, b: F.coalesce(a, b), records, F.lit(None).cast(WIRE_SCHEMA))
    decoded = parsed.select("msg_partition", "msg_offset", "schema_version", record.alias("_record"))
    return decoded.select("msg_partition", "msg_offset", "schema_version", *wire.record_fields(F.col("_record")))


def _field(record: Column, path: str | None, divisor: int | None, field: T.StructField) -> Column:
    """The value at ``path`` under the field's usual key."""
    if path is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = reduce(lambda c, key: c[key], path.split("."), record)
    if divisor is not None:
        value = (value.try_cast("decimal(28,2)") / F.lit(divisor)).cast(field.dataType)
    return value.alias(field.name)
