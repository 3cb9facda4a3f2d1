"""Broker records: encode conformed rows as (topic, key, value) with a JSON
value in wire field order, and decode payloads back into typed rows while
keeping unparseable payloads in a ``corrupt`` column.

Both directions are built-in ``to_json`` / ``from_json`` expressions, so
they run inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions import rules, schemas
from shopfloor.functions.expressions import format_wire_ts, parse_wire_ts


def _wire_value(kind: str, name: str) -> F.Column:
    if name == "timestamp":
        return format_wire_ts("ts").alias("timestamp")
    if name in ("status", "previous_status"):
        c = F.col(name)
        return F.when(c == "maintenance", F.lit(rules.WIRE_MAINTENANCE)).otherwise(c).alias(name)
    return F.col(name)


def encode_events(df: DataFrame, kind: str) -> DataFrame:
    """Conformed rows of one stream as broker records; NULL fields are
    written as JSON null and ``ingested_at`` is not encoded."""
    value = F.to_json(
        F.struct(*[_wire_value(kind, n) for n, _ in schemas.WIRE_FIELDS[kind]]), {"ignoreNullFields": "false"}
    )
    return df.select(F.lit(schemas.TOPIC[kind]).alias("topic"), F.col("machine_id").alias("key"), value.alias("value"))


def decode_events(records: DataFrame, kind: str) -> DataFrame:
    """Typed rows from broker records. A value that is not one complete JSON
    object is kept whole in ``corrupt`` and its typed fields are NULL."""
    wire = T.StructType([T.StructField(n, t) for n, t in schemas.WIRE_FIELDS[kind]] + [T.StructField("_corrupt", T.StringType())])
    parsed = F.from_json(F.col("value"), wire, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    x = records.select("topic", "key", "value", parsed.alias("p"))
    # As the only element of an array, an object with anything behind it is no JSON.
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
    bad = F.col("p").isNull() | F.col("p._corrupt").isNotNull() | ~F.coalesce(alone, F.lit(False))
    cols = []
    for n, t in schemas.WIRE_FIELDS[kind]:
        if n == "timestamp":
            cols.append(F.when(~bad, parse_wire_ts(F.col("p.timestamp"))).alias("ts"))
        else:
            cols.append(F.when(~bad, F.col(f"p.{n}")).cast(t).alias(n))
    return x.select("topic", "key", *cols, F.when(bad, F.col("value")).alias("corrupt"))
