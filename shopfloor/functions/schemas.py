"""Wire schemas of the three telemetry streams and the machine catalogue.

Streams are read with these fixed schemas, never inferred, so a malformed
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MACHINE_EVENTS = "machine_events"
SENSOR_METRICS = "sensor_metrics"
QUALITY_EVENTS = "quality_events"
STREAMS = (MACHINE_EVENTS, SENSOR_METRICS, QUALITY_EVENTS)

# Fields of each stream in wire order, as the producer writes them.
WIRE_FIELDS = {
    MACHINE_EVENTS: [
        ("event_id", T.StringType()),
        ("machine_id", T.StringType()),
        ("timestamp", T.StringType()),
        ("event_type", T.StringType()),
        ("status", T.StringType()),
        ("previous_status", T.StringType()),
        ("cycle_count", T.LongType()),
        ("shift", T.StringType()),
        ("operator_id", T.StringType()),
        ("reason", T.StringType()),
    ],
    SENSOR_METRICS: [
        ("metric_id", T.StringType()),
        ("machine_id", T.StringType()),
        ("timestamp", T.StringType()),
        ("temperature", T.DoubleType()),
        ("vibration", T.DoubleType()),
        ("speed_rpm", T.IntegerType()),
        ("pressure", T.DoubleType()),
        ("power_consumption", T.DoubleType()),
        ("operating_hours", T.DoubleType()),
    ],
    QUALITY_EVENTS: [
        ("inspection_id", T.StringType()),
        ("machine_id", T.StringType()),
        ("timestamp", T.StringType()),
        ("cycle_count", T.LongType()),
        ("result", T.StringType()),
        ("defect_type", T.StringType()),
        ("defect_severity", T.IntegerType()),
        ("inspector_id", T.StringType()),
        ("batch_id", T.StringType()),
    ],
}

# First column of each stream: the message id.
ID_COLUMN = {MACHINE_EVENTS: "event_id", SENSOR_METRICS: "metric_id", QUALITY_EVENTS: "inspection_id"}

# Prefix every message id of a stream starts with.
ID_PREFIX = {MACHINE_EVENTS: "evt-", SENSOR_METRICS: "met_", QUALITY_EVENTS: "qlt_"}

# Broker topic of each stream.
TOPIC = {MACHINE_EVENTS: "machine-events", SENSOR_METRICS: "sensor-metrics", QUALITY_EVENTS: "quality-events"}

# The five sensor readings of a sensor_metrics row.
READINGS = ["temperature", "vibration", "speed_rpm", "pressure", "power_consumption"]


def wire_schema(kind: str, with_ingested_at: bool = True) -> T.StructType:
    """Schema of a landed stream: the wire fields plus the broker append time."""
    fields = [T.StructField(n, t, True) for n, t in WIRE_FIELDS[kind]]
    if with_ingested_at:
        fields.append(T.StructField("ingested_at", T.TimestampType(), True))
    return T.StructType(fields)


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField(
            "specs",
            T.StructType(
                [
                    T.StructField("max_temperature", T.DoubleType()),
                    T.StructField("optimal_temperature", T.DoubleType()),
                    T.StructField("max_vibration", T.DoubleType()),
                    T.StructField("optimal_vibration", T.DoubleType()),
                    T.StructField("max_rpm", T.IntegerType()),
                    T.StructField("optimal_rpm", T.IntegerType()),
                    T.StructField("max_pressure", T.DoubleType()),
                    T.StructField("optimal_pressure", T.DoubleType()),
                    T.StructField("cycle_time", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "reliability",
            T.StructType(
                [
                    T.StructField("base_uptime", T.DoubleType()),
                    T.StructField("mtbf_hours", T.DoubleType()),
                    T.StructField("mttr_hours", T.DoubleType()),
                    T.StructField("failure_injection_rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "degradation",
            T.StructType(
                [
                    T.StructField("temperature_increase_rate", T.DoubleType()),
                    T.StructField("vibration_increase_rate", T.DoubleType()),
                    T.StructField("quality_degradation_rate", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "shift_schedule",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("start", T.StringType()),
                        T.StructField("end", T.StringType()),
                        T.StructField("efficiency", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

CONSOLE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
