"""Readers for the landed telemetry tables.

Every table lives at ``<root>/<name>.parquet`` (a Parquet file or folder).
Streams are read with their fixed wire schema so column types never depend
on the files found.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import schemas
from shopfloor.sources.dumps import parse_messages


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_stream_table(spark: SparkSession, root: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed stream (machine_events, sensor_metrics or quality_events)."""
    reader = spark.read.schema(schemas.wire_schema(kind))
    if fmt == "parquet":
        return reader.parquet(table_path(root, kind))
    return reader.format(fmt).load(f"{root.rstrip('/')}/{kind}")


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "machine_catalog"))


def read_console_logs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.CONSOLE_LOG_SCHEMA).parquet(table_path(root, "console_logs"))


MESSAGE_SCHEMA = "topic string, key string, value string, ingested_at timestamp"


def read_messages(spark: SparkSession, source: str, topics: Iterable[str], fmt: str = "parquet", stream: bool = False) -> DataFrame:
    """Broker messages as they were appended: topic, key, value (text) and
    ingested_at. ``source`` names the servers for ``fmt="kafka"`` (on a cluster
    that has the connector), else a folder of archived messages."""
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        raw = reader.format(fmt).option("kafka.bootstrap.servers", source).option("subscribe", ",".join(topics)).load()
        return raw.select("topic", F.col("key").cast("string"), F.col("value").cast("string"), F.col("timestamp").alias("ingested_at"))
    return reader.format(fmt).schema(MESSAGE_SCHEMA).load(source).where(F.col("topic").isin(list(topics)))


def read_telemetry(spark: SparkSession, kind: str, source: str, fmt: str = "parquet", stream: bool = False) -> DataFrame:
    """Raw rows of one stream, batch or live: from a table of wire rows
    (``parquet``), from text files with a JSON message to a line (``json``), or
    from the stream's broker topic (``kafka``). JSON messages are decoded with
    their wire defaults, and ``broken`` holds those that can't be."""
    if fmt == "json":
        return parse_messages((spark.readStream if stream else spark.read).text(source), kind)
    if fmt == "kafka":
        return parse_messages(read_messages(spark, source, [schemas.TOPIC[kind]], fmt, stream).drop("topic", "key"), kind)
    return (spark.readStream if stream else spark.read).schema(schemas.wire_schema(kind)).format(fmt).load(source)
