"""Alerts for machines that stop reporting, kept current from the live readings.

The job keeps the spans in which each machine reported without a longer gap.
A silence is what lies between two spans, or behind the last one. So an alert
is there as soon as the stream has moved on, without another row of the
machine, and is closed by the machine's next row. Spans merge the same way in
any order, so the result depends neither on restarts nor on how rows are split
into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions.expressions import bucket_id, seconds_between
from shopfloor.operators.states import as_of_lit
from shopfloor.streaming.jobs import read_latest_state

M = "machine_id"
#: Seconds without a row after which a machine is silent.
GAP_S = 600


def reporting_spans(spans: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Join spans (machine_id, first_at, last_at) that are at most ``gap_s`` apart."""
    order = Window.partitionBy(M).orderBy("first_at", "last_at")
    reached = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(seconds_between("first_at", reached) > gap_s, F.lit(True)).cast("int")
    x = spans.withColumn("_apart", apart).withColumn("_span", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return x.groupBy(M, "_span").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("_span")


def stream_reporting_spans(
    raw_sm: DataFrame, dim: DataFrame, table: str, checkpoint: str, until=None, gap_s: int = GAP_S, available_now: bool = True
) -> StreamingQuery:
    """Keep the reporting spans of each catalogue machine in ``table`` (read
    it with ``read_latest_state``). Every raw row is a sign of life, also a
    repeated, invalid or late one; rows that the broker took in after
    ``until`` are ignored. The table has one row per machine and silence."""
    rows = raw_sm.where(F.col("ingested_at").isNotNull())
    if until is not None:
        rows = rows.where(F.col("ingested_at") <= as_of_lit(until))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Rows of one slot are never further apart than the gap, so they shrink to one span before the shuffle.
        slot = bucket_id("ingested_at", gap_s).alias("slot")
        new = batch.groupBy(M, slot).agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")).drop("slot")
        new = new.join(dim.select(M), M, "left_semi")
        stored = read_latest_state(batch.sparkSession, table, before=batch_id)
        spans = reporting_spans(new if stored is None else new.unionByName(stored), gap_s)
        spans.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    w = rows.select(M, "ingested_at").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def silence_alerts(spans: DataFrame, as_of=None, gap_s: int = GAP_S) -> DataFrame:
    """One row per silence: since when, until when (null while it lasts) and
    for how many seconds. A silence that lasts is measured to ``as_of``, by
    default the latest sign of life of any machine."""
    now = spans.agg(F.max("last_at")).scalar() if as_of is None else as_of_lit(as_of)
    back = F.lead("first_at").over(Window.partitionBy(M).orderBy("first_at"))
    x = spans.select(M, F.col("last_at").alias("silent_since"), back.alias("back_at"))
    return x.withColumn("silent_s", seconds_between(F.coalesce("back_at", now), "silent_since")).where(F.col("silent_s") > gap_s)
