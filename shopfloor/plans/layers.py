"""Bronze, Silver and Gold tables, partitioned by UTC event date.

Writes use dynamic partition overwrite, so a run replaces only the date
partitions present in what it writes and leaves other dates alone; a rerun
over the same input leaves the tables as they were.

What a machine carries from one date to the next (its status and parts
counter) is a table of its own. Gold continues from it, so late rows cost a
recomputation from their date on and not of the whole history.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import schemas
from shopfloor.functions.expressions import parse_wire_ts, utc_date
from shopfloor.operators import production, sensors, states
from shopfloor.plans.ingest import on_dates, read_if_written, write_by_date
from shopfloor.session import materialize
from shopfloor.sources import telemetry

M = "machine_id"


def _event_date(ts) -> F.Column:
    return utc_date(ts)


def _fingerprint(df: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Per date: row count and an order-independent content hash."""
    h = F.xxhash64(*[F.col(c) for c in sorted(df.columns) if c != date_col])
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("hash"))


def _write_changed(df: DataFrame, path: str, date_col: str) -> None:
    """Write those dates of a small table whose rows differ from the written ones."""
    new = materialize(df, "changed")
    old = read_if_written(df.sparkSession, path)
    if old is not None:
        prints = _fingerprint(new, date_col)
        differ = prints.join(_fingerprint(old, date_col), [date_col, "rows", "hash"], "left_anti")
        new = on_dates(new, {r[0] for r in differ.select(date_col).collect()}, date_col)
    write_by_date(new, path, date_col)


def _with_carried(me: DataFrame, qe: DataFrame, carried: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Events and counter observations, continued from the state that an
    earlier date ended with: its status as an event at the start of its run,
    its counter as an observation."""
    events, counts = me.select(M, "ts", "event_id", "status", "reason"), me.select(M, "ts", "cycle_count").unionByName(qe.select(M, "ts", "cycle_count"))
    if carried is None:
        return events, counts
    began = carried.where("status_since IS NOT NULL").select(M, F.col("status_since").alias("ts"), F.lit("").alias("event_id"), "status", F.lit(None).cast("string").alias("reason"))
    return events.unionByName(began), counts.unionByName(carried.select(M, F.col("counter_ts").alias("ts"), "cycle_count"))


def day_end_states(me: DataFrame, qe: DataFrame, as_of, carried: DataFrame | None = None, carried_date: date | None = None) -> DataFrame:
    """Each machine's status and parts counter at the end of every UTC date up
    to that of ``as_of``, from its first row on. Given the rows of
    ``carried_date``, only later dates are returned, and ``me`` and ``qe`` need
    only hold those. The status is null until a machine's first event."""
    end = states.as_of_lit(as_of)
    events, counts = (x.where(F.col("ts") <= end) for x in _with_carried(me, qe, carried))

    def day(ts: str) -> F.Column:
        own = _event_date(ts)
        return (own if carried_date is None else F.greatest(own, F.lit(carried_date))).alias("event_date")

    last = events.groupBy(M, day("ts")).agg(F.max(F.struct("ts", "event_id", "status")).alias("last"))
    run = states.state_intervals(events, as_of).groupBy(M, day("start_ts")).agg(F.max(F.struct("start_ts", "status")).alias("run"))
    seen = counts.groupBy(M, day("ts")).agg(F.max(F.struct("ts", "cycle_count")).alias("seen"))
    parts = last.unionByName(run, allowMissingColumns=True).unionByName(seen, allowMissingColumns=True)
    # One row per machine and date with any rows; the windows below hold a machine's dates, not its events.
    days = parts.groupBy(M, "event_date").agg(*[F.max(c).alias(c) for c in ("last", "run", "seen")])
    w = Window.partitionBy(M).orderBy("event_date")
    days = days.select(M, "event_date", F.lead("event_date").over(w).alias("until"), *[F.last(c, ignorenulls=True).over(w).alias(c) for c in ("last", "run", "seen")])
    until = F.coalesce(F.date_sub("until", 1), _event_date(end))
    out = days.withColumn("event_date", F.explode(F.sequence("event_date", until))).select(
        M,
        "event_date",
        F.col("last.status").alias("status"),
        F.when(F.col("run.status") == F.col("last.status"), F.col("run.start_ts")).alias("status_since"),
        F.col("seen.cycle_count").alias("cycle_count"),
        F.col("seen.ts").alias("counter_ts"),
    )
    return out if carried_date is None else out.where(F.col("event_date") > F.lit(carried_date))


def update_layers(spark: SparkSession, raws: dict[str, DataFrame], catalog_dim: DataFrame, root: str, as_of) -> None:
    """Bring the tables under ``root`` up to date with the landed streams:

    - ``bronze/<stream>``: raw rows by the date of their parsed timestamp
    - ``silver/<stream>``, ``silver/sensor_rollup_1m``: conformed rows and rollups
    - ``carry``: each machine's status and counter at the end of every date
    - ``gold/oee_machine_shift``: OEE per machine and shift, by shift date

    Stored fingerprints tell the dates whose raw rows changed. Copies of a
    message share its date, so Silver is redone for those dates alone. Carry
    and Gold continue from the last date before them; a shift that began the
    evening before is redone too. Partitions whose rows stay equal are not
    rewritten. Another catalogue or ``as_of`` redoes everything. Landed tables
    are expected to grow: a date does not lose all its rows."""
    dated = {k: r.withColumn("event_date", _event_date(parse_wire_ts("timestamp"))) for k, r in raws.items()}
    end_date = spark.range(1).select(_event_date(states.as_of_lit(as_of))).first()[0]
    catalogue = catalog_dim.agg(F.sum(F.xxhash64(M, "cycle_time").cast("decimal(38,0)"))).first()[0]
    settings = F.lit(f"{as_of} {catalogue}")
    prints = materialize(reduce(DataFrame.unionByName, [_fingerprint(d).select(F.lit(k).alias("stream"), "*", settings.alias("settings")) for k, d in dated.items()]), "fingerprints")
    old = read_if_written(spark, f"{root}/fingerprints")
    run, fresh = 0, prints
    if old is not None:
        run = old.agg(F.max("run")).first()[0] + 1
        last = old.where(F.col("run") == run - 1)
        same = F.lit(True)
        for c in prints.columns:
            same = same & prints[c].eqNullSafe(last[c])
        fresh = prints.join(last, same, "left_anti")
    changed: dict[str, set[date | None]] = {k: set() for k in raws}
    for r in fresh.select("stream", "event_date").collect():  # one row per stream and date
        changed[r.stream].add(r.event_date)
    if not any(changed.values()):
        return
    restart = old is None or last.where(F.col("settings") != settings).limit(1).count() > 0

    silver = {}
    for kind, rows in dated.items():
        redo = on_dates(rows, changed[kind])
        clean = telemetry.conform(redo.drop("event_date"), kind).withColumn("event_date", _event_date("ts"))
        if changed[kind]:
            write_by_date(redo, f"{root}/bronze/{kind}")
            write_by_date(clean, f"{root}/silver/{kind}")
        silver[kind] = spark.read.schema(clean.schema).parquet(f"{root}/silver/{kind}")
    if changed[schemas.SENSOR_METRICS]:
        roll = sensors.sensor_rollup(on_dates(silver[schemas.SENSOR_METRICS], changed[schemas.SENSOR_METRICS]), 60)
        write_by_date(roll.withColumn("event_date", _event_date("window_start")), f"{root}/silver/sensor_rollup_1m")

    me, qe = silver[schemas.MACHINE_EVENTS], silver[schemas.QUALITY_EVENTS]
    moved = sorted(d for k in (schemas.MACHINE_EVENTS, schemas.QUALITY_EVENTS) for d in changed[k] if d)
    if moved:

        def since(first: date) -> tuple[DataFrame, DataFrame, DataFrame | None, date | None]:
            """Events and inspections from a date on, and the state carried into it."""
            if restart:
                return me, qe, None, None
            before = first - timedelta(days=1)
            carried = spark.read.parquet(f"{root}/carry").where(F.col("event_date") == F.lit(before))
            return *(x.where(F.col("event_date") >= F.lit(first)) for x in (me, qe)), carried, before

        if restart or moved[0] <= end_date:
            _write_changed(day_end_states(*since(moved[0])[:2], as_of, *since(moved[0])[2:]), f"{root}/carry", "event_date")
        first = min(moved[0] - timedelta(days=1), end_date)
        late_me, late_qe, carried, _ = since(first)
        events, counts = _with_carried(late_me, late_qe, carried)
        cycles = production.cycle_deltas(counts, counts.limit(0))
        gold = production.oee_machine_shift(states.state_intervals(events, as_of), cycles, late_qe, catalog_dim)
        gold = gold.withColumn("shift_date", _event_date("shift_start"))
        _write_changed(gold if restart else gold.where(F.col("shift_date") >= F.lit(first)), f"{root}/gold/oee_machine_shift", "shift_date")
    prints.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{root}/fingerprints")


def gold_layers_build(spark: SparkSession, raws: dict[str, DataFrame], catalog_dim: DataFrame, root: str, as_of) -> DataFrame:
    """Update the layers and return Gold."""
    update_layers(spark, raws, catalog_dim, root, as_of)
    return spark.read.parquet(f"{root}/gold/oee_machine_shift").drop("shift_date")


def daily_state_carry(spark: SparkSession, raws: dict[str, DataFrame], catalog_dim: DataFrame, root: str, as_of) -> DataFrame:
    """Update the layers and return each machine's status and counter at the
    end of every date, from the date of its first event on."""
    update_layers(spark, raws, catalog_dim, root, as_of)
    carry = spark.read.parquet(f"{root}/carry").where("status IS NOT NULL")
    return carry.select(M, "event_date", "status", "status_since", "cycle_count", "counter_ts")
