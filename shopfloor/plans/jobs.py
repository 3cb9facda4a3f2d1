"""Query entry points: each job reads the landed tables under ``root`` and
returns one DataFrame. Jobs compose the operators; they hold no logic of
their own beyond wiring and default parameters.

``AS_OF`` is the reporting cut-off of the landed window: state runs still
open at that instant are closed there, and later events are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions import schemas
from shopfloor.operators import faults, maintenance, ml, production, quality, restatement, sensors, sequence, states, stops
from shopfloor.plans import ingest, layers, reports
from shopfloor.session import materialize, new_run_folder
from shopfloor.sources import catalog as cat
from shopfloor.sources import logs, tables, telemetry, wire

AS_OF = "2026-03-03T16:00:00Z"


# ---- inputs -----------------------------------------------------------------


def raw(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return tables.read_stream_table(spark, root, kind)


def raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {k: raw(spark, root, k) for k in schemas.STREAMS}


def machine_events(spark: SparkSession, root: str, reuse: bool = True) -> DataFrame:
    """Conformed machine events. With ``reuse`` they are written once to the
    shared checkpoint folder, so a job that reads them in several branches
    of its plan reads that copy instead of re-running validation and
    deduplication per branch; single-pass jobs pass ``reuse=False``."""
    df = telemetry.conform_machine_events(raw(spark, root, schemas.MACHINE_EVENTS))
    return materialize(df) if reuse else df


def sensor_metrics(spark: SparkSession, root: str, reuse: bool = True) -> DataFrame:
    """Conformed sensor readings, written once like ``machine_events``."""
    df = telemetry.conform_sensor_metrics(raw(spark, root, schemas.SENSOR_METRICS))
    return materialize(df) if reuse else df


def quality_events(spark: SparkSession, root: str, reuse: bool = True) -> DataFrame:
    """Conformed inspections, written once like ``machine_events``."""
    df = telemetry.conform_quality_events(raw(spark, root, schemas.QUALITY_EVENTS))
    return materialize(df) if reuse else df


def machine_dim(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_load(tables.read_catalog(spark, root))


def shift_plan(spark: SparkSession, root: str) -> DataFrame:
    return cat.catalog_shift_plan(tables.read_catalog(spark, root))


def intervals(spark: SparkSession, root: str, as_of=AS_OF, reuse: bool = True, me: DataFrame | None = None) -> DataFrame:
    """State runs (from ``me`` when the caller already has the conformed
    events); with ``reuse`` written once to the checkpoint folder for jobs
    that read them in several branches."""
    iv = states.state_intervals(machine_events(spark, root) if me is None else me, as_of)
    return materialize(iv) if reuse else iv


def cycles(spark: SparkSession, root: str) -> DataFrame:
    return production.cycle_deltas(machine_events(spark, root), quality_events(spark, root))


# ---- ingest and conforming --------------------------------------------------


def run_validate_events(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.validate_events(raws(spark, root))


def run_conform_machine_events(spark: SparkSession, root: str) -> DataFrame:
    return machine_events(spark, root, reuse=False)


def run_conform_sensor_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sensor_metrics(spark, root, reuse=False)


def run_conform_quality_events(spark: SparkSession, root: str) -> DataFrame:
    return quality_events(spark, root, reuse=False)


def run_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    return machine_dim(spark, root)


def run_catalog_shift_plan(spark: SparkSession, root: str) -> DataFrame:
    return shift_plan(spark, root)


# ---- state history ----------------------------------------------------------


def run_state_intervals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return intervals(spark, root, as_of, reuse=False)


def run_time_in_state_hourly(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return states.time_in_state(intervals(spark, root, as_of))


def run_latest_state(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    return states.latest_state(me, states.state_intervals(me, as_of))


def run_transition_reasons(spark: SparkSession, root: str) -> DataFrame:
    return states.transition_reasons(machine_events(spark, root, reuse=False))


def run_transition_audit(spark: SparkSession, root: str) -> DataFrame:
    return states.transition_audit(machine_events(spark, root))


def run_dwell_audit(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return states.dwell_audit(intervals(spark, root, as_of))


def run_transition_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return states.transition_matrix(intervals(spark, root, as_of))


def run_downtime_pareto(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return states.downtime_pareto(intervals(spark, root, as_of), k=3)


# ---- production -------------------------------------------------------------


def run_cycle_deltas(spark: SparkSession, root: str) -> DataFrame:
    return cycles(spark, root)


def run_oee_machine_shift(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    qe = quality_events(spark, root)
    return production.oee_machine_shift(
        states.state_intervals(me, as_of), production.cycle_deltas(me, qe), qe, machine_dim(spark, root)
    )


def run_oee_hourly(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    qe = quality_events(spark, root)
    return production.oee_hourly(states.state_intervals(me, as_of), production.cycle_deltas(me, qe), qe, machine_dim(spark, root))


def run_oee_rollup(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return production.oee_rollup(run_oee_machine_shift(spark, root, as_of), machine_dim(spark, root), shift_plan(spark, root))


def run_oee_loss_seconds(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return production.oee_loss_seconds(run_oee_machine_shift(spark, root, as_of))


def run_oee_restatement(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return restatement.oee_restatement(machine_events(spark, root), quality_events(spark, root), machine_dim(spark, root), as_of)


def run_counter_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return production.counter_gap_report(machine_events(spark, root), quality_events(spark, root, reuse=False), machine_dim(spark, root))


def run_machine_stats(spark: SparkSession, root: str) -> DataFrame:
    me = machine_events(spark, root)
    qe = quality_events(spark, root)
    return production.machine_stats(me, sensor_metrics(spark, root), qe, machine_dim(spark, root), production.cycle_deltas(me, qe))


def run_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    return production.fleet_summary(run_machine_stats(spark, root))


def run_hourly_throughput(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    qe = quality_events(spark, root)
    tis = states.time_in_state(states.state_intervals(me, as_of))
    return production.hourly_throughput(production.cycle_deltas(me, qe), tis, machine_dim(spark, root))


# ---- sensors ----------------------------------------------------------------


def readings_with_state(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Conformed readings with the state in force at each (``status``)."""
    sm = sensor_metrics(spark, root)
    me = machine_events(spark, root)
    carry = [*schemas.READINGS, "operating_hours"]
    return sensors.sensor_state_asof(sm, me, intervals(spark, root, as_of, me=me), carry=carry)


def run_sensor_rollup_1m(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_rollup(sensor_metrics(spark, root, reuse=False), 60)


def run_sensor_rollup_5m(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_rollup(sensor_metrics(spark, root, reuse=False), 300)


def run_sensor_rollup_1h(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_rollup(sensor_metrics(spark, root, reuse=False), 3600)


def run_sensor_state_asof(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    return sensors.sensor_state_asof(sensor_metrics(spark, root), me, intervals(spark, root, as_of, me=me))


def run_enrich_specs(spark: SparkSession, root: str) -> DataFrame:
    return sensors.enrich_specs(sensor_metrics(spark, root, reuse=False), machine_dim(spark, root))


def run_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    return sensors.threshold_alerts(sensor_metrics(spark, root, reuse=False), machine_dim(spark, root))


def run_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return sensors.rolling_features(sensor_metrics(spark, root))


def run_sensor_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return sensors.sensor_percentiles_approx(sensor_metrics(spark, root, reuse=False))


def run_approx_reporting_machines(spark: SparkSession, root: str) -> DataFrame:
    return sensors.approx_reporting_machines(sensor_metrics(spark, root, reuse=False))


def run_energy_by_state(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return sensors.energy_by_state(readings_with_state(spark, root, as_of))


# ---- quality ----------------------------------------------------------------


def run_defect_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return quality.defect_breakdown(quality_events(spark, root, reuse=False))


def run_inspector_defects(spark: SparkSession, root: str) -> DataFrame:
    return quality.inspector_defects(quality_events(spark, root, reuse=False))


def run_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_quality(quality_events(spark, root, reuse=False))


def run_inspection_context(spark: SparkSession, root: str) -> DataFrame:
    return quality.inspection_context(quality_events(spark, root), sensor_metrics(spark, root))


def run_defect_rate_by_wear(spark: SparkSession, root: str) -> DataFrame:
    return quality.defect_rate_by_wear(run_inspection_context(spark, root))


# ---- maintenance and reliability --------------------------------------------


def run_wear_curve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return maintenance.wear_curve(intervals(spark, root, as_of))


def run_maintenance_due(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.maintenance_due(sensor_metrics(spark, root))


def run_maintenance_plan(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    me = machine_events(spark, root)
    due = maintenance.maintenance_due(sensor_metrics(spark, root))
    return maintenance.maintenance_plan(due, states.latest_state(me), states.state_intervals(me, as_of), machine_dim(spark, root))


def run_reliability_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return maintenance.reliability_kpis(intervals(spark, root, as_of), machine_dim(spark, root))


def run_maintenance_interval_profile(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return maintenance.maintenance_interval_profile(intervals(spark, root, as_of))


def run_concurrent_failures(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return stops.concurrent_failures(intervals(spark, root, as_of), machine_dim(spark, root), as_of)


def run_failure_review(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    sm, me, dim = sensor_metrics(spark, root), machine_events(spark, root), machine_dim(spark, root)
    iv = intervals(spark, root, as_of, me=me)
    rs = sensors.sensor_state_asof(sm, me, iv, carry=schemas.READINGS, keep_bucket=True)
    episodes = faults.fault_episodes(faults.rule_fault_flags(rs, dim, carry=EPISODE_COLUMNS))
    return stops.failure_review(iv, sensors.threshold_alerts(sm, dim), episodes, quality_events(spark, root, reuse=False), sm)


def run_warning_signals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    sm, me, dim = sensor_metrics(spark, root), machine_events(spark, root), machine_dim(spark, root)
    iv = intervals(spark, root, as_of, me=me)
    rs = sensors.sensor_state_asof(sm, me, iv, carry=schemas.READINGS, keep_bucket=True)
    episodes = faults.fault_episodes(faults.rule_fault_flags(rs, dim, carry=EPISODE_COLUMNS))
    return stops.warning_signals(iv, faults.alert_episodes(sensors.threshold_alerts(sm, dim)), episodes, as_of)


# ---- faults and alerts ------------------------------------------------------

#: What fault episodes need of a reading beside its flags; with its bucket it stays in place.
EPISODE_COLUMNS = [*schemas.READINGS, sequence.BUCKET]


def run_rule_fault_flags(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return faults.rule_fault_flags(readings_with_state(spark, root, as_of), machine_dim(spark, root))


def run_envelope_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return faults.envelope_check(readings_with_state(spark, root, as_of), machine_dim(spark, root))


def run_fault_episodes(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    # Copies of a reading get the same state, so they can go once the readings lie by machine and time: one shuffle serves all steps.
    typed = telemetry.typed_rows(raw(spark, root, schemas.SENSOR_METRICS), schemas.SENSOR_METRICS)
    carry = [c for c in typed.columns if c not in telemetry.message_key(schemas.SENSOR_METRICS)]
    me = machine_events(spark, root)
    readings = sensors.sensor_state_asof(typed, me, intervals(spark, root, as_of, me=me), carry=carry, keep_bucket=True)
    readings = telemetry.dedup_messages(readings, schemas.SENSOR_METRICS, within=[sequence.BUCKET])
    return faults.fault_episodes(faults.rule_fault_flags(readings, machine_dim(spark, root), carry=EPISODE_COLUMNS))


def run_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    return faults.alert_episodes(run_threshold_alerts(spark, root))


def run_inject_faults(spark: SparkSession, root: str, q: float = 0.2, seed: int = 42) -> DataFrame:
    return faults.inject_faults(sensor_metrics(spark, root, reuse=False), machine_dim(spark, root), q=q, seed=seed)


def run_detection_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    sm = sensor_metrics(spark, root)
    me = machine_events(spark, root)
    dim = machine_dim(spark, root)
    injected = faults.inject_faults(sm, dim)
    carry = [*schemas.READINGS, "operating_hours", "fault_type"]
    asof = sensors.sensor_state_asof(injected, me, intervals(spark, root, as_of, me=me), carry=carry)
    return faults.detection_scores(faults.rule_fault_flags(asof, dim, carry=["fault_type"]))


def run_fault_quality_impact(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return faults.fault_quality_impact(quality_events(spark, root), run_fault_episodes(spark, root, as_of))


# ---- wire and logs ----------------------------------------------------------


def run_wire_encode(spark: SparkSession, root: str) -> DataFrame:
    parts = [wire.encode_events(c, k) for k, c in conformed(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def run_wire_decode(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Decode sensor-metrics broker records into typed rows."""
    return wire.decode_events(records, schemas.SENSOR_METRICS)


def run_console_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return logs.console_log_parse(tables.read_console_logs(spark, root))


def run_log_fault_labels(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_fault_labels(run_console_log_parse(spark, root))


def run_log_labelled_readings(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_labelled_readings(run_console_log_parse(spark, root))


# ---- models -----------------------------------------------------------------


def run_fault_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ml.fault_classifier(run_log_labelled_readings(spark, root), machine_dim(spark, root))


def run_detector_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ml.detector_comparison(materialize(run_console_log_parse(spark, root), "parsed-log"), machine_dim(spark, root))


def run_failure_labels(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ml.failure_labels(sensor_metrics(spark, root), intervals(spark, root, as_of), as_of)


# Readings before this instant train the failure-risk model; later ones test it.
FAILURE_RISK_SPLIT = "2026-03-03T04:00:00Z"


def run_failure_risk(spark: SparkSession, root: str, as_of=AS_OF, split_ts: str = FAILURE_RISK_SPLIT) -> DataFrame:
    sm = sensor_metrics(spark, root)
    labels = ml.failure_labels(sm, intervals(spark, root, as_of), as_of)
    return ml.failure_risk(sensors.rolling_features(sm), labels, sm, split_ts)


def run_outlier_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return ml.outlier_scores(readings_with_state(spark, root, as_of))


def run_degradation_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    ctx = quality.inspection_context(quality_events(spark, root), sensor_metrics(spark, root))
    return ml.degradation_trend(readings_with_state(spark, root, as_of), ctx, machine_dim(spark, root))


def run_behaviour_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return ml.behaviour_clusters(sensors.sensor_rollup(sensor_metrics(spark, root, reuse=False), 3600), k=k)


# ---- reports ----------------------------------------------------------------


def conformed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clean streams for jobs that read each of them once."""
    return {k: telemetry.conform(r, k) for k, r in raws(spark, root).items()}


def run_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    c = conformed(spark, root)
    return reports.event_timeline(c[schemas.MACHINE_EVENTS], c[schemas.SENSOR_METRICS], c[schemas.QUALITY_EVENTS])


def run_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_report(raws(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_arrival_report(conformed(spark, root))


def run_data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.data_quality_scorecard(raws(spark, root))


def run_assign_shift(spark: SparkSession, root: str) -> DataFrame:
    return reports.assign_shift(sensor_metrics(spark, root, reuse=False), shift_plan(spark, root))


def run_daily_line_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    iv = intervals(spark, root, as_of)
    return reports.daily_line_report(run_oee_machine_shift(spark, root, as_of), maintenance.failures(iv), machine_dim(spark, root))


def run_shift_handover_report(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    iv = intervals(spark, root, as_of)
    return reports.shift_handover_report(
        run_oee_machine_shift(spark, root, as_of), maintenance.failures(iv), run_threshold_alerts(spark, root), quality_events(spark, root)
    )


def run_machine_health_snapshot(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    sm = sensor_metrics(spark, root)
    return reports.machine_health_snapshot(
        machine_dim(spark, root),
        run_latest_state(spark, root, as_of),
        sm,
        maintenance.maintenance_due(sm),
        sensors.threshold_alerts(sm, machine_dim(spark, root)),
        as_of,
    )


# ---- layers -----------------------------------------------------------------


def run_telemetry_batch_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Batch-load the landed streams into clean and quarantine tables under
    ``out_root`` (a fresh folder under the session's work root by default)."""
    out = out_root or new_run_folder(spark, "batch-ingest")
    return ingest.batch_ingest(raws(spark, root), out)


def run_gold_layers_build(spark: SparkSession, root: str, out_root: str | None = None, as_of=AS_OF) -> DataFrame:
    out = out_root or new_run_folder(spark, "layers")
    return layers.gold_layers_build(spark, raws(spark, root), machine_dim(spark, root), out, as_of)


def run_daily_state_carry(spark: SparkSession, root: str, out_root: str | None = None, as_of=AS_OF) -> DataFrame:
    out = out_root or new_run_folder(spark, "layers")
    return layers.daily_state_carry(spark, raws(spark, root), machine_dim(spark, root), out, as_of)


def run_topic_dump_load(spark: SparkSession, dump_paths: dict[str, str], source_tz: str = "UTC", out_root: str | None = None) -> DataFrame:
    """Load the JSON-lines dumps at ``dump_paths`` (stream to folder or file)
    into clean tables and return their rows as one timeline."""
    lines = {k: spark.read.text(p) for k, p in dump_paths.items()}
    clean = ingest.load_topic_dumps(lines, out_root or new_run_folder(spark, "dump-load"), source_tz)
    return reports.event_timeline(*[clean[k] for k in schemas.STREAMS])
