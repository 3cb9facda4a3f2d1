"""Each job against independent DuckDB SQL over the same tables (sf0.01)."""

import duckdb
import pytest

from helpers import assert_same
from shopfloor.plans import jobs, oracle

TABLES = ["machine_catalog", "machine_events", "sensor_metrics", "quality_events", "console_logs"]

CASES = [
    ("conform_machine_events", jobs.run_conform_machine_events, oracle.CONFORMED_MACHINE_EVENTS, ["event_id", "machine_id", "ts"]),
    ("conform_sensor_metrics", jobs.run_conform_sensor_metrics, oracle.CONFORMED_SENSOR_METRICS, ["metric_id", "machine_id", "ts"]),
    ("conform_quality_events", jobs.run_conform_quality_events, oracle.CONFORMED_QUALITY_EVENTS, ["inspection_id", "machine_id", "ts"]),
    ("state_intervals", jobs.run_state_intervals, oracle.STATE_RUNS, ["machine_id", "start_ts"]),
    ("cycle_deltas", jobs.run_cycle_deltas, oracle.CYCLE_DELTAS, ["machine_id", "ts"]),
    ("oee_machine_shift", jobs.run_oee_machine_shift, oracle.OEE_BY_MACHINE_SHIFT, ["machine_id", "shift_start"]),
    ("sensor_rollup_1m", jobs.run_sensor_rollup_1m, oracle.SENSOR_ROLLUP_1M, ["machine_id", "window_start"]),
    ("sensor_rollup_5m", jobs.run_sensor_rollup_5m, oracle.SENSOR_ROLLUP_5M, ["machine_id", "window_start"]),
    ("sensor_rollup_1h", jobs.run_sensor_rollup_1h, oracle.SENSOR_ROLLUP_1H, ["machine_id", "window_start"]),
    ("machine_stats", jobs.run_machine_stats, oracle.MACHINE_STATS, ["machine_id"]),
    ("defect_breakdown", jobs.run_defect_breakdown, oracle.DEFECT_BREAKDOWN, ["defect_type"]),
    ("batch_quality", jobs.run_batch_quality, oracle.BATCH_QUALITY, ["machine_id", "batch_id"]),
    ("validate_events", jobs.run_validate_events, oracle.VALIDATION_REPORT, ["stream", "id", "machine_id", "timestamp", "ingested_at"]),
    ("catalog_load", jobs.run_catalog_load, oracle.CATALOG_DIMENSION, ["machine_id"]),
    ("catalog_shift_plan", jobs.run_catalog_shift_plan, oracle.SHIFT_PLAN, ["machine_id", "shift_no"]),
    ("latest_state", jobs.run_latest_state, oracle.LATEST_STATE, ["machine_id"]),
    ("time_in_state_hourly", jobs.run_time_in_state_hourly, oracle.TIME_IN_STATE_HOURLY, ["machine_id", "hour_start", "status"]),
    ("threshold_alerts", jobs.run_threshold_alerts, oracle.THRESHOLD_ALERTS, ["metric_id", "machine_id", "ts", "sensor"]),
    ("inspector_defects", jobs.run_inspector_defects, oracle.INSPECTOR_DEFECTS, ["inspector_id", "defect_type"]),
    ("sensor_state_asof", jobs.run_sensor_state_asof, oracle.SENSOR_STATE_ASOF, ["metric_id", "machine_id", "ts"]),
    ("inspection_context", jobs.run_inspection_context, oracle.INSPECTION_CONTEXT, ["inspection_id", "machine_id", "ts"]),
    ("wear_curve", jobs.run_wear_curve, oracle.WEAR_CURVE, ["machine_id", "start_ts"]),
    ("reliability_kpis", jobs.run_reliability_kpis, oracle.RELIABILITY_KPIS, ["machine_id"]),
    ("duplicate_report", jobs.run_duplicate_report, oracle.DUPLICATE_REPORT, ["stream", "id"]),
    ("event_timeline", jobs.run_event_timeline, oracle.EVENT_TIMELINE, ["stream", "id", "machine_id", "ts"]),
    ("transition_reasons", jobs.run_transition_reasons, oracle.TRANSITION_REASONS, ["event_id", "machine_id", "ts"]),
    ("transition_audit", jobs.run_transition_audit, oracle.TRANSITION_AUDIT, ["event_id", "machine_id", "ts"]),
    ("dwell_audit", jobs.run_dwell_audit, oracle.DWELL_AUDIT, ["machine_id", "start_ts"]),
    ("transition_matrix", jobs.run_transition_matrix, oracle.TRANSITION_MATRIX, ["from_status", "to_status"]),
    ("downtime_pareto", jobs.run_downtime_pareto, oracle.DOWNTIME_PARETO, ["machine_id", "rank"]),
    ("oee_hourly", jobs.run_oee_hourly, oracle.OEE_BY_MACHINE_HOUR, ["machine_id", "hour_start"]),
    ("fleet_summary", jobs.run_fleet_summary, oracle.FLEET_SUMMARY, ["machines"]),
    ("hourly_throughput", jobs.run_hourly_throughput, oracle.HOURLY_THROUGHPUT, ["machine_id", "hour_start"]),
    ("rolling_features", jobs.run_rolling_features, oracle.ROLLING_FEATURES, ["metric_id", "machine_id", "ts"]),
    ("maintenance_due", jobs.run_maintenance_due, oracle.MAINTENANCE_DUE, ["machine_id"]),
    ("alert_episodes", jobs.run_alert_episodes, oracle.ALERT_EPISODES, ["machine_id", "sensor", "start_ts"]),
    ("failure_labels", jobs.run_failure_labels, oracle.FAILURE_LABELS, ["metric_id", "machine_id", "ts"]),
    ("assign_shift", jobs.run_assign_shift, oracle.ASSIGN_SHIFT, ["metric_id", "machine_id", "ts"]),
    ("late_arrival_report", jobs.run_late_arrival_report, oracle.LATE_ARRIVAL_REPORT, ["stream", "hour_start"]),
    ("data_quality_scorecard", jobs.run_data_quality_scorecard, oracle.DATA_QUALITY_SCORECARD, ["stream", "machine_id"]),
    ("energy_by_state", jobs.run_energy_by_state, oracle.ENERGY_BY_STATE, ["machine_id", "shift_start", "status"]),
    ("rule_fault_flags", jobs.run_rule_fault_flags, oracle.RULE_FAULT_FLAGS, ["metric_id", "machine_id", "ts"]),
    ("fault_episodes", jobs.run_fault_episodes, oracle.FAULT_EPISODES, ["machine_id", "fault_type", "start_ts"]),
    ("outlier_scores", jobs.run_outlier_scores, oracle.OUTLIER_SCORES, ["metric_id", "machine_id", "ts"]),
    ("console_log_parse", jobs.run_console_log_parse, oracle.CONSOLE_LOG_PARSE, ["run_id", "line_no"]),
    ("log_fault_labels", jobs.run_log_fault_labels, oracle.LOG_FAULT_LABELS, ["run_id", "start_line"]),
    ("log_labelled_readings", jobs.run_log_labelled_readings, oracle.LOG_LABELLED_READINGS, ["run_id", "line_no"]),
    ("oee_rollup", jobs.run_oee_rollup, oracle.OEE_ROLLUP, ["level", "group_value", "shift_start"]),
    ("daily_line_report", jobs.run_daily_line_report, oracle.DAILY_LINE_REPORT, ["line", "day"]),
    ("enrich_specs", jobs.run_enrich_specs, oracle.ENRICH_SPECS, ["metric_id", "machine_id", "ts"]),
    ("defect_rate_by_wear", jobs.run_defect_rate_by_wear, oracle.DEFECT_RATE_BY_WEAR, ["decile"]),
    ("fault_quality_impact", jobs.run_fault_quality_impact, oracle.FAULT_QUALITY_IMPACT, ["in_fault"]),
    ("shift_handover_report", jobs.run_shift_handover_report, oracle.SHIFT_HANDOVER_REPORT, ["machine_id", "shift_start"]),
    ("machine_health_snapshot", jobs.run_machine_health_snapshot, oracle.MACHINE_HEALTH_SNAPSHOT, ["machine_id"]),
    ("envelope_check", jobs.run_envelope_check, oracle.ENVELOPE_CHECK, ["metric_id", "machine_id", "ts", "sensor"]),
    ("degradation_trend", jobs.run_degradation_trend, oracle.DEGRADATION_TREND, ["machine_id"]),
    ("telemetry_batch_ingest", jobs.run_telemetry_batch_ingest, oracle.BATCH_INGEST_COUNTS, ["stream", "event_date"]),
    ("oee_loss_seconds", jobs.run_oee_loss_seconds, oracle.OEE_LOSS_SECONDS, ["machine_id", "shift_start"]),
    ("counter_gap_report", jobs.run_counter_gap_report, oracle.COUNTER_GAP_REPORT, ["machine_id", "start_ts"]),
    ("concurrent_failures", jobs.run_concurrent_failures, oracle.CONCURRENT_FAILURES, ["level", "group_value", "failed"]),
    ("daily_state_carry", jobs.run_daily_state_carry, oracle.DAILY_STATE_CARRY, ["machine_id", "event_date"]),
    ("failure_review", jobs.run_failure_review, oracle.FAILURE_REVIEW, ["machine_id", "start_ts"]),
    ("warning_signals", jobs.run_warning_signals, oracle.WARNING_SIGNALS, ["signal", "level"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, duck, name, job, sql, key):
    root, con = duck
    got = job(spark, root).toPandas()
    want = con.execute(sql).df()
    want = want[list(got.columns)] if set(got.columns) == set(want.columns) else want
    assert_same(got, want, key)
