"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
landed tables registered as views under their names. Tests run both and
compare; the SQL is written independently of the DataFrame code, as plain
window and aggregate queries over whole tables."""

from __future__ import annotations

_TS = r"""CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.(\d{3}|\d{6})Z$')
          THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%fZ') END"""

_STATES = "('idle','warmup','running','setup','planned_downtime','unplanned_downtime','maintenance','maintance','cooldown')"


def _norm(c: str) -> str:
    return f"CASE WHEN lower(trim({c})) = 'maintance' THEN 'maintenance' ELSE lower(trim({c})) END"


_ME_CTE = f"""
me_raw AS (SELECT *, {_TS} AS ts FROM machine_events),
me_ok AS (
  SELECT event_id, machine_id, ts, event_type, {_norm('status')} AS status,
         {_norm('previous_status')} AS previous_status, cycle_count, shift, operator_id, reason, ingested_at
  FROM me_raw
  WHERE coalesce(trim(machine_id), '') <> '' AND ts IS NOT NULL AND coalesce(starts_with(event_id, 'evt-'), false)
    AND coalesce(event_type IN ('status_change', 'cycle_complete', 'alert'), false)
    AND coalesce(lower(trim(status)) IN {_STATES}, false)
    AND (previous_status IS NULL OR lower(trim(previous_status)) IN {_STATES})
),
me AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, machine_id, ts
      ORDER BY ingested_at, event_type NULLS FIRST, status NULLS FIRST, previous_status NULLS FIRST,
               cycle_count NULLS FIRST, shift NULLS FIRST, operator_id NULLS FIRST, reason NULLS FIRST) AS rn
    FROM me_ok) WHERE rn = 1
)"""

_SM_CTE = f"""
sm_raw AS (SELECT *, {_TS} AS ts FROM sensor_metrics),
sm AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT metric_id, machine_id, ts, temperature, vibration, speed_rpm, pressure, power_consumption, operating_hours, ingested_at,
           row_number() OVER (PARTITION BY metric_id, machine_id, ts
             ORDER BY ingested_at, temperature NULLS FIRST, vibration NULLS FIRST, speed_rpm NULLS FIRST, pressure NULLS FIRST,
                      power_consumption NULLS FIRST, operating_hours NULLS FIRST) AS rn
    FROM sm_raw
    WHERE coalesce(trim(machine_id), '') <> '' AND ts IS NOT NULL AND coalesce(starts_with(metric_id, 'met_'), false)
  ) WHERE rn = 1
)"""

_QE_CTE = f"""
qe_raw AS (SELECT *, {_TS} AS ts, lower(trim(result)) AS r FROM quality_events),
qe AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT inspection_id, machine_id, ts, cycle_count, r AS result, defect_type, defect_severity, inspector_id, batch_id, ingested_at,
           row_number() OVER (PARTITION BY inspection_id, machine_id, ts
             ORDER BY ingested_at, cycle_count NULLS FIRST, r NULLS FIRST, defect_type NULLS FIRST, defect_severity NULLS FIRST,
                      inspector_id NULLS FIRST, batch_id NULLS FIRST) AS rn
    FROM qe_raw
    WHERE coalesce(trim(machine_id), '') <> '' AND ts IS NOT NULL AND coalesce(starts_with(inspection_id, 'qlt_'), false)
      AND coalesce(r IN ('ok', 'nok'), false)
      AND (defect_severity IS NULL OR defect_severity BETWEEN 1 AND 5)
      AND NOT (r = 'ok' AND (defect_type IS NOT NULL OR defect_severity IS NOT NULL))
      AND NOT (r = 'nok' AND (defect_type IS NULL OR defect_severity IS NULL))
  ) WHERE rn = 1
)"""

CONFORMED_MACHINE_EVENTS = f"WITH {_ME_CTE} SELECT * FROM me"
CONFORMED_SENSOR_METRICS = f"WITH {_SM_CTE} SELECT * FROM sm"
CONFORMED_QUALITY_EVENTS = f"WITH {_QE_CTE} SELECT * FROM qe"

_AS_OF = "TIMESTAMP '2026-03-03 16:00:00'"

_RUNS_CTE = f"""
inst AS (
  SELECT machine_id, ts, arg_max(status, event_id) AS status, arg_max(reason, event_id) AS reason
  FROM me WHERE ts <= {_AS_OF} GROUP BY machine_id, ts
),
chg AS (
  SELECT *, lag(status) OVER (PARTITION BY machine_id ORDER BY ts) AS prev FROM inst
),
starts AS (
  SELECT machine_id, status, ts AS start_ts, reason,
         coalesce(lead(ts) OVER (PARTITION BY machine_id ORDER BY ts), {_AS_OF}) AS end_ts
  FROM chg WHERE prev IS NULL OR prev <> status
),
runs AS (
  SELECT machine_id, status, start_ts, end_ts, epoch_us(end_ts - start_ts) / 1e6 AS duration_s, reason,
         end_ts = {_AS_OF} AS is_open
  FROM starts WHERE end_ts > start_ts
)"""

STATE_RUNS = f"WITH {_ME_CTE}, {_RUNS_CTE} SELECT * FROM runs"

_CYCLES_CTE = """
obs AS (
  SELECT machine_id, ts, max(cycle_count) AS cycle_count FROM (
    SELECT machine_id, ts, cycle_count FROM me UNION ALL SELECT machine_id, ts, cycle_count FROM qe
  ) GROUP BY machine_id, ts
),
cyc AS (
  SELECT machine_id, ts, cycle_count,
         CASE WHEN prev IS NULL THEN 0 WHEN cycle_count - prev < 0 THEN cycle_count ELSE cycle_count - prev END AS cycles,
         coalesce(cycle_count - prev < 0, false) AS is_restart
  FROM (SELECT *, lag(cycle_count) OVER (PARTITION BY machine_id ORDER BY ts) AS prev FROM obs)
)"""

CYCLE_DELTAS = f"WITH {_ME_CTE}, {_QE_CTE}, {_CYCLES_CTE} SELECT * FROM cyc"

_SHIFT = "(TIMESTAMP '1970-01-01 06:00:00' + INTERVAL (floor((epoch({c}) - 21600) / 28800) * 28800) SECOND)"

OEE_BY_MACHINE_SHIFT = f"""
WITH {_ME_CTE}, {_QE_CTE}, {_RUNS_CTE}, {_CYCLES_CTE},
shifts AS (
  SELECT r.*, s.shift_start FROM runs r,
  LATERAL (SELECT unnest(generate_series(
      {_SHIFT.format(c='r.start_ts')},
      {_SHIFT.format(c="(r.end_ts - INTERVAL 1 MICROSECOND)")},
      INTERVAL 8 HOUR)) AS shift_start) s
),
pieces AS (
  SELECT machine_id, status, shift_start,
         epoch_us(least(end_ts, shift_start + INTERVAL 8 HOUR) - greatest(start_ts, shift_start)) AS us
  FROM shifts
),
t AS (
  SELECT machine_id, shift_start, sum(us) AS obs, sum(CASE WHEN status = 'running' THEN us ELSE 0 END) AS run,
         sum(CASE WHEN status NOT IN ('planned_downtime', 'maintenance') THEN us ELSE 0 END) AS plan
  FROM pieces GROUP BY ALL HAVING sum(us) > 0
),
c AS (SELECT machine_id, {_SHIFT.format(c='ts')} AS shift_start, sum(cycles) AS cycles FROM cyc GROUP BY ALL),
i AS (SELECT machine_id, {_SHIFT.format(c='ts')} AS shift_start, count(*) AS inspected, count_if(result = 'ok') AS ok FROM qe GROUP BY ALL),
x AS (
  SELECT t.machine_id, t.shift_start, obs / 1e6 AS observed_s, run / 1e6 AS run_s, plan / 1e6 AS planned_s,
         coalesce(c.cycles, 0)::BIGINT AS cycles, coalesce(c.cycles, 0) * k.specs.cycle_time AS ideal_s,
         coalesce(i.ok, 0)::BIGINT AS ok, coalesce(i.inspected, 0)::BIGINT AS inspected
  FROM t JOIN machine_catalog k ON k.id = t.machine_id
  LEFT JOIN c USING (machine_id, shift_start) LEFT JOIN i USING (machine_id, shift_start)
)
SELECT machine_id, shift_start,
       CASE hour(shift_start) WHEN 6 THEN 1 WHEN 14 THEN 2 ELSE 3 END AS shift_no,
       observed_s, run_s, planned_s, cycles, ideal_s, ok, inspected,
       CASE WHEN planned_s > 0 THEN run_s / planned_s END AS availability,
       CASE WHEN run_s > 0 THEN ideal_s / run_s END AS performance,
       CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END AS quality,
       CASE WHEN planned_s > 0 AND run_s = 0 THEN 0.0
            ELSE (CASE WHEN planned_s > 0 THEN run_s / planned_s END) * (CASE WHEN run_s > 0 THEN ideal_s / run_s END)
                 * (CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END) END AS oee
FROM x
"""


def _rollup(width_s: int) -> str:
    stats = ", ".join(
        f"min({c}::DOUBLE) AS {c}_min, max({c}::DOUBLE) AS {c}_max, avg({c}::DOUBLE) AS {c}_avg, stddev_samp({c}::DOUBLE) AS {c}_std"
        for c in ["temperature", "vibration", "speed_rpm", "pressure", "power_consumption"]
    )
    start = f"make_timestamp((epoch_us(ts) // {width_s * 1_000_000}) * {width_s * 1_000_000})"
    return f"""WITH {_SM_CTE}
SELECT machine_id, {start} AS window_start, {start} + INTERVAL {width_s} SECOND AS window_end, count(*) AS readings, {stats}
FROM sm GROUP BY machine_id, {start}"""


SENSOR_ROLLUP_1M = _rollup(60)
SENSOR_ROLLUP_5M = _rollup(300)
SENSOR_ROLLUP_1H = _rollup(3600)

MACHINE_STATS = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_QE_CTE}, {_CYCLES_CTE},
st AS (SELECT machine_id, arg_max(status, (ts, event_id)) AS current_state FROM me GROUP BY machine_id),
tc AS (SELECT machine_id, sum(cycles) + arg_min(cycle_count, ts) AS total_cycles FROM cyc GROUP BY machine_id),
p AS (SELECT machine_id, count_if(result = 'ok') AS good, count_if(result = 'nok') AS bad FROM qe GROUP BY machine_id),
h AS (
  SELECT machine_id, arg_max(operating_hours, (ts, metric_id)) AS hours FROM sm
  WHERE NOT coalesce(temperature = 0 AND vibration = 0 AND speed_rpm = 0 AND pressure = 0 AND power_consumption = 0
                     AND operating_hours = 0, false)
  GROUP BY machine_id
)
SELECT k.id AS machine_id, coalesce(st.current_state, 'idle') AS current_state, coalesce(tc.total_cycles, 0)::BIGINT AS total_cycles,
       coalesce(p.good, 0)::BIGINT AS good_parts, coalesce(p.bad, 0)::BIGINT AS bad_parts,
       CASE WHEN coalesce(p.good, 0) + coalesce(p.bad, 0) = 0 THEN 100.0
            ELSE round(100.0 * p.good / (p.good + p.bad), 2) END AS quality_rate,
       round(coalesce(h.hours, 0.0), 2) AS operating_hours,
       round(100.0 * least(1.0, coalesce(h.hours, 0.0) / 168.0), 2) AS wear_factor
FROM machine_catalog k LEFT JOIN st ON st.machine_id = k.id LEFT JOIN tc ON tc.machine_id = k.id
LEFT JOIN p ON p.machine_id = k.id LEFT JOIN h ON h.machine_id = k.id
"""

DEFECT_BREAKDOWN = f"""
WITH {_QE_CTE}
SELECT defect_type, count(*) AS defects,
       count_if(defect_severity = 1) AS sev_1, count_if(defect_severity = 2) AS sev_2, count_if(defect_severity = 3) AS sev_3,
       count_if(defect_severity = 4) AS sev_4, count_if(defect_severity = 5) AS sev_5,
       count(*) / (SELECT count(*) FROM qe) AS share_of_inspected
FROM qe WHERE result = 'nok' GROUP BY defect_type
"""

BATCH_QUALITY = f"""
WITH {_QE_CTE}
SELECT machine_id, batch_id, count(*) AS inspected, count_if(result = 'ok') AS ok, count_if(result = 'ok') / count(*) AS yield,
       count(DISTINCT inspector_id) AS inspectors, min(ts) AS first_ts, max(ts) AS last_ts,
       count_if(result = 'ok') / count(*) < 0.9 AS warning
FROM qe GROUP BY machine_id, batch_id
"""

_CODES = r"""
  CASE WHEN coalesce(trim(machine_id), '') = '' THEN 'empty_machine_id' END,
  CASE WHEN {ts} IS NULL THEN 'bad_timestamp' END,
  CASE WHEN NOT coalesce(starts_with({id}, '{prefix}'), false) THEN 'bad_id_prefix' END"""

VALIDATION_REPORT = f"""
WITH m AS (SELECT *, {_TS} AS ts FROM machine_events),
s AS (SELECT *, {_TS} AS ts FROM sensor_metrics),
q AS (SELECT *, {_TS} AS ts, lower(trim(result)) AS r FROM quality_events),
v AS (
  SELECT 'machine_events' AS stream, event_id AS id, machine_id, timestamp, ingested_at,
         list_filter([{_CODES.format(ts='ts', id='event_id', prefix='evt-')},
           CASE WHEN NOT coalesce(event_type IN ('status_change', 'cycle_complete', 'alert'), false) THEN 'unknown_event_type' END,
           CASE WHEN NOT coalesce(lower(trim(status)) IN {_STATES}, false)
                  OR (previous_status IS NOT NULL AND lower(trim(previous_status)) NOT IN {_STATES}) THEN 'unknown_status' END],
           lambda x: x IS NOT NULL) AS violations
  FROM m
  UNION ALL
  SELECT 'sensor_metrics', metric_id, machine_id, timestamp, ingested_at,
         list_filter([{_CODES.format(ts='ts', id='metric_id', prefix='met_')}], lambda x: x IS NOT NULL)
  FROM s
  UNION ALL
  SELECT 'quality_events', inspection_id, machine_id, timestamp, ingested_at,
         list_filter([{_CODES.format(ts='ts', id='inspection_id', prefix='qlt_')},
           CASE WHEN NOT coalesce(r IN ('ok', 'nok'), false) THEN 'unknown_result' END,
           CASE WHEN defect_severity IS NOT NULL AND defect_severity NOT BETWEEN 1 AND 5 THEN 'bad_severity' END,
           CASE WHEN r = 'ok' AND (defect_type IS NOT NULL OR defect_severity IS NOT NULL) THEN 'defect_on_ok' END,
           CASE WHEN r = 'nok' AND (defect_type IS NULL OR defect_severity IS NULL) THEN 'missing_defect' END],
           lambda x: x IS NOT NULL)
  FROM q
)
SELECT * FROM v WHERE len(violations) > 0
"""

CATALOG_DIMENSION = """
SELECT id AS machine_id, trim(name) AS name, upper(trim(type)) AS machine_type, location AS line,
       coalesce(specs.max_temperature, 85.0) AS max_temperature, coalesce(specs.optimal_temperature, 65.0) AS optimal_temperature,
       coalesce(specs.max_vibration, 5.0) AS max_vibration, coalesce(specs.optimal_vibration, 1.5) AS optimal_vibration,
       specs.max_rpm AS max_rpm, specs.optimal_rpm AS optimal_rpm,
       coalesce(specs.max_pressure, 8.0) AS max_pressure, coalesce(specs.optimal_pressure, 6.5) AS optimal_pressure,
       specs.cycle_time AS cycle_time, specs.optimal_rpm AS rated_speed,
       reliability.base_uptime AS base_uptime, reliability.mtbf_hours AS mtbf_hours, reliability.mttr_hours AS mttr_hours,
       coalesce(reliability.failure_injection_rate, 0.05) AS failure_injection_rate,
       degradation.temperature_increase_rate AS temperature_increase_rate,
       degradation.vibration_increase_rate AS vibration_increase_rate,
       degradation.quality_degradation_rate AS quality_degradation_rate,
       'operator_' || id AS operator_id, 'day' AS shift, coalesce(len(shift_schedule), 0)::INT AS shift_count
FROM machine_catalog
"""

SHIFT_PLAN = """
SELECT id AS machine_id, (i + 1)::INT AS shift_no,
       (split_part(s.start, ':', 1)::INT * 60 + split_part(s.start, ':', 2)::INT) AS start_minute,
       (split_part(s."end", ':', 1)::INT * 60 + split_part(s."end", ':', 2)::INT) AS end_minute,
       s.efficiency AS efficiency,
       (split_part(s."end", ':', 1)::INT * 60 + split_part(s."end", ':', 2)::INT)
         <= (split_part(s.start, ':', 1)::INT * 60 + split_part(s.start, ':', 2)::INT) AS crosses_midnight
FROM (SELECT id, unnest(shift_schedule) AS s, unnest(range(len(shift_schedule))) AS i FROM machine_catalog)
"""

LATEST_STATE = f"""
WITH {_ME_CTE}, {_RUNS_CTE}
SELECT me.machine_id, arg_max(status, (ts, event_id)) AS status, max(ts) AS last_ts, arg_max(event_id, (ts, event_id)) AS event_id,
       (SELECT max(start_ts) FROM runs r WHERE r.machine_id = me.machine_id) AS status_since
FROM me GROUP BY me.machine_id
"""

TIME_IN_STATE_HOURLY = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
h AS (
  SELECT r.*, unnest(generate_series(date_trunc('hour', r.start_ts), date_trunc('hour', r.end_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM runs r
)
SELECT machine_id, hour_start, status,
       sum(epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR) - greatest(start_ts, hour_start))) / 1e6 AS seconds
FROM h GROUP BY ALL HAVING seconds > 0
"""

THRESHOLD_ALERTS = f"""
WITH {_SM_CTE},
k AS ({CATALOG_DIMENSION}),
x AS (
  SELECT sm.metric_id, sm.machine_id, sm.ts, 'temperature' AS sensor, temperature AS value, k.max_temperature AS "limit",
         CASE WHEN temperature > k.max_temperature THEN 'critical' WHEN temperature >= 0.85 * k.max_temperature THEN 'warning' END AS level
  FROM sm JOIN k USING (machine_id)
  UNION ALL
  SELECT sm.metric_id, sm.machine_id, sm.ts, 'vibration', vibration, k.max_vibration,
         CASE WHEN vibration > k.max_vibration THEN 'critical' WHEN vibration >= 0.80 * k.max_vibration THEN 'warning' END
  FROM sm JOIN k USING (machine_id)
)
SELECT metric_id, machine_id, ts, sensor, value, "limit", value / "limit" AS ratio, level FROM x WHERE level IS NOT NULL
"""

INSPECTOR_DEFECTS = f"""
WITH {_QE_CTE},
tot AS (SELECT inspector_id, count(*) AS inspections FROM qe GROUP BY inspector_id)
SELECT q.inspector_id, q.defect_type, t.inspections, count(*) AS defects, count(*) / t.inspections AS rate,
       avg(q.defect_severity) AS mean_severity
FROM qe q JOIN tot t ON t.inspector_id IS NOT DISTINCT FROM q.inspector_id
WHERE q.result = 'nok' GROUP BY q.inspector_id, q.defect_type, t.inspections
UNION ALL
SELECT t.inspector_id, NULL, t.inspections, coalesce(n.defects, 0), coalesce(n.defects, 0) / t.inspections, n.mean_severity
FROM tot t LEFT JOIN (
  SELECT inspector_id, count(*) AS defects, avg(defect_severity) AS mean_severity FROM qe WHERE result = 'nok' GROUP BY inspector_id
) n ON n.inspector_id IS NOT DISTINCT FROM t.inspector_id
"""

SENSOR_STATE_ASOF = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_RUNS_CTE}
SELECT sm.metric_id, sm.machine_id, sm.ts,
       (SELECT arg_max(status, (ts, event_id)) FROM me WHERE me.machine_id = sm.machine_id AND me.ts <= sm.ts) AS status,
       (SELECT arg_max(event_id, (ts, event_id)) FROM me WHERE me.machine_id = sm.machine_id AND me.ts <= sm.ts) AS event_id,
       (SELECT max(start_ts) FROM runs r WHERE r.machine_id = sm.machine_id AND r.start_ts <= sm.ts) AS status_since
FROM sm
"""

INSPECTION_CONTEXT = f"""
WITH {_QE_CTE}, {_SM_CTE},
ok AS (SELECT * FROM sm WHERE NOT coalesce(temperature = 0 AND vibration = 0 AND speed_rpm = 0 AND pressure = 0
                                           AND power_consumption = 0 AND operating_hours = 0, false)),
c AS (
  SELECT qe.inspection_id, qe.machine_id, qe.ts, qe.result,
         (SELECT max_by(struct_pack(reading_ts := ok.ts, metric_id := ok.metric_id, temperature := ok.temperature,
                                    vibration := ok.vibration, operating_hours := ok.operating_hours), (ok.ts, ok.metric_id))
          FROM ok WHERE ok.machine_id = qe.machine_id AND ok.ts <= qe.ts) AS r
  FROM qe
),
d AS (SELECT *, CASE WHEN epoch_us(ts - r.reading_ts) <= 600000000 THEN r END AS k FROM c)
SELECT inspection_id, machine_id, ts, result, k.reading_ts AS reading_ts, k.metric_id AS metric_id, k.temperature AS temperature,
       k.vibration AS vibration, k.operating_hours AS operating_hours, CASE WHEN k.operating_hours IS NOT NULL THEN least(1.0, k.operating_hours / 168.0) END AS wear
FROM d
"""

WEAR_CURVE = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
c AS (
  SELECT *, sum(CASE WHEN status = 'running' THEN epoch_us(end_ts - start_ts) ELSE 0 END)
              OVER (PARTITION BY machine_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM runs
),
b AS (
  SELECT *, last_value(CASE WHEN status = 'maintenance' THEN cum END IGNORE NULLS)
              OVER (PARTITION BY machine_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base
  FROM c
)
SELECT machine_id, start_ts, status, (cum - coalesce(base, 0)) / 3.6e9 AS running_h,
       least(1.0, (cum - coalesce(base, 0)) / 3.6e9 / 168.0) AS wear, base IS NOT NULL AS since_maintenance
FROM b
"""

RELIABILITY_KPIS = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
k AS ({CATALOG_DIMENSION}),
p AS (SELECT *, lag(status) OVER (PARTITION BY machine_id ORDER BY start_ts) AS prev FROM runs),
g AS (
  SELECT machine_id, count_if(status = 'unplanned_downtime' AND prev = 'running') AS failures,
         sum(CASE WHEN status = 'running' THEN duration_s ELSE 0 END) / 3600.0 AS running_h,
         avg(CASE WHEN status = 'unplanned_downtime' AND NOT is_open THEN duration_s END) / 3600.0 AS mttr_h,
         sum(CASE WHEN status = 'running' THEN duration_s ELSE 0 END) / sum(duration_s) AS uptime
  FROM p GROUP BY machine_id
)
SELECT g.machine_id, failures, running_h, CASE WHEN failures > 0 THEN running_h / failures END AS mtbf_h, mttr_h, uptime,
       k.mtbf_hours AS mtbf_target_h, k.mttr_hours AS mttr_target_h, k.base_uptime
FROM g LEFT JOIN k USING (machine_id)
"""

DUPLICATE_REPORT = """
SELECT 'machine_events' AS stream, event_id AS id, count(*) AS copies,
       count(DISTINCT (coalesce(machine_id, chr(0)), coalesce(timestamp, chr(0)))) AS messages,
       count(*) - count(DISTINCT machine_events) AS exact_copies
FROM machine_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'sensor_metrics', metric_id, count(*), count(DISTINCT (coalesce(machine_id, chr(0)), coalesce(timestamp, chr(0)))),
       count(*) - count(DISTINCT sensor_metrics)
FROM sensor_metrics GROUP BY metric_id HAVING count(*) > 1
UNION ALL
SELECT 'quality_events', inspection_id, count(*), count(DISTINCT (coalesce(machine_id, chr(0)), coalesce(timestamp, chr(0)))),
       count(*) - count(DISTINCT quality_events)
FROM quality_events GROUP BY inspection_id HAVING count(*) > 1
"""

EVENT_TIMELINE = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_QE_CTE}
SELECT 'machine_events' AS stream, event_id AS id, machine_id, ts, event_type AS kind, status, cycle_count, NULL::VARCHAR AS result,
       NULL::DOUBLE AS temperature, NULL::DOUBLE AS vibration, NULL::INT AS speed_rpm, NULL::DOUBLE AS pressure, NULL::DOUBLE AS power_consumption
FROM me
UNION ALL
SELECT 'sensor_metrics', metric_id, machine_id, ts, 'reading', NULL, NULL, NULL, temperature, vibration, speed_rpm, pressure, power_consumption FROM sm
UNION ALL
SELECT 'quality_events', inspection_id, machine_id, ts, 'inspection', NULL, cycle_count, result, NULL, NULL, NULL, NULL, NULL FROM qe
"""


TRANSITION_REASONS = f"""
WITH {_ME_CTE},
f AS (
  SELECT event_id, machine_id, ts, reason,
         CASE WHEN reason IS NOT NULL THEN reason
              WHEN event_type = 'cycle_complete' THEN 'Cycle ' || cycle_count || ' completed'
              WHEN event_type = 'status_change' AND previous_status IS NOT NULL THEN
                CASE previous_status || '>' || status
                  WHEN 'idle>warmup' THEN 'Starting production shift'
                  WHEN 'warmup>running' THEN 'Machine ready for production'
                  WHEN 'running>setup' THEN 'Tool change required'
                  WHEN 'running>planned_downtime' THEN 'Scheduled break'
                  WHEN 'running>unplanned_downtime' THEN 'Unexpected failure'
                  WHEN 'running>maintenance' THEN 'Preventive maintenance'
                  WHEN 'running>cooldown' THEN 'End of shift'
                  WHEN 'setup>running' THEN 'Setup completed'
                  WHEN 'planned_downtime>warmup' THEN 'Resuming production'
                  WHEN 'unplanned_downtime>maintenance' THEN 'Repair needed'
                  WHEN 'unplanned_downtime>warmup' THEN 'Issue resolved'
                  WHEN 'maintenance>warmup' THEN 'Maintenance completed'
                  WHEN 'cooldown>idle' THEN 'Machine stopped'
                  ELSE 'Transition from ' || previous_status || ' to ' || status END
         END AS reason_filled
  FROM me
)
SELECT event_id, machine_id, ts, reason_filled, reason IS NULL AND reason_filled IS NOT NULL AS filled FROM f
"""

# Legal edges of the state graph and the automatic (dwell-expiry) ones, as 'from>to'.
_LEGAL = (
    "'idle>warmup', 'idle>maintenance', 'warmup>running', 'warmup>unplanned_downtime', 'running>setup', "
    "'running>planned_downtime', 'running>unplanned_downtime', 'running>maintenance', 'running>cooldown', "
    "'setup>running', 'setup>unplanned_downtime', 'planned_downtime>warmup', 'unplanned_downtime>maintenance', "
    "'unplanned_downtime>warmup', 'maintenance>warmup', 'cooldown>idle'"
)
_AUTO = "'idle>warmup', 'warmup>running', 'setup>running', 'planned_downtime>warmup', 'maintenance>warmup', 'cooldown>idle'"

TRANSITION_AUDIT = f"""
WITH {_ME_CTE},
p AS (SELECT *, lag(status) OVER (PARTITION BY machine_id ORDER BY ts, event_id) AS last_status FROM me)
SELECT event_id, machine_id, ts, previous_status, status,
       coalesce(previous_status || '>' || status IN ({_LEGAL}), false) AS edge_legal,
       CASE WHEN last_status IS NOT NULL AND last_status IS DISTINCT FROM previous_status THEN 'gap'
            WHEN coalesce(previous_status || '>' || status IN ({_LEGAL}), false) THEN 'legal' ELSE 'illegal' END AS verdict,
       coalesce(previous_status || '>' || status IN ({_AUTO}), false) AS automatic
FROM p WHERE event_type = 'status_change'
"""

DWELL_AUDIT = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
prof(status, lo, hi) AS (VALUES ('idle', 5, 15), ('warmup', 10, 20), ('running', 30, 120), ('setup', 15, 30),
  ('planned_downtime', 20, 40), ('unplanned_downtime', 25, 60), ('maintenance', 40, 80), ('cooldown', 10, 20))
SELECT machine_id, start_ts, runs.status, duration_s,
       CASE WHEN duration_s < lo THEN 'short' WHEN duration_s > hi + 5 THEN 'overrun' ELSE 'normal' END AS verdict,
       CASE WHEN hi = 0 THEN 0.0 ELSE least(1.0, duration_s / hi) END AS progress
FROM runs JOIN prof USING (status) WHERE NOT is_open
"""

TRANSITION_MATRIX = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
pairs AS (SELECT status AS from_status, lead(status) OVER (PARTITION BY machine_id ORDER BY start_ts) AS to_status FROM runs),
c AS (SELECT from_status, to_status, count(*) AS transitions FROM pairs WHERE to_status IS NOT NULL GROUP BY ALL),
h AS (SELECT status AS from_status, sum(duration_s) / 3600.0 AS hours FROM runs GROUP BY ALL)
SELECT c.from_status, to_status, transitions, transitions / sum(transitions) OVER (PARTITION BY c.from_status) AS share,
       transitions / h.hours AS rate_per_hour
FROM c JOIN h USING (from_status)
"""

DOWNTIME_PARETO = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
s AS (
  SELECT machine_id, coalesce(trim(split_part(reason, ': ', 1)), '(none)') AS reason, duration_s FROM runs
  WHERE status IN ('setup', 'planned_downtime', 'unplanned_downtime', 'maintenance')
),
g AS (SELECT machine_id, reason, count(*) AS stops, sum(duration_s) AS lost_s FROM s GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY lost_s DESC, reason) AS rank,
         sum(lost_s) OVER (PARTITION BY machine_id ORDER BY lost_s DESC, reason ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(lost_s) OVER (PARTITION BY machine_id) AS tot
  FROM g
)
SELECT machine_id, rank::INT AS rank, reason, stops, lost_s, cum / tot AS cumulative_share FROM r WHERE rank <= 3
"""

_HOUR_OEE = OEE_BY_MACHINE_SHIFT.replace(_SHIFT.format(c="r.start_ts"), "date_trunc('hour', r.start_ts)")
_HOUR_OEE = _HOUR_OEE.replace(_SHIFT.format(c="(r.end_ts - INTERVAL 1 MICROSECOND)"), "date_trunc('hour', r.end_ts - INTERVAL 1 MICROSECOND)")
_HOUR_OEE = _HOUR_OEE.replace(_SHIFT.format(c="ts"), "date_trunc('hour', ts)").replace("INTERVAL 8 HOUR", "INTERVAL 1 HOUR")
_HOUR_OEE = _HOUR_OEE.replace("CASE hour(shift_start) WHEN 6 THEN 1 WHEN 14 THEN 2 ELSE 3 END AS shift_no,", "")
OEE_BY_MACHINE_HOUR = f"SELECT * RENAME (shift_start AS hour_start) FROM ({_HOUR_OEE})"

FLEET_SUMMARY = f"""
SELECT count(*) AS machines, sum(total_cycles)::BIGINT AS total_cycles, (sum(good_parts) + sum(bad_parts))::BIGINT AS inspected,
       sum(good_parts)::BIGINT AS good_parts, sum(bad_parts)::BIGINT AS bad_parts,
       CASE WHEN sum(good_parts) + sum(bad_parts) = 0 THEN 0.0
            ELSE round(100.0 * sum(good_parts) / (sum(good_parts) + sum(bad_parts)), 2) END AS quality_rate
FROM ({MACHINE_STATS})
"""

HOURLY_THROUGHPUT = f"""
WITH {_ME_CTE}, {_QE_CTE}, {_RUNS_CTE}, {_CYCLES_CTE},
h AS (
  SELECT r.*, unnest(generate_series(date_trunc('hour', r.start_ts), date_trunc('hour', r.end_ts - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM runs r WHERE status = 'running'
),
r AS (
  SELECT machine_id, hour_start, sum(epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR) - greatest(start_ts, hour_start))) / 1e6 AS run_s
  FROM h GROUP BY ALL HAVING run_s > 0
),
c AS (SELECT machine_id, date_trunc('hour', ts) AS hour_start, sum(cycles) AS cycles FROM cyc GROUP BY ALL),
x AS (SELECT * FROM c FULL JOIN r USING (machine_id, hour_start))
SELECT x.machine_id, hour_start, coalesce(cycles, 0)::BIGINT AS cycles, coalesce(run_s, 0.0) AS run_s,
       coalesce(run_s, 0.0) / k.specs.cycle_time AS ideal_cycles
FROM x LEFT JOIN machine_catalog k ON k.id = x.machine_id
"""

ROLLING_FEATURES = f"""
WITH {_SM_CTE}
SELECT metric_id, machine_id, ts,
       avg(temperature) OVER w5 AS temp_mean_5m, stddev_samp(temperature) OVER w5 AS temp_std_5m,
       avg(vibration) OVER w5 AS vib_mean_5m, stddev_samp(vibration) OVER w5 AS vib_std_5m,
       avg(temperature) OVER w60 AS temp_mean_1h, avg(vibration) OVER w60 AS vib_mean_1h, avg(power_consumption) OVER w60 AS power_mean_1h,
       temperature - lag(temperature) OVER wl AS temp_delta, vibration - lag(vibration) OVER wl AS vib_delta
FROM sm
WINDOW w5 AS (PARTITION BY machine_id ORDER BY epoch_us(ts) RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW),
       w60 AS (PARTITION BY machine_id ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW),
       wl AS (PARTITION BY machine_id ORDER BY ts, metric_id)
"""

MAINTENANCE_DUE = f"""
WITH {_SM_CTE},
r AS (
  SELECT machine_id, ts, metric_id, operating_hours,
         lag(operating_hours) OVER (PARTITION BY machine_id ORDER BY ts, metric_id) AS prev
  FROM sm
  WHERE operating_hours IS NOT NULL AND NOT coalesce(temperature = 0 AND vibration = 0 AND speed_rpm = 0 AND pressure = 0
                                                     AND power_consumption = 0 AND operating_hours = 0, false)
),
seg AS (SELECT machine_id, max((ts, metric_id)) FILTER (WHERE prev IS NULL OR operating_hours < prev) AS s,
               arg_max(operating_hours, (ts, metric_id)) AS latest FROM r GROUP BY machine_id),
cr AS (SELECT r.machine_id, min(r.ts) AS crossed_at FROM r JOIN seg USING (machine_id)
       WHERE (r.ts, r.metric_id) >= seg.s AND r.operating_hours >= 159.6 GROUP BY r.machine_id)
SELECT machine_id, latest AS latest_hours, least(1.0, latest / 168.0) AS wear, least(1.0, latest / 168.0) >= 0.95 AS due,
       crossed_at, greatest(0.0, 159.6 - latest) AS hours_left
FROM seg LEFT JOIN cr USING (machine_id)
"""

ALERT_EPISODES = f"""
WITH a AS ({THRESHOLD_ALERTS}),
p AS (SELECT *, lag(ts) OVER (PARTITION BY machine_id, sensor ORDER BY ts, metric_id) AS prev FROM a),
e AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts - prev) > 300000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY machine_id, sensor ORDER BY ts, metric_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM p)
SELECT machine_id, sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alerts, count_if(level = 'critical') AS critical,
       max(ratio) AS peak_ratio
FROM e GROUP BY machine_id, sensor, ep
"""

FAILURE_LABELS = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_RUNS_CTE},
x AS (
  SELECT metric_id, machine_id, ts,
         (SELECT min(start_ts) FROM runs r WHERE r.machine_id = sm.machine_id AND r.status = 'unplanned_downtime' AND r.start_ts > sm.ts)
           AS next_failure_ts
  FROM sm
)
SELECT *, epoch_us(next_failure_ts - ts) / 1e6 AS time_to_failure_s,
       CASE WHEN epoch_us(next_failure_ts - ts) <= 3600000000 THEN true
            WHEN epoch_us({_AS_OF} - ts) >= 3600000000 THEN false END AS fails_within_1h
FROM x
"""

ASSIGN_SHIFT = f"""
WITH {_SM_CTE},
p AS ({SHIFT_PLAN}),
x AS (SELECT *, epoch_us(ts) // 1000000 % 86400 AS sec FROM sm)
SELECT x.metric_id, x.machine_id, x.ts, p.shift_no,
       CASE WHEN p.shift_no IS NOT NULL THEN
         date_trunc('day', x.ts) + to_seconds(p.start_minute * 60)
         - CASE WHEN p.crosses_midnight AND x.sec < p.end_minute * 60 THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END END AS shift_start,
       p.efficiency
FROM x LEFT JOIN p ON p.machine_id = x.machine_id AND (
  (NOT p.crosses_midnight AND x.sec >= p.start_minute * 60 AND x.sec < p.end_minute * 60)
  OR (p.crosses_midnight AND (x.sec >= p.start_minute * 60 OR x.sec < p.end_minute * 60)))
"""

LATE_ARRIVAL_REPORT = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_QE_CTE},
x AS (
  SELECT 'machine_events' AS stream, ts, epoch_us(ingested_at - ts) / 1e6 AS lat FROM me
  UNION ALL SELECT 'sensor_metrics', ts, epoch_us(ingested_at - ts) / 1e6 FROM sm
  UNION ALL SELECT 'quality_events', ts, epoch_us(ingested_at - ts) / 1e6 FROM qe
),
r AS (
  SELECT stream, date_trunc('hour', ts) AS hour_start, lat,
         row_number() OVER (PARTITION BY stream, date_trunc('hour', ts) ORDER BY lat) AS rn,
         count(*) OVER (PARTITION BY stream, date_trunc('hour', ts)) AS n
  FROM x
)
SELECT stream, hour_start, count(*) AS rows, count_if(lat > 600) AS late_10m, count_if(lat > 3600) AS late_1h,
       max(lat) AS max_lateness_s, max(CASE WHEN rn = ceil(0.99 * n) THEN lat END) AS p99_lateness_s
FROM r GROUP BY stream, hour_start
"""

DATA_QUALITY_SCORECARD = f"""
WITH v AS ({VALIDATION_REPORT}),
raw AS (
  SELECT 'machine_events' AS stream, event_id AS id, machine_id, timestamp, ingested_at, NULL::BOOLEAN AS null_any, {_TS} AS ts
  FROM machine_events
  UNION ALL SELECT 'sensor_metrics', metric_id, machine_id, timestamp, ingested_at,
    temperature IS NULL OR vibration IS NULL OR speed_rpm IS NULL OR pressure IS NULL OR power_consumption IS NULL, {_TS} FROM sensor_metrics
  UNION ALL SELECT 'quality_events', inspection_id, machine_id, timestamp, ingested_at, NULL, {_TS} FROM quality_events
),
bad AS (SELECT stream, id, machine_id, timestamp, ingested_at, count(*) AS n FROM v GROUP BY ALL),
t AS (
  SELECT r.*, b.n IS NOT NULL AS quarantined FROM raw r
  LEFT JOIN bad b ON b.stream = r.stream AND b.id IS NOT DISTINCT FROM r.id AND b.machine_id IS NOT DISTINCT FROM r.machine_id
       AND b.timestamp IS NOT DISTINCT FROM r.timestamp AND b.ingested_at IS NOT DISTINCT FROM r.ingested_at
),
d AS (
  SELECT stream, machine_id, sum(c - 1) AS duplicates FROM (
    SELECT stream, id, machine_id, ts, count(*) AS c FROM t WHERE NOT quarantined GROUP BY ALL) GROUP BY ALL
)
SELECT t.stream, t.machine_id, count(*) AS raw_rows, count_if(quarantined) AS quarantined,
       coalesce(any_value(d.duplicates), 0)::BIGINT AS duplicates,
       count_if(NOT quarantined AND epoch_us(ingested_at - ts) > 600000000) AS late_10m,
       count_if(regexp_matches(t.timestamp, '\\.\\d{{3}}Z$')) AS ms_stamps, count_if(coalesce(null_any, false)) AS null_readings
FROM t LEFT JOIN d ON d.stream = t.stream AND d.machine_id IS NOT DISTINCT FROM t.machine_id
GROUP BY t.stream, t.machine_id
"""

_STATE_READINGS = f"""
{_ME_CTE}, {_SM_CTE}, {_RUNS_CTE},
rs AS (
  SELECT sm.*, (SELECT arg_max(status, (ts, event_id)) FROM me WHERE me.machine_id = sm.machine_id AND me.ts <= sm.ts) AS status
  FROM sm
),
k AS ({CATALOG_DIMENSION})"""

ENERGY_BY_STATE = f"""
WITH {_STATE_READINGS},
h AS (SELECT *, lead(ts) OVER (PARTITION BY machine_id ORDER BY ts, metric_id) AS nxt FROM rs)
SELECT machine_id, {_SHIFT.format(c='ts')} AS shift_start, status, count(*) AS readings,
       sum(coalesce(CASE WHEN nxt IS NOT NULL THEN power_consumption * least(epoch_us(nxt - ts) / 1e6, 600.0) / 3600.0 END, 0.0)) AS kwh
FROM h GROUP BY ALL
"""

RULE_FAULT_FLAGS = f"""
WITH {_STATE_READINGS},
x AS (SELECT rs.*, k.max_temperature, k.max_vibration, k.optimal_pressure, k.rated_speed FROM rs LEFT JOIN k USING (machine_id)),
f AS (
  SELECT metric_id, machine_id, ts, status,
         temperature >= 1.05 * max_temperature AS temperature_spike,
         vibration >= 1.1 * max_vibration AS vibration_anomaly,
         CASE WHEN status IS NOT NULL AND pressure IS NOT NULL AND optimal_pressure IS NOT NULL
              THEN status = 'running' AND pressure <= 0.6 * optimal_pressure END AS pressure_drop,
         CASE WHEN status = 'running' THEN speed_rpm < floor(0.9 * rated_speed) OR speed_rpm > floor(0.98 * rated_speed)
              WHEN status = 'warmup' THEN speed_rpm < 0 OR speed_rpm > floor(0.5 * rated_speed)
              WHEN status IN ('setup', 'cooldown') THEN speed_rpm < 0 OR speed_rpm > floor(0.3 * rated_speed)
              WHEN status IS NOT NULL THEN speed_rpm <> 0 END AS speed_fluctuation,
         power_consumption > CASE status WHEN 'idle' THEN 2 WHEN 'warmup' THEN 15 WHEN 'running' THEN 20 WHEN 'setup' THEN 8
                                 WHEN 'planned_downtime' THEN 1 WHEN 'unplanned_downtime' THEN 1 WHEN 'maintenance' THEN 0.5
                                 WHEN 'cooldown' THEN 5 END AS power_surge
  FROM x
)
SELECT *, coalesce(temperature_spike, false) OR coalesce(vibration_anomaly, false) OR coalesce(pressure_drop, false)
          OR coalesce(speed_fluctuation, false) OR coalesce(power_surge, false) AS any_fault
FROM f
"""

FAULT_EPISODES = f"""
WITH fl AS ({RULE_FAULT_FLAGS}),
{_SM_CTE},
j AS (SELECT fl.*, sm.temperature, sm.vibration, sm.speed_rpm, sm.pressure, sm.power_consumption FROM fl JOIN sm USING (metric_id, machine_id, ts)),
l AS (
  SELECT metric_id, machine_id, ts, 'temperature_spike' AS fault_type, temperature_spike AS flag, temperature AS value FROM j
  UNION ALL SELECT metric_id, machine_id, ts, 'vibration_anomaly', vibration_anomaly, vibration FROM j
  UNION ALL SELECT metric_id, machine_id, ts, 'pressure_drop', pressure_drop, pressure FROM j
  UNION ALL SELECT metric_id, machine_id, ts, 'speed_fluctuation', speed_fluctuation, speed_rpm FROM j
  UNION ALL SELECT metric_id, machine_id, ts, 'power_surge', power_surge, power_consumption FROM j
),
p AS (
  SELECT *, lag(flag) OVER w AS pflag, lag(ts) OVER w AS pts FROM l WHERE flag IS NOT NULL
  WINDOW w AS (PARTITION BY machine_id, fault_type ORDER BY ts, metric_id)
),
e AS (
  SELECT *, sum(CASE WHEN NOT coalesce(pflag, false) OR epoch_us(ts - pts) > 300000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY machine_id, fault_type ORDER BY ts, metric_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM p WHERE flag
)
SELECT machine_id, fault_type, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
       CASE WHEN fault_type = 'pressure_drop' THEN min(value) ELSE max(value) END AS peak
FROM e GROUP BY machine_id, fault_type, ep
"""

OUTLIER_SCORES = f"""
WITH {_STATE_READINGS},
l AS (
  SELECT metric_id, machine_id, ts, status, s.sensor, s.value FROM rs,
  LATERAL (VALUES ('temperature', temperature), ('vibration', vibration), ('speed_rpm', speed_rpm::DOUBLE),
                  ('pressure', pressure), ('power_consumption', power_consumption)) s(sensor, value)
  WHERE status IS NOT NULL
),
m AS (SELECT machine_id, status, sensor, median(value) AS med FROM l GROUP BY ALL),
d AS (SELECT l.*, m.med, abs(l.value - m.med) AS dev FROM l JOIN m USING (machine_id, status, sensor)),
a AS (SELECT machine_id, status, sensor, median(dev) AS mad FROM d GROUP BY ALL),
z AS (SELECT d.*, CASE WHEN value IS NOT NULL AND mad <> 0 THEN (value - med) / (1.4826 * mad) END AS z FROM d JOIN a USING (machine_id, status, sensor)),
w AS (
  SELECT metric_id, machine_id, ts, status,
         max(z) FILTER (WHERE sensor = 'temperature') AS z_temperature, max(z) FILTER (WHERE sensor = 'vibration') AS z_vibration,
         max(z) FILTER (WHERE sensor = 'speed_rpm') AS z_speed_rpm, max(z) FILTER (WHERE sensor = 'pressure') AS z_pressure,
         max(z) FILTER (WHERE sensor = 'power_consumption') AS z_power_consumption
  FROM z GROUP BY ALL
)
SELECT *, greatest(abs(z_temperature), abs(z_vibration), abs(z_speed_rpm), abs(z_pressure), abs(z_power_consumption)) AS max_abs_z FROM w
"""

_LOG_T = r"(\d{2}:\d{2}:\d{2})"
_LOG_M = r"([^\s:|\[\]]+)"
_LOG_N = r"(-?\d+(?:\.\d+)?)"
_P_TRANSITION = rf"^\[{_LOG_T}\] {_LOG_M}: (\S+) -> (\S+) \(Reason: (.*)\)$"
_P_CYCLE = rf"^\[{_LOG_T}\] {_LOG_M}: Cycle #(\d+) completed$"
_P_OK = rf"^\[OK\] \[{_LOG_T}\] {_LOG_M}: Quality check OK$"
_P_NOK = rf"^\[NOK\] \[{_LOG_T}\] {_LOG_M}: Quality check NOK - (\S+) \(severity: (\d+)\)$"
_P_HEADER = rf"^\[SENSORS\] \[{_LOG_T}\] metrics collected:$"
_P_READING = (
    rf"^\s+{_LOG_M}\s*\|\s*Temp:\s*{_LOG_N}C\s*\|\s*Vib:\s*{_LOG_N}mm/s\s*\|\s*Press:\s*{_LOG_N}bar\s*"
    rf"\|\s*RPM:\s*(-?\d+)\s*\|\s*Power:\s*{_LOG_N}kW\s*$"
)
_P_START = rf"^\[ANOMALY INJECTED\] {_LOG_M}: (\S+) for (\d+)s$"
_P_END = rf"^\[ANOMALY ENDED\] {_LOG_M}: (.*)$"


def _q(p: str) -> str:
    return "'" + p.replace("'", "''") + "'"


def _st(c: str) -> str:
    return f"CASE WHEN lower({c}) = 'maintance' THEN 'maintenance' ELSE lower({c}) END"


CONSOLE_LOG_PARSE = f"""
WITH k AS (
  SELECT run_id, line_no, line,
    CASE WHEN regexp_matches(line, {_q(_P_TRANSITION)}) THEN 'transition'
         WHEN regexp_matches(line, {_q(_P_CYCLE)}) THEN 'cycle'
         WHEN regexp_matches(line, {_q(_P_OK)}) OR regexp_matches(line, {_q(_P_NOK)}) THEN 'quality'
         WHEN regexp_matches(line, {_q(_P_HEADER)}) THEN 'header'
         WHEN regexp_matches(line, {_q(_P_READING)}) THEN 'reading'
         WHEN regexp_matches(line, {_q(_P_START)}) THEN 'fault_start'
         WHEN regexp_matches(line, {_q(_P_END)}) THEN 'fault_end' END AS kind,
    regexp_matches(line, {_q(_P_NOK)}) AS nok
  FROM console_logs
),
p AS (
  SELECT run_id, line_no, kind,
    CASE kind WHEN 'transition' THEN regexp_extract(line, {_q(_P_TRANSITION)}, 1) WHEN 'cycle' THEN regexp_extract(line, {_q(_P_CYCLE)}, 1)
              WHEN 'quality' THEN CASE WHEN nok THEN regexp_extract(line, {_q(_P_NOK)}, 1) ELSE regexp_extract(line, {_q(_P_OK)}, 1) END
              WHEN 'header' THEN regexp_extract(line, {_q(_P_HEADER)}, 1) END AS own_clock,
    CASE kind WHEN 'transition' THEN regexp_extract(line, {_q(_P_TRANSITION)}, 2) WHEN 'cycle' THEN regexp_extract(line, {_q(_P_CYCLE)}, 2)
              WHEN 'quality' THEN CASE WHEN nok THEN regexp_extract(line, {_q(_P_NOK)}, 2) ELSE regexp_extract(line, {_q(_P_OK)}, 2) END
              WHEN 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 1) WHEN 'fault_start' THEN regexp_extract(line, {_q(_P_START)}, 1)
              WHEN 'fault_end' THEN regexp_extract(line, {_q(_P_END)}, 1) END AS machine_id,
    CASE WHEN kind = 'transition' THEN {_st("regexp_extract(line, " + _q(_P_TRANSITION) + ", 3)")} END AS from_status,
    CASE WHEN kind = 'transition' THEN {_st("regexp_extract(line, " + _q(_P_TRANSITION) + ", 4)")} END AS to_status,
    CASE WHEN kind = 'transition' THEN regexp_extract(line, {_q(_P_TRANSITION)}, 5) END AS reason,
    CASE WHEN kind = 'cycle' THEN regexp_extract(line, {_q(_P_CYCLE)}, 3)::BIGINT END AS cycle_no,
    CASE WHEN kind = 'quality' THEN CASE WHEN nok THEN 'nok' ELSE 'ok' END END AS result,
    CASE WHEN kind = 'quality' AND nok THEN regexp_extract(line, {_q(_P_NOK)}, 3) END AS defect_type,
    CASE WHEN kind = 'quality' AND nok THEN regexp_extract(line, {_q(_P_NOK)}, 4)::INT END AS severity,
    CASE WHEN kind = 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 2)::DOUBLE END AS temperature,
    CASE WHEN kind = 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 3)::DOUBLE END AS vibration,
    CASE WHEN kind = 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 4)::DOUBLE END AS pressure,
    CASE WHEN kind = 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 5)::INT END AS rpm,
    CASE WHEN kind = 'reading' THEN regexp_extract(line, {_q(_P_READING)}, 6)::DOUBLE END AS power,
    CASE WHEN kind = 'fault_start' THEN regexp_extract(line, {_q(_P_START)}, 2) END AS fault_type,
    CASE WHEN kind = 'fault_start' THEN regexp_extract(line, {_q(_P_START)}, 3)::INT END AS fault_duration_s
  FROM k WHERE kind IS NOT NULL
)
SELECT run_id, line_no, kind,
       CASE WHEN kind = 'reading' THEN last_value(CASE WHEN kind = 'header' THEN own_clock END IGNORE NULLS)
              OVER (PARTITION BY run_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) ELSE own_clock END AS clock,
       machine_id, from_status, to_status, reason, cycle_no, result, defect_type, severity, temperature, vibration, pressure, rpm,
       power, fault_type, fault_duration_s
FROM p
"""

_EPISODES = f"""
parsed AS ({CONSOLE_LOG_PARSE}),
st AS (SELECT * FROM parsed WHERE kind = 'fault_start'),
b AS (
  SELECT st.run_id, st.machine_id, st.fault_type, st.fault_duration_s AS declared_s, st.line_no AS start_line,
         (SELECT min(e.line_no) FROM parsed e WHERE e.kind = 'fault_end' AND e.run_id = st.run_id AND e.machine_id = st.machine_id
            AND e.line_no > st.line_no) AS end_line
  FROM st
),
c AS (
  SELECT b.*, (SELECT min(r.line_no) FROM parsed r WHERE r.kind = 'reading' AND r.run_id = b.run_id AND r.machine_id = b.machine_id
                 AND r.line_no > b.end_line) AS cover_end
  FROM b
)"""

LOG_FAULT_LABELS = f"""
WITH {_EPISODES}
SELECT run_id, machine_id, fault_type, declared_s, start_line, end_line,
       (SELECT count(*) FROM parsed r WHERE r.kind = 'reading' AND r.run_id = c.run_id AND r.machine_id = c.machine_id
          AND r.line_no > c.start_line AND (c.cover_end IS NULL OR r.line_no <= c.cover_end)) AS readings
FROM c
"""

LOG_LABELLED_READINGS = f"""
WITH {_EPISODES},
r AS (SELECT * FROM parsed WHERE kind = 'reading'),
lab AS (
  SELECT r.run_id, r.line_no,
         (SELECT arg_max(c.fault_type, c.start_line) FROM c WHERE c.run_id = r.run_id AND c.machine_id = r.machine_id
            AND c.start_line < r.line_no) AS ft,
         (SELECT arg_max(coalesce(c.cover_end, 9223372036854775807), c.start_line) FROM c WHERE c.run_id = r.run_id
            AND c.machine_id = r.machine_id AND c.start_line < r.line_no) AS ce
  FROM r
)
SELECT r.run_id, r.line_no, r.machine_id, r.clock, r.temperature, r.vibration, r.pressure, r.rpm, r.power,
       CASE WHEN lab.ft IS NOT NULL AND r.line_no <= lab.ce THEN lab.ft ELSE 'normal' END AS label,
       (lab.ft IS NOT NULL AND r.line_no <= lab.ce) AS anomalous
FROM r JOIN lab USING (run_id, line_no)
"""

OEE_ROLLUP = f"""
WITH o AS ({OEE_BY_MACHINE_SHIFT}),
k AS ({CATALOG_DIMENSION}),
p AS ({SHIFT_PLAN}),
e AS (SELECT machine_id, start_minute, avg(efficiency) AS efficiency FROM p GROUP BY ALL),
m AS (
  SELECT o.*, k.line, k.machine_type, e.efficiency FROM o JOIN k USING (machine_id)
  LEFT JOIN e ON e.machine_id = o.machine_id AND e.start_minute = hour(o.shift_start) * 60 + minute(o.shift_start)
),
g AS (
  SELECT shift_start, line, machine_type, GROUPING(line, machine_type) AS gid, count(*) AS machines,
         sum(run_s) AS run_s, sum(planned_s) AS planned_s, sum(cycles)::BIGINT AS cycles,
         CASE WHEN count_if(ideal_s IS NULL) > 0 THEN NULL ELSE sum(ideal_s) END AS ideal_s,
         sum(ok)::BIGINT AS ok, sum(inspected)::BIGINT AS inspected, avg(efficiency) AS planned_efficiency
  FROM m GROUP BY GROUPING SETS ((shift_start, line), (shift_start, machine_type), (shift_start))
)
SELECT CASE gid WHEN 1 THEN 'line' WHEN 2 THEN 'type' ELSE 'fleet' END AS level,
       CASE gid WHEN 1 THEN line WHEN 2 THEN machine_type END AS group_value,
       shift_start, machines, run_s, planned_s, cycles, ideal_s, ok, inspected,
       CASE WHEN planned_s > 0 THEN run_s / planned_s END AS availability,
       CASE WHEN run_s > 0 THEN ideal_s / run_s END AS performance,
       CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END AS quality,
       CASE WHEN planned_s > 0 AND run_s = 0 THEN 0.0
            ELSE (CASE WHEN planned_s > 0 THEN run_s / planned_s END) * (CASE WHEN run_s > 0 THEN ideal_s / run_s END)
                 * (CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END) END AS oee,
       planned_efficiency
FROM g
"""

DAILY_LINE_REPORT = f"""
WITH o AS ({OEE_BY_MACHINE_SHIFT}),
k AS ({CATALOG_DIMENSION}),
{_ME_CTE}, {_RUNS_CTE},
f AS (
  SELECT k.line, {_SHIFT.format(c='start_ts')}::DATE AS day, count(*) AS failures
  FROM (SELECT *, lag(status) OVER (PARTITION BY machine_id ORDER BY start_ts) AS prev FROM runs) r JOIN k USING (machine_id)
  WHERE status = 'unplanned_downtime' AND prev = 'running' GROUP BY ALL
),
g AS (
  SELECT k.line, o.shift_start::DATE AS day, count(DISTINCT machine_id) AS machines, sum(run_s) AS run_s, sum(planned_s) AS planned_s,
         sum(cycles)::BIGINT AS cycles, CASE WHEN count_if(ideal_s IS NULL) > 0 THEN NULL ELSE sum(ideal_s) END AS ideal_s,
         sum(ok)::BIGINT AS ok, sum(inspected)::BIGINT AS inspected
  FROM o JOIN k USING (machine_id) GROUP BY ALL
)
SELECT g.line, g.day, machines, run_s / 3600.0 AS run_h, planned_s / 3600.0 AS planned_h, cycles, ok, inspected,
       CASE WHEN planned_s > 0 THEN run_s / planned_s END AS availability,
       CASE WHEN run_s > 0 THEN ideal_s / run_s END AS performance,
       CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END AS quality,
       CASE WHEN planned_s > 0 AND run_s = 0 THEN 0.0
            ELSE (CASE WHEN planned_s > 0 THEN run_s / planned_s END) * (CASE WHEN run_s > 0 THEN ideal_s / run_s END)
                 * (CASE WHEN inspected = 0 THEN 1.0 ELSE ok / inspected END) END AS oee,
       coalesce(f.failures, 0)::BIGINT AS failures
FROM g LEFT JOIN f ON f.line = g.line AND f.day = g.day
"""

ENRICH_SPECS = f"""
WITH {_SM_CTE}, k AS ({CATALOG_DIMENSION})
SELECT metric_id, sm.machine_id, ts, temperature, vibration, speed_rpm, pressure, power_consumption, k.machine_type, k.line,
       k.max_temperature, k.max_vibration, k.optimal_pressure, k.rated_speed, k.cycle_time, k.machine_id IS NOT NULL AS known
FROM sm LEFT JOIN k ON k.machine_id = sm.machine_id
"""

DEFECT_RATE_BY_WEAR = f"""
WITH c AS ({INSPECTION_CONTEXT})
SELECT least(floor(10 * wear), 9)::INT AS decile, count(*) AS inspections, count_if(result = 'nok') AS nok,
       count_if(result = 'nok') / count(*) AS defect_rate, avg(wear) AS mean_wear, 0.05 + 0.15 * avg(wear) AS expected_rate
FROM c WHERE wear IS NOT NULL GROUP BY ALL
"""

FAULT_QUALITY_IMPACT = f"""
WITH e AS ({FAULT_EPISODES}), {_QE_CTE},
x AS (SELECT qe.*, EXISTS (SELECT 1 FROM e WHERE e.machine_id = qe.machine_id AND e.start_ts <= qe.ts AND qe.ts <= e.end_ts) AS in_fault FROM qe)
SELECT f.in_fault, count(x.result) AS inspections, count_if(x.result = 'nok') AS nok,
       CASE WHEN count(x.result) > 0 THEN count_if(x.result = 'nok') / count(x.result) END AS defect_rate
FROM (VALUES (true), (false)) f(in_fault) LEFT JOIN x USING (in_fault) GROUP BY f.in_fault
"""

SHIFT_HANDOVER_REPORT = f"""
WITH o AS ({OEE_BY_MACHINE_SHIFT}),
{_ME_CTE}, {_QE_CTE}, {_RUNS_CTE},
a AS ({THRESHOLD_ALERTS}),
f AS (
  SELECT machine_id, {_SHIFT.format(c='start_ts')} AS shift_start, count(*) AS failures
  FROM (SELECT *, lag(status) OVER (PARTITION BY machine_id ORDER BY start_ts) AS prev FROM runs)
  WHERE status = 'unplanned_downtime' AND prev = 'running' GROUP BY ALL
),
sp AS (
  SELECT r.machine_id, coalesce(trim(split_part(r.reason, ': ', 1)), '(none)') AS reason, r.start_ts, r.end_ts, s.shift_start
  FROM runs r, LATERAL (SELECT unnest(generate_series({_SHIFT.format(c='r.start_ts')},
      {_SHIFT.format(c="(r.end_ts - INTERVAL 1 MICROSECOND)")}, INTERVAL 8 HOUR)) AS shift_start) s
  WHERE r.status IN ('setup', 'planned_downtime', 'unplanned_downtime', 'maintenance')
),
st AS (
  SELECT machine_id, shift_start, reason,
         sum(epoch_us(least(end_ts, shift_start + INTERVAL 8 HOUR) - greatest(start_ts, shift_start))) AS us
  FROM sp GROUP BY ALL HAVING us > 0
),
top AS (
  SELECT machine_id, shift_start, arg_max(reason, (us, -rank_key)) AS top_reason, max(us) / 1e6 AS top_reason_s
  FROM (SELECT *, dense_rank() OVER (PARTITION BY machine_id, shift_start ORDER BY reason) AS rank_key FROM st) GROUP BY ALL
),
c AS (SELECT machine_id, {_SHIFT.format(c='ts')} AS shift_start, count(*) AS critical_alerts FROM a WHERE level = 'critical' GROUP BY ALL),
n AS (SELECT machine_id, {_SHIFT.format(c='ts')} AS shift_start, count(*) AS nok FROM qe WHERE result = 'nok' GROUP BY ALL)
SELECT o.machine_id, o.shift_start, o.oee, o.availability, coalesce(f.failures, 0)::BIGINT AS failures, top.top_reason, top.top_reason_s,
       coalesce(c.critical_alerts, 0)::BIGINT AS critical_alerts, coalesce(n.nok, 0)::BIGINT AS nok
FROM o LEFT JOIN f USING (machine_id, shift_start) LEFT JOIN top USING (machine_id, shift_start)
LEFT JOIN c USING (machine_id, shift_start) LEFT JOIN n USING (machine_id, shift_start)
"""

MACHINE_HEALTH_SNAPSHOT = f"""
WITH k AS ({CATALOG_DIMENSION}),
ls AS ({LATEST_STATE}),
md AS ({MAINTENANCE_DUE}),
a AS ({THRESHOLD_ALERTS}),
{_SM_CTE},
lr AS (
  SELECT machine_id, max(ts) AS last_reading_ts, arg_max(temperature, (ts, metric_id)) AS temperature,
         arg_max(vibration, (ts, metric_id)) AS vibration
  FROM sm WHERE NOT coalesce(temperature = 0 AND vibration = 0 AND speed_rpm = 0 AND pressure = 0 AND power_consumption = 0
                             AND operating_hours = 0, false)
  GROUP BY machine_id
),
al AS (
  SELECT machine_id, count(*) AS alerts_1h, count_if(level = 'critical') AS critical_1h FROM a
  WHERE ts > {_AS_OF} - INTERVAL 1 HOUR AND ts <= {_AS_OF} GROUP BY machine_id
)
SELECT k.machine_id, ls.status, ls.status_since, lr.last_reading_ts, lr.temperature, lr.vibration, md.wear, md.due,
       coalesce(al.alerts_1h, 0)::BIGINT AS alerts_1h, coalesce(al.critical_1h, 0)::BIGINT AS critical_1h,
       coalesce(ls.status = 'unplanned_downtime', false) AS in_failure
FROM k LEFT JOIN ls USING (machine_id) LEFT JOIN lr USING (machine_id) LEFT JOIN md USING (machine_id) LEFT JOIN al USING (machine_id)
"""

ENVELOPE_CHECK = f"""
WITH {_STATE_READINGS},
x AS (
  SELECT rs.*, k.rated_speed AS r, CASE WHEN operating_hours IS NOT NULL THEN least(1.0, operating_hours / 168.0) END AS w FROM rs JOIN k USING (machine_id) WHERE status IS NOT NULL
),
b AS (
  SELECT metric_id, machine_id, ts, status, e.sensor, e.value, e.low, e.high FROM x,
  LATERAL (VALUES
    ('temperature', temperature,
      CASE status WHEN 'idle' THEN 43 WHEN 'warmup' THEN 19.5 WHEN 'running' THEN 45 * (1 + 0.2 * w) - 5 WHEN 'setup' THEN 34
                  WHEN 'planned_downtime' THEN 22 WHEN 'unplanned_downtime' THEN 22 WHEN 'maintenance' THEN 23 WHEN 'cooldown' THEN 19.5 END - 0.005,
      CASE status WHEN 'idle' THEN 47 WHEN 'warmup' THEN 48 WHEN 'running' THEN 45 * (1 + 0.2 * w) + 8 WHEN 'setup' THEN 38
                  WHEN 'planned_downtime' THEN 27 WHEN 'unplanned_downtime' THEN 27 WHEN 'maintenance' THEN 27 WHEN 'cooldown' THEN 48 END + 0.005),
    ('vibration', vibration,
      CASE status WHEN 'idle' THEN 0.1 WHEN 'warmup' THEN 0.7 WHEN 'running' THEN 2.5 * (1 + 0.5 * w) - 0.5 WHEN 'setup' THEN 0.5
                  ELSE 0 END - 0.005,
      CASE status WHEN 'idle' THEN 0.5 WHEN 'warmup' THEN 2.8 WHEN 'running' THEN 2.5 * (1 + 0.5 * w) + 0.5 WHEN 'setup' THEN 2
                  WHEN 'planned_downtime' THEN 0.2 WHEN 'unplanned_downtime' THEN 0.2 WHEN 'maintenance' THEN 0.1 WHEN 'cooldown' THEN 2.2 END + 0.005),
    ('speed_rpm', speed_rpm::DOUBLE,
      CASE status WHEN 'running' THEN floor(0.9 * r) ELSE 0 END,
      CASE status WHEN 'warmup' THEN floor(0.5 * r) WHEN 'running' THEN floor(0.98 * r) WHEN 'setup' THEN floor(0.3 * r)
                  WHEN 'cooldown' THEN floor(0.3 * r) ELSE 0 END),
    ('pressure', pressure,
      CASE status WHEN 'warmup' THEN 1.8 WHEN 'running' THEN 5.5 WHEN 'setup' THEN 3 WHEN 'cooldown' THEN 1.8 ELSE 0 END - 0.005,
      CASE status WHEN 'idle' THEN 1 WHEN 'warmup' THEN 6 WHEN 'running' THEN 6.5 WHEN 'setup' THEN 3 WHEN 'planned_downtime' THEN 1
                  WHEN 'unplanned_downtime' THEN 1 WHEN 'maintenance' THEN 0 WHEN 'cooldown' THEN 6 END + 0.005),
    ('power_consumption', power_consumption,
      CASE status WHEN 'idle' THEN 0.5 WHEN 'warmup' THEN 5 WHEN 'running' THEN 12 WHEN 'setup' THEN 3 WHEN 'planned_downtime' THEN 0.2
                  WHEN 'unplanned_downtime' THEN 0.2 ELSE 0 END - 0.005,
      CASE status WHEN 'idle' THEN 2 WHEN 'warmup' THEN 15 WHEN 'running' THEN 20 WHEN 'setup' THEN 8 WHEN 'planned_downtime' THEN 1
                  WHEN 'unplanned_downtime' THEN 1 WHEN 'maintenance' THEN 0.5 WHEN 'cooldown' THEN 5 END + 0.005)
  ) e(sensor, value, low, high)
)
SELECT * FROM b WHERE value IS NOT NULL AND (value < low OR value > high)
"""

DEGRADATION_TREND = f"""
WITH {_STATE_READINGS},
ctx AS ({INSPECTION_CONTEXT.replace("WITH ", "WITH ", 1)}),
run AS (SELECT * FROM rs WHERE status = 'running'),
a AS (SELECT machine_id, count(*) AS running_readings FROM run GROUP BY ALL),
t AS (
  SELECT machine_id, CASE WHEN var_pop(operating_hours) > 0 THEN regr_slope(temperature, operating_hours) END AS temp_slope,
         CASE WHEN var_pop(operating_hours) > 0 AND var_pop(temperature) > 0 THEN regr_r2(temperature, operating_hours) END AS temp_r2
  FROM run WHERE temperature IS NOT NULL AND operating_hours IS NOT NULL GROUP BY ALL
),
v AS (
  SELECT machine_id, CASE WHEN var_pop(operating_hours) > 0 THEN regr_slope(vibration, operating_hours) END AS vib_slope,
         CASE WHEN var_pop(operating_hours) > 0 AND var_pop(vibration) > 0 THEN regr_r2(vibration, operating_hours) END AS vib_r2
  FROM run WHERE vibration IS NOT NULL AND operating_hours IS NOT NULL GROUP BY ALL
),
y AS (
  SELECT machine_id, CASE WHEN var_pop(operating_hours) > 0 THEN regr_slope(CASE WHEN result = 'ok' THEN 1.0 ELSE 0.0 END, operating_hours) END
           AS yield_slope
  FROM ctx WHERE operating_hours IS NOT NULL GROUP BY ALL
),
u AS (SELECT * FROM a FULL JOIN t USING (machine_id) FULL JOIN v USING (machine_id) FULL JOIN y USING (machine_id))
SELECT u.machine_id, coalesce(running_readings, 0)::BIGINT AS running_readings, temp_slope, temp_r2, vib_slope, vib_r2, yield_slope,
       k.temperature_increase_rate, k.vibration_increase_rate, k.quality_degradation_rate
FROM u LEFT JOIN k USING (machine_id)
"""

BATCH_INGEST_COUNTS = f"""
WITH v AS ({VALIDATION_REPORT}), {_ME_CTE}, {_SM_CTE}, {_QE_CTE},
raw AS (
  SELECT 'machine_events' AS stream, ({_TS})::DATE AS event_date FROM machine_events
  UNION ALL SELECT 'sensor_metrics', ({_TS})::DATE FROM sensor_metrics
  UNION ALL SELECT 'quality_events', ({_TS})::DATE FROM quality_events
),
q AS (SELECT stream, ({_TS.replace("timestamp", "v.timestamp")})::DATE AS event_date, count(*) AS quarantined FROM v GROUP BY ALL),
c AS (
  SELECT 'machine_events' AS stream, ts::DATE AS event_date, count(*) AS clean FROM me GROUP BY ALL
  UNION ALL SELECT 'sensor_metrics', ts::DATE, count(*) FROM sm GROUP BY ALL
  UNION ALL SELECT 'quality_events', ts::DATE, count(*) FROM qe GROUP BY ALL
),
r AS (SELECT stream, event_date, count(*) AS rows_in FROM raw GROUP BY ALL)
SELECT r.stream, r.event_date, rows_in, coalesce(quarantined, 0) AS quarantined,
       rows_in - coalesce(quarantined, 0) - coalesce(clean, 0) AS duplicates, coalesce(clean, 0) AS clean
FROM r LEFT JOIN q ON q.stream = r.stream AND q.event_date IS NOT DISTINCT FROM r.event_date
LEFT JOIN c ON c.stream = r.stream AND c.event_date IS NOT DISTINCT FROM r.event_date
"""


OEE_LOSS_SECONDS = f"""
SELECT machine_id, shift_start, shift_no, planned_s, run_s, ideal_s, ok, inspected,
       planned_s - run_s AS availability_loss_s, run_s - ideal_s AS performance_loss_s,
       ideal_s * share AS quality_loss_s, ideal_s * (1 - share) AS effective_s
FROM (SELECT *, CASE WHEN inspected = 0 THEN 0.0 ELSE (inspected - ok) / inspected END AS share FROM ({OEE_BY_MACHINE_SHIFT}))"""

COUNTER_GAP_REPORT = f"""
WITH {_ME_CTE}, {_QE_CTE},
instants AS (
  SELECT machine_id, ts, max(cycle_count) AS counter, arg_max(status, event_id) AS status,
         bool_or(event_type = 'cycle_complete') AS own_part
  FROM me WHERE machine_id IN (SELECT id FROM machine_catalog) GROUP BY ALL),
ends AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(counter) OVER w AS next_counter, lead(own_part) OVER w AS next_own
  FROM instants WINDOW w AS (PARTITION BY machine_id ORDER BY ts)),
gaps AS (
  SELECT machine_id, ts, next_ts AS end_ts, status, counter, next_counter AS end_counter, next_own::int AS own, false AS is_open
  FROM ends WHERE next_ts IS NOT NULL
  UNION ALL
  SELECT e.machine_id, e.ts, q.ts, any_value(e.status), any_value(e.counter), max(q.cycle_count), 0, true
  FROM ends e JOIN qe q ON q.machine_id = e.machine_id AND q.ts > e.ts
  WHERE e.next_ts IS NULL AND q.ts = (SELECT max(ts) FROM qe l WHERE l.machine_id = e.machine_id)
  GROUP BY e.machine_id, e.ts, q.ts)
SELECT * FROM (
  SELECT machine_id, ts AS start_ts, end_ts, epoch_us(end_ts - ts) / 1e6 AS gap_s, status,
         CASE WHEN end_counter < counter THEN end_counter ELSE end_counter - counter END - own AS unreported_cycles,
         status <> 'running' AS change_missed, end_counter < counter AS is_restart, is_open
  FROM gaps) WHERE unreported_cycles > 0"""

CONCURRENT_FAILURES = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
r AS (SELECT runs.*, d.line FROM runs JOIN ({CATALOG_DIMENSION}) d USING (machine_id)),
g AS (SELECT 'line' AS level, line AS group_value, start_ts, end_ts, status FROM r
      UNION ALL SELECT 'fleet', NULL, start_ts, end_ts, status FROM r),
edges AS (SELECT level, group_value, start_ts AS t FROM g UNION SELECT level, group_value, end_ts FROM g),
spans AS (SELECT *, lead(t) OVER (PARTITION BY level, group_value ORDER BY t) AS u FROM edges),
held AS (
  SELECT s.level, s.group_value, s.t, s.u, count(g.start_ts) AS failed
  FROM spans s LEFT JOIN g ON g.level = s.level AND g.group_value IS NOT DISTINCT FROM s.group_value
    AND g.status = 'unplanned_downtime' AND g.start_ts <= s.t AND g.end_ts > s.t
  WHERE s.u IS NOT NULL GROUP BY ALL)
SELECT level, group_value, failed, sum(epoch_us(u - t)) / 1e6 AS seconds FROM held GROUP BY ALL"""

DAILY_STATE_CARRY = f"""
WITH {_ME_CTE}, {_QE_CTE}, {_RUNS_CTE}, {_CYCLES_CTE},
days AS (
  SELECT machine_id, unnest(generate_series(min(ts)::date, {_AS_OF}::date, INTERVAL 1 DAY))::date AS event_date
  FROM me WHERE ts <= {_AS_OF} GROUP BY machine_id),
last AS (
  SELECT d.machine_id, d.event_date, max(struct_pack(ts := ts, id := event_id, status := status)) AS e
  FROM days d JOIN me ON me.machine_id = d.machine_id AND me.ts::date <= d.event_date AND me.ts <= {_AS_OF} GROUP BY ALL),
counted AS (
  SELECT d.machine_id, d.event_date, max(struct_pack(ts := ts, n := cycle_count)) AS c
  FROM days d JOIN cyc ON cyc.machine_id = d.machine_id AND cyc.ts::date <= d.event_date AND cyc.ts <= {_AS_OF} GROUP BY ALL)
SELECT l.machine_id, l.event_date, l.e.status AS status, r.start_ts AS status_since, c.c.n AS cycle_count, c.c.ts AS counter_ts
FROM last l JOIN counted c USING (machine_id, event_date)
LEFT JOIN runs r ON r.machine_id = l.machine_id AND r.status = l.e.status AND r.start_ts <= l.e.ts
  AND (r.end_ts > l.e.ts OR (r.is_open AND r.end_ts = l.e.ts))"""

FAILURE_REVIEW = f"""
WITH {_ME_CTE}, {_SM_CTE}, {_QE_CTE}, {_RUNS_CTE},
alerts AS ({THRESHOLD_ALERTS}),
episodes AS ({FAULT_EPISODES}),
around AS (
  SELECT *, lag(status) OVER w AS previous_status, lead(status) OVER w AS next_status
  FROM runs WINDOW w AS (PARTITION BY machine_id ORDER BY start_ts)),
s AS (SELECT *, start_ts - INTERVAL 1 HOUR AS opens FROM around WHERE status = 'unplanned_downtime')
SELECT machine_id, start_ts, duration_s, is_open, reason, previous_status, next_status,
  (SELECT count(*) FROM alerts a WHERE a.machine_id = s.machine_id AND a.ts >= s.opens AND a.ts < s.start_ts) AS alerts,
  (SELECT count(*) FROM alerts a WHERE a.machine_id = s.machine_id AND a.ts >= s.opens AND a.ts < s.start_ts AND a.level = 'critical') AS critical,
  epoch_us(s.start_ts - (SELECT min(ts) FROM alerts a WHERE a.machine_id = s.machine_id AND a.ts >= s.opens AND a.ts < s.start_ts)) / 1e6 AS first_alert_s,
  coalesce((SELECT list_sort(list(DISTINCT e.fault_type)) FROM episodes e
            WHERE e.machine_id = s.machine_id AND e.start_ts < s.start_ts AND e.end_ts >= s.opens), []) AS fault_types,
  (SELECT count(*) FROM qe WHERE qe.machine_id = s.machine_id AND qe.ts >= s.opens AND qe.ts < s.start_ts) AS inspected,
  (SELECT count(*) FROM qe WHERE qe.machine_id = s.machine_id AND qe.ts >= s.opens AND qe.ts < s.start_ts AND qe.result = 'nok') AS nok,
  (SELECT max(struct_pack(ts := ts, id := metric_id, h := operating_hours)) FROM sm
   WHERE sm.machine_id = s.machine_id AND sm.ts < s.start_ts
     AND NOT coalesce(temperature = 0 AND vibration = 0 AND speed_rpm = 0 AND pressure = 0 AND power_consumption = 0 AND operating_hours = 0, false)).h AS operating_hours
FROM s"""

WARNING_SIGNALS = f"""
WITH {_ME_CTE}, {_RUNS_CTE},
alerts AS ({ALERT_EPISODES}),
faults AS ({FAULT_EPISODES}),
e AS (SELECT machine_id, sensor AS signal, CASE WHEN critical > 0 THEN 'critical' ELSE 'warning' END AS level, start_ts FROM alerts
      UNION ALL SELECT machine_id, fault_type, NULL, start_ts FROM faults),
s AS (SELECT machine_id, start_ts AS stop FROM runs WHERE status = 'unplanned_downtime'),
kinds AS (SELECT DISTINCT signal, level FROM e),
counted AS (
  SELECT signal, level, count(*) AS episodes,
         count_if(EXISTS (SELECT 1 FROM s WHERE s.machine_id = e.machine_id AND stop > e.start_ts AND stop <= e.start_ts + INTERVAL 1 HOUR)) AS followed
  FROM e WHERE start_ts <= {_AS_OF} - INTERVAL 1 HOUR GROUP BY signal, level),
warned AS (
  SELECT signal, level, count(*) AS warned FROM kinds, s
  WHERE EXISTS (SELECT 1 FROM e WHERE e.signal = kinds.signal AND e.level IS NOT DISTINCT FROM kinds.level AND e.machine_id = s.machine_id
                AND stop > e.start_ts AND stop <= e.start_ts + INTERVAL 1 HOUR)
  GROUP BY signal, level),
-- Time is cut at every instant at which a run, or the hour before a stop, begins or ends.
cuts AS (
  SELECT machine_id, start_ts AS t FROM runs UNION SELECT machine_id, end_ts FROM runs UNION SELECT machine_id, stop - INTERVAL 1 HOUR FROM s
  UNION SELECT DISTINCT machine_id, {_AS_OF} - INTERVAL 1 HOUR FROM runs),
pieces AS (SELECT machine_id, t, lead(t) OVER (PARTITION BY machine_id ORDER BY t) AS until FROM cuts),
seen AS (
  SELECT epoch_us(until - t) AS us, EXISTS (SELECT 1 FROM s WHERE s.machine_id = p.machine_id AND p.t >= stop - INTERVAL 1 HOUR AND p.t < stop) AS near
  FROM pieces p
  WHERE until <= {_AS_OF} - INTERVAL 1 HOUR AND EXISTS (SELECT 1 FROM runs r WHERE r.machine_id = p.machine_id AND p.t >= r.start_ts AND p.t < r.end_ts)),
base AS (SELECT coalesce(sum(us) FILTER (WHERE near), 0) / sum(us) AS base_rate, (SELECT count(*) FROM s) AS stops FROM seen)
SELECT k.signal, k.level, coalesce(episodes, 0) AS episodes, coalesce(followed, 0) AS followed, followed / episodes AS precision, base_rate,
       followed / episodes / nullif(base_rate, 0) AS lift, stops, coalesce(warned, 0) AS warned, coalesce(warned, 0) / nullif(stops, 0) AS recall
FROM kinds k LEFT JOIN counted c ON k.signal = c.signal AND k.level IS NOT DISTINCT FROM c.level
LEFT JOIN warned w ON k.signal = w.signal AND k.level IS NOT DISTINCT FROM w.level, base"""
