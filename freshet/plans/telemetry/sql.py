"""DuckDB reference SQL for the telemetry queries."""

from freshet.plans.sql import AS_OF, topic, tumble

_READINGS = tumble(
    "(FROM machine_readings WHERE machine_id IS NOT NULL)", "ts", "1 minute"
)
_UNPIVOTED_READINGS = f"""(
    FROM {_READINGS} UNPIVOT INCLUDE NULLS (value FOR metric IN (
        winding_temperature, vibration_level, current_draw, voltage_level, power_consumption,
        efficiency)))"""

DEDUPLICATED_READINGS = "SELECT DISTINCT * FROM machine_readings"

LATEST_SENSOR_READINGS = f"""
SELECT sensor_id, temperature, reading_ts, message_id
FROM {topic("machine_sensors", "sensor_id BIGINT, temperature DOUBLE, reading_ts TIMESTAMPTZ")}
WHERE sensor_id IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY sensor_id)"""

MINUTE_MEANS = rf"""
SELECT machine_id, window_start, window_end,
    avg(COLUMNS(* EXCLUDE (machine_id, ts, window_start, window_end))) AS "avg_\0"
FROM {_READINGS} GROUP BY machine_id, window_start, window_end"""

ANOMALY_ALERTS = f"""
WITH stats AS (
    SELECT machine_id, window_start, window_end, metric, avg(value) AS metric_avg,
        stddev_pop(value) AS metric_stddev, max(value) AS metric_max,
        lag(avg(value)) OVER (PARTITION BY machine_id, metric ORDER BY window_start) AS previous
    FROM {_UNPIVOTED_READINGS} GROUP BY machine_id, window_start, window_end, metric),
tests(precedence, is_spike, metric, anomaly_alert) AS (VALUES
    (1, true, 'winding_temperature', 'Anomalous Winding Temperature'),
    (2, true, 'vibration_level', 'Anomalous Vibration Level'),
    (3, true, 'current_draw', 'Anomalous Current Draw'),
    (4, true, 'voltage_level', 'Anomalous Voltage Level'),
    (5, true, 'power_consumption', 'Anomalous Power Consumption'),
    (6, false, 'winding_temperature', 'Rising Winding Temperature'),
    (7, false, 'vibration_level', 'Increasing Vibration'),
    (8, false, 'current_draw', 'Rising Current Draw'),
    (9, false, 'voltage_level', 'Rising Voltage Level'),
    (10, false, 'power_consumption', 'Rising Power Consumption'))
SELECT machine_id, window_start, window_end, anomaly_alert, metric_avg, metric_stddev, metric_max
FROM stats JOIN tests USING (metric)
WHERE if(is_spike, metric_max - (metric_avg + 3 * metric_stddev),
    metric_avg - previous - 2 * metric_stddev) >= 1e-9
QUALIFY precedence = min(precedence) OVER (PARTITION BY machine_id, window_start)"""

MAINTENANCE_ALERTS = f"""
WITH baselines AS (
    SELECT machine_id, metric, avg(value) AS baseline FROM {_UNPIVOTED_READINGS}
    WHERE ts < {AS_OF} - INTERVAL '5 minutes' GROUP BY ALL),
minutes AS (
    SELECT machine_id, window_start, metric, avg(value) AS mean FROM {_UNPIVOTED_READINGS} GROUP BY ALL),
tests(precedence, metric, allowed, alert) AS (VALUES
    (1, 'winding_temperature', 5, 'Potential Overheating'),
    (2, 'vibration_level', 0.1, 'Increased Vibration'),
    (3, 'current_draw', 2, 'Possible overcurrent condition'),
    (4, 'efficiency', -5, 'Efficiency Drop')),
alerts AS (
    SELECT machine_id, window_start, arg_min(alert, precedence) AS maintenance_alert
    FROM minutes NATURAL JOIN baselines NATURAL JOIN tests
    WHERE sign(allowed) * (mean - baseline - allowed) >= 1e-9 GROUP BY ALL)
SELECT * EXCLUDE (avg_ambient_temperature, avg_voltage_level, avg_nominal_speed)
FROM ({MINUTE_MEANS}) JOIN alerts USING (machine_id, window_start)"""
