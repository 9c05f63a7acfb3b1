"""DuckDB SQL equivalents of the traffic queries that do not depend on a model."""

from freshet.plans.sql import feed, tumble

_SENSORS = tumble(feed("road_passages", "sensor"), "event_time", "1 minute")
_CAMERAS = tumble(feed("road_passages", "camera"), "event_time", "1 minute")

ROAD_MINUTE_FEATURES = f"""
SELECT * FROM (SELECT road_id, window_start, count(*) AS vehicle_count FROM {_SENSORS} GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT road_id, window_start, avg(vehicle_speed_kph) AS avg_speed_kph
    FROM {_CAMERAS} GROUP BY ALL)
WHERE road_id IS NOT NULL"""

RECENT_ROAD_FEATURES = f"""
SELECT * FROM ({ROAD_MINUTE_FEATURES})
WHERE window_start BETWEEN TIMESTAMP '2024-03-12 17:54:00' AND TIMESTAMP '2024-03-12 17:59:00'"""

ROAD_HISTORIES = f"""
SELECT road_id, count(*)::INTEGER AS entry_count,
    list(struct_pack(window_start, traffic_flow := vehicle_count, avg_speed_kph)
        ORDER BY window_start DESC) AS history
FROM ({ROAD_MINUTE_FEATURES}) WHERE window_start >= TIMESTAMP '2024-03-12 15:00:00'
GROUP BY road_id"""


def _min_max_scale(column: str) -> str:
    train_min, train_max = (
        f"{agg}({column}) FILTER (split_name = 'train') OVER ()"
        for agg in ("min", "max")
    )
    return f"if({train_min} = {train_max}, 0, ({column} - {train_min}) / ({train_max} - {train_min}))"


TRAINING_SEQUENCES = f"""
WITH split AS (
    SELECT *, if(window_start < TIMESTAMP '2024-03-12 17:30:00', 'train', 'test') AS split_name
    FROM ({ROAD_MINUTE_FEATURES})),
scaled AS (
    SELECT *, {_min_max_scale("vehicle_count")} AS flow, {_min_max_scale("avg_speed_kph")} AS speed FROM split)
SELECT road_id, window_start, split_name, list([flow, speed]) OVER earlier AS inputs,
    flow AS target_flow
FROM scaled
WINDOW earlier AS (
    PARTITION BY road_id, split_name ORDER BY window_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(avg_speed_kph) OVER earlier = 5"""
