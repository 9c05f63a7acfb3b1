"""DuckDB reference SQL for the risk queries."""

from freshet.plans.sql import topic

_MESSAGES = topic(
    "user_risk", "id BIGINT, risk INTEGER, cost INTEGER, time TIMESTAMPTZ"
)

HIGHEST_RISKS = f"""
SELECT message_id, id AS user_id, risk, "time" AS recorded_at
FROM {_MESSAGES} QUALIFY risk = max(risk) OVER ()"""

SPENDING_BY_RISK = f"""
SELECT risk, count(*) AS message_count, sum(cost)::BIGINT AS total_cost, avg(cost) AS avg_cost
FROM {_MESSAGES} GROUP BY risk"""
