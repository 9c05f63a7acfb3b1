"""DuckDB SQL equivalents of the page visit queries."""

from freshet.plans.sql import current, topic, tumble

_MESSAGES = topic(
    "website_visits",
    "timestamp TIMESTAMPTZ, user_id BIGINT, page_id BIGINT, action VARCHAR",
)
_WINDOWED = tumble("site_visits", "action_time", "3 minutes")

LANDED_VISITS = f"""
SELECT message_id, ingested_at, "timestamp" AS visit_time, user_id, page_id, action AS user_action
FROM {_MESSAGES}"""

PAGE_VISIT_STATS = """
SELECT page_id, count(*) AS total_visits, count(DISTINCT user_id) AS unique_visitors,
    max(action_time) AS last_visit_time
FROM site_visits GROUP BY page_id"""

ENRICHED_VISITS = f"""
SELECT v.action_time, v.user_id, u.username AS user_name, u.age AS user_age, v.page_id,
    v.user_action
FROM site_visits v JOIN {current("users")} u ON v.user_id = u.row_id"""

VISIT_ACTIONS = f"""
SELECT v.user_id, u.first_name, u.last_name, u.age, v.page_id,
    count(v.user_action) AS num_actions, v.window_end
FROM {_WINDOWED} v LEFT JOIN {current("users")} u ON v.user_id = u.row_id
GROUP BY ALL"""

ON_TIME_VISITS = f"""
SELECT page_id, window_start, window_end, count(*) AS total_visits
FROM {_WINDOWED} WHERE ingested_at <= action_time + INTERVAL '10 minutes'
GROUP BY ALL"""

PAGE_STATS_BY_INGEST_TIME = f"""
SELECT page_id, count(*) AS total_visits, count(DISTINCT user_id) AS unique_visitors,
    max("timestamp") AS last_visit_time, max(ingested_at) AS last_ingested_at
FROM {_MESSAGES}
WHERE ingested_at >= TIMESTAMPTZ '2024-03-12 00:00:00+00'
    AND ingested_at < TIMESTAMPTZ '2024-03-12 06:00:00+00'
GROUP BY page_id"""

MOST_VISITED_PAGES = f"""
SELECT row_number() OVER (ORDER BY total_visits DESC, page_id NULLS LAST)::INTEGER AS page_rank, *
FROM (
    SELECT page_id, count(DISTINCT user_id) AS total_visits
    FROM ({ENRICHED_VISITS}) WHERE user_age < 35 GROUP BY page_id)
QUALIFY page_rank <= 3"""

CURRENT_TOP_PAGES = MOST_VISITED_PAGES
