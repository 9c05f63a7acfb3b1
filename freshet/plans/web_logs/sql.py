"""The web log queries as DuckDB SQL."""

from freshet.plans.sql import tumble

_LOGS = tumble("web_logs", "request_timestamp", "1 minute")

USER_METRICS = f"""
SELECT username, window_start, window_end, count(username) AS total_requests,
    min(response_time) AS min_response_time, max(response_time) AS max_response_time,
    avg(response_time) AS avg_response_time, median(response_time) AS median_response_time,
    count(*) FILTER (status_code >= 400) AS total_errors,
    count(*) FILTER (user_action = 'login') AS login_count,
    count(*) FILTER (user_action = 'logout') AS logout_count,
    count(DISTINCT ip_address) AS unique_ips
FROM {_LOGS} GROUP BY ALL"""

TOP_USER_ACTIONS = f"""
SELECT window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY n DESC, user_action)::INTEGER
        AS action_rank,
    user_action, n AS count_user_activity
FROM (
    SELECT window_start, window_end, user_action, count(user_action) AS n
    FROM {_LOGS} GROUP BY ALL)
QUALIFY action_rank <= 5"""

REFERRER_ACTIVITY = f"""
SELECT referrer, window_start, window_end, count(referrer) AS referrer_visit_count,
    count(*) FILTER (user_action IN ('view_page', 'navigate_page')) AS page_visits,
    count(*) FILTER (user_action IN ('submit_form', 'login', 'logout')) AS interactions,
    count(*) FILTER (user_action IN ('scroll_page', 'download_file', 'upload_file'))
        AS content_interactions,
    count(*) FILTER (user_action IN ('close_window', 'open_new_tab')) AS window_interactions
FROM {_LOGS} GROUP BY ALL"""

STATUS_CODE_DISTRIBUTION = f"""
SELECT *, (sum(count_status_code) OVER so_far)::BIGINT AS cumulative_count,
    100 * sum(count_status_code) OVER so_far
        / nullif(sum(count_status_code) OVER (PARTITION BY window_start), 0)
        AS cumulative_percentage
FROM (
    SELECT status_code, window_start, window_end, count(status_code) AS count_status_code,
        avg(response_time) AS avg_response_time
    FROM {_LOGS} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY window_start ORDER BY status_code NULLS LAST)"""

SECURITY_LEVEL_SUMMARY = f"""
SELECT *, median(request_count) OVER (PARTITION BY window_start) AS median_count
FROM (
    SELECT security_level, window_start, window_end, count(*) AS request_count,
        avg(response_time) AS avg_response_time
    FROM {_LOGS} WHERE security_level IS NOT NULL GROUP BY ALL)"""


def _column_profile_sql(column: str, as_text: str = "{}::VARCHAR") -> str:
    min_expr, max_expr = (
        as_text.format(f"{agg_func}({column})") for agg_func in ("min", "max")
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count, {min_expr} AS min_value,
        {max_expr} AS max_value
    FROM web_logs"""


_NON_TIMESTAMP_COLUMNS = """ip_address user_agent url http_method status_code response_time referrer
    user_id username user_action security_level"""

COLUMN_PROFILE = " UNION ALL ".join(
    [
        _column_profile_sql(
            "request_timestamp", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"
        ),
        *map(_column_profile_sql, _NON_TIMESTAMP_COLUMNS.split()),
    ]
)
