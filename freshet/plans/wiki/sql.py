"""The wiki queries as DuckDB SQL."""

from freshet.plans.sql import topic, tumble

_EDITS = topic(
    "wiki_edits",
    """contributor VARCHAR, title VARCHAR, timestamp TIMESTAMPTZ, registration TIMESTAMPTZ,
    gender VARCHAR, edit_count VARCHAR""",
)
_USERS = topic(
    "wiki_users",
    "name VARCHAR, registration TIMESTAMPTZ, gender VARCHAR, editcount BIGINT",
)
_CUTOFF = "TIMESTAMPTZ '2020-01-01 01:00:00+00'"

CLEAN_EDITS = f"""
SELECT message_id, contributor, title, "timestamp" AS edit_timestamp, registration, gender,
    TRY_CAST(edit_count AS INTEGER) AS edit_count
FROM {_EDITS} e
WHERE edit_timestamp IS NOT NULL AND registration IS NOT NULL
    AND regexp_full_match(e.edit_count, ' *[+-]?[0-9]+ *')
    AND TRY_CAST(e.edit_count AS INTEGER) IS NOT NULL"""

CONTRIBUTION_COUNTS = f"""
SELECT window_start, window_end, count(*) AS total_contributions,
    count(*) FILTER (gender = 'unknown') AS by_unknown,
    count(*) FILTER (gender <> 'unknown') AS by_male_or_female,
    count(*) FILTER (registration < {_CUTOFF}) AS registered_before_2020,
    count(*) FILTER (registration > {_CUTOFF}) AS registered_after_2020,
    count(*) FILTER (edit_count < 1000) AS under_1000_edits,
    count(*) FILTER (edit_count >= 1000) AS from_1000_edits
FROM {tumble(f"({CLEAN_EDITS})", "edit_timestamp", "1 minute")} GROUP BY ALL"""

ASSEMBLED_EDITS = f"""
SELECT c.message_id, c."user" AS contributor, t.title, t."timestamp" AS edit_timestamp,
    u.registration, u.gender, u.editcount AS edit_count
FROM {topic("wiki_changes", "user VARCHAR")} c
JOIN {topic("wiki_contributions", "user VARCHAR, title VARCHAR, timestamp TIMESTAMPTZ")} t
    ON t."user" = c."user"
JOIN {_USERS} u ON u.name = c."user"
QUALIFY row_number() OVER (
    PARTITION BY c.message_id
    ORDER BY t."timestamp" DESC NULLS LAST, t.message_id DESC, u.message_id DESC) = 1"""
