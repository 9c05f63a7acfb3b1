"""DuckDB SQL equivalents of the user queries."""

from freshet.plans.sql import AS_OF, current

_USER_COLUMNS = """row_id AS user_id, username, first_name, last_name, age, city, email,
    registration_date, last_login, address"""

MIRRORED_USERS = f"SELECT {_USER_COLUMNS}, seq AS last_seq FROM {current('users')}"

CITY_AGES = f"""
SELECT city, avg(age) AS avg_age FROM {current("users")}
WHERE city IS NOT NULL GROUP BY city HAVING avg(age) >= 21"""

YOUNG_CITIES = f"SELECT * FROM ({CITY_AGES}) WHERE avg_age < 25"

USER_HISTORY = f"""
SELECT DISTINCT seq, committed_at, {_USER_COLUMNS}
FROM db_changes WHERE table_name = 'users' AND op <> 'delete'"""

USER_CHANGES_SINCE = f"""
WITH was AS (
    SELECT {_USER_COLUMNS} FROM db_changes
    WHERE table_name = 'users' AND committed_at <= {AS_OF} - INTERVAL '1 day'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) = 1 AND op <> 'delete'),
becomes AS (SELECT {_USER_COLUMNS} FROM {current("users")})
SELECT if(user_id IN (SELECT user_id FROM was), 'UpdateInsert', 'Insert') AS op, *
FROM (FROM becomes EXCEPT FROM was)
UNION ALL
SELECT if(user_id IN (SELECT user_id FROM becomes), 'UpdateDelete', 'Delete'), *
FROM (FROM was EXCEPT FROM becomes)"""

CITY_AGE_CHANGE_FEED = """
WITH changes AS (SELECT *, committed_at::DATE AS day FROM db_changes WHERE table_name = 'users'),
days AS (SELECT DISTINCT day FROM changes),
snapshots AS (
    SELECT d.day AS change_date, back, c.op, c.city, c.age
    FROM days d CROSS JOIN (VALUES (0), (1)) offsets(back) JOIN changes c ON c.day <= d.day - back
    QUALIFY row_number() OVER (PARTITION BY d.day, back, row_id ORDER BY seq DESC) = 1),
cities AS (
    SELECT change_date, back, city, sum(age) / count(age) AS avg_age FROM snapshots
    WHERE op <> 'delete' AND city IS NOT NULL GROUP BY ALL HAVING avg(age) >= 21),
compared AS (
    SELECT change_date, city, max(avg_age) FILTER (back = 1) AS was,
        max(avg_age) FILTER (back = 0) AS becomes
    FROM cities GROUP BY ALL HAVING was IS DISTINCT FROM becomes)
SELECT change_date, city, if(was IS NULL, 'Insert', 'UpdateInsert') AS op, becomes AS avg_age
FROM compared WHERE becomes IS NOT NULL
UNION ALL
SELECT change_date, city, if(becomes IS NULL, 'Delete', 'UpdateDelete'), was
FROM compared WHERE was IS NOT NULL"""
