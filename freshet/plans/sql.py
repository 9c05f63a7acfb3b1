"""Helpers for building the DuckDB reference SQL used to cross-check the Spark queries.

The SQL is deliberately naive: it computes every join pair and window frame that the Spark plans avoid.
"""

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
_JSON_TYPES_BY_SQL_TYPE = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "JSON[]": "'ARRAY'",
    "DOUBLE[]": "'ARRAY'",
}

AS_OF = "TIMESTAMPTZ '2024-03-12 10:00:00+00'"

JSON_OBJECTS = """(
    SELECT * FROM (
        SELECT message_id, topic, ingested_at, TRY_CAST(payload AS JSON) AS body
        FROM topic_messages)
    WHERE json_type(body) = 'OBJECT')"""


def json_field(json_expr: str, path: str, sql_type: str) -> str:
    """Build an expression that extracts `path` as `sql_type`, or null on a type mismatch."""
    text_expr = f"json_extract_string({json_expr}, '$.{path}')"
    if sql_type == "VARCHAR":
        return text_expr
    if sql_type == "TIMESTAMPTZ":
        type_check = f"regexp_full_match({text_expr}, '{_TIMESTAMP_PATTERN}')"
    else:
        type_check = f"json_type({json_expr}, '$.{path}') IN ({_JSON_TYPES_BY_SQL_TYPE[sql_type]})"
    return f"CASE WHEN {type_check} THEN TRY_CAST({text_expr} AS {sql_type}) END"


def topic(name: str, fields: str) -> str:
    """Build a subquery that parses a topic's JSON objects, with `fields` as `name TYPE, ...`."""
    field_specs = (field.split() for field in fields.split(","))
    columns = ", ".join(
        f'{json_field("body", key, sql_type)} AS "{key}"'
        for key, sql_type in field_specs
    )
    return f"(SELECT message_id, ingested_at, {columns} FROM {JSON_OBJECTS} WHERE topic = '{name}')"


def current(table: str) -> str:
    """Build a subquery that reconstructs a table's current snapshot from the change log."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM db_changes WHERE table_name = '{table}'
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) = 1)
        WHERE op <> 'delete')"""


def feed(table: str, name: str) -> str:
    """Build a subquery that filters `table` to a single feed."""
    return f"(SELECT * FROM {table} WHERE feed = '{name}')"


def tumble(relation: str, time_col: str, window_size: str) -> str:
    """Build a subquery that adds tumbling window bounds, dropping rows with a null timestamp."""
    start = f"time_bucket(INTERVAL '{window_size}', {time_col})"
    return f"""(
        SELECT *, {start} AS window_start, {start} + INTERVAL '{window_size}' AS window_end
        FROM {relation} WHERE {time_col} IS NOT NULL)"""
