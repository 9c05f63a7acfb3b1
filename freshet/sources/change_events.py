"""Parse Debezium JSON change data capture (CDC) events into a PostgreSQL change log.

The connector must run with `decimal.handling.mode=string`, and its JSON converter with
`schemas.enable=false`. Timestamp columns must use PostgreSQL's default microsecond precision.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    format_string,
    raise_error,
    timestamp_micros,
    timestamp_millis,
    when,
)
from pyspark.sql.types import DataType, DateType, StructField, StructType, TimestampType

from freshet.functions.json import parse_value
from freshet.sources.messages import with_column_evaluated_once
from freshet.sources.schemas import DATABASE_TABLES, TABLE_SCHEMAS

# Debezium operation codes. Initial snapshot reads ("r") are treated as inserts.
OPERATIONS = {"r": "insert", "c": "insert", "u": "update", "d": "delete"}

_EVENT_SCHEMA = """struct<op string, before map<string,string>, after map<string,string>,
    source struct<`table` string, lsn bigint, ts_ms bigint>>"""
_PRIMARY_KEYS = {name: key for name, (key, _) in DATABASE_TABLES.items()}


def change_log(
    messages: DataFrame,
    table_keys: Mapping[str, str | None] = _PRIMARY_KEYS,
    schema_ddl: str = TABLE_SCHEMAS["db_changes"],
) -> DataFrame:
    """Parse events for the tables in `table_keys` into a change log with schema `schema_ddl`.

    If every table maps to a primary key, `row_id` comes from that column, falling back to `id`.
    Tombstones (null payloads) exist only for log compaction and are skipped. A malformed event or
    value raises an error, since skipping it would leave a replica permanently inconsistent.
    """
    event = col("event")
    table = event["source"]["table"]
    row_image = coalesce(event["after"], event["before"])
    header = {
        "seq": event["source"]["lsn"],
        "table_name": table,
        "op": _map_values(OPERATIONS, event["op"]),
        "committed_at": timestamp_millis(event["source"]["ts_ms"]),
    }
    if all(table_keys.values()):
        primary_key = coalesce(
            row_image[_map_values(table_keys, table)], row_image["id"]
        )
        header["row_id"] = primary_key.try_cast("bigint")

    def build_column(field: StructField) -> Column:
        if field.name in header:
            return _require_non_null(header[field.name], field.name)
        raw_value = row_image[field.name]
        return when(
            raw_value.isNotNull(),
            _require_non_null(
                _cast_to_declared_type(raw_value, field.dataType), field.name
            ),
        )

    schema = StructType.fromDDL(schema_ddl)
    non_tombstones = messages.filter(col("payload").isNotNull())
    return (
        with_column_evaluated_once(
            non_tombstones, "event", parse_value(col("payload"), _EVENT_SCHEMA)
        )
        .filter(_require_non_null(table, "table_name").isin(*table_keys))
        .select(*(build_column(field).alias(field.name) for field in schema))
    )


def _map_values(mapping: Mapping[str, str], column: Column) -> Column:
    return coalesce(*(when(column == key, value) for key, value in mapping.items()))


def _cast_to_declared_type(raw_value: Column, data_type: DataType) -> Column:
    """Cast a Debezium value. Dates are epoch days; timezone-naive timestamps are epoch micros."""
    match data_type:
        case DateType():
            return date_from_unix_date(raw_value.try_cast("int"))
        case TimestampType():
            return coalesce(
                timestamp_micros(raw_value.try_cast("bigint")),
                raw_value.try_cast(data_type),
            )
    return raw_value.try_cast(data_type)


def _require_non_null(value: Column, name: str) -> Column:
    error_template = f"Message %s of topic %s has no readable {name}"
    return coalesce(
        value, raise_error(format_string(error_template, "message_id", "topic"))
    )
