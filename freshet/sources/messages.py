"""Parse and validate broker messages, separating typed records from rejected messages.

Messages have the columns `message_id`, `topic`, `ingested_at` and `payload`, whether they come from
Kafka or a file archive. All functions support both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, col, explode, struct, when
from pyspark.sql.types import StructType

from freshet.functions.json import extract_object_fields, parse_object

_BROKER_METADATA_COLUMNS = ("message_id", "ingested_at")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once, even if downstream filters reference it.

    Predicate pushdown would inline a plain expression into each filter; a generator prevents that.
    """
    return df.withColumn(name, explode(array(expr)))


def parse_and_validate(
    messages: DataFrame,
    schemas: Mapping[str, StructType],
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse messages from multiple topics in one pass, for `accepted_records` and `rejected`.

    A message is rejected if its payload is not a single JSON object or lacks a required field.
    """
    parse_exprs = (
        when(col("topic") == topic, parse_object(col("payload"), schema)).alias(topic)
        for topic, schema in schemas.items()
    )
    parsed_objects = [col("objects")[topic] for topic in schemas]

    def all_null(values: Sequence[Column]) -> Column:
        return ~array_contains(array(*(value.isNotNull() for value in values)), True)

    error = when(all_null(parsed_objects), "not a JSON object")
    for name in required_fields:
        error = error.when(
            all_null([obj[name] for obj in parsed_objects]), f"no {name}"
        )
    return with_column_evaluated_once(
        messages, "objects", struct(*parse_exprs)
    ).withColumns(
        {"problem": error, "payload": when(error.isNotNull(), col("payload"))}
    )


def accepted_records(parsed_df: DataFrame, topic: str, schema: StructType) -> DataFrame:
    """Return one typed row per valid message in `topic`, with `message_id` and `ingested_at`."""
    valid_df = parsed_df.filter((col("topic") == topic) & col("problem").isNull())
    payload_schema = StructType(
        [field for field in schema if field.name not in _BROKER_METADATA_COLUMNS]
    )
    return valid_df.select(
        *_BROKER_METADATA_COLUMNS,
        *extract_object_fields(col("objects")[topic], payload_schema),
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return invalid messages unchanged, with the rejection reason in `problem`."""
    return parsed_df.filter(col("problem").isNotNull()).drop("objects")
