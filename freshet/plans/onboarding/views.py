"""Typed tables of topics whose schema was inferred instead of declared."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    map_filter,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from freshet.functions.json import (
    extract_object_fields,
    parse_object,
    parse_value,
    to_json_message,
)
from freshet.operators.ranking import top_k_per_group
from freshet.sources.messages import with_column_evaluated_once

PREVIEW_ROWS = 5

# The column type for each inferred kind of value. Lists and objects keep their own structure.
COLUMN_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
    "array": VariantType(),
    "object": VariantType(),
}


def table_schemas(
    messages: DataFrame, fields: DataFrame, max_columns: int
) -> DataFrame:
    """For every topic, the `kinds` of its commonest fields, and whether it `has_more` fields."""
    order = [desc("present_count"), "field_name"]
    ranked = top_k_per_group(fields, ["topic"], order, max_columns + 1, "rank")
    fits = col("rank") <= max_columns
    entries = collect_list(when(fits, struct("field_name", "inferred_type")))
    kinds = map_from_entries(entries)
    return (
        ranked.unionByName(
            messages.select("topic").distinct(), allowMissingColumns=True
        )
        .groupBy("topic")
        .agg(kinds.alias("kinds"), (count_if(~fits) > 0).alias("has_more"))
    )


def build_typed_table(
    messages: DataFrame, kinds: Mapping[str, str], has_more: bool = False
) -> DataFrame:
    """One row per JSON object: its message's id, and a column under each field's exact name.

    If the topic `has_more` fields than `kinds`, those are kept in the map `other_fields`.
    """

    def unused(name: str) -> str:
        return unused(name + "_") if name in map(str.lower, kinds) else name

    schema = StructType([StructField(f, COLUMN_TYPES[kinds[f]]) for f in sorted(kinds)])
    columns = [col("message_id").alias(unused("message_id"))]
    columns += extract_object_fields(col("content"), schema)
    if has_more:
        entries = parse_value(col("payload"), "variant").try_cast("map<string,variant>")
        others = map_filter(entries, lambda name, _: ~name.isin(*kinds))
        columns.append(others.alias(unused("other_fields")))
    parsed = with_column_evaluated_once(
        messages, "content", parse_object(col("payload"), schema)
    )
    return parsed.filter(col("content").isNotNull()).select(*columns)


def preview(table: DataFrame) -> DataFrame:
    """A table's first rows as JSON text."""
    return table.limit(PREVIEW_ROWS).select(to_json_message(struct("*")).alias("json"))
