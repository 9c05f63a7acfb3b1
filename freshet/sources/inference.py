"""Schema inference for JSON topics that have no declared schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from freshet.functions.json import parse_value, mark_strings
from freshet.functions.time import parse_time
from freshet.operators.joins import skew_join
from freshet.session import materialize
from freshet.sources.messages import with_column_evaluated_once

# Minimum and maximum timestamp length, including the leading space that marks a string.
_TIMESTAMP_LENGTH_RANGE = (20, 33)


def infer_fields(messages: DataFrame) -> DataFrame:
    """Infer each topic's top-level fields and their types from all of its JSON objects.

    A field's inferred type is its most frequent value type, with ties broken alphabetically.
    Integers are widened to `decimal` if the field has any decimal value, and all-null fields
    default to `string`. The returned counts show how well the inferred schema fits the topic.
    """
    shapes_df = materialize(_count_object_shapes(messages))
    topic_counts_df = shapes_df.groupBy("topic").agg(
        F.sum("objects").alias("topic_rows")
    )
    return skew_join(_summarize_fields(_fields(shapes_df)), topic_counts_df, ["topic"])


def _count_object_shapes(messages: DataFrame) -> DataFrame:
    """Count JSON objects by topic, field name list (`names`) and value type list (`kinds`)."""
    marked_payload = mark_strings(col("payload"))
    return (
        with_column_evaluated_once(
            messages, "entries", parse_value(marked_payload, "map<string,string>")
        )
        .filter(col("entries").isNotNull())
        .groupBy(
            "topic",
            map_keys("entries").alias("names"),
            transform(map_values("entries"), _infer_value_type).alias("kinds"),
        )
        .agg(count("*").alias("objects"))
    )


def _infer_value_type(text: Column) -> Column:
    """Infer the type of a JSON value.

    The parser has already validated the text, so the first character identifies most types.
    """
    is_timestamp_candidate = octet_length(text).between(*_TIMESTAMP_LENGTH_RANGE) & (
        substring(text, 6, 1) == "-"
    )
    is_timestamp = is_timestamp_candidate & parse_time(substr(text, lit(2))).isNotNull()
    return (
        when(text.startswith(" "), when(is_timestamp, "timestamp").otherwise("string"))
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .when(text.isin("true", "false"), "boolean")
        .when(text.contains(".") | ~text.rlike(r"^-?\d+$"), "decimal")
        .when(text.isNotNull(), "bigint")
    )


def _fields(shapes_df: DataFrame) -> DataFrame:
    """Explode each object shape into one row per field and strip string markers from the names.

    Duplicate keys are deduplicated by keeping the last occurrence.
    """
    entries = transform(
        "names", lambda name, index: struct(name.alias("key"), index.alias("at"))
    )
    sorted_entries_df = shapes_df.withColumn("entries", sort_array(entries))
    deduplicated_entries = F.filter(
        "entries",
        lambda entry, index: ~entry.key.eqNullSafe(get("entries", index + 1).key),
    )
    typed_entries = transform(
        deduplicated_entries,
        lambda entry: struct(entry.key, get("kinds", entry.at).alias("kind")),
    )
    return sorted_entries_df.select("topic", "objects", inline(typed_entries)).select(
        "topic",
        replace(substr("key", lit(2)), lit('" '), lit('"')).alias("field_name"),
        "kind",
        "objects",
    )


def _summarize_fields(fields_df: DataFrame) -> DataFrame:
    group_keys = ("topic", "field_name")
    value_type = col("kind")
    object_count = col("objects")

    def count_by_type(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys, "kind").agg(F.sum(object_count).alias("objects"))

    has_decimals = bool_or(value_type == "decimal").over(
        Window.partitionBy(*group_keys)
    )
    widened_type = when((value_type == "bigint") & has_decimals, "decimal").otherwise(
        value_type
    )
    non_null_count = when(value_type.isNotNull(), object_count).otherwise(0)
    most_frequent_type = F.min(
        when(value_type.isNotNull(), struct(-object_count, value_type))
    )["kind"]
    return (
        count_by_type(count_by_type(fields_df).withColumn("kind", widened_type))
        .groupBy(*group_keys)
        .agg(
            coalesce(most_frequent_type, lit("string")).alias("inferred_type"),
            F.sum(object_count).alias("present_count"),
            F.sum(object_count - non_null_count).alias("null_count"),
            (F.sum(non_null_count) - F.max(non_null_count)).alias("mismatch_count"),
        )
    )
