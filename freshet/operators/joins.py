"""Skew-aware, null-safe and windowed joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from freshet.operators.windows import WINDOW, group_by_window


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def deduplicate_with_count(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows and add their count, so a join can multiply counts instead of fanning out."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that
    was just grouped by the join key needs no new shuffle, which would leave the hot key in one task.
    Also joining on a hash of the key forces a shuffle on both sides. A side that Spark measures as
    small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    left_hashed = left.withColumn("_route", key_hash)
    right_hashed = right.withColumn("_route", key_hash)
    return left_hashed.join(right_hashed, [*keys, "_route"], how).drop("_route")


def null_safe_semi_join(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join `df` with `wanted` on all columns of `wanted`, using null-safe equality."""
    return _null_safe_filter_join(df, wanted, "left_semi")


def without(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `df` with `excluded` on all columns of `excluded`, using null-safe equality."""
    return _null_safe_filter_join(df, excluded, "left_anti")


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: timedelta,
    left_aggs: Sequence[Column],
    right_aggs: Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Aggregate two streams by key and tumbling window, then join the results."""
    left_aggregated = group_by_window(left, keys, time_col, window_size).agg(*left_aggs)
    right_aggregated = group_by_window(right, keys, time_col, window_size).agg(
        *right_aggs
    )
    return left_aggregated.join(right_aggregated, [*keys, *WINDOW], how)


def _null_safe_filter_join(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in other.columns}
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), condition, how)
