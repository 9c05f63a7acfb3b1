"""Tumbling windows, temporal filters and window functions over aggregated series."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from freshet.functions.time import (
    timestamp_literal,
    to_micros,
    shift_timestamp,
    window_start,
)

WINDOW = ("window_start", "window_end")


def add_tumbling_window(df: DataFrame, time_col: str, size: timedelta) -> DataFrame:
    """Add epoch-aligned window bounds (end exclusive), dropping rows with a null timestamp."""
    return (
        df.filter(col(time_col).isNotNull())
        .withColumn("window_start", window_start(time_col, size))
        .withColumn("window_end", shift_timestamp("window_start", size))
    )


def group_by_window(
    df: DataFrame, keys: Sequence[str], time_col: str, size: timedelta
) -> GroupedData:
    """Group by `keys` and a tumbling window on `time_col`."""
    return add_tumbling_window(df, time_col, size).groupBy(*keys, *WINDOW)


def with_optional_watermark(
    df: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Apply a watermark with delay `lateness`, or return `df` unchanged if `lateness` is None."""
    if lateness is None:
        return df
    return df.withWatermark(time_col, f"{to_micros(lateness)} microseconds")


def window_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size: timedelta,
    measures: Sequence[Column],
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate `measures` per key and tumbling window, for a batch or streaming DataFrame.

    By default, a stream retains state for every window and never drops late data. With `lateness`,
    Spark evicts windows older than the watermark and drops any late rows for them.
    """
    if lateness is None:
        return group_by_window(df, keys, time_col, size).agg(*measures)
    totals = (
        with_optional_watermark(df, time_col, lateness)
        .groupBy(*keys, F.window(time_col, f"{to_micros(size)} microseconds"))
        .agg(*measures)
    )
    bounds = (
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return totals.select(*keys, *bounds, *totals.drop(*keys, "window").columns)


def explode_periods(
    df: DataFrame, time_col: str, period: timedelta, before: timedelta, after: timedelta
) -> DataFrame:
    """Repeat each row for every period that overlaps `[time_col - before, time_col + after]`.

    The start of the period is added as `_period`.
    """
    first, last = (
        window_start(shift_timestamp(time_col, offset), period)
        for offset in (-before, after)
    )
    return df.withColumn("_period", explode(sequence(first, last, lit(period))))


def temporal_filter(
    df: DataFrame,
    time_col: str,
    as_of: datetime | Column,
    lower: timedelta | None = None,
    upper: timedelta | None = None,
    closed: Literal["left", "right", "both", "neither"] = "both",
) -> DataFrame:
    """Keep rows between `as_of + lower` and `as_of + upper`; None leaves that side unbounded.

    Passing the reference time explicitly makes reruns deterministic and allows predicate pushdown.
    """
    now = timestamp_literal(as_of) if isinstance(as_of, datetime) else as_of
    timestamp = col(time_col)
    if lower is not None:
        start = now + lit(lower)
        df = df.filter(
            timestamp >= start if closed in ("left", "both") else timestamp > start
        )
    if upper is not None:
        end = now + lit(upper)
        df = df.filter(
            timestamp <= end if closed in ("right", "both") else timestamp < end
        )
    return df


def running_total(value: Column | str, keys: Sequence[str], order_col: str) -> Column:
    """Return the cumulative sum of `value` per key, by ascending `order_col` with nulls last.

    Intended for aggregated series, where the rows per key do not grow with the number of events.
    """
    return F.sum(value).over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last(order_col))
    )


def cumulative_share(value_col: str, keys: Sequence[str], order_col: str) -> Column:
    """Return `running_total` as a percentage of the key's total, or null if that total is zero."""
    total = F.sum(value_col).over(Window.partitionBy(*keys))
    return try_divide(running_total(value_col, keys, order_col) * 100.0, total)


def mark_median_values(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add a `middle` column holding the value for rows at a median position, and null otherwise.

    Averaging `middle` over a group gives its exact median. Using a histogram limits a hot key to
    one row per distinct value, and the sort can spill to disk, unlike `percentile`.
    """
    weight = when(col(value_col).isNotNull(), col(count_col)).otherwise(0)
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
    total_count = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median = (running_count * 2 >= total_count) & (
        (running_count - weight) * 2 <= total_count
    )
    return histogram.withColumn("middle", when(is_median, col(value_col)))
