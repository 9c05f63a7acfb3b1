"""Exact aggregates over sliding time frames, in linear time and with bounded group sizes.

A `RANGE BETWEEN` window sorts all rows of a key in one task and recomputes every frame. That is the
cheapest plan for small keys, but quadratic for hot keys. Rows are therefore counted per key first,
and only small keys use such a window.

Hot keys are pre-aggregated by timestamp, and time is split into slices that evenly divide the
frame's span. A frame then consists of

* the head of the row's own slice, up to the row's offset in it,
* the tail of the slice one span earlier, starting at that same offset, and
* the full slices in between.

Heads and tails are running aggregates within one slice, and the slices in between are handled by
applying the same algorithm to slice totals. However skewed the key, no group is larger than the
number of distinct timestamps in two slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)

from freshet.functions.numbers import floor_quotient
from freshet.functions.time import ZERO_DURATION, to_micros
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.skew import transform_by_key_size

# Up to this many rows per key, recomputing each frame is cheaper than slicing.
HOT_KEY_THRESHOLD = 4096
MAX_SLICE_DURATION = timedelta(seconds=10)


class TimeFrame(NamedTuple):
    """The inclusive range `[t - before, t + after]` around a row's timestamp `t`."""

    before: timedelta
    after: timedelta = ZERO_DURATION


@dataclass(frozen=True)
class Measure:
    """An aggregate that ignores nulls and supports merging partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> Measure:
    """Return a sum measure, which is null if there are no non-null values."""
    return Measure(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_of(value: Column) -> Measure:
    """Return a measure that counts non-null values."""
    return sum_of(value.isNotNull().cast("bigint"))


def min_of(value: Column) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(value, F.min, least)


def max_of(value: Column) -> Measure:
    """Return a measure for the maximum value."""
    return Measure(value, F.max, greatest)


Measures = Mapping[str, Measure]


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frames: Mapping[TimeFrame, Measures],
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add a rolling aggregate column for each measure in `frames`, partitioned by `keys`.

    Rows with the same key and timestamp get the same values. Rows with a null key or timestamp
    are dropped.
    """
    if any(
        min(frame) < ZERO_DURATION or max(frame) == ZERO_DURATION for frame in frames
    ):
        raise ValueError("A frame must hold its own row and span a positive time")
    valid_df = drop_nulls(df, *keys, time_col).withColumn("_at", unix_micros(time_col))
    transforms = (
        partial(fn, keys=keys, frames=frames)
        for fn in (_aggregate_with_window, _aggregate_with_slices)
    )
    result = transform_by_key_size(valid_df, keys, hot_key_threshold, *transforms)
    return result.select(*df.columns, *chain.from_iterable(frames.values()))


def _aggregate_with_window(
    located: DataFrame, keys: Sequence[str], frames: Mapping[TimeFrame, Measures]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("_at")
    columns = {}
    for frame, measures in frames.items():
        window = ordered_window.rangeBetween(
            -to_micros(frame.before), to_micros(frame.after)
        )
        columns |= {
            name: m.aggregate(m.value).over(window) for name, m in measures.items()
        }
    return located.withColumns(columns)


def _aggregate_with_slices(
    located: DataFrame, keys: Sequence[str], frames: Mapping[TimeFrame, Measures]
) -> DataFrame:
    result = located
    for frame, measures in frames.items():
        lookahead = to_micros(frame.after)
        values = (measure.value.alias(name) for name, measure in measures.items())
        points = located.select(*keys, "_at", *values)
        if lookahead:
            # Compute a forward-looking frame as the trailing frame of a placeholder row at its end.
            frame_ends = located.select(*keys, (col("_at") + lookahead).alias("_at"))
            points = points.unionByName(frame_ends, allowMissingColumns=True)
        totals = _compute_trailing_aggregates(
            points, keys, to_micros(frame.before) + lookahead, measures
        )
        aligned_totals = totals.withColumn("_at", col("_at") - lookahead)
        result = skew_join(result, aligned_totals, [*keys, "_at"])
    return result


def _compute_trailing_aggregates(
    points: DataFrame, keys: Sequence[str], span: int, measures: Measures
) -> DataFrame:
    """Aggregate `measures` over `[_at - span, _at]`, returning one row per key and `_at`."""
    num_slices = next(
        n for n in count(-(-span // to_micros(MAX_SLICE_DURATION))) if span % n == 0
    )
    width = span // num_slices
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]

    partials = _assign_slices(
        points.groupBy(*keys, "_at").agg(*agg_exprs), width, num_slices
    )
    if num_slices > 1:
        slice_index = floor_quotient(col("_at"), width).alias("_at")
        slice_totals = _assign_slices(
            points.groupBy(*keys, slice_index).agg(*agg_exprs), num_slices, 1
        )
        interior_totals = _combine_slice_aggregates(
            slice_totals, keys, num_slices, measures, ends_included=False
        )
        # Offset -1 sorts first, so every head aggregate in the slice includes the interior totals.
        partials = partials.unionByName(
            interior_totals.withColumnRenamed("_at", "_slice").withColumns(
                {"_offset": lit(-1), "_is_head": lit(True)}
            )
        )
    return _combine_slice_aggregates(
        partials, keys, width, measures, ends_included=True
    )


def _assign_slices(points: DataFrame, width: int, slices_per_span: int) -> DataFrame:
    """Emit each point twice: as a head row in its own slice and as a tail row one span later."""
    slice_shift = when(col("_is_head"), 0).otherwise(slices_per_span)
    return (
        points.withColumn("_is_head", explode(lit([True, False])))
        .withColumns(
            {
                "_slice": floor_quotient(col("_at"), width) + slice_shift,
                "_offset": pmod("_at", lit(width)),
            }
        )
        .drop("_at")
    )


def _combine_slice_aggregates(
    partials: DataFrame,
    keys: Sequence[str],
    width: int,
    measures: Measures,
    ends_included: bool,
) -> DataFrame:
    """For each head row, merge the prefix aggregate of heads with the suffix aggregate of tails."""
    slice_window = Window.partitionBy(*keys, "_slice")
    bounds = (Window.unboundedPreceding, 0 if ends_included else -1)
    prefix_window = slice_window.orderBy("_offset").rangeBetween(*bounds)
    suffix_window = slice_window.orderBy(desc("_offset")).rangeBetween(*bounds)
    is_head = col("_is_head")

    partial_cols, combined_cols = {}, []
    for name, measure in measures.items():
        head, tail = f"_head_{name}", f"_tail_{name}"
        partial_cols[head] = measure.aggregate(when(is_head, col(name))).over(
            prefix_window
        )
        partial_cols[tail] = measure.aggregate(when(~is_head, col(name))).over(
            suffix_window
        )
        combined_cols.append(measure.combine(col(head), col(tail)).alias(name))
    return (
        partials.withColumns(partial_cols)
        .filter(is_head & (col("_offset") >= 0))
        .select(
            *keys, (col("_slice") * width + col("_offset")).alias("_at"), *combined_cols
        )
    )
