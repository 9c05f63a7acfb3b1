"""As-of (point-in-time) join: match each row to the version of its key in effect at its time."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from freshet.functions.time import MINUTE, window_start
from freshet.operators.joins import skew_join, drop_nulls
from freshet.operators.skew import transform_by_key_size

# A key with at most this many rows across both sides is sorted in a single task.
HOT_KEY_THRESHOLD = 100_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    how: Literal["inner", "left"] = "left",
    period: timedelta = MINUTE,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Both sides are sorted together and right rows are forward-filled, which avoids join fan-out. Hot
    keys are partitioned by `period`, limiting each window to one period's distinct timestamps.
    Timestamp ties resolve to the greatest right row, compared in column order. The two sides must
    not share column names other than `keys`. Null keys and timestamps never match.
    """
    value_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    left_rows = left.select(
        *keys, col(left_time).alias("_at"), struct("*").alias("_row")
    )
    right_rows = right.select(
        *keys, col(right_time).alias("_at"), struct(*value_cols).alias("_match")
    )
    both = drop_nulls(
        left_rows.unionByName(right_rows, allowMissingColumns=True), *keys, "_at"
    )
    strategies = partial(_match_in_single_sort, keys=keys), partial(
        _match_by_period, keys=keys, period=period
    )
    matched = transform_by_key_size(both, keys, hot_key_threshold, *strategies)

    if how == "inner":
        return drop_nulls(matched, "_match").select("_row.*", "_match.*")
    null_key_rows = left_rows.filter(
        " OR ".join(f"`{name}` IS NULL" for name in (*keys, "_at"))
    )
    all_rows = matched.unionByName(
        null_key_rows.select("_row"), allowMissingColumns=True
    )
    return all_rows.select("_row.*", "_match.*")


def _match_in_single_sort(both: DataFrame, keys: Sequence[str]) -> DataFrame:
    return drop_nulls(_forward_fill(both, keys), "_row").select("_row", "_match")


def _match_by_period(
    both: DataFrame, keys: Sequence[str], period: timedelta
) -> DataFrame:
    """Match distinct timestamps per period, seeding each period with the latest earlier match."""
    periods = both.withColumn("_period", window_start("_at", period))
    latest_match = F.max("_match").alias("_match")
    period_window = Window.partitionBy(*keys).orderBy("_period")
    previous_match = F.max("_match").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        periods.groupBy(*keys, "_period")
        .agg(latest_match)
        .withColumn("_match", previous_match)
    )
    distinct_times = periods.groupBy(*keys, "_period", "_at").agg(latest_match)
    # Seed rows have a null timestamp, so they sort first within their period.
    timeline = distinct_times.unionByName(seed_rows, allowMissingColumns=True)
    matches = _forward_fill(timeline, [*keys, "_period"])
    left_rows = drop_nulls(both, "_row").drop("_match")
    return skew_join(left_rows, matches, [*keys, "_at"]).select("_row", "_match")


def _forward_fill(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill `_match`. Its first field is the timestamp, so the running max is the latest."""
    running_window = Window.partitionBy(*keys).orderBy("_at")
    return timeline.withColumn("_match", F.max("_match").over(running_window))
