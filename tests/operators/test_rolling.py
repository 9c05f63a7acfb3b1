"""Test rolling aggregates against a nested-loop reference in each skew scenario."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from freshet.functions.time import MINUTE, ZERO_DURATION, SECOND
from freshet.operators import skew
from freshet.operators.rolling import (
    TimeFrame,
    count_of,
    max_of,
    min_of,
    rolling,
    sum_of,
)
from tests.support import assert_rows_equal

# Each value is (max rows per non-skewed key, max number of hot keys to list).
SKEW_SCENARIOS = {
    "all quiet": (1000, 10),
    "one busy key": (150, 10),
    "too many busy keys": (0, 1),
}
FRAMES = [
    TimeFrame(3 * SECOND),
    TimeFrame(MINUTE),
    TimeFrame(25 * SECOND, 10 * SECOND),
    TimeFrame(ZERO_DURATION, 2 * SECOND),
]


def make_edge_case_rows() -> list[tuple]:
    """Build rows around the epoch with ties, nulls, gaps and times a microsecond off frame bounds."""
    rng = random.Random(5)

    def random_timestamp() -> datetime:
        offset = rng.randint(-90, 90) + rng.choice([0, 0, 0, 1e-6, -1e-6, 0.5, 1000])
        return datetime(1970, 1, 1) + offset * SECOND

    keys = ["busy"] * 300 + ["quiet"] * 60 + ["single", None]
    rows = [
        (key, random_timestamp(), rng.choice([None, *range(-5, 20)])) for key in keys
    ]
    return rows + rows[:20] + [("busy", None, 1)]


def make_measures(column) -> dict:
    return {
        "n": count_of(column),
        "sum": sum_of(column),
        "min": min_of(column),
        "max": max_of(column),
    }


def brute_force_rolling(rows: list[tuple], frame: TimeFrame) -> list[tuple]:
    valid_rows = [row for row in rows if row[0] and row[1]]
    result = []
    for key, time, value in valid_rows:
        frame_values = [
            other_value
            for other_key, other_time, other_value in valid_rows
            if other_key == key
            and other_value is not None
            and -frame.before <= other_time - time <= frame.after
        ]
        aggregates = (
            (sum(frame_values), min(frame_values), max(frame_values))
            if frame_values
            else (None, None, None)
        )
        result.append((key, time, value, len(frame_values), *aggregates))
    return result


@pytest.mark.parametrize("plan", SKEW_SCENARIOS)
@pytest.mark.parametrize("frame", FRAMES)
def test_rolling_matches_brute_force(spark, monkeypatch, frame, plan):
    skew_threshold, max_hot_keys = SKEW_SCENARIOS[plan]
    monkeypatch.setattr(skew, "LISTED_KEYS", max_hot_keys)
    df = spark.createDataFrame(
        make_edge_case_rows(), "key string, time timestamp, value int"
    )
    result_df = rolling(
        df, ["key"], "time", {frame: make_measures(col("value"))}, skew_threshold
    )
    assert_rows_equal(result_df, brute_force_rolling(make_edge_case_rows(), frame))


def test_rolling_runs_in_linear_time_on_hot_key(spark):
    # Each frame holds 120,001 rows; recomputing every frame would take 30 billion steps.
    df = spark.range(300_000).select(
        "id", lit(1).alias("key"), timestamp_millis(col("id") * 5).alias("time")
    )
    result_df = rolling(
        df, ["key"], "time", {TimeFrame(10 * MINUTE): make_measures(col("id"))}
    )
    is_correct = (
        "min = greatest(id - 120000, 0) AND max = id AND sum * 2 = (min + max) * n"
    )
    assert result_df.filter(is_correct).count() == 300_000


@pytest.mark.parametrize(
    "frame", [TimeFrame(ZERO_DURATION), TimeFrame(2 * SECOND, -SECOND)]
)
def test_frame_must_have_positive_width_and_include_current_row(spark, frame):
    df = spark.createDataFrame([], "key string, time timestamp")
    with pytest.raises(ValueError, match="own row"):
        rolling(df, ["key"], "time", {frame: {}})
