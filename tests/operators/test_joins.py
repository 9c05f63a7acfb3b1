"""Test joins against nested-loop references, including ties, nulls and pre-epoch timestamps."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from freshet.functions.time import MINUTE, ZERO_DURATION, SECOND
from freshet.operators import joins
from freshet.operators.asof import asof_join
from freshet.operators.intervals import interval_join
from freshet.session import temporary_settings
from tests.support import assert_rows_equal, at

KEYS = st.sampled_from(["a", "b", None])
TIMES = st.none() | st.integers(-8, 8).map(
    lambda n: datetime(1970, 1, 1) + n * SECOND / 2
)
ROWS = st.lists(
    st.tuples(KEYS, TIMES, st.none() | st.integers(0, 3)), min_size=25, max_size=40
)


def make_join_inputs(spark, left: list[tuple], right: list[tuple]):
    return (
        spark.createDataFrame(left, "key string, asked timestamp, question int"),
        spark.createDataFrame(right, "key string, stated timestamp, answer int"),
    )


def expected_matches(
    row: tuple, right: list[tuple], before: timedelta, after: timedelta
) -> list[tuple]:
    key, left_ts, _ = row
    return [
        (right_ts, value)
        for right_key, right_ts, value in right
        if key
        and left_ts
        and right_ts
        and right_key == key
        and -before <= right_ts - left_ts <= after
    ]


@pytest.mark.parametrize(
    "how, tile", [("inner", 10**6), ("left", 10**6), ("inner", 2), ("left", 2)]
)
@given(ROWS, ROWS, st.sampled_from([(0, 0), (1, 0), (1, 1), (0, 2), (2, -1)]))
def test_interval_join(spark, how, tile, left, right, bounds):
    before, after = (SECOND * bound for bound in bounds)
    unmatched = [(None, None)] if how == "left" else []
    assert_rows_equal(
        interval_join(
            *make_join_inputs(spark, left, right),
            ["key"],
            "asked",
            "stated",
            before,
            after,
            how,
            tile,
        ),
        [
            row + match
            for row in left
            for match in expected_matches(row, right, before, after) or unmatched
        ],
    )


def test_interval_join_rejects_empty_interval(spark):
    with pytest.raises(ValueError, match="ends before it starts"):
        interval_join(
            *make_join_inputs(spark, [], []),
            ["key"],
            "asked",
            "stated",
            ZERO_DURATION,
            -SECOND,
        )


@pytest.mark.parametrize("how", ["inner", "left"])
@given(ROWS, ROWS, st.sampled_from([0, 12, 100]))
def test_asof_join(spark, how, left, right, skew_threshold):
    expected = []
    for row in left:
        candidates = expected_matches(row, right, MINUTE, ZERO_DURATION)
        if candidates:
            latest = max(
                candidates,
                key=lambda match: (match[0], -1 if match[1] is None else match[1]),
            )
            expected.append(row + latest)
        elif how == "left":
            expected.append(row + (None, None))
    inputs = make_join_inputs(spark, left, right)
    assert_rows_equal(
        asof_join(*inputs, ["key"], "asked", "stated", how, SECOND, skew_threshold),
        expected,
    )


def test_asof_join_does_not_forward_fill_nulls(spark):
    left, right = make_join_inputs(
        spark, [("a", at(days=2), 0)], [("a", at(), 7), ("a", at(1), None)]
    )
    result_df = asof_join(left, right, ["key"], "asked", "stated")
    assert_rows_equal(result_df, [("a", at(days=2), 0, at(1), None)])


def test_window_join_aggregates_each_side_first(spark):
    schema = "key string, time timestamp, n int"
    left = spark.createDataFrame(
        [("a", at(1), 1), ("a", at(2), 2), ("a", at(60), 4)], schema
    )
    right = spark.createDataFrame([("a", at(3), 10), ("a", at(59), 20)], schema)
    measures = [F.sum("n").alias("left_sum")], [F.sum("n").alias("right_sum")]
    assert_rows_equal(
        joins.window_join(left, right, ["key"], "time", MINUTE, *measures, how="left"),
        [("a", at(0), at(60), 3, 30), ("a", at(60), at(120), 4, None)],
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    df = spark.createDataFrame(
        [(1, "x"), (2, "y"), (None, "z")], "key int, value string"
    )
    keys_df = spark.createDataFrame([(1,), (1,), (None,)], "key int")
    assert_rows_equal(joins.null_safe_semi_join(df, keys_df), [(1, "x"), (None, "z")])
    assert_rows_equal(joins.without(df, keys_df), [(2, "y")])


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    # Lower the thresholds so that a few megabytes behave like a large table.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(300_000, numPartitions=8).select(
        key.alias("key"), rand(1).alias("value")
    )
    with temporary_settings(spark, settings):
        joined_df = joins.skew_join(df, df.groupBy("key").count(), ["key"])
        result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(result_pdf) == 300_000
    assert result_pdf["task"].value_counts().max() < 30_000
