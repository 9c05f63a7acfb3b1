"""Test tumbling windows, temporal filters and window aggregates."""

import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import avg

from freshet.functions.time import MINUTE, SECOND
from freshet.operators import windows
from tests.support import assert_rows_equal, at


def make_timestamp_df(spark, *values: datetime | None):
    return spark.createDataFrame([(value,) for value in values], "time timestamp")


def test_tumbling_windows_are_end_exclusive_and_align_before_epoch(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 58, 30)
    assert_rows_equal(
        windows.add_tumbling_window(
            make_timestamp_df(spark, at(180), at(179.999999), pre_epoch, None),
            "time",
            3 * MINUTE,
        ),
        [
            (at(180), at(180), at(360)),
            (at(179.999999), at(0), at(180)),
            (pre_epoch, datetime(1969, 12, 31, 23, 57), datetime(1970, 1, 1)),
        ],
    )


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [-1, 0, 1]), ("left", [-1, 0]), ("right", [0, 1]), ("neither", [0])],
)
def test_temporal_filter_bounds(spark, closed, kept):
    df = make_timestamp_df(spark, None, *map(at, range(-2, 3)))
    result_df = windows.temporal_filter(df, "time", at(), -SECOND, SECOND, closed)
    assert_rows_equal(result_df, [(at(offset),) for offset in kept])


def test_cumulative_share_sorts_nulls_last_and_handles_zero_total(spark):
    rows = [("a", 2, 3), ("a", None, 0), ("a", 1, 1), ("b", 1, 0)]
    result_df = spark.createDataFrame(rows, "key string, position int, n int").select(
        "key",
        "position",
        windows.running_total("n", ["key"], "position"),
        windows.cumulative_share("n", ["key"], "position"),
    )
    expected = [
        ("a", 1, 1, 25.0),
        ("a", 2, 4, 100.0),
        ("a", None, 4, 100.0),
        ("b", 1, 0, None),
    ]
    assert_rows_equal(result_df, expected)


def test_histogram_median_matches_sample_median(spark):
    rng = random.Random(3)
    samples = {
        key: rng.choices([None, 1, 2, 5, 9], k=1 + key % 8) for key in range(200)
    }
    counts = [
        (key, *entry)
        for key, sample in samples.items()
        for entry in Counter(sample).items()
    ]
    histogram_df = spark.createDataFrame(counts, "key int, value int, n bigint")
    medians = windows.mark_median_values(histogram_df, ["key"], "value", "n").groupBy(
        "key"
    )

    non_null = {
        key: [value for value in sample if value] for key, sample in samples.items()
    }
    assert_rows_equal(
        medians.agg(avg("middle")),
        [
            (key, float(statistics.median(values)) if values else None)
            for key, values in non_null.items()
        ],
    )
