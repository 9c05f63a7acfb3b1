"""Test column profiling statistics."""

from freshet.operators.profiling import profile_table
from tests.support import assert_rows_equal, at

SCHEMA = "`a.number` int, text string, time timestamp, nothing int"


def test_min_and_max_use_native_type_ordering(spark):
    df = spark.createDataFrame(
        [(10, "", at(0.5), None), (9, "é", None, None)] * 2, SCHEMA
    )
    timestamp = "2024-03-12 09:00:00.500000"
    assert_rows_equal(
        profile_table(df),
        [
            ("a.number", 4, 0, "9", "10"),
            ("text", 4, 0, "", "é"),
            ("time", 4, 2, timestamp, timestamp),
            ("nothing", 4, 4, None, None),
        ],
    )


def test_empty_table_profile_lists_columns(spark):
    assert_rows_equal(profile_table(spark.range(0)), [("id", 0, 0, None, None)])
