"""Test change log materialization, upserts and change feeds."""

from freshet.operators import changes
from tests.support import assert_rows_equal


def test_materializes_out_of_order_change_log(spark):
    change_log = [
        (1, "revived", 3, "insert"),
        (1, "first", 2, "delete"),
        (1, "first", 1, "insert"),
        (2, "gone", 5, "delete"),
        (2, "stale", 4, "update"),
        (3, None, 6, "update"),
        (3, None, 6, "update"),
    ]
    change_log_df = spark.createDataFrame(
        change_log, "key int, value string, seq int, op string"
    )
    assert_rows_equal(
        changes.materialize_change_log(change_log_df, ["key"]),
        [(1, "revived", 3), (3, None, 6)],
    )


def test_upsert_ignores_older_updates(spark):
    schema = "key int, value string, version int"
    current_df = spark.createDataFrame([(1, "kept", 5), (2, "replaced", 1)], schema)
    updates_df = spark.createDataFrame(
        [(1, "late", 4), (2, None, 2), (3, "new", 1)], schema
    )
    merged_df = changes.upsert(current_df, updates_df, ["key"], "version")
    assert_rows_equal(merged_df, [(1, "kept", 5), (2, None, 2), (3, "new", 1)])


def test_change_feed_distinguishes_null_values_from_missing_rows(spark):
    schema = "key int, value string"
    old_df = spark.createDataFrame(
        [(1, "same"), (2, None), (3, None), (None, "a")], schema
    )
    new_df = spark.createDataFrame(
        [(1, "same"), (2, None), (4, None), (None, None)], schema
    )
    feed_df = changes.compute_change_feed(old_df, new_df, ["key"])
    assert_rows_equal(
        feed_df,
        [
            ("Delete", 3, None),
            ("Insert", 4, None),
            ("UpdateDelete", None, "a"),
            ("UpdateInsert", None, None),
        ],
    )
    assert_rows_equal(changes.to_append_only(feed_df), [(4, None), (None, None)])
