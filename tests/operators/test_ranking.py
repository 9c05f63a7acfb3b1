"""Test latest-record selection, top-k and global ranking."""

from pyspark.sql.functions import asc_nulls_last, col, desc, when

from freshet.operators import ranking
from freshet.session import temporary_settings
from tests.support import assert_rows_equal, get_executed_plan

ROWS = [
    ("a", 1, "old"),
    ("a", 2, None),
    ("a", None, "undated"),
    (None, 2, "x"),
    (None, 1, "y"),
]
SCHEMA = "key string, version int, value string"


def test_latest_per_key_keeps_whole_rows_and_null_keys(spark):
    latest_df = ranking.latest_per_key(
        spark.createDataFrame(ROWS * 2, SCHEMA), ["key"], "version"
    )
    assert_rows_equal(latest_df, [("a", 2, None), (None, 2, "x")])


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert_rows_equal(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_top_k_overall_handles_fewer_than_k_rows(spark):
    assert_rows_equal(
        ranking.top_k_overall(spark.range(2), [desc("id")], 5, "rank"), [(1, 1), (2, 0)]
    )


def test_filter_max_rows_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert_rows_equal(
        ranking.filter_max_rows(df, "version"), [("a", 2, None), (None, 2, "x")]
    )
    assert ranking.filter_max_rows(df.filter("version IS NULL"), "version").isEmpty()


def test_global_rank_handles_frequent_value_spanning_range_partitions(spark):
    score = when(col("id") % 3 > 0, col("id") % 50)
    df = spark.range(3000).withColumn("score", score)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.add_global_rank(df, [asc_nulls_last("score"), "id"], "rank")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.score is None, row.score, row.id)
    )
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_rows_equal(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )
