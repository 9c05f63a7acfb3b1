"""Test the skew-aware join against brute force and check its load balancing on hot keys."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from freshet.operators.products import COPY_CHUNK_SIZE, skew_aware_join
from freshet.session import temporary_settings
from tests.support import assert_rows_equal, get_executed_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Map each join key to its values in each of the three input tables.
EDGE_CASE_KEYS = {
    None: ([1], [2], [3]),
    "absent from one": (range(40), [], range(40)),
    "null values": ([None, None], [None], [0, None]),
}
SKEWED_KEYS = {
    "no heavy key": ([1], [1], [1]),
    "all tables large": (range(20), range(30), range(25)),
    "one table large": ([1], range(5000), [1, 2]),
    "only copies": ([7] * 21, [7] * 23, [None] * 29),
    "copies among others": ([1, 2], [1], [7] * 3001 + [*range(500)]),
}


def make_tables(spark, values_by_key: dict) -> list:
    def make_table(n: int) -> pa.Table:
        schema = pa.schema({"key": pa.string(), f"value_{n}": pa.int32()})
        rows = [
            (key, value)
            for key, table_values in values_by_key.items()
            for value in table_values[n]
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    return [spark.createDataFrame(make_table(n)).coalesce(2) for n in range(3)]


def expected_cross_product(values_by_key: dict) -> list[tuple]:
    return [
        (key, *row)
        for key, table_values in values_by_key.items()
        if key
        for row in product(*table_values)
    ]


@pytest.mark.parametrize("shape", SKEWED_KEYS)
def test_join_matches_cross_product_with_balanced_partitions(spark, shape):
    values_by_key = EDGE_CASE_KEYS | {"heavy": SKEWED_KEYS[shape]}
    joined_df = skew_aware_join(
        make_tables(spark, values_by_key), ["key"], smallest_tile=10
    )
    result = joined_df.withColumn("task", spark_partition_id()).toArrow()

    assert_rows_equal(
        result.drop_columns("task"), expected_cross_product(values_by_key)
    )
    partition_sizes = result["task"].value_counts().field("counts").to_pylist()
    assert max(partition_sizes) <= max(sum(partition_sizes) / 3, 10)


def test_preserves_duplicates_beyond_chunk_size(spark):
    values_by_key = {
        "heavy": (range(40), range(40), range(10)),
        "light": ([1] * (2 * COPY_CHUNK_SIZE + 1), [2], [3]),
    }
    joined_df = skew_aware_join(
        make_tables(spark, values_by_key), ["key"], smallest_tile=10_000
    )
    assert_rows_equal(joined_df, expected_cross_product(values_by_key))


def test_join_is_empty_without_common_key(spark):
    assert_rows_equal(
        skew_aware_join(make_tables(spark, {"a": ([1], [], [1])}), ["key"]), []
    )


@pytest.mark.parametrize("shape", ["no heavy key", "all tables large"])
def test_join_output_is_never_shuffled(spark, shape):
    with temporary_settings(spark, NO_BROADCAST):
        joined_df = skew_aware_join(
            make_tables(spark, {"heavy": SKEWED_KEYS[shape]}), ["key"], 10
        )
        plan = get_executed_plan(joined_df)
    assert plan.count("SortMergeJoin") == 3
    assert plan.rindex("SortMergeJoin") < plan.index("Exchange")
