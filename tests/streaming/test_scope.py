"""Check that a Scope too large for an IN list returns all matching rows and scans few others."""

import pytest

from freshet.sinks.folders import AppendTable
from freshet.streaming.scope import LISTED_VALUES, Scope
from tests.events import recording
from tests.support import assert_rows_equal

HISTORY_SIZE = 200_000


@pytest.mark.parametrize("key", ["id", "timestamp_seconds(id * 3600)"])
def test_prunes_scan_with_dense_recent_and_sparse_old_keys(spark, tmp_path, key):
    history_df = spark.range(HISTORY_SIZE).selectExpr(f"{key} AS key", "id")
    table = AppendTable(spark, str(tmp_path / "table"))
    table.append(0, history_df, ["key"])
    expected_df = history_df.filter(
        f"id >= {HISTORY_SIZE - 5 * LISTED_VALUES} OR id % 40000 = 7"
    )
    scope = Scope(spark.createDataFrame(expected_df.select("key").toArrow()))
    with recording(spark, tmp_path) as event_log:
        actual_table = table.read(scope=scope).toArrow()
    assert_rows_equal(expected_df, actual_table)
    assert len(actual_table) <= event_log.rows_read() < HISTORY_SIZE / 10


@pytest.mark.parametrize(
    "keys",
    [
        ["decode(id, 0, NULL, 2, 9223372036854775807, 4, -9223372036854775807, id)"],
        ["7", "string(id)"],
        ["bigint(NULL)", "string(id)"],
        ["string(id)"],
    ],
)
def test_matches_extreme_constant_and_null_keys(spark, keys):
    ids_df = spark.range(4 * LISTED_VALUES)
    key_exprs = [f"{key} AS key_{n}" for n, key in enumerate(keys)]
    input_df = ids_df.selectExpr(*key_exprs)
    expected_df = ids_df.filter("id % 2 = 0").selectExpr(*key_exprs)
    assert_rows_equal(Scope(expected_df).restrict(input_df), expected_df)
