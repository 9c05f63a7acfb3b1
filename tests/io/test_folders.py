"""Tests for directory-backed tables."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from freshet.session import temporary_settings
from freshet.sinks import folders
from freshet.sinks.folders import AppendTable, KeyedTable, VersionedTable
from tests.support import assert_rows_equal, get_executed_plan


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(0, spark.range(2))
    table.append(0, spark.range(100))

    failing_expr = when(col("id") < 9, col("id")).otherwise(raise_error("task lost"))
    with pytest.raises(PySparkException, match="task lost"):
        table.append(1, spark.range(2, 10).select(failing_expr.alias("id")))
    assert_rows_equal(table.read(), [(0,), (1,)])

    table.append(1, spark.range(2, 3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert_rows_equal(table.read(through=0), [(0,), (1,)])


def test_keyed_table_matches_reference_across_changes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "CHANGES_PER_SNAPSHOT", 3)
    rng, keys = random.Random(4), [None, 1, 2, 3, 4]
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected_states = [[]]
    for batch_id in range(8):
        stale_keys = rng.sample(keys, 2)
        rows = [(key, batch_id) for key in rng.choices(keys, k=3)]
        table.replace(
            batch_id,
            spark.createDataFrame([(key,) for key in stale_keys], "key int"),
            spark.createDataFrame(rows, "key int, value int"),
        )
        expected_states.append(
            [row for row in expected_states[-1] if row[0] not in stale_keys] + rows
        )

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id, expected in enumerate(expected_states[1:]):
        assert_rows_equal(reopened.read(batch_id), expected)
    superseded = reopened.superseded_folders(oldest_needed=7)
    assert len(superseded) == 2 + 5
    assert not any(
        folder in file for folder in superseded for file in reopened.read().inputFiles()
    )


def test_read_returns_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version_df = table.write(spark.range(1))
    table.write(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])
    assert_rows_equal(first_version_df, [(0,)])


def test_clustered_files_have_disjoint_ranges(spark, tmp_path):
    df = spark.range(10_000).select((col("id") * 7919 % 10_000).alias("value"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = VersionedTable(spark, str(tmp_path)).write_clustered(df, "value")
    values_per_file = [
        pq.read_table(file)["value"].to_pylist()
        for file in Path(tmp_path).rglob("part-*")
    ]
    assert len(values_per_file) > 1
    assert sum(sorted(values_per_file), []) == list(range(10_000))
    assert "LessThan(value,25)" in get_executed_plan(stored_df.filter("value < 25"))
