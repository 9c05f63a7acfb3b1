"""Tests for JDBC reads and writes, using the Derby database embedded in the Spark process."""

import pytest
from py4j.protocol import Py4JJavaError

from freshet.sinks.database import DatabaseTable
from tests.support import assert_rows_equal

SCHEMA = "city string, avg_age double"


def test_replace_inserts_updates_and_deletes_idempotently(spark, database):
    target = DatabaseTable(database, "cities")
    similar_key_rows = [("oslo", 22.0), ("Oslo ", 23.0)]
    initial_df = spark.createDataFrame(
        [("Oslo", 30.0), *similar_key_rows, ("Zürich", 41.5)], SCHEMA
    )
    target.replace(initial_df.select("city"), initial_df)

    stale_keys_df = spark.createDataFrame([("Oslo",), ("Zürich",)], "city string")
    updates_df = spark.createDataFrame([("Oslo", 31.0), ("L'Aquila", None)], SCHEMA)
    for _ in range(2):
        target.replace(stale_keys_df, updates_df)
        stored_df = database.query(spark, "SELECT * FROM cities")
        assert_rows_equal(
            stored_df, [("Oslo", 31.0), *similar_key_rows, ("L'Aquila", None)]
        )
    tables_df = database.query(
        spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_rows_equal(tables_df, [("CITIES",)])


def test_failed_write_leaves_target_unchanged(spark, database):
    df = spark.createDataFrame([("Oslo", 30.0)], SCHEMA)
    target = DatabaseTable(database, "cities")
    target.replace(df.select("city"), df)
    with pytest.raises(Py4JJavaError):
        target.replace(df.select("city"), df.toDF("city", "unknown_column"))
    assert_rows_equal(database.query(spark, "SELECT * FROM cities"), df)


def test_append_skips_already_written_batch(spark, database):
    target = DatabaseTable(database, "deliveries")
    for batch_id in (0, 1, 1):
        target.append(batch_id, spark.range(2))
    stored_df = database.query(spark, "SELECT * FROM deliveries")
    assert_rows_equal(stored_df, [(0, 0), (1, 0), (0, 1), (1, 1)])


def test_task_retry_does_not_duplicate_target_rows(spark, database, monkeypatch):
    original_save = DatabaseTable._save
    retried_tables = []

    def save_with_simulated_retry(self, df, table, keys, mode):
        original_save(self, df, table, keys, mode)
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            original_save(self, df, table, keys, mode)

    monkeypatch.setattr(DatabaseTable, "_save", save_with_simulated_retry)
    DatabaseTable(database, "deliveries").append(0, spark.range(2))
    assert retried_tables
    assert_rows_equal(
        database.query(spark, "SELECT * FROM deliveries"), [(0, 0), (1, 0)]
    )


def test_snapshot_reads_in_parallel_and_includes_null_keys(spark, database):
    df = spark.createDataFrame(
        [(None,), *((n * 10**9,) for n in range(50))], "id bigint"
    )
    df.write.jdbc(database.url, "numbers")
    snapshot_df = database.snapshot(spark, "SELECT * FROM numbers", "id", connections=4)
    assert snapshot_df.rdd.getNumPartitions() == 4
    assert_rows_equal(snapshot_df, df)
    assert database.snapshot(spark, "SELECT * FROM numbers WHERE 1 = 0", "id").isEmpty()
