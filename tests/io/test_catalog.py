"""Tests for catalog table sinks."""

import pytest

from freshet.session import unique_name
from freshet.sinks import folders
from freshet.sinks.catalog import CatalogTable
from tests.support import assert_rows_equal

SCHEMA = "key int, value string, version int"


@pytest.fixture(params=["parquet", "orc"])
def table(spark, tmp_path, request) -> CatalogTable:
    return CatalogTable(
        spark, unique_name("table"), request.param, str(tmp_path / "table")
    )


def test_append_new_deduplicates_keys_even_after_catalog_entry_is_dropped(spark, table):
    for rows in ([(1, "a", 1), (1, "a", 1)], [(1, "a", 1), (2, None, 2)], []):
        table.append_new(spark.createDataFrame(rows, SCHEMA), ["key"])
    assert_rows_equal(spark.table(table.name), [(1, "a", 1), (2, None, 2)])

    spark.sql(f"DROP TABLE {table.name}")
    table.append_new(spark.createDataFrame([(1, "a", 1), (3, "c", 3)], SCHEMA), ["key"])
    assert_rows_equal(spark.table(table.name), [(1, "a", 1), (2, None, 2), (3, "c", 3)])


@pytest.mark.parametrize("created_elsewhere", [False, True])
def test_upsert_keeps_highest_version_on_replay(spark, table, created_elsewhere):
    if created_elsewhere:
        spark.createDataFrame([], SCHEMA).write.saveAsTable(
            table.name, table.table_format
        )
    batches = [
        [(1, "a", 5), (2, "b", 1), (2, "c", 2)],
        [(1, "late", 4), (2, None, 6), (3, "d", 7)],
    ]
    for batch_id in (0, 0, 1, 1):
        table.upsert(
            batch_id,
            spark.createDataFrame(batches[batch_id], SCHEMA),
            ["key"],
            "version",
        )
    assert_rows_equal(spark.table(table.name), [(1, "a", 5), (2, None, 6), (3, "d", 7)])


def test_readers_see_every_upsert_across_snapshots(spark, table, monkeypatch):
    monkeypatch.setattr(folders, "CHANGES_PER_SNAPSHOT", 2)
    expected = {}
    for batch_id in range(5):
        rows = [(key, f"batch {batch_id}", batch_id) for key in (0, batch_id + 1)] * (
            batch_id != 3
        )
        table.upsert(batch_id, spark.createDataFrame(rows, SCHEMA), ["key"], "version")
        expected |= {row[0]: row for row in rows}
        assert_rows_equal(spark.newSession().table(table.name), expected.values())
