"""Helpers for building small test inputs and comparing results."""

import importlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from freshet import Source
from freshet.sources.schemas import TABLE_SCHEMAS
from freshet.streaming.job import Job
from tests.awkward import ID_COLUMNS, NON_NULL_COLUMNS

START = datetime(2024, 3, 12, 9)


def at(seconds: float = 0, **more: float) -> datetime:
    """Return a timestamp offset from `START` (09:00 UTC, one hour before the default as-of time)."""
    return START + timedelta(seconds=seconds, **more)


def minute(offset: int) -> tuple[datetime, datetime]:
    """Return the bounds of the one-minute window starting `offset` minutes after `START`."""
    return at(minutes=offset), at(minutes=offset + 1)


def make_records(
    column_names: str, *rows: tuple, **common_fields: object
) -> list[dict]:
    """Convert `rows` to dicts keyed by space-separated `column_names`, adding `common_fields` to each."""
    return [
        dict(zip(column_names.split(), row, strict=True)) | common_fields
        for row in rows
    ]


def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


@dataclass
class JobWorkspace:
    """A per-test directory for input files, job output tables and checkpoints."""

    spark: SparkSession
    root: Path

    def path(self, name: str) -> str:
        return str(self.root / name)

    @property
    def input(self) -> str:
        return self.path("input")

    @property
    def source(self) -> Source:
        return Source(self.spark, self.input)

    def add(
        self, table: str, rows: pa.Table | Iterable[Mapping], folder: str = "input"
    ) -> None:
        """Append a Parquet file to an input table; columns missing from a row are set to null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(list(rows), arrow_schema(table))
        table_dir = self.root / folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")

    def ask(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        """Return the result of `query` over all input added so far."""
        return query(self.spark, self.input)

    def job(self, job_type: type[Job], **settings: object) -> Job:
        """Create a new job instance using this workspace's paths, simulating a restart."""
        return job_type(
            self.source, self.path("output"), self.path("checkpoint"), **settings
        )


def change_row(
    table: str, seq: int, row_id: int, op: str = "update", **row: object
) -> dict:
    """Build a CDC record for the `db_changes` table."""
    return {
        "table_name": table,
        "seq": seq,
        "row_id": row_id,
        "op": op,
        "committed_at": at(),
    } | row


def messages(
    topic: str, payloads: Iterable[Mapping | str | None], first_id: int = 1
) -> list[dict]:
    """Build `topic_messages` rows, serializing dict payloads to JSON and leaving others unchanged."""
    return [
        {
            "message_id": message_id,
            "topic": topic,
            "ingested_at": at(message_id),
            "payload": (
                json.dumps(payload, default=str)
                if isinstance(payload, dict)
                else payload
            ),
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def add_noisy_duplicates(rows: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Duplicate a 10% sample of `rows` with new IDs and random nulls, and return all rows shuffled."""
    duplicates = rows.take(rng.choice(len(rows), len(rows) // 10))
    columns = []
    for name, values in zip(duplicates.column_names, duplicates.columns):
        if name in ID_COLUMNS:
            values = pa.array(
                pc.max(rows[name]).as_py() + 1 + np.arange(len(duplicates))
            )
        elif name not in NON_NULL_COLUMNS:
            null_mask = rng.random(len(duplicates)) < 0.1
            values = values.take(pa.array(np.arange(len(duplicates)), mask=null_mask))
        columns.append(values)
    combined = pa.concat_tables([rows, pa.table(columns, schema=rows.schema)])
    return combined.take(rng.permutation(len(combined)))


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    domain, name = query_name.split(".")
    return getattr(
        importlib.import_module(f"freshet.plans.{domain}.sql"), name.upper(), None
    )


def run_sql(statement: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in folder.glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def normalize_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, allowing for floating-point summation error."""
    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _approx_equal(left, right)
    ]
    assert len(actual_rows) == len(expected_rows) and not mismatches, (
        len(actual_rows),
        len(expected_rows),
        mismatches[:3],
    )


def assert_matches_sql(actual: DataFrame, statement: str, folder: Path) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, folder)
    assert actual_table.column_names == expected_table.column_names
    for actual_field, expected_field in zip(actual_table.schema, expected_table.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_rows_equal(actual_table, expected_table)
    return actual_table.num_rows


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        repr(row),
    )


def _approx_equal(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_approx_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
