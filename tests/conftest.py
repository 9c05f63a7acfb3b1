"""Shared fixtures for the Spark session and test data."""

import os
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from freshet import build_session
from freshet.session import unique_name
from freshet.sources.database import Database
from freshet.sources.schemas import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_rows
from tests.support import JobWorkspace, arrow_schema, add_noisy_duplicates

# Every example runs Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")

# Generated code is short-lived in tests, so the optimising JIT compiler costs more than it saves.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Spark returns timestamps to Python in the system time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {SHORT_RUN_JVM_OPTIONS}",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def untidy_data(
    spark: SparkSession, data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Write the sf0.01 tables in random order, with duplicates, nulls and edge-case rows added."""
    workspace = JobWorkspace(spark, tmp_path_factory.mktemp("untidy"))
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(
            data_root / "sf0.01" / f"{table}.parquet", schema=arrow_schema(table)
        )
        workspace.add(table, add_noisy_duplicates(rows, np.random.default_rng(7)))
        workspace.add(table, generate_edge_case_rows(table, 400, random.Random(7)))
    return Path(workspace.input)


@pytest.fixture(scope="module")
def for_each_name(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable]:
    """Yield a function that runs `check(name)` in a thread pool for a module's selected tests.

    Small queries spend most of their time in planning, so concurrency improves CPU utilisation.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    tests = [test for test in module_tests if "name" in test.fixturenames]
    with ThreadPoolExecutor(4, initializer=SparkSession.builder.getOrCreate) as pool:

        def submit_checks(check: Callable[[str], None]) -> dict[str, Future]:
            names = (test.callspec.params["name"] for test in tests)
            return {name: pool.submit(check, name) for name in names}

        yield submit_checks
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> JobWorkspace:
    return JobWorkspace(spark, tmp_path)


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """Return an empty in-memory Derby database embedded in Spark's JVM; no port is opened."""
    return Database(f"jdbc:derby:memory:{unique_name('test')};create=true")
