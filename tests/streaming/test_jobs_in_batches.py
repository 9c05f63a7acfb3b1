"""Check that incremental runs match a single-batch backfill, even after a failed batch."""

import inspect
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from freshet import Source, registry
from freshet.plans import DEFAULT_AS_OF
from freshet.plans.onboarding.queries import ACCOUNT_TABLES, PURCHASE_FIELDS
from freshet.plans.purchases.views import INBOUND
from freshet.plans.traffic.jobs import train_forecaster
from freshet.session import unique_name
from freshet.sources.schemas import TABLE_SCHEMAS
from tests.support import JobWorkspace, assert_rows_equal

JOBS = {name: job for name, job in registry.jobs().items() if inspect.isclass(job)}
NUM_BATCHES = 3

# These tables record per-batch changes, so their contents depend on batch boundaries.
HISTORY_TABLES = {
    "alert_feed",
    "deliveries",
    "forecast_history",
    "forecasts",
    "latency_counts",
    "product_sales",
    "shortage_alerts",
}


@pytest.fixture(scope="module")
def model(spark, untidy_data, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("forecaster")
    train_forecaster(Source(spark, str(untidy_data)), str(output_dir))
    return f"{output_dir}/model"


def settings_for(job_type: type, model: str) -> dict[str, object]:
    settings = {
        "as_of": DEFAULT_AS_OF,
        "table_name": unique_name("table"),
        "model": model,
    }
    settings |= {
        "topic": INBOUND,
        "fields": PURCHASE_FIELDS,
        "declarations": ACCOUNT_TABLES,
    }
    parameters = inspect.signature(job_type).parameters
    return {name: value for name, value in settings.items() if name in parameters}


def add_input_batch(
    data_dir: Path,
    workspace: JobWorkspace,
    batch_index: int,
    preloaded_tables: set[str],
) -> None:
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(data_dir / f"{table}.parquet")
        if table not in preloaded_tables:
            workspace.add(
                table, rows.take(np.arange(batch_index, len(rows), NUM_BATCHES))
            )
        elif batch_index == 0:
            workspace.add(table, rows)


def simulate_partial_write_failure(job) -> None:
    """Run a batch in which writes to every second table fail."""

    def raise_storage_error(*_):
        raise OSError("storage is down")

    original_update = job.update
    job.update = lambda batch: (original_update(batch), raise_storage_error())
    for table in list(job.tables.values())[1::2]:
        table.append = table.replace = table.overwrite = table.upsert = (
            raise_storage_error
        )
    with pytest.raises(StreamingQueryException, match="storage is down"):
        job.run()


def check_job(
    job_name: str, workspace: JobWorkspace, untidy_data: Path, model: str
) -> None:
    job_type, spark = JOBS[job_name], workspace.spark
    backfill_job = job_type.backfill(
        spark, str(untidy_data), **settings_for(job_type, model)
    )

    settings = settings_for(job_type, model)

    def create_job():
        return workspace.job(job_type, **settings)

    # The pricing job snapshots the products only once, so they must all be in the first batch.
    preloaded_tables = (
        {"db_changes"} if job_name == "pricing.DynamicPricingJob" else set()
    )
    for batch_index in range(NUM_BATCHES):
        add_input_batch(untidy_data, workspace, batch_index, preloaded_tables)
        if batch_index == 1:
            simulate_partial_write_failure(create_job())
            assert create_job().last_complete_batch() == 0
        else:
            create_job().run()

    job = create_job()
    assert job.last_complete_batch() == NUM_BATCHES - 1
    for table in job.tables.keys() - HISTORY_TABLES:
        actual_df = job.read(table)
        expected_df = backfill_job.read(table)
        assert actual_df.dtypes == expected_df.dtypes, table
        assert_rows_equal(actual_df, expected_df)
    if "table_name" in settings:
        assert_rows_equal(
            spark.table(job.table_name), spark.table(backfill_job.table_name)
        )


@pytest.fixture(scope="module")
def checks(spark, untidy_data, model, tmp_path_factory, for_each_name):
    root = tmp_path_factory.mktemp("jobs")
    return for_each_name(
        lambda name: check_job(
            name, JobWorkspace(spark, root / name), untidy_data, model
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_incremental_output_matches_backfill_after_failure_recovery(checks, name):
    checks[name].result()
