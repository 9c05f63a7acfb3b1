"""Queries over warehouse stock counts and sales."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from freshet.functions.time import DAY, timestamp_literal
from freshet.plans import DEFAULT_AS_OF
from freshet.plans.warehouse import jobs


def stock_forecast(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream stock counts and sales, and return each count's reorder status and stock coverage."""
    return jobs.WarehouseInventoryJob.backfill(spark, folder, as_of=as_of).read(
        "stock_forecast"
    )


def expiring_sales(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    advance_by: timedelta = 3 * DAY,
) -> DataFrame:
    """Return seven-day sales totals at `as_of` and, with no new input, at `as_of + advance_by`."""
    job = jobs.RecentSalesJob.backfill(spark, folder, as_of=as_of)

    def read_totals() -> DataFrame:
        return job.read("recent_sales").select(
            timestamp_literal(job.as_of).alias("as_of"), "*"
        )

    initial_totals = read_totals()
    job.set_clock(as_of + advance_by)
    job.run()
    return initial_totals.unionByName(read_totals())
