"""Queries over meter readings and energy customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freshet.plans.energy import jobs, views
from freshet.session import materialize
from freshet.sources.source import Source


def current_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `EnergyBillingJob` and return each household's month-to-date bills."""
    return jobs.EnergyBillingJob.backfill(spark, folder).read("bills")


def current_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `BillEstimateJob` and return month-end energy and bill estimates per household."""
    return jobs.BillEstimateJob.backfill(spark, folder).read("estimates")


def net_energy_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumed, produced and net energy per meter and five-minute window."""
    return views.net_energy(
        views.window_totals(Source(spark, folder).table("meter_readings"))
    )


def net_energy_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return net energy per meter and calendar month."""
    return views.net_energy_per_month(net_energy_per_window(spark, folder))


def energy_by_price_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return net energy per five-minute window for each tiered or time-of-use customer."""
    customers = Source(spark, folder).current("customers")
    return views.windows_by_plan(net_energy_per_window(spark, folder), customers)


def estimated_tier_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the month-end energy and bill for each household on the tiered plan."""
    return _estimate_bills_for_plan(spark, folder, views.TIER, "estimated_total_bill")


def estimated_time_of_use_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the month-end energy and bill for each household on the time-of-use plan."""
    return _estimate_bills_for_plan(
        spark, folder, views.TIME_OF_USE, "estimated_monthly_bill"
    )


def _estimate_bills_for_plan(
    spark: SparkSession, folder: str, plan: str, bill_column: str
) -> DataFrame:
    # Materialize to avoid rescanning the readings when finding the latest day.
    daily_usage = materialize(views.daily_usage(net_energy_per_window(spark, folder)))
    customers = (
        Source(spark, folder).current("customers").filter(col("price_plan") == plan)
    )
    usage = views.usage_for_complete_days(daily_usage, daily_usage)
    plans = views.count_customers_per_plan(customers)
    estimates = views.estimated_bills(usage, plans)
    return estimates.drop("price_plan").withColumnRenamed("estimated_bill", bill_column)
