"""Queries over a shop database's change log."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.shop import jobs, views
from freshet.sources.source import Source


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the three mirror tables and return each sale's summary with its one-minute window."""
    return jobs.ShopJob.backfill(spark, folder).read("sales_summary")


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the change log and return the top ten users by total spending."""
    return jobs.TopSpendersJob.backfill(spark, folder).read("top_spenders")


def product_revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and mean sale price per product and minute."""
    source = Source(spark, folder)
    summary = views.sales_summary(source.current("sales"), source.current("products"))
    return views.product_revenue(summary)


def active_users_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by the minute of their last login."""
    return views.login_totals(
        views.with_unit_weight(Source(spark, folder).current("users"))
    )


def top_products_sold(
    spark: SparkSession, folder: str, per_minute: bool = False
) -> DataFrame:
    """Return the top five (product, minute) pairs by units sold, overall or per minute."""
    source = Source(spark, folder)
    totals = views.quantity_totals(views.with_unit_weight(source.current("sales")))
    return views.top_products(totals, source.current("products"), per_minute=per_minute)


def top_products_of_each_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products in each minute."""
    return top_products_sold(spark, folder, per_minute=True)


def top_spenders_of_each_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten spenders for each minute, grouping users by their last login."""
    source = Source(spark, folder)
    totals = views.spending_totals(views.with_unit_weight(source.current("sales")))
    return views.top_spenders(totals, source.current("users"), per_minute=True)
