"""Queries over raw order book records."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.order_book import jobs, views
from freshet.session import new_scratch_folder
from freshet.sources.source import Source


def spoofing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream orders and quotes to flag five-second windows with large cancels near the best quote."""
    return jobs.SpoofingAlertJob.backfill(spark, folder).read("alerts")


def normalized_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order events with decoded sides and actions, and prices in currency units."""
    return jobs.normalize_orders(
        Source(spark, folder), new_scratch_folder(spark, "book_orders")
    )


def normalized_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best bid and ask of each order book snapshot, in currency units."""
    return jobs.normalize_quotes(
        Source(spark, folder), new_scratch_folder(spark, "book_quotes")
    )


def orders_with_recent_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Left join add and cancel events to the quotes from the preceding second."""
    source = Source(spark, folder)
    return views.orders_with_recent_quotes(
        views.normalized_orders(source.feed("book_records", "order")),
        views.normalized_quotes(source.feed("book_records", "quote")),
    )


def quoted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run a stream-stream join of add and cancel events to the quotes from the preceding second."""
    return jobs.QuotedOrdersJob.backfill(spark, folder).read("quoted_orders")
