"""Queries over the two purchase topics."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.purchases import jobs, views
from freshet.sources.source import Source


def purchase_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both topics to compute inbound minus outbound quantity and amount per customer."""
    return jobs.PurchaseBalanceJob.backfill(spark, folder).read("balances")


def outbound_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return total outbound quantity and amount per minute."""
    return views.outbound_per_minute(Source(spark, folder).topic(views.OUTBOUND))


def product_flows_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return inbound and outbound quantity per product and minute."""
    read_topic = Source(spark, folder).topic
    return views.flows_per_minute(read_topic(views.INBOUND), read_topic(views.OUTBOUND))
