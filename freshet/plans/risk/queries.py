"""Queries over user risk messages."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.risk import jobs, views
from freshet.sources.source import Source


def highest_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the risk job and return all records with the maximum risk score."""
    return jobs.HighestRiskJob.backfill(spark, folder).read("highest_risks")


def spending_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and mean spending per risk score."""
    return views.spending_by_risk(Source(spark, folder).topic("user_risk"))
