"""Queries over the wiki topics."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.wiki import jobs, views
from freshet.sources.source import Source


def contribution_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return per-minute edit counts by gender, account age and experience."""
    return jobs.WikiMonitoringJob.backfill(spark, folder).read("contribution_counts")


def clean_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return parsed edits with a valid timestamp, registration time and edit count."""
    return views.clean_edits(Source(spark, folder).topic("wiki_edits"))


def assembled_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Join each recent change to its contributor's latest contribution and profile."""
    topics = ("wiki_changes", "wiki_contributions", "wiki_users")
    return views.assemble_edits(*Source(spark, folder).topics(*topics))
