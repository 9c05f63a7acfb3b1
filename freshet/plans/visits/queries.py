"""Queries over page visits."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.time import MINUTE
from freshet.plans.visits import jobs, views
from freshet.sources.source import Source


def landed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the JSON visits into a typed table, and read it back."""
    return jobs.VisitLandingJob.backfill(spark, folder).read("visits")


def page_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and return the visit count, distinct visitors and last visit time per page."""
    return jobs.PageStatsJob.backfill(spark, folder).read("page_stats")


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and return the approximate distinct visitor count per page."""
    return jobs.ApproximateAudienceJob.backfill(spark, folder).read("audiences")


def enriched_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and user changes, enriching each visit with its user's current name and age."""
    return jobs.VisitEnrichmentJob.backfill(spark, folder).read("enriched_visits")


def visit_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and user changes, counting actions per user, page and three-minute window."""
    return jobs.VisitActionsJob.backfill(spark, folder).read("user_actions")


def on_time_visits(
    spark: SparkSession, folder: str, lateness: timedelta = 10 * MINUTE
) -> DataFrame:
    """Stream visits and count them per page and three-minute window, excluding late rows."""
    return jobs.OnTimeVisitsJob.backfill(spark, folder, lateness=lateness).read(
        "visit_counts"
    )


def page_stats_by_ingest_time(
    spark: SparkSession,
    folder: str,
    since: datetime = datetime(2024, 3, 12, 0, tzinfo=UTC),
    until: datetime = datetime(2024, 3, 12, 6, tzinfo=UTC),
) -> DataFrame:
    """Compute page statistics directly from the topic, decoding only an ingestion time range."""
    visits = Source(spark, folder).topic("website_visits", since, until)
    return views.page_stats(
        visits, "timestamp", F.max("ingested_at").alias("last_ingested_at")
    )


def most_visited_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three pages by distinct visitors younger than 35."""
    source = Source(spark, folder)
    return views.most_visited_pages(
        source.table("site_visits"), source.current("users")
    )


def current_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream visits and user changes to rank the top three pages by distinct visitors under 35."""
    return jobs.TopPagesJob.backfill(spark, folder).read("top_pages")
