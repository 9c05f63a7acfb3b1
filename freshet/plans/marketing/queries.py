"""Queries over the marketing feed."""

from pyspark.sql import DataFrame, SparkSession

from freshet.plans.marketing import jobs, views
from freshet.sources.source import Source


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return funnel counts, revenue and rates per campaign and five-minute window."""
    return jobs.MarketingJob.backfill(spark, folder).read("campaign_performance")


def campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per campaign name and five-minute window."""
    source = Source(spark, folder)
    campaigns = source.feed("marketing_feed", "campaign")
    return views.campaign_revenue(
        views.campaign_performance(_events(source), campaigns)
    )


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return users, conversions and revenue per channel, source, medium and five-minute window."""
    return views.channel_attribution(_events(Source(spark, folder)))


def ab_test_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return funnel counts and revenue per A/B test campaign, variant and five-minute window."""
    source = Source(spark, folder)
    dimensions = (
        source.feed("marketing_feed", name) for name in ("campaign", "variant")
    )
    return views.ab_test_results(_events(source), *dimensions)


def events_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count marketing events per minute and event type."""
    return views.events_per_minute(_events(Source(spark, folder)))


def channel_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per channel and hour."""
    return views.channel_hourly_revenue(_events(Source(spark, folder)))


def variant_hourly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean conversion rate per A/B test variant and hour."""
    return views.variant_hourly_conversion(ab_test_results(spark, folder))


def _events(source: Source) -> DataFrame:
    return views.with_report_window(source.feed("marketing_feed", "event"))
