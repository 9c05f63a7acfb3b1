"""Queries over web server logs."""

from pyspark.sql import DataFrame, SparkSession

from freshet.operators.profiling import profile_table
from freshet.plans.web_logs import jobs, views
from freshet.sources.source import Source


def user_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return request, latency, error and login metrics per user and minute."""
    return jobs.WebLogMonitoringJob.backfill(spark, folder).read("user_metrics")


def approx_response_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median response time per user and minute using bounded memory."""
    return views.approximate_medians(_read_logs(spark, folder))


def top_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent actions per minute."""
    return views.top_actions(views.action_counts(_read_logs(spark, folder)))


def referrer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per referrer and minute, in total and by action category."""
    return views.referrer_activity(_read_logs(spark, folder))


def status_code_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, mean latency and cumulative percentage per status code and minute."""
    return views.status_distribution(views.status_totals(_read_logs(spark, folder)))


def security_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return request counts per security level and minute, with each minute's median count."""
    return views.security_summary(views.security_totals(_read_logs(spark, folder)))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, null count, minimum and maximum for each log column."""
    return profile_table(_read_logs(spark, folder))


def _read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return Source(spark, folder).table("web_logs")
